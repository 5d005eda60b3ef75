"""gridtally: electricity-meter analytics on Spark.

Wide vendor exports become typed per-building readings, reading messages are
decoded against a layout catalog into a partitioned history, and each
building's main meter is averaged over sliding windows for a table and a
live topic. The same DataFrame operators serve batch jobs and Structured
Streaming.
"""

__version__ = "0.1.0"
