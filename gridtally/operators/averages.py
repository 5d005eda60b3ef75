"""Main-meter values and their sliding-window averages.

The averages branch reads raw message lines and never consults the layout
catalog: field 2 is the building, field 3 the main meter (``Gen``), which is
truncated toward zero before it is averaged. Every function here works on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import (
    DIGITS_PATTERN,
    bind,
    double_text,
    finite,
    is_decimal,
    parse_message_time,
    round_half_away,
    trim_field,
    truncate_to_long,
    utf8_text,
    window_label,
)

DEFAULT_WINDOW_SECONDS = 300


def main_meter_values(messages: DataFrame) -> DataFrame:
    """One row per message with a usable main-meter reading.

    Keeps rows whose payload is valid UTF-8, whose field 2 is digits and whose
    field 3 is a finite decimal; ``gen`` is that reading truncated toward zero.
    ``timestamp`` is the payload time, NULL when malformed. Unknown buildings
    and extra fields still give rows. Only the first three fields are split
    off, so very long payloads cost no more than short ones. The payload is
    split once per row (see ``bind``) and only valid rows are generated, so no
    filter downstream re-evaluates the parse.
    """
    raw = F.split(utf8_text(F.col("value")), ",", 4)
    texts = bind(
        raw,
        lambda f: F.struct(
            trim_field(F.get(f, 0)).alias("t"), trim_field(F.get(f, 1)).alias("b"), trim_field(F.get(f, 2)).alias("g")
        ),
    )
    typed = F.transform(
        texts,
        lambda s: F.struct(
            parse_message_time(s["t"]).alias("timestamp"),
            F.when(s["b"].rlike(DIGITS_PATTERN), s["b"].try_cast("long")).alias("building_id"),
            F.when(is_decimal(s["g"]), s["g"].try_cast("double")).alias("reading"),
        ),
    )
    rows = F.filter(
        F.transform(
            typed,
            lambda p: F.struct(
                p["timestamp"].alias("timestamp"),
                p["building_id"].alias("building_id"),
                F.when(finite(p["reading"]), truncate_to_long(p["reading"])).alias("gen"),
            ),
        ),
        lambda q: q["building_id"].isNotNull() & q["gen"].isNotNull(),
    )
    return messages.select("message_id", "publish_time", F.inline(rows))


def _durations(size_seconds: float, slide_seconds: float | None) -> tuple[str, str]:
    slide = size_seconds / 2 if slide_seconds is None else slide_seconds
    return f"{int(round(size_seconds * 1000))} milliseconds", f"{int(round(slide * 1000))} milliseconds"


def window_of(time_col: str | Column, size_seconds: float, slide_seconds: float | None = None) -> Column:
    """The sliding windows ``[start, start + size)`` holding an instant.

    Starts are multiples of the slide (half the size by default) since the
    epoch, so each instant lies in ``size / slide`` windows. Spark expands each
    row into its windows without a shuffle.
    """
    size, slide = _durations(size_seconds, slide_seconds)
    return F.window(time_col, size, slide)


def sliding_windows(
    values: DataFrame,
    size_seconds: float = DEFAULT_WINDOW_SECONDS,
    slide_seconds: float | None = None,
    time_col: str = "timestamp",
) -> DataFrame:
    """Each value once per window that holds its time (two for a half slide)."""
    return values.where(F.col(time_col).isNotNull()).select(
        "message_id",
        "building_id",
        "gen",
        window_of(time_col, size_seconds, slide_seconds).alias("window"),
    ).select(
        "message_id",
        "building_id",
        "gen",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def window_means(
    values: DataFrame,
    size_seconds: float = DEFAULT_WINDOW_SECONDS,
    slide_seconds: float | None = None,
    time_col: str = "timestamp",
) -> DataFrame:
    """Unweighted mean of ``gen`` per building and sliding window.

    One row per building and window with at least one value: window_start,
    window_end, building_id, mean (double) and readings (the value count).
    The aggregation is partial before the shuffle, so a hot building costs one
    partial row per task, not one row per reading. On a watermarked stream
    the grouping on the window column lets Spark close and evict windows.
    """
    grouped = values.where(F.col(time_col).isNotNull()).groupBy(
        window_of(time_col, size_seconds, slide_seconds).alias("window"), "building_id"
    )
    return grouped.agg(F.avg("gen").alias("mean"), F.count("gen").alias("readings")).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "building_id",
        "mean",
        "readings",
    )


def label_window_start(means: DataFrame) -> DataFrame:
    """Add ``label``: the window start in UTC as text."""
    return means.withColumn("label", window_label(F.col("window_start")))


def average_rows(means: DataFrame) -> DataFrame:
    """Rows of the averages table: the mean rounded half away from zero."""
    return means.select(
        "window_start", "building_id", round_half_away(F.col("mean")).alias("Gen_Avg")
    )


def average_lines(means: DataFrame) -> DataFrame:
    """Output-topic lines ``label,building_id,mean`` with the unrounded mean."""
    return means.select(
        "window_start",
        "building_id",
        "mean",
        F.concat_ws(
            ",",
            window_label(F.col("window_start")),
            F.col("building_id").cast("string"),
            double_text(F.col("mean")),
        ).alias("line"),
    )


def parse_average_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Averages lines back into typed rows; lines that don't parse are dropped."""
    fields = F.split(F.col(line_col), ",", -1)
    start = trim_field(F.get(fields, 0))
    building = trim_field(F.get(fields, 1))
    mean = trim_field(F.get(fields, 2))
    parsed = lines.select(
        parse_message_time(start).alias("window_start"),
        F.when(building.rlike(DIGITS_PATTERN), building.try_cast("long")).alias("building_id"),
        F.when(is_decimal(mean), mean.try_cast("double")).alias("mean"),
        F.size(fields).alias("n"),
    )
    return parsed.where(
        (F.col("n") == 3)
        & F.col("window_start").isNotNull()
        & F.col("building_id").isNotNull()
        & F.col("mean").isNotNull()
    ).drop("n")
