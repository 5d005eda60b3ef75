"""Readers and writers: input tables, the message transport, archives and the catalog."""
