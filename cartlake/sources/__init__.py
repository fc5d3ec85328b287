"""Readers and writers for the lake: raw landing formats, snapshot tables and the
partitioned processed zone."""
