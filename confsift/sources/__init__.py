"""Readers and writers: warehouse tables, CSV snapshots and the output folder."""
