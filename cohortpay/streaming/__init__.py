"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the files available in ``inbox`` and returns its output table; rerun it with the
same ``output_dir`` to pick up new files. Without an inbox it replays the source table in ``data_dir``,
and on later runs only the rows added since. Rows deleted from the source are never retracted.

Late data is always accepted, so there are no watermarks. Every write is idempotent, so an
interrupted job resumes without losing or duplicating rows.
"""
