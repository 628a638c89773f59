"""Structured Streaming jobs that incrementally update warehouse tables.

Each job returns its running query. With a trigger interval `every`, such as "5 minutes", it runs until stopped;
otherwise it processes the available data and terminates. State is stored in tables and no watermark is used, so
late-arriving rows are never dropped.
"""
