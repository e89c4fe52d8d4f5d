"""Structured Streaming jobs.

Each job takes ``(messages, store)`` and returns a ``DataStreamWriter`` that can be started with
any trigger. ``messages`` is a streaming DataFrame with a ``feed`` column, from a broker or from
``replay``. Each job has a matching backfill function that takes ``(spark, data_dir)``, replays
the archived topics through the job and returns the stored output.
"""
