"""Spark jobs for a daily feed of asteroid close approaches.

The package lands raw feed documents, validates and flattens them into a
typed, day-partitioned observation table, reloads or backfills ranges of days
idempotently, runs data-quality checks and keeps a daily summary current.
Everything runs as DataFrame / Spark SQL / Structured Streaming plans.

Layout:

* ``functions`` - column expressions (JSON field access, cleaning, parsing).
* ``sources``   - reading input tables, the raw landing store, the feed fetcher.
* ``operators`` - DataFrame-in, DataFrame-out transformations.
* ``plans``     - jobs that write tables (loads, layouts, summary refresh).
* ``streaming`` - micro-batch ingestion and continuously maintained outputs.
* ``jobs``      - ready-to-run entry points taking ``(spark, data_dir)``.
"""

__all__ = ["session"]
