"""Size-checked broadcasting.

A join side is broadcast only after counting it: below the bound it is sent to
every executor and the large side is never shuffled; above it the plan falls
back to a shuffle join. The sides counted here are small derived tables
(document keys, run dates, day lists), so the count is a cheap narrow job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow key table that are safe to ship to every executor
# (a few tens of bytes per row, so tens of megabytes at most).
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """Spread ``df`` over the cluster when its ``source`` scan gives too few tasks.

    A handful of large input files (or one file with one row group) is read by
    a handful of tasks, which then do all of the parsing. When ``source`` has
    fewer input partitions than the cluster has cores, ``df`` is hash-
    partitioned by ``keys`` into one partition per core (an explicit count, so
    adaptive execution keeps it). Inputs that already give enough tasks are
    left as they are, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def rows_not_in(candidates: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """``candidates`` rows with no equal row in ``existing`` (NULL equal to NULL on ``columns``).

    ``existing`` is typically large (whole day partitions) and ``candidates``
    small (rows about to be appended). The existing rows are first reduced to
    those matching a candidate with a semi-join against the candidates'
    distinct values, broadcast when their count allows, so the large side is
    streamed rather than shuffled; the anti-join then runs on two small sides.
    """
    def same(left: str, right: str):
        return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]

    wanted = broadcast_if_small(candidates.select(*columns).distinct())
    matched = existing.select(*columns).alias("e").join(wanted.alias("w"), same("e", "w"), "left_semi")
    return candidates.alias("c").join(matched.alias("m"), same("c", "m"), "left_anti")
