"""Sinks: keyed writes of filings and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ON_CONFLICT = ("error", "skip", "replace")


class ExistingRecordError(RuntimeError):
    """Raised by the ``error`` policy when incoming records carry keys that already exist."""


def apply_conflict_policy(existing: DataFrame | None, incoming: DataFrame, key: list[str], on_conflict: str) -> DataFrame:
    """Merge incoming records into existing ones by key.

    ``error`` raises when a key exists already; ``skip`` keeps the existing record; ``replace``
    lets the incoming record win. The result has one row per key when both inputs do.
    """
    if on_conflict not in ON_CONFLICT:
        raise ValueError(f"on_conflict must be one of {ON_CONFLICT}")
    if existing is None:
        return incoming
    if on_conflict == "error":
        clash = incoming.join(existing.select(*key), key, "left_semi")
        if not clash.isEmpty():
            raise ExistingRecordError(f"records with existing keys {key}")
        return existing.unionByName(incoming, allowMissingColumns=True)
    if on_conflict == "skip":
        return existing.unionByName(incoming.join(existing.select(*key), key, "left_anti"), allowMissingColumns=True)
    return existing.join(incoming.select(*key), key, "left_anti").unionByName(incoming, allowMissingColumns=True)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``path``, one folder per value of the partition columns.

    Rows are sorted by the partition columns inside each task, so a task keeps one file open at a
    time; there is no shuffle, so a partition value holding a large share of the rows is still
    written by many tasks in parallel.
    """
    (
        df.sortWithinPartitions(*[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append failed documents (``stage, path, error``) to a quarantine table."""
    df.select("stage", "path", "error").write.mode("append").parquet(path)
