"""Sinks: full replacement, partition replacement and keyed upserts on Parquet folders.

Plain Parquet has no MERGE, so an upsert is written as: read only the partitions the
batch touches, merge them with the batch in DataFrame code, stage the merged rows in a
folder of their own, then overwrite exactly those partitions from the staged copy
(dynamic partition overwrite). Staging first means the target is never read and
written by the same job, and a failed commit can be replayed from the staged rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart import runtime
from gridmart.sources import readers, tables

# Compressed bytes that a task of a partitioned write reads. It sorts its rows by partition, which takes many times as
# much memory; smaller portions would leave many small files.
WRITE_PORTION = "16m"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution coalesce small output partitions and
    split large ones, so each folder gets a few well-sized files instead of one file per
    task, and a month holding a hot region is still written by several tasks.
    """
    return df.hint("rebalance", *partition_by)


def _write_partitions(df: DataFrame, folder: str, partition_by: Sequence[str], overwrite: str) -> None:
    """Write rows into a folder for each partition; ``overwrite`` is ``static`` (all of them) or ``dynamic``."""
    with runtime.small_tasks(df.sparkSession, WRITE_PORTION):
        (df.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
           .partitionBy(*partition_by).parquet(folder))


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  sort_within: Sequence[str] | None = None) -> None:
    """Replace a stored table in full.

    The rows are written beside the files in use, which readers see until the new ones are complete; a run
    that is cut short leaves the old table. Files of earlier versions stay, listed by ``tables.find``, for
    readers that still use them and for whoever keeps the storage to remove.
    """
    spark = df.sparkSession
    old = tables.find(spark, path)
    folder = tables.new_version(path) if old else path
    # Spark returns partition columns last.
    columns = T.StructType(sorted(df.schema, key=lambda f: f.name in (partition_by or ())))
    if partition_by:
        df = rebalanced(df, partition_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    if partition_by:
        _write_partitions(df, folder, partition_by, "static")
    else:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    tables.note(spark, path, tables.Table(folder, columns, (*old.earlier, old.folder) if old else ()))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for; the others stay as they are."""
    folder = tables.with_new_columns(df.sparkSession, path, df)
    _write_partitions(rebalanced(df, partition_by), folder, partition_by, "dynamic")


def empty_partition(spark: SparkSession, path: str, partition_col: str, value: object) -> None:
    """Leave a partition of a stored table without rows."""
    table = tables.find(spark, path)
    columns = T.StructType([f for f in table.schema if f.name != partition_col])
    folder = os.path.join(table.folder, f"{partition_col}={value}")
    spark.createDataFrame([], columns).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a stored table without partitions, creating it if there is none."""
    if tables.find(df.sparkSession, path) is None:
        publish_table(df, path)
    else:
        df.write.mode("append").parquet(tables.with_new_columns(df.sparkSession, path, df))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left a table there."""
    return tables.find(spark, path) is not None


def in_touched_partitions(stored: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Rows of ``stored`` in the partitions that ``batch`` has rows for.

    The batch's first and last partition prune the folders to read, whatever their number."""
    first, last = batch.agg(F.min(partition_col), F.max(partition_col)).first()
    return stored.where(F.col(partition_col).between(F.lit(first), F.lit(last))).join(
        batch.select(partition_col).distinct(), partition_col, "left_semi")


def append_new_columns(old: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by name where columns new in ``batch`` are added (NULL on old rows) and none
    is dropped."""
    return old.unionByName(batch, allowMissingColumns=True)


def keep_incoming(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows replace stored rows of the same key; other stored rows stay."""
    return append_new_columns(stored.join(incoming.select(*keys).distinct(), list(keys), "left_anti"), incoming)


def merge_into_partitions(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    partition_col: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    staging: str | None = None,
) -> None:
    """Merge ``incoming`` into the touched partitions of ``target`` with ``merge(stored, incoming)``.

    The first load, or a load into an empty target, writes ``merge`` of an empty stored
    table. Columns new in ``incoming`` are added and are NULL on stored rows. The merged rows
    stay in the folder ``staging`` if the caller names one.
    """
    if staging is None:
        with runtime.scratch_dir(spark, "staging") as own:
            return merge_into_partitions(spark, incoming, target, partition_col, merge, own)
    if table_exists(spark, target):
        incoming = runtime.cut_lineage(incoming)
        if incoming.isEmpty():
            return
        stored = in_touched_partitions(readers.read_table(spark, target), incoming, partition_col)
    else:
        stored = incoming.limit(0)
    merged = rebalanced(merge(stored, incoming), [partition_col])
    with runtime.small_tasks(spark, WRITE_PORTION):
        merged.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    staged = spark.read.parquet(staging)
    if table_exists(spark, target):
        overwrite_partitions(staged, target, [partition_col])
    else:
        publish_table(staged, target, [partition_col])


def upsert(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
           partition_col: str) -> None:
    """Batch rows replace stored rows of the same key; other stored rows stay."""
    merge_into_partitions(spark, batch, target, partition_col, lambda s, b: keep_incoming(s, b, keys))


def store_failures(violations: DataFrame, target: str, check_col: str = "check_name") -> DataFrame:
    """Store offending rows of data checks, one partition per check, and return the stored rows;
    clean tables leave an empty table."""
    publish_table(violations, target, [check_col])
    return readers.read_table(violations.sparkSession, target)
