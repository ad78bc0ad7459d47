"""Session settings and the shared storage folder that jobs write their tables to.

Jobs never invent a machine-local folder on a cluster: tables, staging areas and
streaming checkpoints go under the folder named by ``spark.checkpoint.dir`` (or
``gridmart.warehouse.dir`` when a separate warehouse location is wanted). Only a
``local[...]`` session with neither setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WAREHOUSE_CONF = "gridmart.warehouse.dir"

# Tables that the innermost open ``temporary_tables`` block has stored.
_temporary: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("temporary", default=None)

# Compressed bytes that a task of ``small_tasks`` reads by default at most, unless one partition holds more.
SMALL_PORTION = "4m"

# Partitions that the shuffles of ``small_tasks`` start from at least; small ones are joined up to a portion.
MIN_PARTITIONS = 200

# Rows that a file stored within ``small_files`` has at most: some 3 MB of readings.
SMALL_FILE_ROWS = 100_000

# Session settings the library is tuned for. AQE coalesces small shuffles and splits
# skewed partitions (one region holds a large share of the readings).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gridmart",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``extra_conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """The cluster-visible folder for tables and checkpoints, creating a local one if allowed."""
    sc = spark.sparkContext
    conf = sc.getConf()
    for key in (WAREHOUSE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or gridmart.warehouse.dir) to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="gridmart-")
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_tasks(spark: SparkSession, portion: str = SMALL_PORTION):
    """Within a ``with`` block, shuffles are dealt to tasks in small portions.

    For steps that sort and group many rows at once: joined to Spark's usual portions, small partitions make tasks
    that need a multiple of their compressed size in memory. Spark joins partitions but does not split those of a
    grouping, so a session set to few partitions starts from more here. Only what is computed within the block is
    affected.
    """
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    return settings(spark, {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": portion,
        initial: str(max(partitions, MIN_PARTITIONS)),
    })


def small_files(spark: SparkSession):
    """Within a ``with`` block, tables are stored in files of few rows, for ``small_scans`` to read."""
    return settings(spark, {"spark.sql.files.maxRecordsPerFile": str(SMALL_FILE_ROWS)})


def small_scans(spark: SparkSession):
    """Within a ``with`` block, tasks read stored tables in small portions.

    For steps that group whole rows: nearly all of them differ, so a task holds all it has read before anything is
    shuffled. A task reads whole row groups, so the table should have been stored in ``small_files``.
    """
    return settings(spark, {"spark.sql.files.maxPartitionBytes": SMALL_PORTION})


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new shared folder for one step of a job, removed once the step has succeeded."""
    path = new_run_dir(spark, name)
    yield path
    _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Removes what ``cut_lineage`` stores within the block (or decorated function), once it has succeeded.

    For steps that write their results to tables of their own: nothing may read the stored rows afterwards.
    """
    stored: list[tuple[SparkSession, str]] = []
    outer = _temporary.set(stored)
    try:
        yield
    finally:
        _temporary.reset(outer)
    for spark, path in stored:
        _remove(spark, path)


def _parquet_storable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.DayTimeIntervalType, T.YearMonthIntervalType, T.CalendarIntervalType, T.NullType)):
        return False
    if isinstance(dtype, T.StructType):
        return all(_parquet_storable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _parquet_storable(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _parquet_storable(dtype.keyType) and _parquet_storable(dtype.valueType)
    return True


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to reliable storage in the shared folder and continue from it.

    The rows are written once as a Parquet table (one job) and read back; ``checkpoint()``
    would compute the plan twice, once to count and once to write. Columns Parquet cannot
    hold (intervals) fall back to ``checkpoint()``.
    """
    spark = df.sparkSession
    if not _parquet_storable(df.schema):
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    path = new_run_dir(spark, "stored")
    df.write.parquet(path)
    if (temporary := _temporary.get()) is not None:
        temporary.append((spark, path))
    return spark.read.parquet(path)
