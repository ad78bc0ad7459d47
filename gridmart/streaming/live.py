"""Structured Streaming over the live feed.

Snapshots arrive as Parquet files in a folder. Three streaming jobs use them:

* ``ingest_live``: stages each new file exactly once into the staged live table (file
  sink with a checkpoint; a restart neither loses nor repeats a row).
* ``stream_live_daily``: applies each micro-batch to the live store with the same
  status-aware upsert as the batch refresh (``incremental.refresh_live_daily``), so
  state lives in the tables and late readings are never dropped.
* ``stream_daily_totals``: one-day totals per region over the latest version of each
  reading, which Spark's state store keeps until the watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridmart import runtime, schema
from gridmart.functions import expressions as X
from gridmart.operators import cleaning, incremental, quality
from gridmart.sources import readers, sinks, tables

# Measures summed per day, in live-feed order.
DAY_TOTAL_MEASURES = ("consumption", "thermal", "nuclear", "wind", "solar", "hydro", "pumping", "bio", "exchanges")
# Streams that remember readings keep them on the executors' disks, not in their heap, and add only the
# changes of each micro-batch to the checkpoint.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
DAY_TOTALS_COLUMNS = ("region_code", "day", "readings", *DAY_TOTAL_MEASURES, "updated_at")


def live_stream(spark: SparkSession, directory: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, columns: T.StructType | None = None) -> DataFrame:
    """The live feed as a stream of files in ``directory`` matching ``file_glob``, read with
    the declared feed schema (streams cannot infer one) or the given ``columns``."""
    reader = spark.readStream.schema(columns or readers.live_schema()).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def ingest_live(spark: SparkSession, directory: str, target: str, checkpoint: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every new feed file, staged, to the staged live table; runs until the folder
    is drained. The file sink's commit log makes each file count exactly once."""
    staged = cleaning.stage_live(live_stream(spark, directory, file_glob, max_files_per_trigger))
    return (staged.writeStream.format("parquet").outputMode("append")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def feed_columns(spark: SparkSession, directory: str, file_glob: str = "*.parquet") -> T.StructType:
    """The declared columns of the feed and all others that its present files have."""
    declared = readers.live_schema()
    found = spark.read.option("mergeSchema", "true").option("pathGlobFilter", file_glob).parquet(directory).schema
    return T.StructType([*declared, *[f for f in found if f.name not in declared.names]])


def ingest_evolving_feed(spark: SparkSession, directory: str, target: str, checkpoint: str,
                         file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``ingest_live`` for a feed that gains columns: the stored table gains them too, NULL on older rows.

    Columns are looked up when the stream starts, so one that appears while it runs is stored from the next start
    on; start it again for each delivery. A column that later files lack stays in the table. Read the table with
    ``readers.read_table``.
    """
    columns = feed_columns(spark, directory, file_glob)
    staged = cleaning.stage_live(live_stream(spark, directory, file_glob, max_files_per_trigger, columns), keep_new=True)
    if tables.find(spark, target):
        tables.with_new_columns(spark, target, staged)
    else:
        tables.note(spark, target, tables.Table(target, staged.schema))
    return (staged.writeStream.format("parquet").outputMode("append")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_live_daily(spark: SparkSession, directory: str, store: incremental.LiveStore, checkpoint: str,
                      file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the live daily table current from the feed, one keyed upsert per micro-batch.

    A replayed micro-batch changes nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        incremental.refresh_live_daily(batch.sparkSession, cleaning.stage_live(batch), store)

    stream = live_stream(spark, directory, file_glob, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def usual_consumption(history: DataFrame) -> DataFrame:
    """Mean and sample deviation of consumption above 0 per region code, month and hour of day, over all years."""
    return history.where("consumption > 0").groupBy(
        "region_code", F.month("ts").alias("month"), F.hour("ts").alias("hour")).agg(
        F.avg("consumption").alias("expected"), F.stddev_samp("consumption").alias("spread"))


def watch_feed(spark: SparkSession, directory: str, norms: DataFrame, target: str, checkpoint: str,
               file_glob: str = "*.parquet", deviations: float = 3.0,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving reading to ``target``, beside what is usual for its region, month and hour.

    ``unusual`` marks readings more than ``deviations`` standard deviations off; it is NULL where the norm rests on
    fewer than two readings. Readings without a time, region or consumption are left out.
    """
    readings = live_stream(spark, directory, file_glob, max_files_per_trigger).select(
        "snapshot_id", "published_at", "region_code", "ts", "consumption").dropna(
        subset=["region_code", "ts", "consumption"]).withColumns({"month": F.month("ts"), "hour": F.hour("ts")})
    compared = readings.join(norms, ["region_code", "month", "hour"], "left").select(
        "snapshot_id", "published_at", "region_code", "ts", "consumption", "expected",
        (F.abs(F.col("consumption") - F.col("expected")) > deviations * F.col("spread")).alias("unusual"))
    return (compared.writeStream.format("parquet").outputMode("append").option("path", target)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_in_stream(staged_stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """The latest version of each reading as a streaming aggregate, keyed by region and reading time.

    Rows whose reading time is older than the watermark (latest reading time minus
    ``lateness``) are dropped, as is the state of readings the watermark has passed.
    """
    version = F.struct("loaded_at", "snapshot_id", *DAY_TOTAL_MEASURES)
    rows = staged_stream.select("region_code", "ts", X.wall_clock_as_utc("ts").alias("event_time"),
                                version.alias("version")).withWatermark("event_time", lateness)
    latest = rows.groupBy("region_code", "ts", "event_time").agg(F.max("version").alias("version"))
    return latest.select("region_code", "ts", "version.*")


def _totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy("region_code", X.day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.sum(c).cast("bigint").alias(c) for c in DAY_TOTAL_MEASURES],
        F.max("loaded_at").alias("updated_at"))


def stream_daily_totals(spark: SparkSession, directory: str, target: str, checkpoint: str,
                        file_glob: str = "*.parquet", lateness: str = "2 days",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one-day totals per region in ``target``, and the readings they sum in
    ``<target>_readings``. Each micro-batch upserts its latest readings, then recomputes the
    months they are in; applying a micro-batch again changes nothing."""
    staged = cleaning.stage_live(live_stream(spark, directory, file_glob, max_files_per_trigger))
    readings = f"{target.rstrip('/')}_readings"
    newest = [F.col("loaded_at").desc(), F.col("snapshot_id").desc()]

    @runtime.temporary_tables()
    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = runtime.cut_lineage(incremental.with_month(batch, "ts"))
        if batch.isEmpty():
            return
        newer = lambda old, new: incremental.best_version(old.unionByName(new), ["region_code", "ts"], newest)
        with runtime.scratch_dir(session, "day_totals") as staging:
            sinks.merge_into_partitions(session, batch, readings, incremental.MONTH, newer, staging)
            totals = incremental.with_month(_totals(session.read.schema(batch.schema).parquet(staging)), "day")
            if sinks.table_exists(session, target):
                sinks.overwrite_partitions(totals, target, [incremental.MONTH])
            else:
                sinks.publish_table(totals, target, [incremental.MONTH])

    with runtime.settings(spark, STATE_ON_DISK):  # a stream keeps the settings it was started with
        return (latest_in_stream(staged, lateness).writeStream.outputMode("update").foreachBatch(upsert)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """The totals that ``stream_daily_totals`` keeps; no rows before the first reading."""
    exists = sinks.table_exists(spark, target)
    totals = readers.read_table(spark, target) if exists else _totals(incremental.no_readings(spark))
    return totals.select(*DAY_TOTALS_COLUMNS)


def stream_snapshot_quality(spark: SparkSession, directory: str, target: str, checkpoint: str,
                            file_glob: str = "*.parquet", late_hours: float = 24.0,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-snapshot feed quality as files arrive: a streaming aggregation keyed by snapshot
    (its state is one small row per snapshot), emitted as updates and upserted into
    ``target`` on snapshot_id. The checkpoint makes a restart count no row twice."""
    counts = quality.live_snapshot_quality(live_stream(spark, directory, file_glob, max_files_per_trigger),
                                           late_hours)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        bucket = (F.col("snapshot_id") % F.lit(SNAPSHOT_BUCKETS)).alias("bucket")
        sinks.upsert(batch.sparkSession, batch.withColumn("bucket", bucket), target, ["snapshot_id"], "bucket")

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Snapshot-quality rows are spread over this many folders by snapshot id.
SNAPSHOT_BUCKETS = 16


def live_feed(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and file name pattern of the live feed in a data folder, whether the table is one
    file or a folder of part files."""
    table = readers.table_path(data_dir, schema.LIVE_TABLE)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table, "*.parquet") if files.getFileStatus(path).isDirectory() else (data_dir, f"{schema.LIVE_TABLE}.parquet")
