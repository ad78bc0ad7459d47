"""Runs of strictly rising consumption (gaps and islands) without a per-region window.

A run is a maximal stretch of consecutive readings of one region label, ordered by
``(ts, consumption)``, each exceeding the previous reading. The reading before a run
(its trough) is not part of it, time gaps are ignored, and runs of one reading are
dropped.

A window partitioned by region alone would sort a region's whole history in one task,
and one region may hold a third of all readings. Instead the readings are cut into
chunks of (region, time bucket), and the readings are scanned and shuffled once:

1. Within each chunk, a window flags readings that exceed the previous reading of the
   chunk and numbers the groups that each start at a non-rising reading.
2. One aggregate per group (no further shuffle: the groups refine the chunk) sums up
   its rising readings, and also carries each chunk's first reading, last reading and
   size.
3. Per region, a small window over the chunks compares each chunk's first reading with
   the last reading of the chunk before it; where it rises, that reading joins the
   chunk's first group.
4. A group can only continue across a chunk border if it holds the chunk's first or
   last reading. Those boundary groups (at most two per chunk) are stitched with a
   second small window per region; interior groups are complete runs already.

The result equals the single-window definition; ``tests`` check it against one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.functions import expressions as X
from gridmart.operators import analyses

# Time bucket of a chunk (a unit of ``timestamp_diff``: HOUR, DAY, MONTH, ...); finer
# buckets bound the rows one task sorts. Buckets count whole units since 1970 on the
# zoneless reading time, so they do not depend on the session time zone.
DEFAULT_CHUNK = "day"

# Winning runs up to this many are read back through a scan filter on their time spans;
# a larger tied set is read back with a join over all readings instead.
MAX_FILTERED_RUNS = 1000


def _chunked(readings: DataFrame, chunk: str) -> DataFrame:
    """Readings with their chunk and a tie-breaker: exact repeats of a reading are
    interchangeable, but every window over them must see them in the same order, or a
    repeat could count as rising in one pass and as the trough in the next."""
    return readings.select(
        "region", "ts", F.col("consumption").cast("bigint").alias("v"),
        F.timestamp_diff(chunk.upper(), F.expr(X.EPOCH_NTZ), F.col("ts")).alias("chunk"),
        F.monotonically_increasing_id().alias("tie"),
    )


def summarize_chunks(readings: DataFrame, chunk: str = DEFAULT_CHUNK, min_length: int = 1) -> DataFrame:
    """Rising stretches within each chunk, and each chunk's size, first and last reading.

    ``readings`` needs ``region``, ``ts`` and ``consumption`` (no NULL consumption). Stretches shorter
    than ``min_length`` are left out unless they touch a chunk border and may go on beyond it. A chunk's
    summary depends on its own readings alone, so it can be stored (``run_summaries``).
    """
    rows = _chunked(readings, chunk)
    w = Window.partitionBy("region", "chunk").orderBy("ts", "v", "tie")
    flagged = rows.select(
        "region", "chunk", "ts", "v", "tie",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("cnt"),
        F.coalesce(F.col("v") > F.lag("v").over(w), F.lit(False)).alias("rising"),
    )
    flagged = flagged.withColumn(
        "seg", F.sum(F.when(F.col("rising"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    rising, first, last = F.col("rising"), F.col("rn") == 1, F.col("rn") == F.col("cnt")
    groups = flagged.groupBy("region", "chunk", "seg").agg(
        F.min(F.when(rising, F.col("ts"))).alias("start"),
        F.max(F.when(rising, F.col("ts"))).alias("finish"),
        F.count(F.when(rising, 1)).alias("length"),
        F.min(F.when(rising, F.col("v"))).alias("first_value"),
        F.max(F.when(rising, F.col("v"))).alias("last_value"),
        F.max(F.when(rising & last, 1).otherwise(0)).alias("has_last"),
        F.max(F.when(first, F.col("ts"))).alias("first_ts"),
        F.max(F.when(first, F.col("v"))).alias("first_v"),
        F.max(F.when(last, F.col("v"))).alias("last_v"),
        F.max("cnt").alias("cnt"),
    )
    at_border = F.col("first_ts").isNotNull() | F.col("last_v").isNotNull()
    return groups.where(at_border | (F.col("length") >= min_length))


def join_chunks(groups: DataFrame) -> DataFrame:
    """The stretches of ``summarize_chunks`` with the flags needed to stitch them across chunk borders.

    ``groups`` is read several times, so it should be stored.
    """
    at_border = F.col("first_ts").isNotNull() | F.col("last_v").isNotNull()
    chunks = groups.where(at_border).groupBy("region", "chunk").agg(
        F.max("first_ts").alias("first_ts"), F.max("first_v").alias("first_v"), F.max("last_v").alias("last_v"),
        F.max("cnt").alias("cnt"),
    )
    by_chunk = Window.partitionBy("region").orderBy("chunk")
    chunks = chunks.select(
        F.col("region").alias("c_region"), F.col("chunk").alias("c_chunk"), "first_ts", "first_v", "cnt",
        F.coalesce(F.col("first_v") > F.lag("last_v").over(by_chunk), F.lit(False)).alias("first_rising"),
        F.lag("chunk").over(by_chunk).alias("prev_chunk"),
    )

    head = groups.where(F.col("seg") == 1).drop("first_ts", "first_v", "cnt").join(
        chunks, F.col("region").eqNullSafe(F.col("c_region")) & (F.col("chunk") == F.col("c_chunk")), "inner")
    up = F.col("first_rising")
    head = head.select(
        "region", "chunk", "seg",
        F.when(up, F.col("first_ts")).otherwise(F.col("start")).alias("start"),
        F.when(up, F.coalesce(F.col("finish"), F.col("first_ts"))).otherwise(F.col("finish")).alias("finish"),
        (F.col("length") + F.when(up, 1).otherwise(0)).alias("length"),
        F.when(up, F.col("first_v")).otherwise(F.col("first_value")).alias("first_value"),
        F.when(up, F.coalesce(F.col("last_value"), F.col("first_v"))).otherwise(F.col("last_value")).alias("last_value"),
        F.when(up, 1).otherwise(0).alias("has_first"),
        F.when(up & (F.col("cnt") == 1), 1).otherwise(F.col("has_last")).alias("has_last"),
        "prev_chunk",
    )
    rest = groups.where(F.col("seg") > 1).select(
        "region", "chunk", "seg", "start", "finish", "length", "first_value", "last_value",
        F.lit(0).alias("has_first"), "has_last", F.lit(None).cast(head.schema["prev_chunk"].dataType).alias("prev_chunk"),
    )
    return head.unionByName(rest).where(F.col("length") > 0)


def stitch_runs(segments: DataFrame) -> DataFrame:
    """Whole runs from chunk segments: interior segments as they are, boundary segments
    merged with a per-region window over at most two rows per chunk."""
    boundary = (F.col("has_first") == 1) | (F.col("has_last") == 1)
    interior = segments.where(~boundary).select("region", "start", "finish", "length", "first_value", "last_value")
    edges = segments.where(boundary)
    w = Window.partitionBy("region").orderBy("chunk", "seg")
    continues = (
        (F.col("has_first") == 1)
        & (F.lag("has_last").over(w) == 1)
        & (F.lag("chunk").over(w) == F.col("prev_chunk"))
    )
    edges = edges.withColumn("new_run", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    edges = edges.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = edges.groupBy("region", "run").agg(
        F.min("start").alias("start"),
        F.max("finish").alias("finish"),
        F.sum("length").alias("length"),
        F.min("first_value").alias("first_value"),
        F.max("last_value").alias("last_value"),
    ).drop("run")
    return interior.unionByName(stitched)


def rising_runs(readings: DataFrame, min_length: int = 2, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Every run of at least ``min_length`` strictly rising readings, per region label.

    The chunk groups are stored once (they feed the segments, the chunk borders and both
    stitching branches), so the chunk window runs a single time.
    """
    with runtime.small_tasks(readings.sparkSession):
        groups = runtime.cut_lineage(summarize_chunks(readings, chunk, min_length))
    return whole_runs(groups, min_length)


def whole_runs(groups: DataFrame, min_length: int = 2) -> DataFrame:
    """Every run of at least ``min_length`` readings from stored chunk summaries."""
    segments = join_chunks(groups)
    runs = analyses.filter_groups(stitch_runs(segments), F.col("length") >= min_length)
    return runs.select(
        "region", "start", "finish",
        (F.col("finish") - F.col("start")).alias("duration"),
        F.col("length").cast("bigint").alias("length"),
        F.col("first_value").cast("bigint").alias("first_value"),
        F.col("last_value").cast("bigint").alias("last_value"),
    )


def ordered_values(df: DataFrame, keys: list[str], value: str, order: str) -> DataFrame:
    """Per group of ``keys``, the values listed in ``order`` as text ``[a, b, c]``."""
    listed = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(
        F.concat(F.lit("["), F.array_join(F.transform(listed, lambda e: e["v"].cast("string")), ", "),
                 F.lit("]")).alias("run_values"))


def longest_rising_runs(readings: DataFrame, k: int = 3, chunk: str = DEFAULT_CHUNK,
                        with_ties: bool = False, found: DataFrame | None = None) -> DataFrame:
    """The ``k`` longest runs (then longest duration, earliest start, label), ranked, with
    their values listed in order.

    ``with_ties`` also keeps every run as long and as lasting as the k-th one (they share
    its rank). Values are collected only for the winners: their readings are found by a
    join of the winning runs on region and time span, a broadcast join unless very many tie.
    Without any run the result is empty. Pass runs ``found`` before to read no other readings than the winners'.
    """
    runs = rising_runs(readings, 2, chunk) if found is None else found
    order = [
        F.col("length").desc(), F.col("duration").desc(), F.col("start").asc(), F.col("region").asc_nulls_last(),
    ]
    top = runs.orderBy(*order).limit(k)
    if with_ties:
        kth = top.agg(F.min(F.struct("length", "duration")).alias("kth"))
        top = runs.join(F.broadcast(kth), F.struct("length", "duration") >= F.col("kth")).drop("kth")
        top = top.withColumn("rank", F.rank().over(Window.orderBy(F.col("length").desc(), F.col("duration").desc()))
                             .cast("int"))
    else:
        top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    top = top.withColumn("run_id", F.monotonically_increasing_id())
    r = readings.select(F.col("region").alias("r_region"), F.col("ts").alias("r_ts"),
                        F.col("consumption").cast("bigint").alias("r_v"))
    top = runtime.cut_lineage(top)
    winners = top.limit(MAX_FILTERED_RUNS + 1).collect()
    few = len(winners) <= MAX_FILTERED_RUNS
    if few:
        # The winners are few: their time spans become a scan filter, so only the row
        # groups (or month partitions) holding them are read back.
        top = readings.sparkSession.createDataFrame(winners, top.schema)
        spans = F.lit(False)
        for w in winners:
            spans = spans | F.col("r_ts").between(X.ntz_literal(w["start"]), X.ntz_literal(w["finish"]))
        r = r.where(spans)
    members = r.join(
        F.broadcast(top) if few else top,
        F.col("r_region").eqNullSafe(F.col("region"))
        & F.col("r_ts").between(F.col("start"), F.col("finish"))
        & F.col("r_v").between(F.col("first_value"), F.col("last_value")),
        "inner",
    )
    # Within a run values rise strictly, so each value appears once; readings at the run's
    # first or last timestamp that are not part of it repeat a boundary value or fall
    # outside the value span.
    members = members.dropDuplicates(["run_id", "r_v"])
    listed = ordered_values(members, ["run_id", "rank", "start", "duration", "region", "length"], "r_v", "r_v")
    return listed.select("rank", "start", "duration", "region", "length", "run_values").orderBy(
        "rank", "start", F.col("region").asc_nulls_last())
