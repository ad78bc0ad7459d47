"""A live feed that gains and loses a column between deliveries. All rows are made up."""

import os

from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.operators import cleaning
from gridmart.sources import readers
from gridmart.streaming import live
from tests.test_late_and_empty_inputs import feed, snapshots


def test_new_columns_are_stored_after_a_restart(spark):
    rows = snapshots()
    root = runtime.new_run_dir(spark, "test")
    target, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    for n, (part, extra) in enumerate(((rows[:40], None), (rows[40:80], "new"), (rows[80:] * 2, None))):
        delivery = feed(spark, part)
        delivery = delivery.withColumn("battery", F.when(F.col("region_code") == "11", extra)) if extra else delivery
        delivery.write.parquet(os.path.join(root, f"feed-{n}"))
        for _ in range(2):  # the second start finds nothing new
            live.ingest_evolving_feed(spark, os.path.join(root, "feed-*"), target, checkpoint).awaitTermination()
    stored = readers.read_table(spark, target)
    assert set(stored.columns) == {*cleaning.STAGED_LIVE_COLUMNS, "battery"}
    found = {(r.snapshot_id, r.region_code, r.battery): r["count"] for r in
             stored.groupBy("snapshot_id", "region_code", "battery").count().collect()}
    assert found == {(1, "11", None): 20, (1, "94", None): 20, (2, "11", "new"): 20, (2, "94", None): 20,
                     (3, "11", None): 40, (3, "94", None): 40}
