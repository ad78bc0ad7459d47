"""Published analyses and consumption forecasts over the test tables."""

import os

from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.operators import analyses, forecast
from gridmart.plans import inputs


def test_forecast_halves_the_error_of_the_mean_and_ignores_later_readings(spark, data_root):
    readings = inputs.consumed_readings(spark, os.path.join(data_root, "sf0.001"))
    # Two made-up regions: one that starts after the cutoff, one with a single earlier reading.
    first, late = (readings.where(c).limit(1) for c in ("year(ts) = 2020", "year(ts) = 2024"))
    readings = runtime.cut_lineage(readings.unionByName(late.withColumn("region_code", F.lit("new")))
                                   .unionByName(first.withColumn("region_code", F.lit("one")))
                                   .unionByName(late.withColumn("region_code", F.lit("one"))))
    found = runtime.cut_lineage(forecast.forecast_consumption(readings))
    assert found.count() == readings.where("ts >= '2024-01-01'").count()
    assert [r.region_code for r in found.where("predicted IS NULL").collect()] == ["new"]
    means = readings.where("ts < '2024-01-01'").groupBy("region_code").agg(F.avg("consumption").alias("mean"))
    error, plain = found.join(means, "region_code").agg(
        F.avg(F.abs(F.col("predicted") - F.col("consumption"))), F.avg(F.abs(F.col("mean") - F.col("consumption")))).first()
    assert error < plain / 2

    changed = readings.withColumn("consumption", F.when(F.col("ts") < "2024-01-01", F.col("consumption")).otherwise(7))
    again = forecast.forecast_consumption(changed)
    pairs = found.groupBy("region_code", "ts").agg(F.min("predicted").alias("a"), F.max("predicted").alias("b")).join(
        again.select("region_code", "ts", "predicted"), ["region_code", "ts"]).where("a is not null")
    assert pairs.where("a != b or abs(predicted - a) > 1e-6").count() == 0
