"""One trustworthy reading per region and time out of a history with repeated deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators import star

# Publisher's labels of a reading's standing, lower-cased, and the data status each stands for.
STATUS_OF_NATURE = (("données définitives", "definitive"), ("données consolidées", "consolidee"))

# The nine measures in output order, which is also the order versions are compared in.
REPAIRED_MEASURES = ("consumption", "thermal", "nuclear", "solar", "hydro", "pumping", "bio", "wind", "exchanges")


def _standing() -> Column:
    """How far a row's nature goes: 0 for unknown ones, more for a better status."""
    nature, best = F.lower(F.trim("nature")), len(STATUS_OF_NATURE)
    out = F.lit(0)
    for place, (label, _) in enumerate(STATUS_OF_NATURE):
        out = F.when(nature == label, best - place).otherwise(out)
    return out


def usual_labels(staged: DataFrame) -> DataFrame:
    """The most frequent label of each region code; ties go to the first by code point."""
    counts = staged.where("region IS NOT NULL").groupBy("region_code", "region").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("region_code").agg(F.min_by("region", F.struct(-F.col("n"), "region")).alias("region"))


def repair_history(staged: DataFrame) -> DataFrame:
    """One row per region and time: best status, its measures, the region's usual label.

    The measures come together from one delivered row: among those of the best status the greatest,
    compared measure by measure with NULL lowest, so row order never matters. ``copies`` counts the
    deliveries and ``conflicting`` tells whether they differ in any measure.
    """
    measures = F.struct(*REPAIRED_MEASURES)
    readings = staged.groupBy("region_code", "ts").agg(
        F.max(F.struct(_standing().alias("standing"), measures.alias("m"))).alias("best"),
        F.min(measures).alias("least"), F.max(measures).alias("most"), F.count(F.lit(1)).alias("copies"))
    status = F.lit(None).cast("string")
    for place, (_, name) in enumerate(STATUS_OF_NATURE):
        status = F.when(F.col("best.standing") == len(STATUS_OF_NATURE) - place, name).otherwise(status)
    labels = star.broadcast_if_small(usual_labels(staged))
    return readings.join(labels, "region_code", "left").select(
        "region_code", "ts", "region", status.alias("status"), "best.m.*", "copies",
        (~F.col("least").eqNullSafe(F.col("most"))).alias("conflicting"))


def conflicting_rows(staged: DataFrame, repaired: DataFrame) -> DataFrame:
    """All delivered rows of the readings whose deliveries contradict each other."""
    return staged.join(repaired.where("conflicting").select("region_code", "ts"), ["region_code", "ts"], "left_semi")
