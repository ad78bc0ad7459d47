"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the budget, but at most ``max_epochs`` times its own size;
what the full sources cannot take is dealt to the others by weight until no source is above its cap.
Documents are then repeated whole, and the rest of a source's target is a seeded sample of it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart import runtime

MAX_EPOCHS = 2.0
SEED = 42
# A source's documents of one size class fall into so many seeded slots; a sample takes whole slots.
SLOTS = 512


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII white space in a text; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to a table of sources with a ``source_size`` and a ``weight``.

    Targets are in proportion to the weights, never above ``max_epochs`` times the size, and add up to
    ``budget`` (or to all caps together if the budget exceeds them). Sources with weight 0 or without
    a size get 0. Each pass is one aggregate over the sources; only sums reach the driver.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight").cast("double")
    level = 0.0
    while True:
        full = cap <= weight * level
        row = sources.agg(F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("taken"),
                          F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("open")).first()
        if not row["open"]:
            level = math.inf
            break
        raised = max(level, (budget - row["taken"]) / row["open"])
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    filled = cap if level == math.inf else F.least(cap, weight * F.lit(level))
    return sources.withColumn("target", F.when(weight > 0, filled).otherwise(0.0))


def _choose_slots(slots: pd.DataFrame) -> pd.DataFrame:
    """How often each slot of one source is taken, so that the sum comes as near its target as slots allow.

    Size classes go from the largest documents down: what a class takes too much or too little is made
    up by the next, smaller one.
    """
    slots = slots.sort_values(["size_class", "slot"], ascending=[False, True], ignore_index=True)
    whole, part = divmod(slots["target"].iloc[0] / max(slots["source_size"].iloc[0], 1), 1)
    extra, owed = np.zeros(len(slots), np.int64), 0.0
    for at in slots.groupby("size_class", sort=False).indices.values():
        sizes = slots["slot_size"].to_numpy()[at].astype(float)
        owed += part * sizes.sum()
        sums = np.concatenate([[0.0], np.cumsum(sizes)])
        cut = int(np.abs(sums - owed).argmin())
        extra[at[:cut]] = 1
        owed -= sums[cut]
    return slots[["source_key", "size_class", "slot", "source_size", "target"]].assign(repeats=int(whole) + extra)


def mix(docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float = MAX_EPOCHS,
        source_column: str = "source", text_column: str = "text", id_column: str = "doc_id",
        seed: int = SEED) -> DataFrame:
    """``docs`` with how often the mix takes each: ``size`` in words, ``source_size``, ``target``, ``repeats``.

    ``weights`` has a row ``(source, weight)`` per source, NULL included; sources it lacks get no share.
    ``budget_share`` is the mix's size as a share of all words. The same rows and seed give the same
    mix. Empty texts have size 0; repeated rows are taken alike; an empty table gives no rows. Other columns
    pass through; those named like the four new ones give way to them.
    """
    docs = docs.drop(*{"size", "source_size", "target", "repeats"} - {source_column, text_column, id_column})
    sized = docs.withColumn("size", word_count(F.col(text_column)))
    seeded = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.col("size")), F.lit(SLOTS))
    sized = sized.withColumns({"__slot": seeded.cast("int"), "__class": F.length(F.bin("size")),
                               "__source": F.struct(F.col(source_column).alias("name"))})
    slots = runtime.cut_lineage(
        sized.groupBy(F.col("__source.name").alias("source"), F.col("__class").alias("size_class"),
                      F.col("__slot").alias("slot")).agg(F.sum("size").alias("slot_size")))
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("__name"), "weight")
    sources = runtime.cut_lineage(sources.join(weights, F.col("source").eqNullSafe(F.col("__name")), "left")
                                  .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")))
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = water_fill(sources, total * budget_share, max_epochs)
    targets = targets.select(F.struct(F.col("source").alias("name")).alias("source_key"), "source_size", "target")
    keyed = slots.select(F.struct(F.col("source").alias("name")).alias("source_key"), "size_class", "slot",
                         "slot_size").join(targets, "source_key")
    chosen = keyed.groupBy("source_key").applyInPandas(
        _choose_slots, "source_key struct<name string>, size_class int, slot int, source_size long, "
        "target double, repeats long")
    chosen = runtime.cut_lineage(chosen).toDF("__source", "__class", "__slot", "source_size", "target", "repeats")
    return (sized.join(chosen, ["__source", "__class", "__slot"])
            .select(*[F.col(f"`{c}`") for c in docs.columns], "size", "source_size", "target", "repeats"))
