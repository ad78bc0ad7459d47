"""Consumption forecasts from each region's yearly and daily rhythm.

Every region gets a linear model on sine waves of the time of year and the time of day. Its
normal equations are sums over the readings, so fitting is one aggregate with map-side
combining, however long the history and however large a region; only one small matrix per
region is then solved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions import expressions as X
from gridmart.operators import star

CUTOFF = "2024-01-01"
# Sine waves per year and per day; the first ones of each are also multiplied (winter evenings peak more).
YEARLY_WAVES = 2
DAILY_WAVES = 2
# Keeps regions with few readings near their mean.
RIDGE = 1.0


def _waves(turn: Column, count: int) -> list[Column]:
    return [wave(turn * (2 * math.pi * k)) for k in range(1, count + 1) for wave in (F.sin, F.cos)]


def rhythm(ts: str = "ts") -> list[Column]:
    """The model's inputs for a reading time; the first is constant."""
    day = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)) / 86400
    yearly, daily = _waves((F.dayofyear(ts) - 1 + day) / 365.25, YEARLY_WAVES), _waves(day, DAILY_WAVES)
    return [F.lit(1.0), *yearly, *daily, *[y * d for y in yearly[:2] for d in daily[:2]]]


def _solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for regions in parts:
        weights = []
        for products, moments in zip(regions["products"], regions["moments"]):
            size = len(moments)
            matrix = np.zeros((size, size))
            matrix[np.triu_indices(size)] = products
            matrix = matrix + np.triu(matrix, 1).T + RIDGE * np.diag([0.0] + [1.0] * (size - 1))
            weights.append(np.linalg.solve(matrix, np.asarray(moments)))
        yield pd.DataFrame({"region_code": regions["region_code"], "weights": weights})


def fit_rhythm(readings: DataFrame) -> DataFrame:
    """``(region_code, weights)``: one linear model per region with a consumption figure."""
    inputs = rhythm()
    names = [f"x{i}" for i in range(len(inputs))]
    rows = readings.where("consumption IS NOT NULL").select(
        "region_code", "consumption", *[c.alias(n) for c, n in zip(inputs, names)])
    sums = rows.groupBy("region_code").agg(
        F.array(*[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]).alias("products"),
        F.array(*[F.sum(F.col(a) * F.col("consumption")) for a in names]).alias("moments"))
    return sums.mapInPandas(_solve, "region_code string, weights array<double>")


def forecast_consumption(readings: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Readings from ``cutoff`` on beside the consumption forecast from earlier ones.

    A forecast depends on region and time alone. Regions without an earlier reading get NULL;
    repeated readings stay repeated; readings without consumption are left out.
    """
    readings = readings.where("consumption IS NOT NULL")
    start = X.ntz_literal(cutoff)
    models = star.broadcast_if_small(fit_rhythm(readings.where(F.col("ts") < start)))
    terms = [F.get("weights", F.lit(i)) * x for i, x in enumerate(rhythm())]
    return readings.where(F.col("ts") >= start).join(models, "region_code", "left").select(
        "region_code", "ts", "consumption", X.row_sum(terms).alias("predicted"))
