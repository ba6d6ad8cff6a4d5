"""Exact tests of two shares, which also hold where counts are small."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tables count as no more probable than the observed one up to this relative rounding error.
ROUNDING = 1e-7
#: Tables this many deviations from the mean are less probable than 1e-300.
DEVIATIONS = 40


def fisher_p(n: int, wins: int, other_n: int, other_wins: int) -> float:
    """Two-sided p-value of Fisher's exact test: the probability of all tables
    with the same margins that are at most as probable as the observed one.

    Only tables around the mean are summed, so the work grows with the square
    root of the counts. A table beyond them has a p-value below 1e-300: 0.
    """
    rows, won = n + other_n, wins + other_wins
    low, high = max(0, won - other_n), min(n, won)
    if low == high:
        return 1.0
    mean = n * won / rows
    spread = DEVIATIONS * (1 + math.sqrt(mean * (1 - won / rows) * other_n / (rows - 1)))
    low, high = max(low, math.floor(mean - spread)), min(high, math.ceil(mean + spread))
    if not low <= wins <= high:
        return 0.0
    # Neighbouring tables differ by a simple ratio; their logarithms add up.
    k = np.arange(low, high, dtype=float)
    steps = np.log((n - k) * (won - k)) - np.log((k + 1) * (other_n - won + k + 1))
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    weight = np.exp(weight - weight.max())
    return float(min(1.0, weight[weight <= weight[wins - low] * (1 + ROUNDING)].sum() / weight.sum()))


def fisher_p_column(n: str, wins: str, other_n: str, other_wins: str) -> Column:
    """``fisher_p`` of four count columns."""

    @F.pandas_udf("double")
    def p_value(n: pd.Series, wins: pd.Series, other_n: pd.Series, other_wins: pd.Series) -> pd.Series:
        return pd.Series([fisher_p(*map(int, row)) for row in zip(n, wins, other_n, other_wins, strict=True)], dtype=float)

    return p_value(n, wins, other_n, other_wins)


def adjust_p(tests: DataFrame, p_value: str, name: str) -> DataFrame:
    """``tests`` with p-values adjusted for their number after Benjamini and Hochberg.

    One row per test; they are ranked together, in one task.
    """
    upward = Window.orderBy(p_value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    downward = Window.orderBy(F.desc(p_value)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    raised = F.count(F.lit(1)).over(everything) * F.col(p_value) / F.count(F.lit(1)).over(upward)
    return tests.withColumn("_raised", raised).withColumn(name, F.least(F.lit(1.0), F.min("_raised").over(downward))).drop("_raised")
