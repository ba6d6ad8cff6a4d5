"""Positions and neighbours in the order of a whole table.

A window without a partition column sorts a table in one task. The helpers
here sort it over all tasks instead, write the sorted parts once, and carry
only one row per part across their boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.session import ensure_checkpoint_dir

#: Rows of a part are numbered in the lower bits of Spark's increasing ids.
PLACE_BITS = 33


def sorted_parts(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` sorted by ``order``, with ``_part`` and ``_place``, both increasing.

    The rows are written to the checkpoint folder: where a sort cuts its
    parts may change from one evaluation to the next.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    return rows.withColumn("_part", F.shiftright("_place", PLACE_BITS))


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """``df`` with each row's number from 1 in ``order``.

    For tables of any size; equal rows get different numbers in either order.
    """
    rows = sorted_parts(df, order)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.min("_place").alias("_first")
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), first)
    starts = parts.select("_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_place") - F.col("_first") + F.col("_before") + 1
    return rows.join(starts, "_part").select(*df.columns, number.cast("bigint").alias(name))


def squared_changes(parts: DataFrame, value: str, by: Sequence[str] = (), name: str = "changes") -> DataFrame:
    """Sum of squared differences between neighbouring values, per ``by`` group.

    ``parts`` comes from ``sorted_parts``, sorted by the group columns first.
    Each part sums up its own neighbours; the last value of a part then meets
    the first one of the group's next part. 0 for a group of one row.
    """
    inside = Window.partitionBy(*by, "_part").orderBy("_place")
    step = F.pow(F.col(value) - F.lag(value).over(inside), 2)
    sums = (
        parts.select(*by, "_part", "_place", value, step.alias("_step"))
        .groupBy(*by, "_part")
        .agg(F.sum("_step").alias("_own"), F.min_by(value, "_place").alias("_head"), F.max_by(value, "_place").alias("_tail"))
    )
    before = F.lag("_tail").over(Window.partitionBy(*by).orderBy("_part"))
    across = sums.withColumn("_across", F.pow(F.col("_head") - before, 2))
    return across.groupBy(*by).agg(F.sum(F.coalesce("_own", F.lit(0.0)) + F.coalesce("_across", F.lit(0.0))).alias(name))
