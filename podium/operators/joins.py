"""Lookup joins.

Facts are large and lookups (codes, profiles, rules) are small. The joins
carry no hints: Spark compares a lookup's size in bytes with its broadcast
threshold, and adaptive execution does so again with the size it measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(
    fact: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Attach lookup columns to each fact row by an equality key.

    Null keys never match. With ``how='left'`` every fact row survives, so
    the row count is unchanged when the lookup key is unique.
    """
    return fact.join(lookup, on=on, how=how)


def unmatched_keys(
    left: DataFrame,
    right: DataFrame,
    on: str,
    count_name: str = "entries",
) -> DataFrame:
    """Keys of ``left`` with no equal key in ``right``, with the rows they carry.

    The left side is counted per key first (partial aggregation on each
    task), so only one row per key reaches the anti-join. Null keys are
    dropped: they can never join.
    """
    counts = left.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias(count_name))
    keys = right.select(on).where(F.col(on).isNotNull())
    return counts.join(keys, on=on, how="left_anti")
