"""Mixing sources to target weights, in whole documents.

Every source gets a word budget. Whole passes over the source use it up as
far as they fit; what is left is a subset-sum problem over the source's
documents. Documents of one length are interchangeable, so it is solved on
the number of documents per length: a proportional share of every length
first, then a bounded-knapsack table for the last stretch. The documents
themselves are drawn by a seeded hash within each length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.llm.common import key_of, rank_in_class, reliable, word_count

#: The last stretch of a budget, in words, that the knapsack table fits exactly.
KNAPSACK_WORDS = 4096
#: The same, where fewer words leave a gap. The table takes an eighth of a byte per word and step.
WIDEST_WORDS = 1 << 18


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int, window: int = KNAPSACK_WORDS) -> list[int]:
    """How many documents of each length to take so that their sum comes
    nearest to ``budget`` without passing it.

    Where the last ``window`` words can't be filled exactly, more documents
    are put back and the table is widened, up to ``WIDEST_WORDS``. Budgets up
    to that get the best sum there is.
    """
    size = np.asarray(lengths, dtype=np.int64)
    there = np.asarray(counts, dtype=np.int64)
    total = sum(int(s) * int(n) for s, n in zip(size, there, strict=True))
    if budget <= 0 or not total:
        return [0] * len(size)
    if budget >= total:
        return [int(n) for n in there]
    best, least = there, budget + 1
    while least:
        take = _share(size, there, budget, total, window) if window < budget else np.zeros_like(there)
        for i, more in _knapsack(size, there - take, budget - int((take * size).sum())):
            take[i] += more
        gap = budget - int((take * size).sum())
        if gap < least:
            best, least = take, gap
        if window >= min(budget, WIDEST_WORDS):
            break
        window = min(window * 8, WIDEST_WORDS)
    return [int(n) for n in best]


def _share(size: np.ndarray, there: np.ndarray, budget: int, total: int, window: int) -> np.ndarray:
    """The same share of every length, up to the last ``window`` words of ``budget``."""
    share = there * (budget / total)
    take = np.minimum(np.floor(share).astype(np.int64), there)
    left = budget - int((take * size).sum())
    # One more document of the lengths that rounding down has cut most. Of equals the
    # longest goes first: the table can fill a gap with short documents, not with long ones.
    for i in np.lexsort((-size, take - share)):
        if left <= window:
            break
        if take[i] < there[i] and 0 < size[i] <= left:
            take[i] += 1
            left -= int(size[i])
    for i in np.argsort(-size, kind="stable"):
        if left <= window:
            break
        more = min(int(there[i] - take[i]), left // max(1, int(size[i])))
        take[i] += more
        left -= more * int(size[i])
    return take


def _knapsack(size: np.ndarray, free: np.ndarray, budget: int) -> Iterable[tuple[int, int]]:
    """Items (index, number) whose sum is the largest possible up to ``budget``.

    Bit ``s`` of ``sums`` says that some choice adds up to ``s``. Counts are
    split into powers of two, so a length takes few steps.
    """
    if budget <= 0:
        return
    mask, sums, steps = (1 << (budget + 1)) - 1, 1, []
    for i in np.flatnonzero((free > 0) & (size > 0) & (size <= budget)):
        number, part = min(int(free[i]), budget // int(size[i])), 1
        while number > 0:
            part = min(part, number)
            steps.append((int(i), part, sums))
            sums |= (sums << (part * int(size[i]))) & mask
            number, part = number - part, part * 2
        if sums >> budget & 1:
            break
    best = sums.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> best & 1:
            best -= part * int(size[i])
            yield i, part


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Word targets for sources.

    ``sizes`` has one row per source: ``source``, ``source_size``. Weights are
    dealt in order of the source's code points, null last, and repeat. The
    targets share the sum of all sizes; a target stops at ``max_repeats``
    times its source and the rest is shared again by weight. Sources with
    the lowest ceiling for their weight stop first, so running sums in that
    order find the final share without repeated passes. The windows hold one
    row per source.
    """
    pattern = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = (
        sizes.withColumn("weight", F.get(pattern, place))
        .withColumn("ceiling", F.col("source_size").cast("double") * max_repeats)
        .withColumn("level", F.col("ceiling") / F.col("weight"))
    )
    everything = Window.partitionBy()
    in_order = Window.orderBy("level", F.col("source").asc_nulls_last())
    earlier, onward = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum(F.col("source_size").cast("double")).over(everything)
    used = F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0)) + F.col("level") * F.sum("weight").over(onward)
    stopped = ranked.withColumn("total", total).withColumn("stops", used <= F.col("total"))
    rest = F.col("total") - F.sum(F.when(F.col("stops"), F.col("ceiling")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("stops"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("stops"), F.col("ceiling")).otherwise(F.least("ceiling", F.col("weight") * rest / open_weight))
    return stopped.select("source", "source_size", target.alias("target"))


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    extra = fit_budget(rows["size"].tolist(), rows["documents"].tolist(), int(rows["budget"].iloc[0]))
    return pd.DataFrame({"source_key": rows["source_key"], "size": rows["size"], "extra": extra})


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words for its source) and ``copies``, from 0
    to ``max_repeats``. Texts are read once, for their sizes, and never move.

    A null or empty text has size 0 and is taken 0 times unless its source is
    taken whole. Null is a source of its own, after all others. Equal rows
    may be taken a different number of times, but their sum is the same in
    every run. An empty table gives an empty table.
    """
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
    ).withColumn("source_key", key_of(F.col("source")))
    sized = reliable(sized)
    lengths = sized.groupBy("source_key", "source", "size").agg(F.count(F.lit(1)).alias("documents"))
    sizes = lengths.groupBy("source_key", "source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = reliable(
        source_targets(sizes.select("source", "source_size"), weights, max_repeats)
        .withColumn("source_key", key_of(F.col("source")))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("budget", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
        .drop("source")
    )
    extra = (
        lengths.join(targets.select("source_key", "budget"), "source_key")
        .select("source_key", "size", "documents", "budget")
        .groupBy("source_key")
        .applyInPandas(_fit_source, "source_key string, size long, extra long")
    )
    ranked = rank_in_class(sized, ["source_key", "size"], ["doc_id"], seed, "rank")
    copies = F.col("passes") + F.when(F.col("rank") <= F.col("extra"), 1).otherwise(0)
    return (
        ranked.join(extra, ["source_key", "size"])
        .join(targets, "source_key")
        .select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))
    )


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs``, each row as often as ``mix`` (see ``mix_sources``) takes it.

    Rows that share an id are taken alike, as often as the one taken most.
    """
    often = mix.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    often = often.withColumnRenamed("doc_id", "_taken")
    # The side with the texts is neither sorted nor held in memory.
    taken = docs.join(often.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_taken")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
