"""Approximate nearest neighbours with cross-polytope hashing.

Random signs and fast Hadamard transforms rotate a vector; its bucket is the
signed axis that it then lies nearest to. Several tables use different
signs. A query looks into the buckets of its nearest axes in every table, and
the vectors found there are ranked by their exact inner product.

Only directions are hashed. Of two vectors with the same inner product the
shorter one lies at a smaller angle, so its length never hides it. Long vectors
can be near at wide angles; the longest are therefore compared with every
query. So are all vectors with a query whose buckets hold few of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.llm.common import sorted_groups

TABLES = 8
#: Share of the signed axes that a query looks into, in each table.
PROBED = 1 / 8
#: Vectors of one bucket that are compared in one go; larger buckets are split.
BUCKET_ROWS = 8_192
#: Queries that are compared with them in one go; more are split as well.
QUERY_ROWS = 65_536
#: The bucket of the longest vectors, which every query looks into.
LONGEST = -1
#: Rounding error allowed for when a block is ranked before its exact scores.
ROUNDING = 1e-9


def rotated(x: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Rows of ``x`` (a power of two wide) after the table's pseudo-rotation."""
    width = x.shape[1]
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        x = x * flip
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), width)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, table: int, seed: int, number: int) -> np.ndarray:
    """The ``number`` nearest signed axes of each row, nearest first."""
    turned = rotated(x, table, seed)
    both = np.concatenate((turned, -turned), axis=1)
    if number == 1:
        return both.argmax(axis=1)[:, None]
    top = np.argpartition(-both, number - 1, axis=1)[:, :number]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(both, top, axis=1), axis=1, kind="stable"), axis=1)


def _directions(x: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 and padded to a power of two."""
    out = np.zeros((len(x), 1 << (x.shape[1] - 1).bit_length()))
    out[:, : x.shape[1]] = x / np.linalg.norm(x, axis=1, keepdims=True)
    return out


def _longest(lengths: DataFrame, most: int) -> float | None:
    """The length above which at most ``most`` vectors lie; None without vectors.

    Lengths are tallied in steps of a fourth root of two, so the tally stays
    small whatever the number of vectors.
    """
    step = F.round(F.log2("length") * 4).alias("step")
    tally = sorted(lengths.groupBy(step).count().collect(), reverse=True)
    if sum(r["count"] for r in tally) <= most:
        return 0.0 if tally else None
    for r in tally:
        most -= r["count"]
        if most < 0:
            return 2 ** ((r["step"] + 0.5) / 4)
    return 0.0


def usable(vector: Column) -> Column:
    """True for vectors with finite components that aren't all zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad & F.exists(vector, lambda v: v != 0)


def _best(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> list[np.ndarray]:
    """Query, row and score of the ``k`` nearest rows of a bucket for each query in it."""
    (asked, q), (ids, x) = queries, rows
    out = []
    for at in range(0, len(asked), 256):
        rough = q[at : at + 256] @ x.T
        for i, scores in enumerate(rough, start=at):
            scores[ids == asked[i]] = -np.inf
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= least - ROUNDING) & (scores > -np.inf))
            exact = (x[near] * q[i]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(best), asked[i]), ids[near][best], exact[best]))
    return [np.concatenate(column) for column in zip(*out, strict=True)]


def _dealt(
    index: DataFrame,
    asked: DataFrame,
    sizes: dict[int, int],
    asking: dict[int, int],
    bucket_rows: int = BUCKET_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """Vectors and queries in groups that are compared on their own.

    The vectors of a bucket are cut into parts, and so are its queries. Each
    pair of parts is a group, so its size is bounded on both sides. ``sizes``
    and ``asking`` have the number of vectors and queries of each bucket.
    """
    shared = [b for b in sizes if b in asking]
    if not shared:
        return index.selectExpr("0L AS group", "vec_id", "false AS asks", "embedding").limit(0)

    def parts(rows: dict[int, int], most: int) -> Column:
        return F.create_map(*(F.lit(x) for b in shared for x in (b, -(-rows[b] // most))))[F.col("bucket")]

    cuts, query_cuts = parts(sizes, bucket_rows), parts(asking, query_rows)

    def side(df: DataFrame, asks: bool) -> DataFrame:
        own, other = (query_cuts, cuts) if asks else (cuts, query_cuts)
        df = df.withColumn("own", F.pmod(F.xxhash64("vec_id"), own)).where("own is not null")
        df = df.withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
        part, query_part = ("other", "own") if asks else ("own", "other")
        # Equal names of two groups would mix them, so the name holds all three numbers in full.
        group = F.shiftleft(F.col("bucket").cast("long"), 40) + F.shiftleft(F.col(query_part).cast("long"), 20) + F.col(part)
        return df.select(group.alias("group"), "vec_id", F.lit(asks).alias("asks"), "embedding")

    return side(index, False).unionByName(side(asked, True))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = TABLES,
    probed: float = PROBED,
    seed: int = 3,
    whole: int = BUCKET_ROWS,
) -> DataFrame:
    """The nearest vectors to each query, by largest inner product.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    the smaller ``vec_id``. A query never finds its own id. More ``tables``
    and a larger share ``probed`` find more of the true neighbours. Up to
    ``whole`` of the longest vectors are compared with every query, which
    makes the result exact for tables of no more rows.

    Rows with a null id, and null or zero vectors and those with null or
    non-finite components, take no part. Of repeated ids one row counts. All
    vectors must have the same number of components. Tables without usable
    rows give an empty result.
    """
    kept = [
        t.select(F.col("vec_id").cast("long"), "embedding")
        .where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .dropDuplicates(["vec_id"])
        for t in (vectors, queries)
    ]
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    longest = _longest(kept[0].select(length.alias("length")), whole)
    if longest is None:
        return kept[0].selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").limit(0)

    def hashed(df: DataFrame, sizes: dict[int, int] | None = None) -> DataFrame:
        """Each vector's buckets or, given their sizes, those that a query looks into."""

        def own(x: np.ndarray) -> list[np.ndarray]:
            turned = _directions(x)
            found = [nearest_axes(turned, t, seed, 1) + t * 2 * turned.shape[1] for t in range(tables)]
            long = np.linalg.norm(x, axis=1) > longest
            return [np.array([LONGEST]) if a else b for a, b in zip(long, np.concatenate(found, axis=1), strict=True)]

        def looked_into(x: np.ndarray) -> list[np.ndarray]:
            turned = _directions(x)
            axes = 2 * turned.shape[1]
            number = max(1, round(axes * probed))
            held = np.array([sizes.get(b, 0) for b in range(tables * axes)])
            found = [nearest_axes(turned, t, seed, number) + t * axes for t in range(tables)]
            met = np.stack([held[f].sum(axis=1) for f in found])
            # Under half of an even share, or too few for k neighbours besides the query itself.
            few = (met.sum(axis=0) < held.sum() * number / axes / 2) | (met.max(axis=0) <= k)
            # Every hashed vector lies in one bucket of the first table.
            return [np.append(np.arange(axes) if a else b, LONGEST) for a, b in zip(few, np.concatenate(found, axis=1), strict=True)]

        def buckets(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    x = np.stack(frame["embedding"]).astype(np.float64)
                    yield frame.assign(bucket=[b.astype(np.int32) for b in (own(x) if sizes is None else looked_into(x))])

        kind = df.schema["embedding"].dataType.simpleString()
        return df.mapInPandas(buckets, f"vec_id long, embedding {kind}, bucket array<int>").select(
            "vec_id", "embedding", F.explode("bucket").alias("bucket")
        )

    index = hashed(kept[0])

    def tally(df: DataFrame) -> dict[int, int]:
        # One row per signed axis and table, whatever the number of vectors.
        return {r["bucket"]: r["count"] for r in df.groupBy("bucket").count().collect()}

    sizes = tally(index)
    asked = hashed(kept[1], sizes)
    asking = tally(asked)
    dealt = _dealt(index, asked, sizes, asking).repartition("group").sortWithinPartitions("group")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "group"):
            asks = rows["asks"].to_numpy()
            if asks.any() and not asks.all():
                ids, flat = rows["vec_id"].to_numpy(), [c.flatten() for c in rows["embedding"].chunks]
                x = np.concatenate(flat).astype(np.float64).reshape(len(ids), -1)
                best = _best((ids[asks], x[asks]), (ids[~asks], x[~asks]), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    # A vector found in several tables has the same exact score in each.
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
