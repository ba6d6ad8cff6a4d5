"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.session import ensure_checkpoint_dir

#: Words are runs of anything but ASCII white space (space, tab to carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: A class is dealt into 2 ** RANK_BITS slices before its rows are numbered.
RANK_BITS = 10


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One input table of ``folder``, which holds a Parquet table per name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def reliable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files.

    The files outlive executors, cut the lineage and are removed by Spark's
    cleaner once nothing refers to them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def key_of(column: Column) -> Column:
    """A string key that is never null: null and the empty string stay apart."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def rank_in_class(df: DataFrame, classes: Sequence[str], order: Sequence[str], seed: int, name: str) -> DataFrame:
    """Number the rows of every class from 1, in an order drawn by ``seed``.

    Rows are ordered by a seeded hash of the ``order`` columns. A class may
    hold most of the table, so it is cut by the leading bits of that hash:
    each slice is numbered on its own and continues from the sum of the
    slices before it. Equal rows tie; any of them may come first.
    """
    draw, slice_, before, classes = "_draw", "_slice", "_before", list(classes)
    df = df.withColumn(draw, F.xxhash64(F.lit(seed), *order))
    df = df.withColumn(slice_, F.shiftrightunsigned(draw, 64 - RANK_BITS))
    earlier = Window.partitionBy(*classes).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*classes, slice_)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*classes, slice_, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(before))
    )
    own = Window.partitionBy(*classes, slice_).orderBy(draw, *order)
    numbered = df.withColumn(name, F.row_number().over(own).cast("long"))
    return (
        numbered.join(starts, [*classes, slice_])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(draw, slice_, before)
    )


def quotas(sizes: dict, most: int, least: int) -> dict:
    """How many of ``most`` rows each class gets: in proportion to its size, but
    at least ``least``, or all it has. Each class gets one row in any case."""
    if sum(sizes.values()) <= most:
        return dict(sizes)
    least = max(1, min(least, most // len(sizes)))
    fixed: dict = {}
    while free := {c: n for c, n in sizes.items() if c not in fixed}:
        share = max(0, most - sum(fixed.values())) / sum(free.values())
        small = {c: min(n, least) for c, n in free.items() if n * share < least}
        if not small:
            return fixed | {c: int(n * share) for c, n in free.items()}
        fixed |= small
    return fixed


def draw_by_class(rows: DataFrame, name: str, most: int, least: int, seed: int) -> tuple[DataFrame, dict, dict]:
    """About ``most`` rows of ``doc_id`` and the class ``name``, drawn by a seeded
    hash so that rare classes are in it; see ``quotas``.

    Also returns the number of rows of each class before and after the draw.
    Ids are distinct and neither column is null.
    """
    sizes = {r[name]: r["count"] for r in rows.groupBy(name).count().collect()}
    taken = quotas(sizes, most, least)
    if taken == sizes:
        return rows, sizes, taken
    # A threshold leaves a few rows more than wanted, so that only those are ranked.
    wide = {c: (q + 6 * q**0.5 + 20) / sizes[c] for c, q in taken.items()}
    of = lambda values: F.create_map(*(F.lit(x) for item in values.items() for x in item))[F.col(name)]
    draw = F.xxhash64(F.lit(seed), "doc_id")
    few = rows.where(F.shiftrightunsigned(draw, 11) / float(1 << 53) < of(wide))
    ranked = few.withColumn("_rank", F.row_number().over(Window.partitionBy(name).orderBy(draw, "doc_id")))
    return ranked.where(F.col("_rank") <= of(taken)).drop("_rank"), sizes, taken


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: columns ``node``, ``root``.

    ``edges`` has long columns ``a`` and ``b``. Links are rewired in turns:
    every node hands its larger neighbours, then its smaller ones, to the
    smallest neighbour it knows, until only links to the roots remain. A
    node's links are never gathered in one place: the smallest neighbour is
    a plain aggregate that is joined back. Nodes without links are absent.
    """

    def state(df: DataFrame) -> tuple:
        # Compared between turns: the number of links and an order-free digest.
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def oriented(df: DataFrame) -> DataFrame:
        pair = df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return pair.where("a != b").distinct()

    links = reliable(oriented(edges))
    last = state(links)
    while last[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = oriented(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = reliable(oriented(smaller))
        now = state(links)
        if now == last:
            break
        last = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each ``key`` of a partition that is sorted by it, as one table."""
    rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                if rows and keys[a] != last:
                    yield pa.Table.from_batches(rows)
                    rows = []
                last = keys[a]
                rows.append(batch.slice(a, b - a))
    if rows:
        yield pa.Table.from_batches(rows)


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df`` sorted by ``order``, with the row number from 0 in ``name``.

    The sort spreads over all tasks. Its result is written once, since the
    number of rows in each part has to match the parts themselves; the
    running sum over these counts has one row per part.
    """
    rows = reliable(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    part, place = F.shiftright(name, 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    return rows.withColumn("_part", part).join(starts, "_part").withColumn(name, place + F.col("_start")).drop("_part", "_start")
