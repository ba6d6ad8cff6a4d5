"""Removal of boilerplate lines that many sites share.

A line counts as boilerplate once it stands on at least ``min_sites``
different sites. How many sites a line has is estimated for every line with
HyperLogLog sketches, which merge by aggregation; only lines whose estimate
comes near the threshold are counted exactly. Everything runs in Spark's own
functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import key_of, reliable

#: log2 of the registers of a sketch; the relative error is about 1.04 / sqrt(2 ** 10), or 3 %.
SKETCH_BITS = 10
#: White space that may surround a line.
BLANKS = " \t\r\v\f"


def _parts(text: Column) -> Column:
    return F.split(text, "\n")


def _lines(docs: DataFrame, text: str, site: str, doc_id: str) -> DataFrame:
    """One row per line that isn't blank: its hash, site, document and place."""
    placed = docs.select(
        F.col(doc_id).alias("doc"),
        F.xxhash64(doc_id, text).alias("body"),
        F.xxhash64(key_of(F.col(site))).alias("site"),
        F.posexplode(_parts(F.col(text))).alias("pos", "line"),
    ).withColumn("line", F.btrim("line", F.lit(BLANKS)))
    return placed.where("line != ''").select(
        F.xxhash64("line").alias("hash"), F.crc32("line").alias("check"), "site", "doc", "body", "pos"
    )


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines on ``min_sites`` sites or more, with the first place of each."""
    margin = max(1, math.ceil(min_sites * 4 * 1.04 / math.sqrt(2**SKETCH_BITS)))
    spread = (
        lines.groupBy("hash", "check")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min(F.struct("doc", "pos")).alias("first"))
        .select("hash", "check", F.hll_sketch_estimate("sketch").alias("sites"), "first")
    )
    likely = reliable(spread.where(F.col("sites") >= min_sites - margin))
    certain = likely.where(F.col("sites") > min_sites + margin)
    near = likely.where(F.col("sites") <= min_sites + margin)
    counted = (
        lines.join(near.select("hash", "check"), ["hash", "check"], "left_semi")
        .groupBy("hash", "check")
        .agg(F.countDistinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    kept = ["hash", "check", "first"]
    return reliable(certain.select(kept).unionByName(near.join(counted, ["hash", "check"]).select(kept)))


def remove_shared_lines(
    docs: DataFrame, min_sites: int = 5, text: str = "text", site: str = "source", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` sites or more.

    Lines are compared without the spaces, tabs and carriage returns around them. The first occurrence
    of a shared line (smallest id, then place) stays, so no content leaves
    the corpus altogether. Returns every row with all its columns, the text
    shortened, and ``removed_lines``, which replaces a column of that name.

    A null text stays null and an empty one empty. Blank lines are never
    removed. A null site counts as one site of its own. Repeated rows are
    treated alike: all of them keep or lose a line. An empty table gives an
    empty table.
    """
    lines = _lines(docs, text, site, doc_id)
    shared = shared_lines(lines, min_sites)
    gone = (
        lines.join(shared, ["hash", "check"])
        .where(~(F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("pos") == F.col("first.pos"))))
        .groupBy("doc", "body")
        .agg(F.collect_set("pos").alias("gone"))
    )
    own = docs.select(
        F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("own")
    )
    # The side with the texts is neither sorted nor held in memory.
    joined = own.join(gone.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc")) & (F.col("own") == F.col("body")), "left")
    parts = _parts(F.col(f"row.`{text}`"))
    places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone"))
    short = F.when(F.col("gone").isNull(), F.col(f"row.`{text}`")).otherwise(
        F.array_join(F.transform(places, lambda i: F.get(parts, i)), "\n")
    )
    columns = [short.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
