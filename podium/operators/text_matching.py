"""Which of many known names a misspelt or unusual one most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = 3


def text_pieces(text: Column) -> Column:
    """Distinct runs of three characters of ``text`` in lower case.

    Two spaces in front give the first letters more weight, since a name's
    beginning is what other spellings keep most often.
    """
    padded = F.concat(F.lit(" " * (PIECE - 1)), F.lower(text))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(padded) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(PIECE))))


def closest_names(names: DataFrame, known: DataFrame, name: str, candidate: str, keep: int = 3) -> DataFrame:
    """For each of the distinct ``names`` the ``keep`` most similar ``known`` ones.

    Both sides are indexed by their pieces and meet there, so names without a
    common piece are never compared. ``score`` is the share of common pieces
    among those of the shorter text; ties go to the pair with fewer other
    pieces, then to the first candidate in order. Returns ``name``, ``rank``
    (from 1), ``candidate``, ``score``.
    """

    def index(df: DataFrame, column: str, size: str) -> DataFrame:
        with_pieces = df.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_pieces", text_pieces(F.col(column)))
        return with_pieces.select(column, F.size("_pieces").alias(size), F.explode("_pieces").alias("_piece"))

    pairs = index(names, name, "_of_name").join(index(known, candidate, "_of_known"), "_piece")
    common = pairs.groupBy(name, candidate, "_of_name", "_of_known").agg(F.count(F.lit(1)).alias("_common"))
    shared = F.col("_common").cast("double")
    scored = common.select(
        name,
        candidate,
        (shared / F.least("_of_name", "_of_known")).alias("score"),
        (shared / (F.col("_of_name") + F.col("_of_known") - F.col("_common"))).alias("_overlap"),
    )
    best = Window.partitionBy(name).orderBy(F.desc("score"), F.desc("_overlap"), candidate)
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return ranked.select(name, "rank", candidate, "score")
