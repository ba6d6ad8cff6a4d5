"""Writers for headerless tab-separated reports.

Each line is built with Spark string functions and written with the text
writer, so nothing is quoted: integers in plain decimal, doubles that must
print in plain notation as fixed-point decimals, null as an empty field.
Writes always overwrite their target folder, so a rerun after a failure
replaces partial output rather than adding to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tsv_line(columns: Sequence[str], decimals: Mapping[str, int] | None = None) -> Column:
    """Tab-joined text of ``columns``; null becomes an empty field.

    Columns named in ``decimals`` print as plain decimals with that many
    digits after the point (no exponent, no grouping).
    """
    decimals = dict(decimals or {})
    parts = []
    for c in columns:
        if c in decimals:
            text = F.col(c).cast(f"decimal(38,{decimals[c]})").cast("string")
        else:
            text = F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("\t", *parts)


def write_tsv_parts(
    df: DataFrame, path: str, columns: Sequence[str], decimals: Mapping[str, int] | None = None
) -> None:
    """Write one line per row as text part files (any order, in parallel)."""
    df.select(tsv_line(columns, decimals).alias("value")).write.mode("overwrite").text(path)


def write_tsv_single(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    decimals: Mapping[str, int] | None = None,
) -> None:
    """Write a report as exactly one text file with lines in ``order_by`` order.

    All lines go through one task, so this is meant for aggregated reports
    (one row per country, game or category), never for fact tables. No
    success marker is written, so the folder holds the one report file.
    """
    (
        df.select(*order_by, tsv_line(columns, decimals).alias("value"))
        .repartition(1)
        .sortWithinPartitions(*order_by)
        .select("value")
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .text(path)
    )
