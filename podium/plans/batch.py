"""The batch report job: three sources in, three sorted country reports out,
and the report-reading fits that follow it.

The entries are scanned and aggregated once: the per-country summary (colour
counts, medal rows, distinct medal-winning years) is checkpointed to the
shared folder and all three reports are cut from it, so the facts are never
re-read for the second and third report and a lost executor does not force
the scan to run again.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.stats import fit_lines, trend_bands
from podium.plans.cleaning import clean_codes, clean_profiles
from podium.plans.ingest import merge_delivery, parse_lines, quarantine
from podium.plans.reports import (
    country_summary,
    country_year_tally,
    delegation_vs_gdp_from,
    delegation_vs_medals_from,
    medal_entries,
    medals_vs_gdp_from,
)
from podium.session import ensure_checkpoint_dir, run_together
from podium.sources.delimited import read_headerless_tsv
from podium.sources.sinks import write_tsv_parts, write_tsv_single
from podium.sources.tables import Sources

MEDALS_VS_GDP = "medals_vs_gdp"
DELEGATION_VS_GDP = "delegation_vs_gdp"
DELEGATION_VS_MEDALS = "delegation_vs_medals"

# Column order of each written report (the position column is left out).
REPORT_COLUMNS = {
    MEDALS_VS_GDP: ["country", "gold", "silver", "bronze", "medals", "gdp_per_capita", "gdp_total"],
    DELEGATION_VS_GDP: ["country", "avg_delegation", "gdp_per_capita", "gdp_total"],
    DELEGATION_VS_MEDALS: ["country", "avg_delegation", "gold", "silver", "bronze", "medals"],
}

_TYPES = {
    "country": T.StringType(),
    "gold": T.LongType(),
    "silver": T.LongType(),
    "bronze": T.LongType(),
    "medals": T.LongType(),
    "gdp_per_capita": T.LongType(),
    "gdp_total": T.DoubleType(),
    "avg_delegation": T.DoubleType(),
}

REPORT_SCHEMAS = {
    name: T.StructType([T.StructField(c, _TYPES[c]) for c in cols])
    for name, cols in REPORT_COLUMNS.items()
}

# Total GDP prints as a plain decimal with one digit after the point.
REPORT_DECIMALS = {"gdp_total": 1}

# The straight lines fitted over each report, as (x, y) pairs.
TREND_FITS = {
    MEDALS_VS_GDP: [
        ("gdp_per_capita", "gold"),
        ("gdp_total", "gold"),
        ("gdp_per_capita", "medals"),
        ("gdp_total", "medals"),
    ],
    DELEGATION_VS_GDP: [("avg_delegation", "gdp_per_capita"), ("avg_delegation", "gdp_total")],
    DELEGATION_VS_MEDALS: [("avg_delegation", "gold"), ("avg_delegation", "medals")],
}


DELEGATION_BY_ENTRIES = "delegation_report_by_entries"
FEMALE_ENTRIES = "female_entries_by_country"

# The lines drawn with a confidence band, as (x, y) pairs.
BAND_FITS = {
    FEMALE_ENTRIES: [("female_entries", "gdp_per_capita")],
    MEDALS_VS_GDP: TREND_FITS[MEDALS_VS_GDP],
    DELEGATION_VS_MEDALS: TREND_FITS[DELEGATION_VS_MEDALS],
    DELEGATION_BY_ENTRIES: [("avg_delegation", "gdp_per_capita"), ("avg_delegation", "gdp_total")],
}


def build_reports(sources: Sources, spark: SparkSession | None = None) -> dict[str, DataFrame]:
    """The three ranked reports, all cut from one checkpointed summary."""
    codes = clean_codes(sources.codes, sources.aliases)
    profiles = clean_profiles(sources.profiles)
    medals = medal_entries(sources.entries, codes)
    summary = country_summary(country_year_tally(medals))
    if spark is not None:
        ensure_checkpoint_dir(spark)
        summary = summary.checkpoint(eager=True)
    return {
        MEDALS_VS_GDP: medals_vs_gdp_from(summary, profiles),
        DELEGATION_VS_GDP: delegation_vs_gdp_from(summary, profiles),
        DELEGATION_VS_MEDALS: delegation_vs_medals_from(summary),
    }


def write_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report as one headerless TSV file, lines in position order.

    The writes are independent small jobs, so they are submitted together
    and share the cluster. Returns the folder of each report. Every write
    overwrites its folder.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in reports}
    run_together(
        [
            (lambda n=name, df=df: write_tsv_single(df, paths[n], REPORT_COLUMNS[n], ["position"], REPORT_DECIMALS))
            for name, df in reports.items()
        ]
    )
    return paths


def country_medal_reports(spark: SparkSession, sources: Sources, out_dir: str) -> DataFrame:
    """Run the whole batch job; return the medals-and-GDP report rows."""
    reports = build_reports(sources, spark)
    write_reports(reports, out_dir)
    return reports[MEDALS_VS_GDP]


def refresh_reports(spark: SparkSession, table_path: str, lines: DataFrame, sources: Sources, out_dir: str) -> DataFrame:
    """Take in a delivery and rebuild the reports from the merged entries.

    ``table_path`` is the entries table, which keeps the delivery; the other
    tables come from ``sources``. Refused lines go to ``quarantine`` and the
    reports to ``reports`` under ``out_dir``, in place of earlier ones. Every
    step gives the same result when it is repeated, so the job can simply run
    again after a failure. Returns the medals-and-GDP report.
    """
    quarantine(parse_lines(lines)).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    merged = merge_delivery(spark, table_path, lines)
    return country_medal_reports(spark, replace(sources, entries=merged), f"{out_dir}/reports")


def trend_line_bands(reports: dict[str, DataFrame], points: int = 100) -> DataFrame:
    """Fitted lines with 95% bands over each report's own range of x.

    ``reports`` holds the tables that ``BAND_FITS`` names.
    """
    parts = [
        trend_bands(reports[name], pairs, points).select(F.lit(name).alias("report"), "*")
        for name, pairs in BAND_FITS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_report_parts(report: DataFrame, path: str, name: str = MEDALS_VS_GDP) -> None:
    """Write a report as part files (no single-file ordering)."""
    write_tsv_parts(report, path, REPORT_COLUMNS[name], REPORT_DECIMALS)


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a written report back; names and types are assigned by position."""
    return read_headerless_tsv(spark, path, REPORT_SCHEMAS[name])


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a single-file report with their 1-based line numbers.

    The file holds one line per country, so it is read whole and split,
    which keeps the line order of the file exact.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("i", "line"))
    return lines.select((F.col("i") + 1).cast("int").alias("line_no"), "line")


def report_trend_fits(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read the three written reports and fit the eight straight lines."""
    fits = None
    for name, pairs in TREND_FITS.items():
        report = read_report(spark, paths[name], name)
        part = fit_lines(report, pairs).select(F.lit(name).alias("report"), "x", "y", "n", "slope", "intercept", "r2")
        fits = part if fits is None else fits.unionByName(part)
    return fits


def trend_fits(report: DataFrame, name: str) -> DataFrame:
    """The straight lines of one report, computed on the report directly."""
    return fit_lines(report, TREND_FITS[name]).select(
        F.lit(name).alias("report"), "x", "y", "n", "slope", "intercept", "r2"
    )
