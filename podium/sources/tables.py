"""Typed readers for the input tables.

Every table is read with an explicit schema, so no job depends on inference
and a changed file layout fails loudly instead of shifting columns. Parquet
scans keep column pruning and filter pushdown: callers select and filter
after reading and Catalyst moves both into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from podium.sources.delimited import HEADER, read_headed_csv

ATHLETE_ENTRIES = "athlete_entries"
NOC_CODES = "noc_codes"
COUNTRY_PROFILES = "country_profiles"
COUNTRY_ALIASES = "country_aliases"
ENTRY_LINES = "entry_lines"
GAMES_HOSTS = "games_hosts"

ATHLETE_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("noc", T.StringType()),
        T.StructField("games", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("medal", T.StringType()),
    ]
)

NOC_CODES_SCHEMA = T.StructType(
    [
        T.StructField("noc", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

COUNTRY_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("world_region", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("area_sq_mi", T.LongType()),
        T.StructField("gdp_per_capita", T.LongType()),
    ]
)

COUNTRY_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
    ]
)

ENTRY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

GAMES_HOSTS_SCHEMA = T.StructType(
    [
        T.StructField("games", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("noc", T.StringType()),
    ]
)

SCHEMAS = {
    ATHLETE_ENTRIES: ATHLETE_ENTRIES_SCHEMA,
    NOC_CODES: NOC_CODES_SCHEMA,
    COUNTRY_PROFILES: COUNTRY_PROFILES_SCHEMA,
    COUNTRY_ALIASES: COUNTRY_ALIASES_SCHEMA,
    ENTRY_LINES: ENTRY_LINES_SCHEMA,
    GAMES_HOSTS: GAMES_HOSTS_SCHEMA,
}

ENTRY_COLUMNS = [f.name for f in ATHLETE_ENTRIES_SCHEMA.fields]

#: Headers of the tables as CSV files, and the columns they fill.
CSV_HEADERS = {
    ATHLETE_ENTRIES: dict(zip(HEADER, ENTRY_COLUMNS, strict=True)),
    NOC_CODES: {"NOC": "noc", "region": "region", "notes": "notes"},
    COUNTRY_PROFILES: {
        "Country": "country",
        "Region": "world_region",
        "Population": "population",
        "Area": "area_sq_mi",
        "GDP ($ per capita)": "gdp_per_capita",
    },
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one parquet per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Sources:
    """The four tables every analysis starts from."""

    entries: DataFrame
    codes: DataFrame
    profiles: DataFrame
    aliases: DataFrame


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Read entries, the code lookup, country profiles and name aliases."""
    return Sources(
        entries=read_table(spark, folder, ATHLETE_ENTRIES),
        codes=read_table(spark, folder, NOC_CODES),
        profiles=read_table(spark, folder, COUNTRY_PROFILES),
        aliases=read_table(spark, folder, COUNTRY_ALIASES),
    )


def read_csv_sources(spark: SparkSession, folder: str, aliases: DataFrame) -> Sources:
    """Entries, code lookup and profiles from the headed CSV files in
    ``folder`` (``athlete_entries.csv`` and so on), with ``aliases`` as given."""
    tables = (
        read_headed_csv(spark, f"{folder.rstrip('/')}/{name}.csv", CSV_HEADERS[name], SCHEMAS[name])
        for name in (ATHLETE_ENTRIES, NOC_CODES, COUNTRY_PROFILES)
    )
    return Sources(*tables, aliases)
