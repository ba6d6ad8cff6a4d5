"""Ingest of delivered result lines, and the merge of a delivery into the
entries table.

Validation is a set of column expressions over the parsed record, so the
whole ingest is one narrow map over the lines: no shuffle, no Python. Each
invalid record goes to a quarantine table with the first rule it breaks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from podium.functions.text import MEDAL_COLOURS, NA_TEXT
from podium.sources.delimited import FIELDS, HEADER, MISFIT, parsed_once, text_field
from podium.sources.tables import ATHLETE_ENTRIES_SCHEMA, ENTRY_COLUMNS

# Key that names one entry: an athlete in one event of one games.
ENTRY_KEY = ("athlete_id", "games", "event")

# Columns of the typed ingest output.
INGEST_COLUMNS = [*ENTRY_COLUMNS, "line_id", "received_at"]

QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]

_DIGITS = r"^-?[0-9]+$"
_YEAR = r"^[0-9]{4}$"


def _rule(c: Column, pattern: str) -> Column:
    return F.coalesce(c.rlike(pattern), F.lit(False))


def rejection_reason(record: Column) -> Column:
    """The first validation rule a record breaks, or null when it is valid."""
    r = record
    return (
        F.when(r[MISFIT].isNotNull(), F.lit("field_count"))
        .when(~_rule(r["id"], _DIGITS) | r["id"].try_cast("bigint").isNull(), F.lit("id_not_integer"))
        .when(~_rule(r["year"], _YEAR), F.lit("year_not_four_digits"))
        .when(
            ~(_rule(r["age"], _DIGITS) & r["age"].try_cast("int").isNotNull())
            & ~F.coalesce(r["age"] == F.lit(NA_TEXT), F.lit(False)),
            F.lit("age_not_integer"),
        )
        .when(~F.coalesce(r["sex"].isin("F", "M"), F.lit(False)), F.lit("sex_not_f_or_m"))
        .when(
            ~F.coalesce(r["medal"].isin(*MEDAL_COLOURS, NA_TEXT), F.lit(False)),
            F.lit("medal_not_recognised"),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed record and rejection reason.
    Header lines (first field ``ID``) are dropped."""
    parsed = parsed_once(lines, ["line_id", "file_name", "line_no", "received_at", "line"])
    body = parsed.where(F.col("_r.id").isNull() | (F.col("_r.id") != F.lit(HEADER[0])))
    return body.withColumn("reason", rejection_reason(F.col("_r")))


def typed_entries(parsed: DataFrame) -> DataFrame:
    """Valid records as typed entry rows; NA age and medal become null."""
    r = F.col("_r")
    cols = []
    for f, name in zip(FIELDS, ENTRY_COLUMNS):
        c = text_field(r, f)
        if name == "athlete_id":
            c = c.try_cast("bigint")
        elif name in ("age", "year"):
            c = F.when(c == F.lit(NA_TEXT), F.lit(None)).otherwise(c).try_cast("int")
        elif name == "medal":
            c = F.when(c == F.lit(NA_TEXT), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(name))
    return parsed.where(F.col("reason").isNull()).select(*cols, "line_id", "received_at")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid records with the rule they break."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid entries, quarantined lines) of a batch of lines."""
    parsed = parse_lines(lines)
    return typed_entries(parsed), quarantine(parsed)


def write_ingest(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Ingest ``lines`` and write both tables (overwriting) under ``out_dir``.

    Each table is a narrow pass over the lines; nothing is cached.
    """
    valid, refused = ingest(lines)
    paths = {"entries": f"{out_dir}/entries", "quarantine": f"{out_dir}/quarantine"}
    valid.write.mode("overwrite").parquet(paths["entries"])
    refused.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def latest_per_key(valid: DataFrame) -> DataFrame:
    """One delivered record per entry key: latest ``received_at``, then the
    largest ``line_id``. A grouped max (partial on each task), not a sort."""
    ordering = F.struct("received_at", "line_id")
    record = F.struct(*ENTRY_COLUMNS)
    return (
        valid.groupBy(*ENTRY_KEY)
        .agg(F.max_by(record, ordering).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in ENTRY_COLUMNS])
    )


#: Names the partition folders; ``games`` itself stays in the files, so that no
#: value is lost or retyped on its way through a folder name.
PARTITION = "games_folder"


def _folder() -> Column:
    """The partition folder of an entry. Null and empty games share one."""
    return F.sha2(F.coalesce("games", F.lit("")), 256).substr(1, 16).alias(PARTITION)


def _partitioned(entries: DataFrame) -> DataFrame:
    # Adaptive execution gives a large games as many tasks as its size asks for and lets small ones share a task.
    return entries.select(*ENTRY_COLUMNS, _folder()).hint("rebalance", PARTITION)


def merged_entries(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """``current`` without any row whose key the delivery carries, plus one
    delivered row per key: the latest ``received_at``, then the largest
    ``line_id``, where ``delivered`` has these columns. Other rows, repeats
    included, are untouched. Nulls in a key are equal.

    Both tables move once, in ranges of folder and key. So a partition folder
    is written by as many tasks as its size asks for, and the rows are already
    in the order that the write needs.
    """
    latest = [c for c in ("received_at", "line_id") if c in delivered.columns]
    both = (
        current.select(*ENTRY_COLUMNS, F.lit(False).alias("_new"))
        .unionByName(delivered.select(*ENTRY_COLUMNS, *latest, F.lit(True).alias("_new")), allowMissingColumns=True)
        .select("*", _folder())
        .repartitionByRange(PARTITION, *ENTRY_KEY)
    )
    newest = Window.partitionBy(PARTITION, *ENTRY_KEY).orderBy(*[F.col(c).desc() for c in ("_new", *latest)])
    # Stored rows of a key tie, so all of them are first where nothing is delivered.
    ranked = both.select("*", F.rank().over(newest).alias("_rank"), F.row_number().over(newest).alias("_row"))
    return ranked.where("_rank = 1 and (_row = 1 or not _new)").select(*ENTRY_COLUMNS, PARTITION)


def write_entries_table(entries: DataFrame, table_path: str) -> None:
    """Store entries as a table partitioned by games (overwrites)."""
    _partitioned(entries).write.mode("overwrite").partitionBy(PARTITION).parquet(table_path)


_STORED_SCHEMA = T.StructType([*ATHLETE_ENTRIES_SCHEMA.fields, T.StructField(PARTITION, T.StringType())])


def read_entries_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(table_path).select(*ENTRY_COLUMNS)


SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
#: Most bytes of stored entries that one task copies. The write sorts them by folder, and in memory they are about
#: twenty times as large, so tasks of the usual 128 MB would sort on disk.
COPY_SPLIT = "16m"


def staged_path(table_path: str) -> str:
    """Where a merge keeps the partitions it is about to replace."""
    return f"{table_path.rstrip('/')}-staged"


def delivered_path(table_path: str) -> str:
    """Where a merge keeps the valid records it takes in."""
    return f"{table_path.rstrip('/')}-delivered"


def _is_complete(spark: SparkSession, path: str) -> bool:
    """True if the last write to ``path`` ran to its end."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def apply_staged(spark: SparkSession, table_path: str) -> None:
    """Put staged partitions in the place of the table's own.

    Replacing them twice does no harm, so this also finishes a merge that was
    interrupted here. An incomplete stage is ignored: the table is still as
    it was then. Afterwards the stage is empty.
    """
    staged = staged_path(table_path)
    if not _is_complete(spark, staged):
        return
    split = spark.conf.get(SPLIT_CONF)
    spark.conf.set(SPLIT_CONF, COPY_SPLIT)
    try:
        (
            spark.read.schema(_STORED_SCHEMA)
            .parquet(staged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(table_path)
        )
    finally:
        spark.conf.set(SPLIT_CONF, split)
    nothing = spark.createDataFrame([], _STORED_SCHEMA)
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION).parquet(staged)


def merge_delivery(spark: SparkSession, table_path: str, lines: DataFrame) -> DataFrame:
    """Upsert the valid records of a delivery into the entries table in place.

    Only the games partitions the delivery touches are read and rewritten.
    They are written beside the table first and replace the old ones from
    there, so a merge that stops midway loses nothing: the next one finishes
    it before it begins. Applying the same delivery twice leaves the same
    table.
    """
    apply_staged(spark, table_path)
    valid, _ = ingest(lines)
    # Written once, since the lines would otherwise be parsed for every pass over them. The write notes their folders.
    written = Observation()
    noted = valid.observe(written, F.collect_set(_folder()).alias("folders"))
    noted.write.mode("overwrite").parquet(delivered_path(table_path))
    delivered = spark.read.schema(valid.schema).parquet(delivered_path(table_path))
    # Whole folders are replaced, so all rows of a touched folder are read, whatever their games.
    touched = F.col(PARTITION).isin(written.get["folders"])
    current = spark.read.schema(_STORED_SCHEMA).parquet(table_path).where(touched)
    rewritten = merged_entries(current, delivered).write.mode("overwrite")
    rewritten.option("partitionOverwriteMode", "static").partitionBy(PARTITION).parquet(staged_path(table_path))
    apply_staged(spark, table_path)
    return read_entries_table(spark, table_path)
