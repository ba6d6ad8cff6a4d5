"""A medal table kept current while entries arrive as a stream.

Entries stream in (any order, any batch split); each is joined to the static
cleaned code lookup (broadcast), filtered to medal rows of the period, and
counted per country in a stateful aggregation. The state is one row per
country, bounded by the lookup, and lives in the checkpoint, so a restart
resumes without losing or double-counting rows. Old games arriving late
still count: grouping is by country, not by time, so no watermark drops
anything. Every trigger rewrites the complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.text import medal_rows
from podium.plans.reports import FIRST_YEAR, LAST_YEAR
from podium.sources.tables import ATHLETE_ENTRIES_SCHEMA

MEDAL_TABLE_COLUMNS = ["country", "gold", "silver", "bronze", "medals"]


def entry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ATHLETE_ENTRIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def running_medal_table(
    entries: DataFrame, codes: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Medal rows per country, by colour and in total (streaming or batch)."""
    lookup = codes.select("noc", "country")
    medals = entries.where(medal_rows("medal") & F.col("year").between(first_year, last_year)).join(
        lookup, "noc", "inner"
    )
    m = F.col("medal")
    return medals.groupBy("country").agg(
        F.count_if(m == "Gold").alias("gold"),
        F.count_if(m == "Silver").alias("silver"),
        F.count_if(m == "Bronze").alias("bronze"),
        F.count(F.lit(1)).alias("medals"),
    )


def _table_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*MEDAL_TABLE_COLUMNS).write.mode("overwrite").parquet(table_path)

    return write


def start_medal_table(
    spark: SparkSession,
    source: str,
    codes: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the table at ``table_path`` current."""
    table = running_medal_table(entry_stream(spark, source, max_files_per_trigger), codes)
    writer = (
        table.writeStream.outputMode("complete")
        .foreachBatch(_table_writer(table_path))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_medal_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*MEDAL_TABLE_COLUMNS)
