"""Medal standings of every games that stay right as result lines arrive.

A correction has to take back the medal it replaces, so the stream keeps, per
entry, the line that counts: the latest received one, whatever the order in
which lines are read. After every batch the standings are counted anew from
these lines and published as a whole; readers see the last complete version.
Lines are never dropped as late, and the kept lines live in the checkpoint, so
a restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.text import medal_rows
from podium.plans.ingest import ENTRY_KEY, parse_lines, typed_entries
from podium.sources.published import publish
from podium.streaming.ingest import line_stream


def counting_lines(lines: DataFrame) -> DataFrame:
    """Per entry the code and medal of the latest valid line (streaming or batch)."""
    valid = typed_entries(parse_lines(lines))
    # A maximum keeps one small struct per entry as state.
    latest = F.max(F.struct("received_at", "line_id", "noc", "medal")).alias("line")
    return valid.groupBy(*ENTRY_KEY).agg(latest).select("games", "line.noc", "line.medal")


def standings(counting: DataFrame, codes: DataFrame) -> DataFrame:
    """Medals per games and country; unknown codes are left out, a null country
    is a group of its own."""
    medal = F.col("medal")
    return (
        counting.where(medal_rows("medal"))
        .join(codes.select("noc", "country"), "noc")
        .groupBy("games", "country")
        .agg(
            *[F.count_if(medal == c).alias(c.lower()) for c in ("Gold", "Silver", "Bronze")],
            F.count(F.lit(1)).alias("medals"),
        )
    )


def start_standings(
    spark: SparkSession,
    source: str,
    codes: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the standings published under ``out_dir``
    current; read them with ``podium.sources.published.read_published``."""

    def write(counting: DataFrame, batch_id: int) -> None:
        publish(standings(counting, codes), out_dir)

    writer = (
        counting_lines(line_stream(spark, source, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
