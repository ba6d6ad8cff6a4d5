"""Continuous ingest of arriving result lines.

The line table is read as a file stream; every micro-batch is parsed and
validated exactly as the batch ingest does, then written to two tables
(typed entries and quarantine) in folders named by the batch id. A batch
replayed after a restart carries the same id and the same lines (file-stream
offsets are recorded in the checkpoint before the batch runs), and its
overwrite replaces whatever a failed attempt left, so every line lands once.
No watermark is involved: lines are never dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.plans.ingest import INGEST_COLUMNS, QUARANTINE_COLUMNS, parse_lines, quarantine, typed_entries
from podium.sources.tables import ENTRY_LINES_SCHEMA


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    File streams watch a folder or a pattern; a table stored as one file is
    watched through a pattern that can only match that file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line table at ``source`` (folder or glob) as a stream."""
    reader = spark.readStream.schema(ENTRY_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Two narrow passes; the batch is read again rather than kept.
        parsed = parse_lines(batch)
        typed_entries(parsed).write.mode("overwrite").parquet(f"{out_dir}/entries/batch={batch_id}")
        quarantine(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    return write


def start_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream. ``available_now`` processes what is there and
    stops; otherwise it keeps running on ``processing_time`` triggers."""
    writer = (
        line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_batch_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(entries, quarantine) written so far by the stream."""
    entries = spark.read.parquet(f"{out_dir}/entries").select(*INGEST_COLUMNS)
    bad = spark.read.parquet(f"{out_dir}/quarantine").select(*QUARANTINE_COLUMNS)
    return entries, bad
