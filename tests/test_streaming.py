"""Streaming jobs: results equal the batch jobs, across restarts and with
old games arriving after newer ones."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from podium.plans import cleaning, ingest, reports
from podium.sources.tables import ATHLETE_ENTRIES, ENTRY_LINES, read_sources, read_table
from podium.streaming import ingest as stream_ingest
from podium.streaming import medal_table as stream_medals


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split_into_files(df, folder, parts, order_col, descending=False):
    """Write ``df`` as ``parts`` files, in ``order_col`` order (one file per slice)."""
    order = F.col(order_col).desc() if descending else F.col(order_col)
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            os.path.join(folder, f"slice={i:03d}")
        )


def test_medal_table_stream_survives_restart(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    entries = read_table(spark, folder, ATHLETE_ENTRIES)
    staging = os.path.join(scratch_dir, "staging")
    # Newest games first, so the oldest games arrive last.
    _split_into_files(entries, staging, 4, "year", descending=True)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    slices = sorted(os.listdir(staging))
    codes = cleaning.clean_codes(read_table(spark, folder, "noc_codes"), read_table(spark, folder, "country_aliases"))
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for batch in (slices[:2], slices[2:]):
        for name in batch:
            for f in os.listdir(os.path.join(staging, name)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(staging, name, f), os.path.join(source, f"{name}-{f}"))
        q = stream_medals.start_medal_table(spark, source, codes, table, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    s = read_sources(spark, folder)
    want = reports.medal_table(reports.medal_entries(s.entries, cleaning.clean_codes(s.codes, s.aliases)))
    assert _rows(stream_medals.read_medal_table(spark, table)) == _rows(want)


def test_ingest_stream_survives_restart(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, folder, ENTRY_LINES)
    staging = os.path.join(scratch_dir, "staging")
    _split_into_files(lines, staging, 3, "line_id")
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    slices = sorted(os.listdir(staging))
    for batch in (slices[:1], slices[1:], []):
        for name in batch:
            for f in os.listdir(os.path.join(staging, name)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(staging, name, f), os.path.join(source, f"{name}-{f}"))
        stream_ingest.start_ingest(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got_valid, got_bad = stream_ingest.read_ingested(spark, out)
    want_valid, want_bad = ingest.ingest(lines)
    assert got_valid.count() == got_valid.select("line_id").distinct().count()
    assert _rows(got_valid) == _rows(want_valid)
    assert _rows(got_bad) == _rows(want_bad)


def test_exact_glob_matches_one_file(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "entry_lines.parquet")
    pattern = stream_ingest.exact_glob(path)
    assert pattern.endswith("parque[t]")
    assert spark.read.parquet(pattern).count() == spark.read.parquet(path).count()
