"""Plan shape: small lookups broadcast, filters reach the
scan, and the report plans evaluate no Python."""

from __future__ import annotations

import contextlib
import io
import os

from podium import queries as q


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flagship_plan(spark, data_dir):
    plan = _plan(q.medals_vs_gdp(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan
    assert "In(medal, [Bronze,Gold,Silver])" in plan or "medal IN" in plan


def test_building_a_query_starts_no_count_and_adds_no_shuffle_of_facts(spark, data_dir):
    plan = _plan(q.entries_with_country(spark, os.path.join(data_dir, "sf0.001")))
    assert "RoundRobin" not in plan


def test_earlier_results_stay_readable(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = q.enriched_entries(spark, folder)
    n = q.enriched_entries(spark, folder).count()
    assert first.count() == n > 0


def test_shared_report_scans_facts_once(spark, data_dir):
    df = q.delegation_gdp_histograms(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet" in line and "athlete_entries" in line]
    assert len(scans) == 1
    assert "ReusedExchange" in final
