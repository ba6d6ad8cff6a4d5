"""Invariants that must hold for any input, on generated entries."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podium.operators import stats, summaries
from podium.plans import cleaning, exploration, reports
from podium.sources.tables import ATHLETE_ENTRIES_SCHEMA

# Generated rows: a few codes (one unknown), medal labels including the NA
# text, a lower-case spelling and null, years on both sides of the period.
CODES = ["AAA", "BBB", "CCC", "ZZZ"]
MEDALS = ["Gold", "Silver", "Bronze", "NA", "gold", None]
entry = st.tuples(
    st.integers(1, 40),
    st.sampled_from(["F", "M"]),
    st.sampled_from(CODES),
    st.sampled_from([1964, 1970, 1988, 2016, 2018]),
    st.sampled_from(["Summer", "Winter"]),
    st.sampled_from(["Athletics", "Rowing"]),
    st.sampled_from(MEDALS),
)


def _entries(spark, rows):
    data = [
        (a, f"name {a}", sex, 20, "team", noc, f"{year} {season}", year, season, "city", sport,
         f"{sport} event", medal)
        for a, sex, noc, year, season, sport, medal in rows
    ]
    return spark.createDataFrame(data, ATHLETE_ENTRIES_SCHEMA)


def _dims(spark):
    codes = spark.createDataFrame(
        [("AAA", "Aland ", None), ("BBB", "Bora", None), ("CCC", "NA", None)], "noc string, region string, notes string"
    )
    aliases = spark.createDataFrame([("Bora", "Borania", 1)], "alias string, country string, rule_order int")
    profiles = spark.createDataFrame(
        [("Aland ", "ASIA (EX. NEAR EAST)  ", 1000, 10, 500), ("Borania", "WESTERN EUROPE", 2000, 20, None)],
        "country string, world_region string, population bigint, area_sq_mi bigint, gdp_per_capita bigint",
    )
    return cleaning.clean_codes(codes, aliases), cleaning.clean_profiles(profiles)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=st.lists(entry, min_size=1, max_size=60))
def test_medal_table_invariants(spark, rows):
    codes, _ = _dims(spark)
    entries = _entries(spark, rows)
    medals = reports.medal_entries(entries, codes)
    table = reports.medal_table(medals).collect()
    for r in table:
        assert r["gold"] + r["silver"] + r["bronze"] == r["medals"]
    expected = sum(
        1 for a, sex, noc, year, season, sport, medal in rows
        if noc != "ZZZ" and medal in ("Gold", "Silver", "Bronze") and 1970 <= year <= 2016
    )
    assert sum(r["medals"] for r in table) == expected
    spread = reports.medal_table(reports.medal_entries(entries.repartition(5), codes)).collect()
    assert sorted(map(tuple, spread), key=repr) == sorted(map(tuple, table), key=repr)


@SETTINGS
@given(rows=st.lists(entry, min_size=1, max_size=60))
def test_enrichment_keeps_rows_and_shares_sum_to_one(spark, rows):
    codes, profiles = _dims(spark)
    enriched = exploration.enriched_entries(_entries(spark, rows), codes, profiles)
    assert enriched.count() == len(rows)
    tiles = exploration.win_share_by_region(enriched).collect()
    if tiles:
        assert sum(t["joint_share"] for t in tiles) == pytest.approx(1.0)
        per_region = {t["world_region"]: t["region_share"] for t in tiles}
        assert sum(per_region.values()) == pytest.approx(1.0)
        for region in per_region:
            assert sum(t["won_share_in_region"] for t in tiles if t["world_region"] == region) == pytest.approx(1.0)


@SETTINGS
@given(rows=st.lists(entry, min_size=1, max_size=60))
def test_chi_square_margins_agree(spark, rows):
    df = _entries(spark, rows)
    cells = stats.chi_square_cells(df, "noc", "sex").collect()
    for key in {r["noc"] for r in cells}:
        obs = sum(r["observed"] for r in cells if r["noc"] == key)
        exp = sum(r["expected"] for r in cells if r["noc"] == key)
        assert exp == pytest.approx(obs)
    for key in {r["sex"] for r in cells}:
        obs = sum(r["observed"] for r in cells if r["sex"] == key)
        exp = sum(r["expected"] for r in cells if r["sex"] == key)
        assert exp == pytest.approx(obs)
    assert sum(r["observed"] for r in cells) == len(rows)
    assert all(0.0 <= r["p_value"] <= 1.0 for r in cells)


@SETTINGS
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40))
def test_histogram_counts_every_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bins = summaries.histogram(df, ["v"]).collect()
    assert sum(b["count"] for b in bins) == len(values)
    assert sorted(b["bin"] for b in bins) == list(range(1, len(bins) + 1))
