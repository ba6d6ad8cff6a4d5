"""Careers and delegations against a direct count in pandas."""

from __future__ import annotations

import os

import pandas as pd

from podium import queries as q
from podium.plans import people
from podium.sources.tables import ATHLETE_ENTRIES_SCHEMA


def test_careers(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = pd.read_parquet(os.path.join(folder, "athlete_entries.parquet")).drop_duplicates()
    out = q.athlete_careers(spark, folder).toPandas().set_index("athlete_id").sort_index()
    groups = rows.groupby("athlete_id")
    assert (out["entries"] == groups.size()).all()
    assert (out["games"] == groups["games"].nunique()).all()
    assert (out["first_year"] == groups["year"].min()).all() and (out["last_year"] == groups["year"].max()).all()
    won = rows[rows["medal"].isin(["Gold", "Silver", "Bronze"])].groupby("athlete_id").size()
    assert (out["medals"] == won.reindex(out.index, fill_value=0)).all()


def test_careers_move_the_entries_once(spark, capsys):
    # Made-up entries: repeated rows, a second name, and rows without games, medal, name or athlete.
    def entry(athlete, name, games, year, event, medal):
        return (athlete, name, "F", None, "Aria", "ARI", games, year, "Summer", "Port", "Rowing", event, medal)

    pairs = entry(1, "Bo", "1988 Summer", 1988, "Pairs", "Gold")
    rows = [
        pairs,
        pairs,
        entry(1, "Bo", "1988 Summer", 1988, "Fours", "Gold"),
        entry(1, "Al", "1992 Summer", 1992, "Pairs", "gold"),
        entry(1, None, None, None, "Pairs", None),
        entry(2, None, None, None, "Pairs", "NA"),
        entry(None, "Cy", "1988 Summer", 1988, "Pairs", "Bronze"),
        entry(None, "Cy", "1988 Summer", 1988, "Pairs", "Bronze"),
    ]
    out = people.athlete_careers(spark.createDataFrame(rows, ATHLETE_ENTRIES_SCHEMA))
    capsys.readouterr()
    out.explain()
    # One move of the entries, one of the counts per athlete.
    assert capsys.readouterr().out.count("Exchange ") == 2
    assert sorted(map(tuple, out.collect()), key=repr) == [
        (1, "Al", 4, 2, 1988, 1992, 2, 0, 0, 2),
        (2, None, 1, 0, None, None, 0, 0, 0, 0),
        (None, "Cy", 1, 1, 1988, 1988, 0, 0, 1, 1),
    ]


def test_delegations_keep_every_country(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = q.delegation_report_by_entries(spark, folder).toPandas()
    sizes = q.delegation_sizes_by_entries(spark, folder).toPandas().dropna(subset="country")
    medals = q.medal_table(spark, folder).toPandas().dropna(subset="country").set_index("country")
    assert set(out["country"]) == set(sizes["country"]) and out["country"].is_unique
    assert (out["medals"] <= out["total_entries"]).all()
    assert out["medals"].sum() == medals["medals"].sum()
    assert sorted(out["position"]) == list(range(1, len(out) + 1))
