"""Published tables, the whole study, name proposals and ages."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from podium import queries as q
from podium.sources import published

SETS = ("sf0.001", "odd")


def test_versions_replace_each_other(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, scratch_dir)
    results = [published.publish(spark.range(n), scratch_dir) for n in (1, 2, 3, 4)]
    assert [r.count() for r in results[1:]] == [2, 3, 4]
    assert published.read_published(spark.newSession(), scratch_dir).count() == 4
    assert len(os.listdir(f"{scratch_dir}/tables")) == published.KEPT_VERSIONS


def test_a_failed_run_keeps_the_version_before(spark, scratch_dir):
    published.publish(spark.range(5), scratch_dir)
    with pytest.raises(Exception, match="made up"):
        published.publish(spark.range(9).selectExpr("raise_error('made up') AS id"), scratch_dir)
    assert published.read_published(spark, scratch_dir).count() == 5


@pytest.mark.parametrize("table_set", SETS)
def test_study_equals_the_single_analyses(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    study = q.notebook_study(spark, folder).toPandas()
    assert q.published_entries(spark, folder).count() == spark.read.parquet(f"{folder}/athlete_entries.parquet").count()
    assert study["analysis"].nunique() >= 13
    for name, keys, value in [
        ("medals_by_country_season", ["country", "season"], "medals"),
        ("win_share_in_events", ["world_region", "won"], "won_share_in_region"),
        ("female_share_by_year", ["year"], "share"),
        ("gdp_on_female_entries", ["term"], "estimate"),
    ]:
        own = study[study["analysis"] == name]
        single = {tuple(str(r[k]).lower() for k in keys): r[value] for r in getattr(q, name)(spark, folder).collect()}
        got = {tuple(str(r[f"key_{i}"]).lower() for i in range(1, len(keys) + 1)): r["value"] for _, r in own.iterrows()}
        assert got.keys() == single.keys()
        assert all(got[k] == pytest.approx(single[k], nan_ok=True) for k in got if single[k] is not None)


def pieces(text: str) -> set[str]:
    padded = "  " + text.lower()
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


@pytest.mark.parametrize("table_set", SETS)
def test_proposals_equal_a_comparison_of_all_names(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    read = lambda name: pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    known = {r["country"] for r in q.clean_profiles(spark, folder).collect() if r["country"] is not None}
    codes, aliases = read("noc_codes"), read("country_aliases")
    codes["name"] = codes["region"].str.strip()
    rules = set(zip(aliases["alias"].str.strip(), aliases["country"].str.strip()))
    rows = read("athlete_entries")["noc"].value_counts()
    want = []
    for name, own in codes[codes["name"].notna() & ~codes["name"].isin(["", "NA", *known])].groupby("name"):
        a = pieces(name)
        scored = [(len(a & pieces(c)), pieces(c), c) for c in known]
        order = sorted((-n / min(len(a), len(b)), -n / len(a | b), c) for n, b, c in scored if n)
        for rank, (score, _, c) in enumerate(order[:3], 1):
            want.append((name, rank, c, round(-score, 9), int(rows.reindex(own["noc"]).fillna(0).sum()), (name, c) in rules))
    got = [(r["name"], r["rank"], r["candidate"], round(r["score"], 9), r["entries"], r["accepted"]) for r in q.alias_proposals(spark, folder).collect()]
    assert sorted(got) == sorted(want) and any(r[5] for r in want)


@pytest.mark.parametrize("table_set", SETS)
def test_age_profiles(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    rows = pd.read_parquet(os.path.join(folder, "athlete_entries.parquet"))
    rows["won"] = rows["medal"].isin(["Gold", "Silver", "Bronze"])
    want = {k: own["age"] for k, own in rows.groupby(["sport", "sex", "won"], dropna=False)}
    out = q.age_profiles(spark, folder).collect()
    assert len(out) == len(want)
    for r in out:
        own = want[(r["sport"], r["sex"], r["won"])] if None not in r[:3] else None
        if own is None:
            continue
        known = own.dropna()
        assert (r["n"], r["known"]) == (len(own), len(known))
        if len(known):
            assert [r["q1"], r["median"], r["q3"]] == pytest.approx(np.percentile(known, [25, 50, 75]).tolist())
            assert (r["youngest"], r["oldest"], r["mean_age"]) == (known.min(), known.max(), pytest.approx(known.mean()))
        else:
            assert r["q1"] is None and r["youngest"] is None and r["mean_age"] is None


def test_ranking_covers_all_athletes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = q.athlete_ranking(spark, folder).orderBy("position").toPandas()
    assert out["position"].tolist() == list(range(1, q.athlete_careers(spark, folder).count() + 1))
    medals = list(zip(-out["gold"], -out["silver"], -out["bronze"], out["entries"], out["athlete_id"]))
    assert medals == sorted(medals)


def test_age_curves(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ages = pd.read_parquet(os.path.join(folder, "athlete_entries.parquet"))["age"].dropna()
    bins = q.age_histogram(spark, folder).toPandas()
    assert bins[bins["variable"] == "age"]["count"].sum() == len(ages)
    assert q.age_density(spark, folder).count() == 400
    assert q.mean_age_by_year(spark, folder).where("ci_low > mean or ci_high < mean").count() == 0
