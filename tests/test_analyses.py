"""Analyses without a SQL statement, checked against pandas computations
over the same tables (and bounds for the approximate ones)."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from podium import queries as q

MEDALS = ("Gold", "Silver", "Bronze")
AFRICA = ("NORTHERN AFRICA", "SUB-SAHARAN AFRICA")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path


@pytest.fixture(scope="module")
def enriched_pd(spark, folder):
    return q._enriched(spark, folder).toPandas()


def _expected_cells(frame, row, col):
    ct = pd.crosstab(frame[row], frame[col])
    n = ct.values.sum()
    exp = np.outer(ct.sum(axis=1), ct.sum(axis=0)) / n
    return ct, pd.DataFrame(exp, index=ct.index, columns=ct.columns)


@pytest.mark.parametrize("name,labels", [("cohort_test_asia", ("ASIA (EX. NEAR EAST)",)), ("cohort_test_africa", AFRICA)])
def test_cohort_cells_match_pandas(spark, folder, enriched_pd, name, labels):
    frame = pd.DataFrame(
        {
            "outcome": enriched_pd["medal"].where(enriched_pd["medal"].isin(MEDALS), "DidNotWinMedals"),
            "in_cohort": enriched_pd["world_region"].isin(labels),
        }
    )
    ct, exp = _expected_cells(frame, "outcome", "in_cohort")
    rows = getattr(q, name)(spark, folder).collect()
    assert len(rows) == ct.size
    chi2 = sum((ct.values - exp.values).ravel() ** 2 / exp.values.ravel())
    for r in rows:
        assert r["observed"] == ct.loc[r["outcome"], r["in_cohort"]]
        assert r["expected"] == pytest.approx(exp.loc[r["outcome"], r["in_cohort"]])
        assert r["dof"] == (ct.shape[0] - 1) * (ct.shape[1] - 1)
        assert r["chi2"] == pytest.approx(chi2)
        assert r["reject"] == (r["p_value"] < 0.05)


def test_cohort_in_sport_rows(spark, folder, enriched_pd):
    e = enriched_pd
    keep = (e["sport"] == "Athletics") & e[["country", "world_region", "sport", "event"]].notna().all(axis=1)
    rows = q.cohort_test_in_sport(spark, folder).collect()
    assert sum(r["observed"] for r in rows) == int(keep.sum())


def test_study_repeats_the_three_tests(spark, folder):
    study = {r["test"]: r for r in q.cohort_association_study(spark, folder).collect()}
    for test, name in [("asia", "cohort_test_asia"), ("africa", "cohort_test_africa"), ("africa_athletics", "cohort_test_in_sport")]:
        cells = getattr(q, name)(spark, folder).collect()
        assert study[test]["n"] == sum(r["observed"] for r in cells)
        assert study[test]["chi2"] == pytest.approx(cells[0]["chi2"])
        assert study[test]["p_value"] == pytest.approx(cells[0]["p_value"])


def test_region_test_and_sport_tests(spark, folder, enriched_pd):
    summary = q.chi_square_test(spark, folder).collect()[0]
    cells = q.expected_counts(spark, folder).collect()
    assert summary["n"] == int(enriched_pd["world_region"].notna().sum())
    chi2 = sum((c["observed"] - c["expected"]) ** 2 / c["expected"] for c in cells)
    assert summary["chi2"] == pytest.approx(chi2)
    by_sport = {r["sport"]: r for r in q.win_association_by_sport(spark, folder).collect()}
    assert by_sport["Athletics"]["chi2"] == pytest.approx(q.cohort_test_in_sport(spark, folder).collect()[0]["chi2"])
    for r in by_sport.values():
        if r["dof"] == 0:
            assert r["chi2"] == 0.0 and r["p_value"] == 1.0


def test_win_by_sex(spark, folder):
    raw = q._entries(spark, folder).toPandas()
    raw = raw[raw["sex"].isin(["F", "M"])]
    ct = pd.crosstab(raw["sex"], raw["medal"].isin(MEDALS))
    n = ct.values.sum()
    exp = np.outer(ct.sum(axis=1), ct.sum(axis=0)) / n
    yates = (np.maximum(np.abs(ct.values - exp) - 0.5, 0) ** 2 / exp).sum()
    rows = q.win_by_sex_test(spark, folder).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["observed"] == ct.loc[r["sex"], r["won"]]
        assert r["chi2"] == pytest.approx(yates)
        assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(yates / 2)), rel=1e-9)


def test_female_share_by_year(spark, folder):
    raw = q._entries(spark, folder).toPandas()
    raw = raw[raw["sex"].isin(["F", "M"])]
    x = (raw["sex"] == "F").astype(float)
    g = x.groupby(raw["year"])
    got = {r["year"]: r for r in q.female_share_by_year(spark, folder).collect()}
    assert set(got) == set(g.groups)
    for year, vals in g:
        r = got[year]
        assert r["n"] == len(vals)
        assert r["share"] == pytest.approx(vals.mean())
        if len(vals) > 1 and vals.std() > 0:
            assert r["ci_high"] - r["share"] == pytest.approx(r["share"] - r["ci_low"])
            assert r["ci_high"] > r["share"]


def test_female_share_bootstrap_bounds(spark, folder):
    for r in q.female_share_bootstrap(spark, folder).collect():
        se = math.sqrt(r["share"] * (1 - r["share"]) / r["n"])
        slack = 0.2 * se + 1 / r["n"]
        lo, hi = max(0.0, r["share"] - 1.96 * se), min(1.0, r["share"] + 1.96 * se)
        assert r["ci_low"] <= r["share"] <= r["ci_high"]
        assert abs(r["ci_low"] - lo) <= slack and abs(r["ci_high"] - hi) <= slack


def test_headcount_is_close_to_exact(spark, folder):
    rows = q.delegation_headcount_approx(spark, folder).toPandas()
    from podium.plans.cleaning import clean_codes
    from podium.sources.tables import read_sources

    s = read_sources(spark, folder)
    exact = (
        s.entries.join(clean_codes(s.codes, s.aliases), "noc")
        .groupBy("country", "games")
        .agg({"athlete_id": "count"})
        .toPandas()
    )
    distinct = (
        s.entries.join(clean_codes(s.codes, s.aliases), "noc")
        .select("country", "games", "athlete_id")
        .distinct()
        .groupBy("country", "games")
        .count()
        .toPandas()
    )
    merged = rows.merge(distinct, on=["country", "games"], how="outer")
    assert len(merged) == len(rows) == len(exact)
    close = (merged["athletes"] - merged["count"]).abs() <= 0.05 * merged["count"]
    assert close.mean() >= 0.95
    assert (merged["athletes"] <= merged["entries"]).all()


def test_gdp_model_tables(spark, folder):
    coef = {r["term"]: r for r in q.gdp_on_female_entries(spark, folder).collect()}
    points = q.female_entries_by_country(spark, folder).toPandas()
    x, y = points["female_entries"].astype(float), points["gdp_per_capita"].astype(float)
    b, a = np.polyfit(x, y, 1)
    assert coef["female_entries"]["estimate"] == pytest.approx(b, rel=1e-9)
    assert coef["Intercept"]["estimate"] == pytest.approx(a, rel=1e-9)
    summary = q.gdp_on_female_entries_summary(spark, folder).collect()[0]
    assert summary["f_p_value"] == pytest.approx(coef["female_entries"]["p_value"], rel=1e-9)
    diag = q.gdp_on_female_entries_diagnostics(spark, folder).collect()[0]
    order = points.sort_values("country")
    e = order["gdp_per_capita"] - a - b * order["female_entries"]
    assert diag["durbin_watson"] == pytest.approx(float((np.diff(e) ** 2).sum() / (e**2).sum()), rel=1e-9)


def test_schema_listing(spark, folder):
    rows = q.schema_listing(spark, folder).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append((r["position"], r["column_name"], r["data_type"]))
    assert by_table["athlete_entries"][0] == (1, "athlete_id", "bigint")
    assert by_table["entry_lines"][3] == (4, "received_at", "timestamp")
    assert len(by_table) == 5
