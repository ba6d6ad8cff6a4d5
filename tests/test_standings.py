"""Standings over time, forecasts, the model with several predictors and the
medal history, on small tables made up for the tests and on the smallest set."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from podium import queries as q
from podium.operators.regression import fit_linear_model
from podium.plans import cleaning, ingest, standings
from podium.plans.history import entry_medal_history, medals_as_of
from podium.sources.published import read_published
from podium.sources.tables import ENTRY_LINES, GAMES_HOSTS, read_sources, read_table
from podium.streaming.standings import start_standings


def test_linear_model_agrees_with_direct_solution(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(5, 2, 300), rng.normal(0, 1e-7, 300)
    # The second column is nearly the first one, the third has a far larger unit.
    x = np.column_stack((a, a + b, rng.normal(1e12, 1e11, 300)))
    y = 3 + x @ [2.0, -1.0, 1e-11] + rng.normal(0, 0.1, 300)
    rows = spark.createDataFrame(np.column_stack((x, y)).tolist(), "a double, b double, c double, y double").repartition(7)
    model = fit_linear_model(rows, "y", ["a", "b", "c"])
    full = np.column_stack((np.ones(300), x / [1, 1, 1e12]))
    best = np.linalg.lstsq(full, y, rcond=1e-13)[0]
    got = np.array(sorted(r[0] for r in rows.select(model.fitted()).collect()))
    assert model.rank == 4 and np.allclose(got, sorted(full @ best), atol=1e-4)
    spread = ((y - full @ best) ** 2).sum() / 296
    assert model.deviation == pytest.approx(spread**0.5, rel=1e-6)
    assert model.errors[3] * 1e12 == pytest.approx((spread * np.linalg.inv(full.T @ full)[3, 3]) ** 0.5, rel=1e-3)


def test_linear_model_with_dependent_and_missing_values(spark):
    rows = [(float(i), 2.0 * i + 1, 1.0 * (i * i % 7), float(i % 3)) for i in range(20)] + [(None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = fit_linear_model(df, "y", ["a", "b", "c"])
    plain = fit_linear_model(df, "y", ["a", "c"])
    assert (model.rows, model.rank, plain.rank) == (20, 3, 3)
    both = df.dropna().select(model.fitted().alias("m"), plain.fitted().alias("p")).collect()
    assert all(r["m"] == pytest.approx(r["p"], abs=1e-9) for r in both)
    table = {r["term"]: r for r in model.coefficients(df).collect()}
    assert table["a"]["estimate"] is None and table["b"]["estimate"] is None
    assert table["c"]["estimate"] == pytest.approx(plain.estimates[2])
    nothing = fit_linear_model(df.limit(0), "y", ["a", "c"])
    assert (nothing.rows, nothing.rank, nothing.deviation) == (0, 0, None)


def test_surplus_sums_to_zero(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = q.medals_beyond_wealth(spark, folder).toPandas()
    report = q.delegation_report_by_entries(spark, folder).where("gdp_total IS NOT NULL").toPandas()
    assert set(out["country"]) == set(report["country"])
    x = report[["avg_delegation", "gdp_per_capita", "gdp_total"]].to_numpy(float)
    x = np.column_stack((np.ones(len(x)), x / x.max(axis=0)))
    best = x @ np.linalg.lstsq(x, report["medals"].to_numpy(float), rcond=None)[0]
    got = out.set_index("country").loc[report["country"], "expected"]
    assert np.allclose(got, best, atol=1e-6) and abs(out["surplus"].sum()) < 1e-6
    assert q.medals_beyond_wealth_coefficients(spark, folder).count() == 4


def test_forecast_knows_only_earlier_years(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    s = read_sources(spark, folder)
    codes = cleaning.clean_codes(s.codes, s.aliases)
    hosts = read_table(spark, folder, GAMES_HOSTS)
    out = standings.medal_forecast(s.entries, codes, hosts).toPandas()
    assert ((out["forecast"] - out["actual"]) ** 2).sum() < ((out["baseline"] - out["actual"]) ** 2).sum()
    assert (out["forecast"] >= 0).all()
    # Everyone wins gold from 2008 on.
    changed = s.entries.withColumn("medal", F.when(F.col("year") >= 2008, "Gold").otherwise(F.col("medal")))
    other = standings.medal_forecast(changed, codes, hosts).toPandas()
    keys = ["year", "season", "country"]
    both = out.merge(other, on=keys, suffixes=("", "_changed"))
    early = both[(both["year"] <= 2008)]
    assert len(early) and np.allclose(early["forecast"], early["forecast_changed"], rtol=1e-9, atol=1e-9)


def test_medal_history_against_a_loop(spark):
    start = datetime(2017, 1, 1)
    medals = {1: ["Gold", "Gold", None, "Gold"], 2: [None], 3: [None, "Bronze", "Bronze"]}
    rows = [(a, "2016 Summer", "E", start + timedelta(days=i), a * 10 + i, m) for a, ms in medals.items() for i, m in enumerate(ms)]
    schema = "athlete_id long, games string, event string, received_at timestamp, line_id long, medal string"
    history = entry_medal_history(spark.createDataFrame(rows[::-1], schema))
    got = {(r["athlete_id"], r["version"]): r for r in history.collect()}
    want = {}
    for athlete, given in medals.items():
        version = 0
        for i, medal in enumerate(given):
            if i == 0 or medal != given[i - 1]:
                version += 1
                want[athlete, version] = [medal, start + timedelta(days=i), 0]
            want[athlete, version][2] += 1
    assert {k: [r["medal"], r["valid_from"], r["deliveries"]] for k, r in got.items()} == want
    for (athlete, version), r in got.items():
        following = want.get((athlete, version + 1))
        assert r["valid_to"] == (following and following[1])
    for day in range(5):
        then = {r["athlete_id"]: r["medal"] for r in medals_as_of(history, start + timedelta(days=day)).collect()}
        assert then == {a: ms[min(day, len(ms) - 1)] for a, ms in medals.items()}


def test_corrections_reach_the_standings_in_any_order(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, folder, ENTRY_LINES)
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    codes = q.clean_codes(spark, folder)
    # Latest lines first, so most corrections are read before what they correct.
    sliced = lines.withColumn("slice", F.ntile(3).over(Window.orderBy(F.desc("received_at"))))
    for number in (1, 2, 3):
        sliced.where(F.col("slice") == number).drop("slice").coalesce(1).write.mode("append").parquet(source)
        start_standings(spark, source, codes, out, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    valid = ingest.ingest(lines)[0].toPandas().sort_values(["received_at", "line_id"])
    last = valid.drop_duplicates(["athlete_id", "games", "event"], keep="last")
    last = last[last["medal"].isin(["Gold", "Silver", "Bronze"])].merge(codes.toPandas(), on="noc")
    want = last.groupby(["games", "country"], dropna=False).size()
    got = read_published(spark, out).toPandas()
    assert len(got) == len(want) and got["medals"].sum() == want.sum()
    known = got.dropna(subset="country").set_index(["games", "country"])["medals"]
    assert (known == want[known.index]).all()
    assert (got["gold"] + got["silver"] + got["bronze"] == got["medals"]).all()
