"""Operators for fact-sized columns against direct computations in numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.operators import ordering, stats, summaries


@pytest.fixture(scope="module")
def values() -> np.ndarray:
    return np.random.default_rng(7).lognormal(3, 0.5, 20_000).round(1)


@pytest.fixture(scope="module")
def column(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "v double").repartition(9)


@pytest.fixture()
def many_parts(spark):
    """Keep small sorted tables in several parts."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_numbers_follow_the_order_across_parts(spark, many_parts):
    rows = spark.range(1000).select((F.col("id") * 7 % 250).alias("a"), "id").repartition(6)
    out = ordering.number_rows(rows, [F.desc("a"), "id"], "n").orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(1, 1001))
    assert [(r["a"], r["id"]) for r in out] == sorted(((i * 7 % 250, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))
    assert ordering.number_rows(rows.limit(0), ["a"]).count() == 0


def test_neighbours_meet_across_parts_and_groups(spark, many_parts):
    rng = np.random.default_rng(1)
    rows = [(["a", "b", None][i % 3], i, float(rng.normal())) for i in range(900)] + [("one", 0, 5.0)]
    df = spark.createDataFrame(rows, "g string, i long, v double").repartition(5)
    parts = ordering.sorted_parts(df, ["g", "i"])
    assert parts.select("_part").distinct().count() > 1
    got = {r["g"]: r["changes"] for r in ordering.squared_changes(parts, "v", ["g"]).collect()}
    for g in ("a", "b", None, "one"):
        own = np.array([v for k, _, v in rows if k == g])
        assert got[g] == pytest.approx((np.diff(own) ** 2).sum())


def test_diagnostics_per_group(spark, many_parts):
    rng = np.random.default_rng(2)
    rows = [(["a", None][i % 2], i, float(i), float(i + rng.normal())) for i in range(400)]
    out = stats.ols_diagnostics(spark.createDataFrame(rows, "g string, i long, x double, y double").repartition(4), "y", "x", "i", ["g"])
    for r in out.collect():
        x, y = np.array([row[2:] for row in rows if row[0] == r["g"]]).T
        b, a = np.polyfit(x, y, 1)
        e = y - a - b * x
        assert r["n"] == 200 and r["durbin_watson"] == pytest.approx((np.diff(e) ** 2).sum() / (e**2).sum())


def test_histogram_with_sketched_quartiles(column, values):
    rows = summaries.histogram(column, ["v"], accuracy=1000).orderBy("bin").collect()
    exact = summaries.histogram(column, ["v"]).count()
    assert abs(len(rows) - exact) <= max(2, exact // 50)
    edges = [r["lower"] for r in rows] + [rows[-1]["upper"]]
    assert [r["count"] for r in rows] == np.histogram(values, edges)[0].tolist()


@pytest.mark.parametrize("nodes", [4, 32])
def test_binned_density_keeps_its_error_bound(column, values, nodes):
    rows = summaries.kernel_density(column, ["v"], 50, per_bandwidth=nodes).orderBy("j").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    z = (np.array([r["x"] for r in rows])[:, None] - values[None, :]) / h
    direct = np.exp(-0.5 * z * z).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert len(rows) == 50
    assert np.abs(np.array([r["density"] for r in rows]) - direct).max() <= 0.05 / (nodes**2 * h)


def test_poisson_bootstrap_agrees_with_resampling(spark):
    rng = np.random.default_rng(4)
    groups = {"a": rng.normal(20, 5, 400).round(), "b": rng.exponential(3, 150), None: np.array([4.0, 4.0, 4.0])}
    rows = [(k, float(v)) for k, own in groups.items() for v in own] + [("a", None), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = {r["k"]: r for r in summaries.bootstrap_mean_interval(df.repartition(5), "k", "v").collect()}
    again = {r["k"]: r for r in summaries.bootstrap_mean_interval(df.coalesce(1), "k", "v").collect()}
    assert set(out) == {"a", "b", None}
    for k, own in groups.items():
        means = own[rng.integers(0, len(own), (4000, len(own)))].mean(axis=1)
        low, high = np.percentile(means, [2.5, 97.5])
        slack = 0.2 * own.std() / np.sqrt(len(own)) + 1e-9
        assert out[k]["n"] == len(own) and out[k]["mean"] == pytest.approx(own.mean())
        assert abs(out[k]["ci_low"] - low) <= slack and abs(out[k]["ci_high"] - high) <= slack
        assert again[k]["ci_low"] == pytest.approx(out[k]["ci_low"], rel=1e-12)
