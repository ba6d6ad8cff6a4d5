"""Statistical operators against known answers, independent implementations
and hand-made edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from podium.functions import distributions as D
from podium.operators import stats, summaries


def cells_frame(spark, table):
    """Rows (row label, column label) repeated by the counts of ``table``."""
    rows = []
    for i, counts in enumerate(table):
        for j, n in enumerate(counts):
            rows.extend([(f"r{i}", f"c{j}")] * n)
    return spark.createDataFrame(rows, "a string, b string")


def test_chi_square_four_by_two(spark):
    df = cells_frame(spark, [[10, 20], [20, 20], [30, 10], [40, 50]])
    row = stats.chi_square_test(df, "a", "b").collect()[0]
    assert row["n"] == 200
    assert row["dof"] == 3
    assert row["chi2"] == pytest.approx(14.444444, rel=1e-6)
    assert row["p_value"] == pytest.approx(0.002358567, rel=1e-6)
    assert row["reject"] is True


def test_chi_square_matches_mllib_without_correction(spark):
    table = [[12, 7, 3], [5, 9, 14], [8, 8, 2]]
    df = cells_frame(spark, table)
    mine = stats.chi_square_test(df, "a", "b", correction=False).collect()[0]
    points = []
    for i, counts in enumerate(table):
        for j, n in enumerate(counts):
            points.extend([(float(i), Vectors.dense([float(j)]))] * n)
    ml = ChiSquareTest.test(spark.createDataFrame(points, ["label", "features"]), "features", "label").head()
    assert mine["chi2"] == pytest.approx(ml.statistics[0], rel=1e-9)
    assert mine["p_value"] == pytest.approx(ml.pValues[0], rel=1e-9)
    assert mine["dof"] == ml.degreesOfFreedom[0]


def test_chi_square_two_by_two_yates(spark):
    df = cells_frame(spark, [[10, 20], [30, 40]])
    plain = stats.chi_square_test(df, "a", "b", correction=False).collect()[0]
    assert plain["chi2"] == pytest.approx(0.793651, rel=1e-5)
    assert plain["p_value"] == pytest.approx(0.372998, rel=1e-5)
    cells = {(r["a"], r["b"]): r for r in stats.chi_square_cells(df, "a", "b").collect()}
    assert cells[("r0", "c0")]["expected"] == pytest.approx(12.0)
    assert cells[("r1", "c1")]["expected"] == pytest.approx(42.0)
    assert cells[("r0", "c0")]["chi2"] == pytest.approx(0.446429, rel=1e-5)
    assert cells[("r0", "c0")]["p_value"] == pytest.approx(0.504036, rel=1e-5)


def test_chi_square_empty_cell_and_single_column(spark):
    # A table with an empty cell: the zero cell is present and contributes.
    df = cells_frame(spark, [[10, 0], [5, 5]])
    cells = {(r["a"], r["b"]): r for r in stats.chi_square_cells(df, "a", "b").collect()}
    assert cells[("r0", "c1")]["observed"] == 0
    assert cells[("r0", "c1")]["expected"] == pytest.approx(10 * 5 / 20)
    # A single column: no degree of freedom, statistic 0, p-value 1.
    one = stats.chi_square_test(cells_frame(spark, [[4], [6]]), "a", "b").collect()[0]
    assert (one["dof"], one["chi2"], one["p_value"], one["reject"]) == (0, 0.0, 1.0, False)


def test_chi_square_fixed_levels_with_empty_row(spark):
    # Only one of the two listed row levels occurs: the table degenerates.
    df = spark.createDataFrame([("F", True), ("F", False), ("F", False)], "sex string, won boolean")
    cells = stats.chi_square_cells(df, "sex", "won", row_levels=["F", "M"], col_levels=[False, True]).collect()
    assert len(cells) == 4
    assert {r["dof"] for r in cells} == {0}
    assert {r["p_value"] for r in cells} == {1.0}


def test_chi_square_by_group_is_independent_per_group(spark):
    a = cells_frame(spark, [[10, 20], [20, 20], [30, 10], [40, 50]]).withColumn("g", F.lit("x"))
    b = cells_frame(spark, [[4], [6]]).withColumn("g", F.lit("y"))
    rows = {r["g"]: r for r in stats.chi_square_test(a.unionByName(b), "a", "b", ["g"]).collect()}
    assert rows["x"]["chi2"] == pytest.approx(14.444444, rel=1e-6)
    assert rows["y"]["dof"] == 0


@pytest.fixture()
def line_points(spark):
    # x = 1..5, y = 2, 4, 5, 4, 5, plus rows with a missing value.
    rows = [(1.0, 2.0, "a"), (2.0, 4.0, "b"), (3.0, 5.0, "c"), (4.0, 4.0, "d"), (5.0, 5.0, "e"),
            (None, 3.0, "f"), (6.0, None, "g")]
    return spark.createDataFrame(rows, "x double, y double, k string")


def test_fit_lines_known_answer(line_points):
    row = stats.fit_lines(line_points, [("x", "y")]).collect()[0]
    assert row["n"] == 5
    assert row["slope"] == pytest.approx(0.6)
    assert row["intercept"] == pytest.approx(2.2)
    assert row["r2"] == pytest.approx(0.6)


def test_log_fit_known_answer(line_points):
    row = stats.fit_lines(line_points, [("x", "y")], log_x=True).collect()[0]
    assert row["slope"] == pytest.approx(1.676304, rel=1e-6)
    assert row["intercept"] == pytest.approx(2.394942, rel=1e-6)


def test_fit_lines_degenerate(spark):
    flat_x = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    row = stats.fit_lines(flat_x, [("x", "y")]).collect()[0]
    assert row["n"] == 2 and row["slope"] is None and row["r2"] is None
    flat_y = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "x double, y double")
    row = stats.fit_lines(flat_y, [("x", "y")]).collect()[0]
    assert row["slope"] == 0.0 and row["r2"] is None
    zero_x = spark.createDataFrame([(0.0, 2.0), (1.0, 2.5), (2.0, 3.0)], "x double, y double")
    assert stats.fit_lines(zero_x, [("x", "y")], log_x=True).collect()[0]["n"] == 2


def test_fit_lines_large_x_is_stable(spark):
    rows = [(1e13 + i * 1e9, 3.0 + 2e-9 * i * 1e9) for i in range(10)]
    row = stats.fit_lines(spark.createDataFrame(rows, "x double, y double"), [("x", "y")]).collect()[0]
    assert row["slope"] == pytest.approx(2e-9, rel=1e-6)


def test_ols_coefficients_known_answer(line_points):
    rows = {r["term"]: r for r in stats.ols_coefficients(line_points, "y", "x").collect()}
    slope, icpt = rows["x"], rows["Intercept"]
    assert slope["std_error"] == pytest.approx(0.282843, rel=1e-5)
    assert slope["t_value"] == pytest.approx(2.121320, rel=1e-6)
    assert slope["p_value"] == pytest.approx(0.124027, rel=1e-5)
    assert icpt["std_error"] == pytest.approx(0.938083, rel=1e-6)
    assert icpt["t_value"] == pytest.approx(2.345208, rel=1e-6)
    assert icpt["p_value"] == pytest.approx(0.100743, rel=1e-5)
    t3 = 3.182446305284263
    assert slope["ci_low"] == pytest.approx(0.6 - t3 * 0.2828427, rel=1e-6)
    assert icpt["ci_high"] == pytest.approx(2.2 + t3 * 0.9380832, rel=1e-6)


def test_ols_coefficients_match_mllib(spark):
    rng = np.random.default_rng(7)
    xs = rng.uniform(0, 50, 40)
    ys = 3.0 + 0.7 * xs + rng.normal(0, 4, 40)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    mine = {r["term"]: r for r in stats.ols_coefficients(df, "y", "x").collect()}
    ml_input = df.select(F.col("y").alias("label"), F.array("x").alias("a"))
    from pyspark.ml.functions import array_to_vector

    model = LinearRegression(solver="normal").fit(ml_input.select("label", array_to_vector("a").alias("features")))
    s = model.summary
    assert mine["x"]["estimate"] == pytest.approx(model.coefficients[0], rel=1e-9)
    assert mine["x"]["std_error"] == pytest.approx(s.coefficientStandardErrors[0], rel=1e-6)
    assert mine["x"]["p_value"] == pytest.approx(s.pValues[0], rel=1e-4, abs=1e-12)
    assert mine["Intercept"]["t_value"] == pytest.approx(s.tValues[1], rel=1e-6)


def test_ols_summary_known_answer(line_points):
    row = stats.ols_summary(line_points, "y", "x").collect()[0]
    assert row["n"] == 5 and row["df_model"] == 1 and row["df_resid"] == 3
    assert row["r2"] == pytest.approx(0.6)
    assert row["adj_r2"] == pytest.approx(0.466667, rel=1e-5)
    assert row["f_value"] == pytest.approx(4.5)
    assert row["f_p_value"] == pytest.approx(0.124027, rel=1e-5)
    assert row["log_likelihood"] == pytest.approx(-5.259770, rel=1e-6)
    assert row["aic"] == pytest.approx(14.519539, rel=1e-6)
    assert row["bic"] == pytest.approx(13.738415, rel=1e-6)


def test_ols_diagnostics_known_answer(line_points):
    row = stats.ols_diagnostics(line_points, "y", "x", order_by="x").collect()[0]
    assert row["skew"] == pytest.approx(0.288675, rel=1e-5)
    assert row["kurtosis"] == pytest.approx(1.45, rel=1e-6)
    assert row["jarque_bera"] == pytest.approx(0.569965, rel=1e-5)
    assert row["jb_p"] == pytest.approx(0.752027, rel=1e-5)
    assert row["durbin_watson"] == pytest.approx(2.016667, rel=1e-5)
    assert row["cond_no"] == pytest.approx(8.365746, rel=1e-6)
    assert row["omnibus"] is None


def _omnibus_direct(e):
    """D'Agostino-Pearson K2 written out directly from the published formulas."""
    n = len(e)
    d = e - e.mean()
    m2, m3, m4 = (d**2).mean(), (d**3).mean(), (d**4).mean()
    b1, b2 = m3 / m2**1.5, m4 / m2**2
    y = b1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    zs = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    mean = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (b2 - mean) / math.sqrt(var)
    rb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / rb1 * (2.0 / rb1 + math.sqrt(1 + 4.0 / rb1**2))
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    t2 = math.copysign(abs((1 - 2.0 / a) / denom) ** (1 / 3.0), denom)
    zk = (1 - 2 / (9.0 * a) - t2) / math.sqrt(2 / (9.0 * a))
    return zs * zs + zk * zk


def test_ols_diagnostics_omnibus_and_order(spark):
    rng = np.random.default_rng(3)
    xs = np.arange(30, dtype=float)
    ys = 1.0 + 0.5 * xs + rng.standard_t(4, 30)
    keys = [f"k{i:02d}" for i in range(30)]
    df = spark.createDataFrame([(k, float(a), float(b)) for k, a, b in zip(keys, xs, ys)], "k string, x double, y double")
    row = stats.ols_diagnostics(df, "y", "x", order_by="k").collect()[0]
    b, a = np.polyfit(xs, ys, 1)
    e = ys - a - b * xs
    assert row["omnibus"] == pytest.approx(_omnibus_direct(e), rel=1e-6)
    assert row["omnibus_p"] == pytest.approx(math.exp(-row["omnibus"] / 2), rel=1e-12)
    assert row["durbin_watson"] == pytest.approx(float(np.sum(np.diff(e) ** 2) / np.sum(e**2)), rel=1e-9)


def test_regression_band_known_answer(line_points):
    rows = stats.regression_band(line_points, "x", ["y"], 1.0, 5.0, points=5).orderBy("k").collect()
    assert [r["x"] for r in rows] == [1.0, 2.0, 3.0, 4.0, 5.0]
    mid = rows[2]
    s = math.sqrt(2.4 / 3)
    half = 3.182446305284263 * s * math.sqrt(1 / 5)
    assert mid["fitted"] == pytest.approx(4.0)
    assert mid["lower"] == pytest.approx(4.0 - half, rel=1e-9)
    assert mid["upper"] == pytest.approx(4.0 + half, rel=1e-9)


def test_histogram_known_answer(line_points):
    rows = summaries.histogram(line_points.where("y is not null and x is not null"), ["x"]).orderBy("bin").collect()
    assert [(r["lower"], r["upper"]) for r in rows] == [(1.0, 2.0), (2.0, 3.0), (3.0, 4.0), (4.0, 5.0)]
    assert [r["count"] for r in rows] == [1, 1, 1, 2]


def test_histogram_matches_numpy_and_constant(spark):
    rng = np.random.default_rng(11)
    values = rng.lognormal(3, 1, 500)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    rows = summaries.histogram(df, ["v"]).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins="auto")
    assert [r["count"] for r in rows] == counts.tolist()
    assert [r["lower"] for r in rows] == pytest.approx(edges[:-1].tolist(), rel=1e-12)
    const = summaries.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), ["v"]).collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in const] == [(1.5, 2.5, 2)]


def test_kernel_density_known_answer(line_points):
    rows = summaries.kernel_density(line_points.where("x < 6"), ["x"], points=5).orderBy("j").collect()
    at3 = rows[2]
    assert at3["x"] == pytest.approx(3.0)
    assert at3["density"] == pytest.approx(0.195149, rel=1e-5)
    flat = summaries.kernel_density(line_points.withColumn("c", F.lit(1.0)), ["c"]).collect()
    assert flat == []


def test_mean_interval(spark):
    rows = [(2000, 1), (2000, 0), (2000, 1), (2000, 1), (2004, 1), (2008, 1), (2008, 1)]
    df = spark.createDataFrame(rows, "year int, v int")
    got = {r["year"]: r for r in summaries.mean_interval(df, "year", "v").collect()}
    x = np.array([1, 0, 1, 1], dtype=float)
    half = 3.182446305284263 * x.std(ddof=1) / math.sqrt(4)
    assert got[2000]["ci_low"] == pytest.approx(0.75 - half, rel=1e-9)
    assert got[2004]["ci_low"] is None and got[2004]["ci_high"] is None
    assert got[2008]["ci_low"] == got[2008]["ci_high"] == 1.0


def test_bootstrap_interval_is_seeded_and_partition_free(spark):
    rows = [(y, int(i % 3 == 0)) for y in (1990, 1994) for i in range(300)]
    df = spark.createDataFrame(rows, "year int, f int")
    one = {r["year"]: r for r in summaries.bootstrap_share_interval(df.coalesce(1), "year", "f").collect()}
    many = {r["year"]: r for r in summaries.bootstrap_share_interval(df.repartition(7), "year", "f").collect()}
    assert one == many
    for r in one.values():
        se = math.sqrt(r["share"] * (1 - r["share"]) / r["n"])
        slack = 0.2 * se + 1 / r["n"]
        assert r["ci_low"] <= r["share"] <= r["ci_high"]
        assert abs(r["ci_low"] - (r["share"] - 1.96 * se)) <= slack
        assert abs(r["ci_high"] - (r["share"] + 1.96 * se)) <= slack


def test_shares_sum_to_one(spark):
    rows = [("A", True), ("A", False), ("A", False), ("B", True), ("C", False)]
    out = summaries.shares(spark.createDataFrame(rows, "r string, w boolean"), "r", "w").collect()
    assert sum(r["joint_share"] for r in out) == pytest.approx(1.0)
    for region in "ABC":
        assert sum(r["won_share_in_region"] for r in out if r["r"] == region) == pytest.approx(1.0)


@pytest.mark.parametrize(
    "df,expected",
    [(1, 12.706204736174707), (2, 4.302652729749464), (3, 3.182446305284263), (10, 2.228138851986274),
     (150, 1.975905330896619), (201, 1.971836506777), (1000, 1.962339080826), (100000, 1.959987707535)],
)
def test_t_quantile(spark, df, expected):
    got = spark.range(1).select(D.t_quantile(0.975, float(df)).alias("q")).collect()[0]["q"]
    assert got == pytest.approx(expected, rel=1e-9)


def test_tail_probabilities(spark):
    row = spark.range(1).select(
        D.chi2_sf(1000.0, 3).alias("far"),
        D.chi2_sf(0.0, 3).alias("zero"),
        D.t_sf_two_sided(0.0, 5).alias("t0"),
        D.t_sf_two_sided(40.0, 120).alias("t40"),
        D.f_sf(4.5, 1, 3).alias("f"),
    ).collect()[0]
    assert row["far"] == pytest.approx(1.7994208765314e-216, rel=1e-9)
    assert row["zero"] == 1.0 and row["t0"] == 1.0
    assert row["t40"] == pytest.approx(3.1336483986164e-71, rel=1e-9)
    assert row["f"] == pytest.approx(0.124027, rel=1e-5)


def test_group_sum_and_count_null_keys(spark):
    rows = [("A", "x", 1), ("A", "x", None), ("A", None, 2), (None, "y", 5), ("B", "y", None)]
    df = spark.createDataFrame(rows, "k string, s string, v int")
    sums = {r["k"]: r["v"] for r in summaries.group_sum(df, ["k"], "v").collect()}
    assert sums == {"A": 3, "B": 0}
    pairs = {(r["k"], r["s"]): r["total"] for r in summaries.group_sum(df, ["k", "s"], "v", "total").collect()}
    assert pairs == {("A", "x"): 1, ("B", "y"): 0}
    kept = summaries.group_sum(df, ["k"], "v", drop_null_keys=False).collect()
    assert {r["k"] for r in kept} == {"A", "B", None}
    counts = {r["k"]: r["n"] for r in summaries.group_count(df, ["k"], drop_null_keys=True).collect()}
    assert counts == {"A": 3, "B": 1}


@pytest.mark.parametrize("df", [10, 10_000, 1_000_000])
def test_chi_square_tail_at_the_median(spark, df):
    from podium.functions.distributions import gamma_q_sql

    median = df * (1 - 2 / (9 * df)) ** 3
    tail = spark.range(1).selectExpr(f"{gamma_q_sql(df / 2, median / 2)} AS q").first()["q"]
    assert tail == pytest.approx(0.5, abs=1e-3)


def test_f_tail_with_very_many_degrees_of_freedom(spark):
    from podium.functions.distributions import f_sf

    # With as many on both sides, the median is 1.
    for dof in (10.0, 1e4, 1e6, 1e8):
        assert spark.range(1).select(f_sf("1.0D", dof, dof)).first()[0] == pytest.approx(0.5, abs=1e-6)
