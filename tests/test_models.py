"""Host effect, cohort shares, trend bands and the odds model on small tables."""

from __future__ import annotations

import math

import pytest

from podium.operators.logistic import logistic_odds
from podium.operators.stats import trend_bands
from podium.plans import exploration, reports


def test_host_effect(spark):
    # Made-up entries: Aria hosts 1900 and 1908, Bora 1904; 1912 has no known host.
    rows = [
        *[("1900 Summer", "ARI", "Gold")] * 5,
        ("1900 Summer", "BOR", "Gold"),
        ("1904 Summer", "ARI", None),
        ("1904 Summer", "BOR", "NA"),
        ("1908 Summer", "BOR", "Silver"),
        *[("1912 Summer", "ARX", "Bronze")] * 3,
        ("1900 Winter", "ARI", "Gold"),
        ("1916 Summer", "???", "Gold"),
    ]
    entries = spark.createDataFrame([(g, g[5:], n, m) for g, n, m in rows], "games string, season string, noc string, medal string")
    codes = spark.createDataFrame([("ARI", "Aria"), ("ARX", "Aria"), ("BOR", "Bora"), ("NIX", None)], "noc string, country string")
    hosts = [("1900 Summer", "ARI"), ("1904 Summer", "BOR"), ("1908 Summer", "ARX"), ("1912 Summer", None), ("1916 Summer", "NIX"), ("1940 Summer", "ARI")]
    got = reports.host_effect(entries, codes, spark.createDataFrame(hosts, "games string, noc string"))
    assert sorted(map(tuple, got.collect())) == [
        ("1900 Summer", "Summer", "Aria", 5, 2, 1.5, 3.5),
        ("1904 Summer", "Summer", "Bora", 0, 2, 1.0, -1.0),
        ("1908 Summer", "Summer", "Aria", 0, 2, 1.5, -1.5),
    ]


def test_cohort_shares_add_up(spark):
    # Made-up enriched rows; only complete Athletics rows take part in the third test.
    rows = [
        ("Aria", "NORTHERN AFRICA", "Athletics", "Run", "Gold"),
        ("Aria", "NORTHERN AFRICA", "Athletics", "Run", None),
        ("Bora", "WESTERN EUROPE", "Athletics", "Run", None),
        ("Cyra", "ASIA (EX. NEAR EAST)", "Rowing", "Pairs", "Silver"),
        (None, None, "Athletics", "Run", None),
    ]
    enriched = spark.createDataFrame(rows, "country string, world_region string, sport string, event string, medal string")
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in exploration.cohort_outcome_shares(enriched).collect()}
    assert got["africa_athletics", "DidNotWinMedals", True] == pytest.approx((1, 2 / 3, 1 / 2, 1 / 2, 1 / 3))
    assert got["africa_athletics", "Gold", False] == pytest.approx((0, 1 / 3, 0, 0, 0))
    assert got["africa", "Gold", True] == pytest.approx((1, 1 / 5, 1, 1 / 2, 1 / 5))
    for test in ("asia", "africa", "africa_athletics"):
        assert math.isclose(sum(v[-1] for k, v in got.items() if k[0] == test), 1)


def test_trend_bands(spark):
    # Sums by hand: mean x 2, Sxx 2, slope 1.5, residual sum 1/6; t at one degree of freedom is 12.7062.
    points = spark.createDataFrame([(1, 1, 7), (2, 3, 7), (3, 4, None), (None, 9, 7)], "x int, y int, flat int")
    got = trend_bands(points, [("x", "y"), ("flat", "y")], points=3).collect()
    line = [r for r in got if r["x"] == "x"]
    assert [r["x_value"] for r in line] == [1, 2, 3]
    assert [r["fitted"] for r in line] == pytest.approx([7 / 6, 8 / 3, 25 / 6])
    assert line[1]["upper"] - line[1]["fitted"] == pytest.approx(12.7062047 * math.sqrt(1 / 6 / 3), rel=1e-6)
    assert [(r["x_value"], r["fitted"], r["lower"]) for r in got if r["x"] == "flat"] == [(7, None, None)] * 3
    assert not trend_bands(points.where("y > 9"), [("x", "y")]).collect()


def test_odds_of_a_two_by_two_table(spark):
    # With one indicator the maximum is known: log odds per group, errors from the four counts.
    counts = {(0, True): 20, (0, False): 80, (1, True): 30, (1, False): 20}
    rows = [(x, won) for (x, won), n in counts.items() for _ in range(n)]
    got = logistic_odds(spark.createDataFrame(rows, "x int, won boolean"), "won", ["x"]).collect()
    assert [(r["term"], r["n"]) for r in got] == [("intercept", 150), ("x", 150)]
    assert got[0]["estimate"] == pytest.approx(math.log(20 / 80), rel=1e-9)
    assert got[1]["odds_ratio"] == pytest.approx(30 / 20 / (20 / 80), rel=1e-9)
    assert got[1]["std_error"] == pytest.approx(math.sqrt(sum(1 / n for n in counts.values())), rel=1e-9)


@pytest.mark.parametrize("rows", [
    [],
    [(0, False), (0, False), (1, True)],  # x tells the winners apart
    [(0, False), (0, True), (1, True)],  # and here on one side only
    [(1, False), (1, True)],  # x is constant
    [(0, False), (1, False)],  # nobody wins
])
def test_odds_without_a_finite_maximum_are_null(spark, rows):
    got = logistic_odds(spark.createDataFrame(rows, "x int, won boolean"), "won", ["x"]).collect()
    assert [tuple(r)[1:] for r in got] == [(len(rows), None, None, None, None, None)] * 2
