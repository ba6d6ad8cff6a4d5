"""Exact tests and openings of disciplines against plain Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from fractions import Fraction

import pandas as pd
import pytest

from podium import queries as q
from podium.operators.exact_tests import fisher_p

SETS = ("sf0.001", "odd")


def plain_p(n: int, wins: int, other_n: int, other_wins: int) -> float:
    won = wins + other_wins
    chance = {k: math.comb(n, k) * math.comb(other_n, won - k) for k in range(max(0, won - other_n), min(n, won) + 1)}
    rare = sum(c for c in chance.values() if c * 10**7 <= chance[wins] * (10**7 + 1))
    return float(Fraction(rare, sum(chance.values())))


@pytest.mark.parametrize("table", [(3, 1, 5, 4), (10, 0, 10, 10), (7, 7, 0, 0), (400, 30, 900, 150), (1, 0, 1, 1), (5, 0, 9, 0), (2000, 900, 3000, 1100)])
def test_fisher_equals_all_tables(table):
    assert fisher_p(*table) == pytest.approx(plain_p(*table), rel=1e-8)


def test_very_large_tables():
    assert fisher_p(10**9, 10**8, 10**9, 10**8) == pytest.approx(1.0)
    assert fisher_p(10**9, 2 * 10**8, 10**9, 10**8) == 0.0


@pytest.mark.parametrize("table_set", SETS)
def test_regions_in_events(spark, data_dir, table_set):
    out = q.region_event_tests(spark, os.path.join(data_dir, table_set)).toPandas()
    shares = q.win_share_by_region(spark, os.path.join(data_dir, table_set)).toPandas()
    assert set(out["world_region"]) <= set(shares["world_region"])
    p = sorted(out["p_value"])
    raised = [min(1.0, min(len(p) * x / sum(y <= x for y in p) for x in set(p) if x >= own)) for own in out["p_value"]]
    assert out["p_adjusted"].tolist() == pytest.approx(raised)
    for r in out.itertuples():
        assert r.p_value == pytest.approx(plain_p(r.n, r.wins, r.other_n, r.other_wins), rel=1e-7)
        expected = "none" if r.p_adjusted >= 0.05 else "more" if r.wins / r.n > r.other_wins / r.other_n else "less"
        assert r.verdict == expected


@pytest.mark.parametrize("table_set", SETS)
def test_disciplines(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    years = defaultdict(lambda: defaultdict(list))
    for sport, event, sex, year in pd.read_parquet(os.path.join(folder, "athlete_entries.parquet"))[["sport", "event", "sex", "year"]].itertuples(index=False):
        words = [w for w in event.split(" ") if w and w not in ("Men's", "Women's", "Mixed")]
        years[(sport, " ".join(words))][sex].append(year)
    out = {(r["sport"], r["discipline"]): r for r in q.disciplines_opened_to_women(spark, folder).collect()}
    assert out.keys() == years.keys()
    for key, own in years.items():
        r, men, women = out[key], own.get("M", []), own.get("F", [])
        assert (r["men_since"], r["women_since"]) == (min(men, default=None), min(women, default=None))
        if latest := max(men + women, default=None):
            assert r["latest_year"] == latest
            assert r["women_share"] == pytest.approx(women.count(latest) / (women + men).count(latest))
