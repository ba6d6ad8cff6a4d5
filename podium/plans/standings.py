"""How the ranking of nations develops, and what to expect of the next games.

The entries are counted once per games and country. Everything after that
works on these counts, whose number the games and the code lookup bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.text import medal_rows
from podium.operators.regression import LinearModel, fit_linear_model
from podium.plans.cleaning import CLEAN_DIMENSIONS_SQL as _DIMS

#: First year with a forecast.
FORECAST_FROM = 2000
#: Earlier games whose average a forecast looks at.
REMEMBERED = 4
#: Share of a predictor's own sum of squares that pulls its weight to zero.
SHRINKAGE = 0.05

MODEL_TERMS = ("avg_delegation", "gdp_per_capita", "gdp_total")


def _known(codes: DataFrame) -> DataFrame:
    return codes.select("noc", "country").where("country IS NOT NULL")


def _numbered_games(entries: DataFrame, *by: str) -> DataFrame:
    """Every games with its ``number`` from 1 and the number of the ``last``,
    within ``by``. Winter games come before summer games of the same year."""
    order = Window.partitionBy(*by).orderBy("year", F.desc("season"))
    games = entries.select("year", "season").distinct()
    return games.withColumns(
        {"number": F.row_number().over(order), "last": F.count(F.lit(1)).over(Window.partitionBy(*by)).cast("int")}
    )


def _until_next(df: DataFrame, *by: str) -> DataFrame:
    """Each row once per games from its own to the one before the next row of
    the same ``by``; ``own`` tells the row's own games from those filled in."""
    following = F.lead("number").over(Window.partitionBy(*by).orderBy("number"))
    filled = df.withColumn("upto", F.coalesce(following - 1, F.col("last"))).withColumnRenamed("number", "from")
    numbers = filled.withColumn("number", F.explode(F.sequence("from", "upto")))
    return numbers.withColumn("own", F.col("from") == F.col("number")).drop("from", "upto", "last")


def all_time_standings(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Every country's medals so far and its rank, after each games.

    ``year, season, country, gold, silver, bronze, rank, previous_rank``. A
    medal counts once per event, games and country, however many members a
    team has. A country appears from its first medal on, also after games it
    stayed away from. Equal medals share a rank. ``previous_rank`` is null
    after the games of the first medal.
    """
    medal = F.col("medal")
    won = (
        entries.where(medal_rows("medal"))
        .join(_known(codes), "noc")
        .select("year", "season", "event", "medal", "country")
        .distinct()
        .groupBy("year", "season", "country")
        .agg(*[F.count_if(medal == c).alias(c.lower()) for c in ("Gold", "Silver", "Bronze")])
    )
    own = Window.partitionBy("country").orderBy("number")
    colours = ("gold", "silver", "bronze")
    games = _numbered_games(entries)
    sums = won.join(games, ["year", "season"]).withColumns({c: F.sum(c).over(own) for c in colours})
    so_far = _until_next(sums.drop("year", "season"), "country")
    best = Window.partitionBy("number").orderBy(*[F.desc(c) for c in colours])
    ranked = so_far.withColumn("rank", F.rank().over(best))
    return (
        ranked.withColumn("previous_rank", F.lag("rank").over(own))
        .join(games, "number")
        .select("year", "season", "country", *colours, "rank", "previous_rank")
    )


def _games_panel(entries: DataFrame, codes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Medal rows of every country at every games since its first of that
    season, zero where it stayed away, and whether it was the host."""
    tally = (
        entries.join(_known(codes), "noc")
        .groupBy("year", "season", "country")
        .agg(F.count_if(medal_rows("medal")).alias("medals"))
    )
    # Games at which only unknown codes competed don't count.
    games = _numbered_games(tally, "season")
    at_home = hosts.join(_known(codes), "noc").select("games", "country").distinct().withColumn("host", F.lit(1.0))
    filled = _until_next(tally.join(games, ["year", "season"]).drop("year"), "season", "country")
    return (
        filled.withColumn("medals", F.when(F.col("own"), F.col("medals")).otherwise(0))
        .join(games.drop("last"), ["season", "number"])
        .withColumn("games", F.concat_ws(" ", "year", "season"))
        .join(at_home, ["games", "country"], "left")
        .fillna(0.0, subset=["host"])
    )


def _signals(panel: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per country and games what was known before it, as changes that each
    signal would suggest against the count at the games before."""
    own = Window.partitionBy("season", "country").orderBy("number")
    before = own.rowsBetween(-REMEMBERED, -1)
    rows = panel.select(
        "year",
        "season",
        "country",
        F.col("medals").alias("actual"),
        F.lag("medals").over(own).alias("baseline"),
        F.avg("medals").over(before).alias("average"),
        F.avg("medals").over(own.rowsBetween(-2, -1)).alias("recent"),
        "host",
        F.lag("host").over(own).alias("hosted"),
    ).where("baseline IS NOT NULL")
    signals = {
        "to_average": F.col("average") - F.col("baseline"),
        "to_recent": F.col("recent") - F.col("baseline"),
        "growth": F.col("average"),
        "at_home": F.col("host") * F.col("average"),
        "after_home": F.col("hosted") * F.col("baseline"),
    }
    return rows.withColumns(signals), list(signals)


def medal_forecast(entries: DataFrame, codes: DataFrame, hosts: DataFrame, first_year: int = FORECAST_FROM) -> DataFrame:
    """Medal rows that each country was to expect at every games since
    ``first_year``, beside what it won.

    ``year, season, country, actual, baseline, forecast``: ``baseline`` is the
    count at the games of that season before. The forecast corrects it by what
    the country's earlier games and the host's advantage suggest; how much
    each of these is worth is learnt anew for every year, from smaller years
    only. Countries appear from their second games of a season on.
    """
    rows, signals = _signals(_games_panel(entries, codes, hosts))
    # Counts vary the more the larger they are; dividing by their size keeps the largest countries from deciding alone.
    size = F.greatest("average", F.lit(1.0))
    products = {f"{a}*{b}": F.sum(F.col(a) * F.col(b) / size) for i, a in enumerate(signals) for b in signals[i:]}
    change = F.col("actual") - F.col("baseline")
    products |= {f"{a}*": F.sum(F.col(a) * change / size) for a in signals}
    # One row of sums per games, so they fit the driver whatever the number of entries.
    sums = rows.groupBy("season", "year").agg(*[s.alias(n) for n, s in products.items()]).collect()
    weights = []
    for season, year in sorted({(r["season"], r["year"]) for r in sums if r["year"] >= first_year}):
        earlier = [r for r in sums if r["season"] == season and r["year"] < year]
        total = {n: sum(r[n] for r in earlier) for n in products}
        square = np.array([[total[f"{min(i, j, key=signals.index)}*{max(i, j, key=signals.index)}"] for j in signals] for i in signals])
        pull = np.diag(SHRINKAGE * np.diag(square) + 1.0)
        found = np.linalg.solve(square + pull, np.array([total[f"{i}*"] for i in signals], dtype=float))
        weights.append((season, year, found.tolist()))
    learnt = entries.sparkSession.createDataFrame(weights, "season string, year int, weights array<double>")
    expected = sum((F.col("weights")[i] * F.col(s) for i, s in enumerate(signals)), F.col("baseline").cast("double"))
    return rows.join(learnt, ["season", "year"]).select(
        "year", "season", "country", "actual", "baseline", F.greatest(expected, F.lit(0.0)).alias("forecast")
    )


def medals_beyond_wealth(delegations: DataFrame) -> tuple[DataFrame, LinearModel]:
    """Medals beyond what delegation and wealth explain, and the model behind it.

    ``delegations`` is the delegation report over all entries; countries
    without a known total GDP are left out. ``std_surplus`` measures the surplus in
    standard deviations; null where there are no more countries than terms or
    every one is explained in full.
    """
    known = delegations.where("gdp_total IS NOT NULL")
    model = fit_linear_model(known, "medals", MODEL_TERMS)
    surplus = F.col("medals") - F.col("expected")
    return (
        known.select("country", "medals", *MODEL_TERMS, model.fitted().alias("expected"))
        .withColumn("surplus", surplus)
        .withColumn("std_surplus", F.col("surplus") / F.lit(model.deviation).cast("double")),
        model,
    )


# The standings as SQL over the input tables; the test suite compares with it.
ALL_TIME_STANDINGS_SQL = f"""
WITH {_DIMS},
games AS (SELECT DISTINCT year, season, year * 2 + CAST(season = 'Summer' AS INT) AS place FROM athlete_entries),
won AS (
  SELECT DISTINCT e.year * 2 + CAST(e.season = 'Summer' AS INT) AS place, e.event, e.medal, c.country
  FROM athlete_entries e JOIN clean_codes c ON e.noc = c.noc
  WHERE e.medal IN ('Gold', 'Silver', 'Bronze') AND c.country IS NOT NULL
),
so_far AS (
  SELECT g.place, g.year, g.season, w.country,
         count(*) FILTER (w.medal = 'Gold') AS gold,
         count(*) FILTER (w.medal = 'Silver') AS silver,
         count(*) FILTER (w.medal = 'Bronze') AS bronze
  FROM games g JOIN won w ON w.place <= g.place GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY place ORDER BY gold DESC, silver DESC, bronze DESC) AS rank FROM so_far)
SELECT year, season, country, gold, silver, bronze, CAST(rank AS INT) AS rank,
       CAST(lag(rank) OVER (PARTITION BY country ORDER BY place) AS INT) AS previous_rank
FROM ranked
"""
