"""Analyses about athletes rather than entry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import is_medal
from podium.operators.ordering import number_rows
from podium.operators.summaries import bootstrap_mean_interval, histogram, kernel_density
from podium.sources.tables import ENTRY_COLUMNS

#: Quartiles of ages may be off by one row in so many.
AGE_ACCURACY = 10_000
#: Nodes on which ages are counted before the density is drawn.
NODES_PER_BANDWIDTH = 32


def athlete_careers(entries: DataFrame) -> DataFrame:
    """One row per athlete: entries, games attended, first and last year, medals.

    Rows equal in every column count once, so a delivery that is sent again
    changes nothing. They are told apart by a digest of 128 bits, which keeps
    most columns out of the shuffle. Equal rows share their games, so entries
    are moved once, by athlete and games, and counted there before the athlete's
    games come together. ``name`` is the first in order of code points.
    """
    digest = F.unhex(F.left(F.sha2(F.to_json(F.struct(*ENTRY_COLUMNS)), 256), F.lit(32)))
    kept = ["athlete_id", "games", "name", "year", "medal"]
    moved = entries.select(*kept, digest.alias("digest")).repartition("athlete_id", "games")
    medal = F.col("medal")
    by_games = (
        moved.dropDuplicates(["athlete_id", "games", "digest"])
        .groupBy("athlete_id", "games")
        .agg(
            F.min("name").alias("name"),
            F.count(F.lit(1)).alias("entries"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_if(medal == "Gold").alias("gold"),
            F.count_if(medal == "Silver").alias("silver"),
            F.count_if(medal == "Bronze").alias("bronze"),
        )
    )
    return (
        by_games.groupBy("athlete_id")
        .agg(
            F.min("name").alias("name"),
            F.sum("entries").alias("entries"),
            F.count("games").alias("games"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.sum("gold").alias("gold"),
            F.sum("silver").alias("silver"),
            F.sum("bronze").alias("bronze"),
        )
        .withColumn("medals", F.col("gold") + F.col("silver") + F.col("bronze"))
    )


def athlete_ranking(careers: DataFrame) -> DataFrame:
    """All athletes by medals: gold first, then silver, then bronze; of equals
    the one with fewer entries, then the smaller id. Athletes grow with the
    entries, so the table is ranked in parts."""
    order = [F.desc("gold"), F.desc("silver"), F.desc("bronze"), F.asc("entries"), F.asc("athlete_id")]
    columns = ["athlete_id", "name", "gold", "silver", "bronze", "entries"]
    return number_rows(careers.select(*columns), order, "position")


def age_profiles(entries: DataFrame) -> DataFrame:
    """Ages of medal winners and of all others, per sport and sex.

    Rows are counted per age first, so the quartiles, which interpolate
    between neighbours, come from a few dozen counts.
    """
    groups = ["sport", "sex", "won"]
    won = is_medal("medal").alias("won")
    counts = entries.select("sport", "sex", won, "age").groupBy(*groups, "age").agg(F.count(F.lit(1)).alias("rows"))
    known = F.when(F.col("age").isNotNull(), F.col("rows"))

    def quartile(p: float) -> F.Column:
        return F.percentile("age", F.lit(p), F.col("rows"))

    return counts.groupBy(*groups).agg(
        F.sum("rows").alias("n"),
        F.coalesce(F.sum(known), F.lit(0)).alias("known"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
        F.try_divide(F.sum(F.col("age") * known), F.sum(known)).cast("double").alias("mean_age"),
        quartile(0.25).alias("q1"),
        quartile(0.5).alias("median"),
        quartile(0.75).alias("q3"),
    )


def mean_age_by_year(entries: DataFrame, replicates: int = 1000, seed: int = 0) -> DataFrame:
    """Mean age of the entries of every year with a resampling 95% interval."""
    return bootstrap_mean_interval(entries, "year", "age", replicates, seed=seed)


def age_histogram(entries: DataFrame) -> DataFrame:
    """Bin counts of the ages of all entries, and of medal winners alone."""
    return histogram(_ages(entries), ["age", "winner_age"], AGE_ACCURACY)


def age_density(entries: DataFrame) -> DataFrame:
    """Density curves of the same two columns."""
    return kernel_density(_ages(entries), ["age", "winner_age"], per_bandwidth=NODES_PER_BANDWIDTH)


def disciplines_opened_to_women(entries: DataFrame) -> DataFrame:
    """Per sport and discipline: the first year of men and of women, how many
    years women came later, and their share of the entries in the latest year.

    A discipline is an event without the words that say who competes.
    """
    plain = F.regexp_replace("event", r"(?<![^ ])(Men's|Women's|Mixed)(?![^ ])", "")
    discipline = F.trim(F.regexp_replace(plain, " +", " ")).alias("discipline")
    women, men = F.col("sex") == "F", F.col("sex") == "M"
    by_year = entries.groupBy("sport", discipline, "year").agg(F.count_if(women).alias("women"), F.count_if(men).alias("men"))
    held = F.col("women") + F.col("men") > 0
    latest = F.max(F.when(held, F.struct("year", "women", "men")))
    years = by_year.groupBy("sport", "discipline").agg(
        F.min(F.when(F.col("men") > 0, F.col("year"))).alias("men_since"),
        F.min(F.when(F.col("women") > 0, F.col("year"))).alias("women_since"),
        latest.alias("latest"),
    )
    return years.select(
        "sport",
        "discipline",
        "men_since",
        "women_since",
        (F.col("women_since") - F.col("men_since")).alias("years_behind"),
        F.col("latest.year").alias("latest_year"),
        (F.col("latest.women") / (F.col("latest.women") + F.col("latest.men"))).alias("women_share"),
    )


def _ages(entries: DataFrame) -> DataFrame:
    return entries.select("age", F.when(is_medal("medal"), F.col("age")).alias("winner_age"))
