"""The whole exploration as one job over one published base table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.plans import exploration as e


def study_figures(enriched: DataFrame) -> DataFrame:
    """Every distribution, test and regression, one row per figure.

    ``analysis`` names it, ``key_1`` to ``key_3`` say which row of it a figure
    belongs to, as text, and ``value`` holds the figure.
    """
    points = e.female_entries_by_country(enriched)
    parts = [
        ("medals_by_country", e.medals_by_country(enriched), ["country"], "medals"),
        ("medals_by_country_season", e.medals_by_country_season(enriched), ["country", "season"], "medals"),
        ("leading_countries", e.leading_countries(enriched), ["country"], "medals"),
        ("medals_by_region", e.medals_by_region(enriched), ["world_region"], "medals"),
        ("win_share_by_region", e.win_share_by_region(enriched), ["world_region", "won"], "won_share_in_region"),
        ("win_share_in_sport", e.win_share_in_sport(enriched), ["sport", "world_region", "won"], "won_share_in_region"),
        ("win_share_in_events", e.win_share_in_events(enriched), ["world_region", "won"], "won_share_in_region"),
        ("cohort_outcome_shares", e.cohort_outcome_shares(enriched), ["test", "outcome", "in_cohort"], "joint_share"),
        ("cohort_association_study", e.cohort_association_summary(e.cohort_association_cells(enriched)), ["test"], "chi2"),
        ("entries_by_year_sex", e.entries_by_year_sex(enriched), ["year", "sex"], "n"),
        ("female_share_by_year", e.female_share_by_year(enriched), ["year"], "share"),
        ("female_entries_by_country", points, ["country"], "female_entries"),
        ("gdp_on_female_entries", e.gdp_on_female_entries(points), ["term"], "estimate"),
        ("gdp_on_female_entries_log_fit", e.gdp_on_female_entries_log_fit(points), [], "slope"),
    ]

    def figures(name: str, df: DataFrame, keys: list[str], value: str) -> DataFrame:
        texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
        named = [text.alias(f"key_{i}") for i, text in enumerate(texts, 1)]
        return df.select(F.lit(name).alias("analysis"), *named, F.col(value).cast("double").alias("value"))

    return reduce(DataFrame.unionByName, [figures(*part) for part in parts])
