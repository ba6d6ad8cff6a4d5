"""The country reports as Spark SQL over named views.

Some users keep their report logic as SQL text. ``register_views`` names the
cleaned inputs as temporary views (re-registering a name replaces it), and
``medals_vs_gdp_sql`` runs the flagship report as one parameterised
statement over them; Catalyst plans it exactly like the DataFrame version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.functions.text import medal_or_null
from podium.plans.cleaning import clean_codes, clean_profiles
from podium.plans.reports import FIRST_YEAR, LAST_YEAR
from podium.sources.tables import Sources


def register_views(sources: Sources) -> None:
    """Register ``entries``, ``clean_codes`` and ``clean_profiles``."""
    entries = sources.entries.withColumn("medal", medal_or_null("medal"))
    entries.createOrReplaceTempView("entries")
    clean_codes(sources.codes, sources.aliases).createOrReplaceTempView("clean_codes")
    clean_profiles(sources.profiles).createOrReplaceTempView("clean_profiles")


MEDALS_VS_GDP_STATEMENT = """
WITH medal_entries AS (
  SELECT e.year, e.medal, c.country
  FROM entries e JOIN clean_codes c ON e.noc = c.noc
  WHERE e.medal IN ('Gold', 'Silver', 'Bronze') AND e.year BETWEEN :first_year AND :last_year
),
medal_table AS (
  SELECT country,
         count_if(medal = 'Gold') AS gold,
         count_if(medal = 'Silver') AS silver,
         count_if(medal = 'Bronze') AS bronze,
         count(*) AS medals
  FROM medal_entries
  WHERE country IS NOT NULL
  GROUP BY country
)
SELECT m.country, m.gold, m.silver, m.bronze, m.medals, p.gdp_per_capita, p.gdp_total,
       CAST(row_number() OVER (ORDER BY m.gold DESC, m.medals DESC, p.gdp_per_capita DESC NULLS LAST,
                                        p.gdp_total DESC NULLS LAST, m.country ASC) AS INT) AS position
FROM medal_table m JOIN clean_profiles p ON m.country = p.country
"""


def medals_vs_gdp_sql(
    spark: SparkSession, sources: Sources, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """The flagship report from SQL text over the registered views."""
    register_views(sources)
    return spark.sql(MEDALS_VS_GDP_STATEMENT, args={"first_year": first_year, "last_year": last_year})
