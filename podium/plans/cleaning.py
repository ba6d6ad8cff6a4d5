"""Cleaning of the two dimensions: the code lookup and the country profiles.

The lookup spells some countries differently from the profiles (historical
or short names). ``clean_codes`` rewrites whole names through the alias
table, which is safe to repeat; ``clean_codes_chained`` keeps the literal
substring-rewrite semantics for callers who need to reproduce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import NA_TEXT, blank_to_null, numeric_product, strip_whitespace
from podium.operators.text_matching import closest_names


def alias_rules(aliases: DataFrame) -> DataFrame:
    """One rule per trimmed alias (the earliest rule wins on a clash)."""
    return (
        aliases.select(
            strip_whitespace("alias").alias("alias_key"),
            strip_whitespace("country").alias("alias_country"),
            F.col("rule_order"),
        )
        .where(F.col("alias_key").isNotNull())
        .groupBy("alias_key")
        .agg(F.min_by("alias_country", "rule_order").alias("alias_country"))
    )


def clean_codes(
    codes: DataFrame, aliases: DataFrame
) -> DataFrame:
    """``noc, country``: one row per lookup row, country spelled as the profiles spell it.

    The region is trimmed of white space, replaced whole when it equals an
    alias, and the ``NA`` marker or an empty name becomes null.
    """
    rules = alias_rules(aliases)
    trimmed = codes.select("noc", strip_whitespace("region").alias("region_key"))
    joined = trimmed.join(rules, trimmed["region_key"] == rules["alias_key"], "left")
    country = F.coalesce(F.col("alias_country"), F.col("region_key"))
    return joined.select("noc", blank_to_null(country, (NA_TEXT, "")).alias("country"))


def clean_codes_chained(codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """``noc, country`` with ordered substring rewrites, each seeing the last.

    Every alias text is replaced wherever it occurs, rule after rule in
    ``rule_order``, then the result is trimmed. The ordered rule list is one
    scalar subquery (a single row, evaluated once), folded over each name on
    the executors. ``NA`` stays text; null stays null.
    """
    rules = aliases.agg(
        F.array_sort(F.collect_list(F.struct("rule_order", "alias", "country"))).alias("rules")
    ).scalar()
    rewritten = F.aggregate(
        F.col("rules"),
        F.col("region"),
        lambda acc, rule: F.replace(acc, rule["alias"], rule["country"]),
    )
    return codes.select("noc", "region", rules.alias("rules")).select(
        "noc", strip_whitespace(rewritten).alias("country")
    )


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """``country, world_region, population, gdp_per_capita, gdp_total``.

    Names and region labels are trimmed (labels keep their case and are not
    merged); total GDP is GDP per head times population in double.
    """
    return profiles.select(
        strip_whitespace("country").alias("country"),
        strip_whitespace("world_region").alias("world_region"),
        F.col("population"),
        F.col("gdp_per_capita"),
        numeric_product("gdp_per_capita", "population").alias("gdp_total"),
    )


def alias_proposals(entries: DataFrame, codes: DataFrame, aliases: DataFrame, profiles: DataFrame) -> DataFrame:
    """``name, rank, candidate, score, entries, accepted``: for every name of the
    lookup that no profile carries, the three profiles it most likely means.

    ``entries`` is what hangs on the name, to work through the list by weight;
    ``accepted`` marks proposals that the alias table already follows.
    """
    known = clean_profiles(profiles).select(F.col("country").alias("candidate")).where("candidate is not null").distinct()
    spelled = codes.select("noc", blank_to_null(strip_whitespace("region"), (NA_TEXT, "")).alias("name"))
    unknown = spelled.where("name is not null").join(known, F.col("name") == F.col("candidate"), "left_anti")
    carried = (
        unknown.join(entries.groupBy("noc").agg(F.count(F.lit(1)).alias("rows")), "noc", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("entries"))
    )
    rules = aliases.select(
        strip_whitespace("alias").alias("name"), strip_whitespace("country").alias("candidate"), F.lit(True).alias("accepted")
    ).distinct()
    return (
        closest_names(unknown, known, "name", "candidate")
        .join(carried, "name")
        .join(rules, ["name", "candidate"], "left")
        .select("name", "rank", "candidate", "score", "entries", F.coalesce("accepted", F.lit(False)).alias("accepted"))
    )


# SQL statements of the same results, over the input tables as views; the
# test suite checks the Spark jobs against them.
CLEAN_CODES_SQL = """
SELECT noc,
       CASE WHEN coalesce(alias_country, region_key) IN ('NA', '') THEN NULL
            ELSE coalesce(alias_country, region_key) END AS country
FROM (SELECT noc, regexp_replace(region, '^\\s+|\\s+$', '', 'g') AS region_key FROM noc_codes) t
LEFT JOIN (
  SELECT regexp_replace(alias, '^\\s+|\\s+$', '', 'g') AS alias_key,
         arg_min(regexp_replace(country, '^\\s+|\\s+$', '', 'g'), rule_order) AS alias_country
  FROM country_aliases GROUP BY 1
) r ON t.region_key = r.alias_key
"""

CLEAN_PROFILES_SQL = """
SELECT regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS country,
       regexp_replace(world_region, '^\\s+|\\s+$', '', 'g') AS world_region,
       population, gdp_per_capita,
       CAST(gdp_per_capita AS DOUBLE) * CAST(population AS DOUBLE) AS gdp_total
FROM country_profiles
"""

CLEAN_CODES_CHAINED_SQL = """
WITH RECURSIVE rules AS (
  SELECT alias, country, row_number() OVER (ORDER BY rule_order) AS step FROM country_aliases
), chain AS (
  SELECT noc, region AS val, 0 AS step FROM noc_codes
  UNION ALL
  SELECT c.noc, replace(c.val, r.alias, r.country), c.step + 1
  FROM chain c JOIN rules r ON r.step = c.step + 1
)
SELECT noc, regexp_replace(val, '^\\s+|\\s+$', '', 'g') AS country
FROM chain WHERE step = (SELECT count(*) FROM rules)
"""

# Common table expressions of the two cleaned dimensions, for the SQL
# statements of the analyses built on them.
CLEAN_DIMENSIONS_SQL = f"""
clean_codes AS ({CLEAN_CODES_SQL}),
clean_profiles AS ({CLEAN_PROFILES_SQL})
"""
