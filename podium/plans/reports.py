"""The country reports: medal tallies, delegation sizes, and their GDP joins.

Plan shape for every report: one scan of the entries with the year and medal
filters pushed into Parquet, a broadcast hash join to the cleaned code
lookup, partial aggregation on each task (so a country holding a large share
of the rows never lands whole on one task), a final aggregation over one row
per country, and a broadcast join to the profiles. The reports hold one row
per country, a number bounded by the code lookup, so ranking them with a
global window is a single small task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.text import medal_or_null, medal_rows
from podium.functions.distributions import t_quantile_duckdb_sql
from podium.plans.cleaning import CLEAN_DIMENSIONS_SQL as _DIMS

FIRST_YEAR = 1970
LAST_YEAR = 2016


def entries_with_country(
    entries: DataFrame, codes: DataFrame
) -> DataFrame:
    """``name, sex, noc, year, medal, country`` for every entry with a known code.

    Inner join on the code: unknown codes drop, codes whose country is null
    stay with a null country. ``NA`` medals read as null.
    """
    lookup = codes.select("noc", "country")
    return entries.join(lookup, "noc", "inner").select(
        "name", "sex", "noc", "year", medal_or_null("medal").alias("medal"), "country"
    )


def medal_entries(
    entries: DataFrame,
    codes: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR
) -> DataFrame:
    """Entries with a known code that won a medal in ``first_year..last_year``."""
    kept = entries.where(medal_rows("medal") & F.col("year").between(first_year, last_year))
    return entries_with_country(kept, codes)


def country_year_tally(medals: DataFrame) -> DataFrame:
    """Medal rows per (country, year), by colour and in total.

    This is the one aggregation over the facts that every report derives
    from; the per-country figures, including distinct medal-winning years,
    are exact sums over it.
    """
    m = F.col("medal")
    return medals.groupBy("country", "year").agg(
        F.count_if(m == "Gold").alias("gold"),
        F.count_if(m == "Silver").alias("silver"),
        F.count_if(m == "Bronze").alias("bronze"),
        F.count(F.lit(1)).alias("medals"),
    )


def country_summary(tally: DataFrame) -> DataFrame:
    """Per country: colour counts, medal rows, distinct years, rows per year."""
    return tally.groupBy("country").agg(
        F.sum("gold").alias("gold"),
        F.sum("silver").alias("silver"),
        F.sum("bronze").alias("bronze"),
        F.sum("medals").alias("medals"),
        F.count("year").alias("years_participated"),
    ).withColumn(
        "avg_delegation",
        F.try_divide(F.col("medals").cast("double"), F.col("years_participated").cast("double")),
    )


def medal_table(medals: DataFrame) -> DataFrame:
    """``country, gold, silver, bronze, medals``; a null country is one group."""
    return country_summary(country_year_tally(medals)).select(
        "country", "gold", "silver", "bronze", "medals"
    )


def delegation_sizes(medals: DataFrame) -> DataFrame:
    """``country, total_athletes, years_participated, avg_delegation, position``.

    Counts medal rows, not people: rows per distinct medal-winning year.
    """
    summary = country_summary(country_year_tally(medals))
    return with_position(
        summary.select(
            "country",
            F.col("medals").alias("total_athletes"),
            "years_participated",
            "avg_delegation",
        ),
        [F.col("avg_delegation").desc(), F.col("country").asc_nulls_last()],
    )


def with_position(df: DataFrame, order: list) -> DataFrame:
    """Add ``position``: the 1-based rank in ``order`` (a total order).

    Used on per-country reports only, whose size the lookup bounds.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def medals_vs_gdp_from(summary: DataFrame, profiles: DataFrame) -> DataFrame:
    joined = summary.where(F.col("country").isNotNull()).join(
        profiles.select("country", "gdp_per_capita", "gdp_total"),
        "country",
        "inner",
    )
    return with_position(
        joined.select("country", "gold", "silver", "bronze", "medals", "gdp_per_capita", "gdp_total"),
        [
            F.col("gold").desc(),
            F.col("medals").desc(),
            F.col("gdp_per_capita").desc_nulls_last(),
            F.col("gdp_total").desc_nulls_last(),
            F.col("country").asc(),
        ],
    )


def delegation_vs_gdp_from(summary: DataFrame, profiles: DataFrame) -> DataFrame:
    joined = summary.where(F.col("country").isNotNull()).join(
        profiles.select("country", "gdp_per_capita", "gdp_total"),
        "country",
        "inner",
    )
    return with_position(
        joined.select("country", "avg_delegation", "gdp_per_capita", "gdp_total"),
        [
            F.col("avg_delegation").desc(),
            F.col("gdp_per_capita").desc_nulls_last(),
            F.col("gdp_total").desc_nulls_last(),
            F.col("country").asc(),
        ],
    )


def delegation_vs_medals_from(summary: DataFrame) -> DataFrame:
    """Both sides come from the same medal rows, so one aggregate serves both:
    no join between the delegation and medal tables is needed."""
    return with_position(
        summary.where(F.col("country").isNotNull()).select(
            "country", "avg_delegation", "gold", "silver", "bronze", "medals"
        ),
        [
            F.col("avg_delegation").desc(),
            F.col("gold").desc(),
            F.col("medals").desc(),
            F.col("country").asc(),
        ],
    )


def medals_vs_gdp(medals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Medal table joined to cleaned profiles, ranked by gold, medals and GDP."""
    return medals_vs_gdp_from(country_summary(country_year_tally(medals)), profiles)


def delegation_vs_gdp(medals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Medal rows per medal-winning year, with GDP per head and total GDP."""
    return delegation_vs_gdp_from(country_summary(country_year_tally(medals)), profiles)


def delegation_vs_medals(medals: DataFrame) -> DataFrame:
    """Medal rows per medal-winning year, with the country's medal counts."""
    return delegation_vs_medals_from(country_summary(country_year_tally(medals)))


def delegation_sizes_by_entries(
    entries: DataFrame,
    codes: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Delegation over all entries of the period, medal or not."""
    rows = entries_with_country(entries.where(F.col("year").between(first_year, last_year)), codes)
    per_year = rows.groupBy("country", "year").agg(F.count(F.lit(1)).alias("n"))
    summary = per_year.groupBy("country").agg(
        F.sum("n").alias("total_entries"), F.count("year").alias("years_participated")
    )
    return with_position(
        summary.withColumn(
            "avg_delegation",
            F.try_divide(F.col("total_entries").cast("double"), F.col("years_participated").cast("double")),
        ),
        [F.col("avg_delegation").desc(), F.col("country").asc_nulls_last()],
    )


def delegation_report_by_entries(
    entries: DataFrame, codes: DataFrame, profiles: DataFrame, medals: DataFrame
) -> DataFrame:
    """Delegation over all entries beside GDP and medals, largest first.

    Answers whether wealthier countries send more athletes and whether larger
    delegations win more. Countries without a profile or a medal stay.
    """
    sizes = delegation_sizes_by_entries(entries, codes).drop("position").where(F.col("country").isNotNull())
    colours = ["gold", "silver", "bronze", "medals"]
    joined = (
        sizes.join(profiles.select("country", "gdp_per_capita", "gdp_total"), "country", "left")
        .join(medal_table(medals), "country", "left")
        .fillna(0, subset=colours)
    )
    return with_position(
        joined,
        [
            F.col("avg_delegation").desc(),
            F.col("gdp_per_capita").desc_nulls_last(),
            F.col("gdp_total").desc_nulls_last(),
            F.col("country").asc(),
        ],
    )


def unmatched_countries(medals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Medal-winning countries with no profile (and the null-country group),
    with the medal rows the GDP join loses."""
    table = medal_table(medals).select("country", "medals")
    keys = profiles.select("country").where(F.col("country").isNotNull())
    return table.join(keys, "country", "left_anti")


def medal_table_by_games(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Medal rows per (games, country) over every year, by colour and in total.

    Year and season are attributes of the games; taking their minimum keeps
    one row per key even if a delivery disagrees with itself.
    """
    lookup = codes.select("noc", "country")
    rows = entries.where(medal_rows("medal")).join(lookup, "noc", "inner")
    m = F.col("medal")
    return rows.groupBy("games", "country").agg(
        F.min("year").alias("year"),
        F.min("season").alias("season"),
        F.count_if(m == "Gold").alias("gold"),
        F.count_if(m == "Silver").alias("silver"),
        F.count_if(m == "Bronze").alias("bronze"),
        F.count(F.lit(1)).alias("medals"),
    ).select("games", "year", "season", "country", "gold", "silver", "bronze", "medals")


def host_effect(entries: DataFrame, codes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Medal rows of the host country at each games it hosted, against its
    average at the games of that season held elsewhere.

    One row per games in ``entries`` whose host country is known: ``games,
    season, country, home_medals, other_games, other_average, effect``. The
    entries are counted once per games and country; all else works on these
    counts. Only games at which the country has entries count as others.
    """
    lookup = codes.select("noc", "country")
    tally = (
        entries.join(lookup, "noc", "left")
        .groupBy("games", "season", "country")
        .agg(F.count_if(medal_rows("medal")).alias("medals"))
    )
    host = hosts.join(lookup, "noc").where("country IS NOT NULL").select("games", F.col("country").alias("host"))
    placed = tally.join(host, "games", "left")
    away = (
        placed.where("country IS NOT NULL AND (host IS NULL OR host != country)")
        .groupBy("season", "country")
        .agg(F.count(F.lit(1)).alias("other_games"), F.sum("medals").alias("other_medals"))
    )
    home = (
        placed.where("host IS NOT NULL")
        .groupBy("games", "season", F.col("host").alias("country"))
        .agg(F.coalesce(F.sum(F.when(F.col("country") == F.col("host"), F.col("medals"))), F.lit(0)).alias("home_medals"))
    )
    average = F.try_divide(F.col("other_medals").cast("double"), F.col("other_games").cast("double"))
    return home.join(away, ["season", "country"], "left").select(
        "games",
        "season",
        "country",
        "home_medals",
        F.coalesce("other_games", F.lit(0)).alias("other_games"),
        average.alias("other_average"),
        (F.col("home_medals") - average).alias("effect"),
    )


def delegation_headcount(
    entries: DataFrame, codes: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Approximate distinct athletes per (country, games), with exact entries.

    HyperLogLog++ sketches are merged per key (partially on each task), so
    the cost does not grow with the number of distinct athletes; the
    estimate is capped by the exact row count it can never exceed. A 2%
    relative standard error keeps about 95% of the estimates within 4% of
    the exact count (small counts are exact, by linear counting) with a
    sketch of about 3 KB per key.
    """
    lookup = codes.select("noc", "country")
    rows = entries.join(lookup, "noc", "inner")
    agg = rows.groupBy("country", "games").agg(
        F.approx_count_distinct("athlete_id", relative_error).alias("_athletes"),
        F.count(F.lit(1)).alias("entries"),
    )
    return agg.select(
        "country",
        "games",
        F.least(F.col("_athletes"), F.col("entries")).cast("bigint").alias("athletes"),
        "entries",
    )



def medals_per_capita(medals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Medal rows per million inhabitants, for countries with a profile.

    ``country, medals, population, medals_per_million, position``; ranked by
    the rate, then country. Countries with no population are left out.
    """
    table = medal_table(medals).where(F.col("country").isNotNull()).select("country", "medals")
    people = profiles.select("country", "population").where(F.col("population") > 0)
    joined = table.join(people, "country", "inner").withColumn(
        "medals_per_million",
        F.col("medals").cast("double") * F.lit(1e6) / F.col("population").cast("double"),
    )
    return with_position(
        joined.select("country", "medals", "population", "medals_per_million"),
        [F.col("medals_per_million").desc(), F.col("country").asc()],
    )


def medal_share_by_games(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Each country's share of all medal rows of a games.

    ``games, year, country, medals, games_medals, share``. The share is a
    window sum per games over the per-(games, country) tally, whose size is
    bounded by games times countries.
    """
    tally = medal_table_by_games(entries, codes)
    per_games = Window.partitionBy("games")
    return tally.select(
        "games",
        "year",
        "country",
        "medals",
        F.sum("medals").over(per_games).alias("games_medals"),
    ).withColumn("share", F.col("medals").cast("double") / F.col("games_medals").cast("double"))

# SQL statements of the same results, over the input tables as views; the
# test suite checks the Spark jobs against them.
_ENTRIES_WITH_COUNTRY = """
SELECT e.name, e.sex, e.noc, e.year,
       CASE WHEN e.medal = 'NA' THEN NULL ELSE e.medal END AS medal, c.country, e.games, e.season
FROM athlete_entries e JOIN clean_codes c ON e.noc = c.noc
"""

_REPORT_BASE = f"""
WITH {_DIMS},
entries_with_country AS ({_ENTRIES_WITH_COUNTRY}),
medal_entries AS (
  SELECT * FROM entries_with_country
  WHERE medal IN ('Gold', 'Silver', 'Bronze') AND year BETWEEN 1970 AND 2016
),
medal_table AS (
  SELECT country,
         CAST(count_if(medal = 'Gold') AS BIGINT) AS gold,
         CAST(count_if(medal = 'Silver') AS BIGINT) AS silver,
         CAST(count_if(medal = 'Bronze') AS BIGINT) AS bronze,
         CAST(count(*) AS BIGINT) AS medals
  FROM medal_entries GROUP BY country
),
delegation_sizes AS (
  SELECT country, CAST(count(*) AS BIGINT) AS total_athletes,
         CAST(count(DISTINCT year) AS BIGINT) AS years_participated,
         CAST(count(*) AS DOUBLE) / count(DISTINCT year) AS avg_delegation
  FROM medal_entries GROUP BY country
),
medals_vs_gdp AS (
  SELECT m.country, m.gold, m.silver, m.bronze, m.medals, p.gdp_per_capita, p.gdp_total,
         CAST(row_number() OVER (ORDER BY m.gold DESC, m.medals DESC,
              p.gdp_per_capita DESC NULLS LAST, p.gdp_total DESC NULLS LAST, m.country ASC) AS INTEGER) AS position
  FROM medal_table m JOIN clean_profiles p ON m.country = p.country
),
delegation_vs_gdp AS (
  SELECT d.country, d.avg_delegation, p.gdp_per_capita, p.gdp_total,
         CAST(row_number() OVER (ORDER BY d.avg_delegation DESC, p.gdp_per_capita DESC NULLS LAST,
              p.gdp_total DESC NULLS LAST, d.country ASC) AS INTEGER) AS position
  FROM delegation_sizes d JOIN clean_profiles p ON d.country = p.country
),
delegation_vs_medals AS (
  SELECT d.country, d.avg_delegation, m.gold, m.silver, m.bronze, m.medals,
         CAST(row_number() OVER (ORDER BY d.avg_delegation DESC, m.gold DESC, m.medals DESC,
              d.country ASC) AS INTEGER) AS position
  FROM delegation_sizes d JOIN medal_table m ON d.country = m.country
)
"""

ENTRIES_WITH_COUNTRY_SQL = _REPORT_BASE + "SELECT name, sex, noc, year, medal, country FROM entries_with_country"
MEDAL_ENTRIES_SQL = _REPORT_BASE + "SELECT name, sex, noc, year, medal, country FROM medal_entries"
MEDAL_TABLE_SQL = _REPORT_BASE + "SELECT * FROM medal_table"
MEDALS_VS_GDP_SQL = _REPORT_BASE + "SELECT * FROM medals_vs_gdp"
TOP_MEDAL_COUNTRIES_SQL = _REPORT_BASE + "SELECT * FROM medals_vs_gdp WHERE position <= 5"
DELEGATION_SIZES_SQL = _REPORT_BASE + """
SELECT *, CAST(row_number() OVER (ORDER BY avg_delegation DESC, country ASC NULLS LAST) AS INTEGER) AS position
FROM delegation_sizes"""
DELEGATION_VS_GDP_SQL = _REPORT_BASE + "SELECT * FROM delegation_vs_gdp"
DELEGATION_VS_MEDALS_SQL = _REPORT_BASE + "SELECT * FROM delegation_vs_medals"
UNMATCHED_COUNTRIES_SQL = _REPORT_BASE + """
SELECT country, medals FROM medal_table m
WHERE country IS NULL OR NOT EXISTS (SELECT 1 FROM clean_profiles p WHERE p.country = m.country)"""
DELEGATION_SIZES_BY_ENTRIES_SQL = _REPORT_BASE + """
SELECT country, CAST(count(*) AS BIGINT) AS total_entries,
       CAST(count(DISTINCT year) AS BIGINT) AS years_participated,
       CAST(count(*) AS DOUBLE) / count(DISTINCT year) AS avg_delegation,
       CAST(row_number() OVER (ORDER BY CAST(count(*) AS DOUBLE) / count(DISTINCT year) DESC,
            country ASC NULLS LAST) AS INTEGER) AS position
FROM entries_with_country WHERE year BETWEEN 1970 AND 2016 GROUP BY country"""
MEDAL_TABLE_BY_GAMES_SQL = _REPORT_BASE + """
SELECT games, min(year) AS year, min(season) AS season, country,
       CAST(count_if(medal = 'Gold') AS BIGINT) AS gold,
       CAST(count_if(medal = 'Silver') AS BIGINT) AS silver,
       CAST(count_if(medal = 'Bronze') AS BIGINT) AS bronze,
       CAST(count(*) AS BIGINT) AS medals
FROM entries_with_country WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY games, country"""

# The written report lines: tab-joined, total GDP with one decimal, null empty.
MEDALS_VS_GDP_LINES_SQL = _REPORT_BASE + """
SELECT concat_ws(chr(9), country, CAST(gold AS VARCHAR), CAST(silver AS VARCHAR), CAST(bronze AS VARCHAR),
                 CAST(medals AS VARCHAR), coalesce(CAST(gdp_per_capita AS VARCHAR), ''),
                 coalesce(CAST(CAST(gdp_total AS DECIMAL(38, 1)) AS VARCHAR), '')) AS line,
       position
FROM medals_vs_gdp"""
TSV_REPORT_SINK_SQL = f"SELECT line FROM ({MEDALS_VS_GDP_LINES_SQL})"
TSV_REPORT_SINGLE_FILE_SQL = f"SELECT position AS line_no, line FROM ({MEDALS_VS_GDP_LINES_SQL})"
REPORT_TSV_READBACK_SQL = _REPORT_BASE + """
SELECT country, gold, silver, bronze, medals, gdp_per_capita, gdp_total FROM medals_vs_gdp"""

# Straight-line fits over the reports, from centred sums.
_FIT = """
SELECT '{report}' AS report, '{x}' AS x, '{y}' AS y, CAST(regr_count({y}, {x}) AS BIGINT) AS n,
       CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0
            THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END AS slope,
       CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0
            THEN regr_avgy({y}, {x}) - regr_sxy({y}, {x}) / regr_sxx({y}, {x}) * regr_avgx({y}, {x}) END AS intercept,
       CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
            THEN 1 - greatest(regr_syy({y}, {x}) - regr_sxy({y}, {x}) / regr_sxx({y}, {x}) * regr_sxy({y}, {x}), 0)
                 / regr_syy({y}, {x}) END AS r2
FROM {report}"""


def _fits(report: str, pairs: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(_FIT.format(report=report, x=x, y=y) for x, y in pairs)


_MEDAL_PAIRS = [("gdp_per_capita", "gold"), ("gdp_total", "gold"), ("gdp_per_capita", "medals"), ("gdp_total", "medals")]
_DELEGATION_GDP_PAIRS = [("avg_delegation", "gdp_per_capita"), ("avg_delegation", "gdp_total")]
_DELEGATION_MEDAL_PAIRS = [("avg_delegation", "gold"), ("avg_delegation", "medals")]

MEDAL_GDP_TRENDS_SQL = _REPORT_BASE + _fits("medals_vs_gdp", _MEDAL_PAIRS)
DELEGATION_GDP_TRENDS_SQL = _REPORT_BASE + _fits("delegation_vs_gdp", _DELEGATION_GDP_PAIRS)
DELEGATION_MEDAL_TRENDS_SQL = _REPORT_BASE + _fits("delegation_vs_medals", _DELEGATION_MEDAL_PAIRS)
REPORT_TREND_FITS_SQL = _REPORT_BASE + " UNION ALL ".join(
    [
        _fits("medals_vs_gdp", _MEDAL_PAIRS),
        _fits("delegation_vs_gdp", _DELEGATION_GDP_PAIRS),
        _fits("delegation_vs_medals", _DELEGATION_MEDAL_PAIRS),
    ]
)

# Raw-table counts.
UNMATCHED_CODES_SQL = """
SELECT noc, CAST(count(*) AS BIGINT) AS entries FROM athlete_entries e
WHERE noc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM noc_codes c WHERE c.noc = e.noc)
GROUP BY noc"""
ENTRIES_PER_NOC_SQL = "SELECT noc, CAST(count(*) AS BIGINT) AS n FROM athlete_entries GROUP BY noc"
DISTINCT_SPORTS_EVENTS_SQL = """
SELECT sport, event, CAST(count(*) AS BIGINT) AS entries FROM athlete_entries GROUP BY sport, event"""

# Margins of the delegation joint plots: bin counts and kernel densities of
# each report column over its non-null values.
_MARGIN_VALUES = """
, margin_values AS (
  SELECT 'avg_delegation' AS variable, CAST(avg_delegation AS DOUBLE) AS value FROM delegation_vs_gdp
  WHERE avg_delegation IS NOT NULL
  UNION ALL SELECT 'gdp_per_capita', CAST(gdp_per_capita AS DOUBLE) FROM delegation_vs_gdp
  WHERE gdp_per_capita IS NOT NULL
  UNION ALL SELECT 'gdp_total', gdp_total FROM delegation_vs_gdp WHERE gdp_total IS NOT NULL
)"""

DELEGATION_GDP_HISTOGRAMS_SQL = (
    _REPORT_BASE
    + _MARGIN_VALUES
    + """
, margin_stats AS (
  SELECT variable, count(*) AS n, min(value) AS mn, max(value) AS mx,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM margin_values GROUP BY variable
), shape AS (
  SELECT variable,
         CASE WHEN mx > mn THEN mn ELSE mn - 0.5 END AS lo,
         CASE WHEN mx > mn THEN mx ELSE mx + 0.5 END AS hi,
         CASE WHEN mx > mn THEN greatest(1, CAST(ceil((mx - mn) / (
           CASE WHEN q3 - q1 > 0
                THEN least((mx - mn) / (log2(n) + 1),
                           greatest(2 * (q3 - q1) * pow(n, -1.0 / 3.0), (mx - mn) / (2 * sqrt(n))))
                ELSE (mx - mn) / (log2(n) + 1) END)) AS INTEGER))
         ELSE 1 END AS k
  FROM margin_stats
), bins AS (
  SELECT variable, k, bin, lo + (bin - 1) * (hi - lo) / k AS lower, lo + bin * (hi - lo) / k AS upper
  FROM (SELECT *, unnest(generate_series(1, k)) AS bin FROM shape)
)
SELECT variable, CAST(bin AS INTEGER) AS bin, lower, upper,
       CAST((SELECT count(*) FROM margin_values v
             WHERE v.variable = b.variable AND v.value >= b.lower
               AND (v.value < b.upper OR (b.bin = b.k AND v.value <= b.upper))) AS BIGINT) AS count
FROM bins b"""
)

DELEGATION_GDP_DENSITIES_SQL = (
    _REPORT_BASE
    + _MARGIN_VALUES
    + """
, margin_stats AS (
  SELECT variable, count(*) AS n, min(value) AS mn, max(value) AS mx, stddev_samp(value) AS sd
  FROM margin_values GROUP BY variable HAVING count(*) >= 2 AND max(value) > min(value)
), grid AS (
  SELECT variable, n, mn, mx - mn AS span, sd * pow(n, -0.2) AS h,
         unnest(generate_series(0, 199)) AS j
  FROM margin_stats
)
SELECT g.variable, CAST(g.j AS INTEGER) AS j, g.mn + CAST(g.j AS DOUBLE) * g.span / 199.0 AS x,
       sum(exp(-0.5 * pow((g.mn + CAST(g.j AS DOUBLE) * g.span / 199.0 - v.value) / g.h, 2)))
         / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM grid g JOIN margin_values v ON v.variable = g.variable
GROUP BY g.variable, g.j, g.n, g.mn, g.span, g.h"""
)

MEDALS_PER_CAPITA_SQL = _REPORT_BASE + """
SELECT m.country, m.medals, p.population,
       CAST(m.medals AS DOUBLE) * 1e6 / CAST(p.population AS DOUBLE) AS medals_per_million,
       CAST(row_number() OVER (ORDER BY CAST(m.medals AS DOUBLE) * 1e6 / CAST(p.population AS DOUBLE) DESC,
            m.country ASC) AS INTEGER) AS position
FROM medal_table m JOIN clean_profiles p ON m.country = p.country
WHERE p.population > 0"""

MEDAL_SHARE_BY_GAMES_SQL = f"""
SELECT games, year, country, medals, CAST(sum(medals) OVER (PARTITION BY games) AS BIGINT) AS games_medals,
       CAST(medals AS DOUBLE) / sum(medals) OVER (PARTITION BY games) AS share
FROM ({MEDAL_TABLE_BY_GAMES_SQL})"""

# Fitted lines and 95% bands of GDP on average delegation over x = 0..200.
REGRESSION_BAND_SQL = (
    _REPORT_BASE
    + f"""
, points AS (
  SELECT 'gdp_per_capita' AS yname, avg_delegation AS x, CAST(gdp_per_capita AS DOUBLE) AS y FROM delegation_vs_gdp
  UNION ALL SELECT 'gdp_total', avg_delegation, gdp_total FROM delegation_vs_gdp
), fit AS (
  SELECT yname, regr_count(y, x) AS n, regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my,
         regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
  FROM points GROUP BY yname
), line AS (
  SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope FROM fit
), grid AS (
  SELECT yname, n, mx, sxx, slope, my - slope * mx AS intercept, greatest(syy - slope * sxy, 0) AS sse,
         unnest(generate_series(0, 99)) AS k
  FROM line
)
SELECT yname AS y, CAST(k AS INTEGER) AS k, 0.0 + 200.0 * k / 99.0 AS x,
       intercept + slope * (0.0 + 200.0 * k / 99.0) AS fitted,
       CASE WHEN n >= 3 THEN intercept + slope * (0.0 + 200.0 * k / 99.0)
            - {t_quantile_duckdb_sql(0.975, "n - 2")} * sqrt(sse / (n - 2))
              * sqrt(1.0 / n + pow((0.0 + 200.0 * k / 99.0) - mx, 2) / sxx) END AS lower,
       CASE WHEN n >= 3 THEN intercept + slope * (0.0 + 200.0 * k / 99.0)
            + {t_quantile_duckdb_sql(0.975, "n - 2")} * sqrt(sse / (n - 2))
              * sqrt(1.0 / n + pow((0.0 + 200.0 * k / 99.0) - mx, 2) / sxx) END AS upper
FROM grid"""
)
