"""The exploratory analyses over the enriched entry table.

``enriched_entries`` attaches the cleaned country and its profile to every
entry of every year with two broadcast left joins; the analyses below read
it (or the table written from it) and reduce it with grouped aggregations.
Rows with an unknown code or no profile keep null country or region, and
each analysis states which nulls it drops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.distributions import t_quantile_duckdb_sql
from podium.functions.text import (
    AFRICA_LABELS,
    ASIA_LABELS,
    MEDAL_COLOURS,
    NO_MEDAL,
    is_medal,
    medal_or_null,
    medal_rows,
    membership_flag,
    merged_region,
    outcome,
)
from podium.operators.exact_tests import adjust_p, fisher_p_column
from podium.operators.joins import enrich
from podium.operators.logistic import logistic_odds
from podium.operators.stats import (
    SIGNIFICANCE,
    chi_square_cells,
    chi_square_test,
    contingency_cells,
    fit_lines,
    ols_coefficients,
    ols_diagnostics,
    ols_summary,
)
from podium.operators.summaries import bootstrap_share_interval, crosstab, group_count, mean_interval, shares
from podium.plans.cleaning import CLEAN_DIMENSIONS_SQL as _DIMS
from podium.plans.reports import with_position
from podium.sources.tables import ENTRY_COLUMNS

# The sport and the events of the drill-down analyses.
DRILL_SPORT = "Athletics"
SHARE_SPORTS = ("Athletics", "Table Tennis")
MARATHON_EVENTS = ("Athletics Women's Marathon", "Athletics Men's Marathon")

# Countries with at least this many complete medal rows lead the tally.
LEADING_THRESHOLD = 500


def enriched_entries(
    entries: DataFrame,
    codes: DataFrame,
    profiles: DataFrame
) -> DataFrame:
    """Every entry with country, world_region, population, gdp_per_capita
    and gdp_total where known. One output row per entry row."""
    with_country = enrich(entries, codes.select("noc", "country"), "noc", "left")
    profile = profiles.select("country", "world_region", "population", "gdp_per_capita", "gdp_total")
    return enrich(with_country, profile, "country", "left").select(
        *[medal_or_null("medal").alias("medal") if c == "medal" else F.col(c) for c in ENTRY_COLUMNS],
        "country",
        "world_region",
        "population",
        "gdp_per_capita",
        "gdp_total",
    )


def complete_medal_rows(enriched: DataFrame) -> DataFrame:
    """Medal rows with country, world_region, season and medal all known."""
    return enriched.where(
        F.col("country").isNotNull()
        & F.col("world_region").isNotNull()
        & F.col("season").isNotNull()
        & medal_rows("medal")
    )


def medals_by_country(enriched: DataFrame) -> DataFrame:
    """``country, medals``: complete medal rows per country, all years."""
    return group_count(complete_medal_rows(enriched), ["country"], "medals")


def medals_by_country_season(enriched: DataFrame) -> DataFrame:
    """``country, season, medals``: the same rows split by season."""
    return group_count(complete_medal_rows(enriched), ["country", "season"], "medals")


def leading_countries(enriched: DataFrame, threshold: int = LEADING_THRESHOLD) -> DataFrame:
    """Countries with at least ``threshold`` complete medal rows."""
    return medals_by_country(enriched).where(F.col("medals") >= threshold)


def medals_by_region(enriched: DataFrame) -> DataFrame:
    """``world_region, medals``: complete medal rows per merged region."""
    rows = complete_medal_rows(enriched).select(merged_region("world_region").alias("world_region"))
    return group_count(rows, ["world_region"], "medals")


def distinct_world_regions(enriched: DataFrame) -> DataFrame:
    """The unmerged region labels among complete medal rows."""
    return complete_medal_rows(enriched).select("world_region").distinct()


def won_rows(enriched: DataFrame) -> DataFrame:
    """Rows with a known region as (merged world_region, won)."""
    return enriched.where(F.col("world_region").isNotNull()).select(
        merged_region("world_region").alias("world_region"), is_medal("medal").alias("won")
    )


def win_share_by_region(enriched: DataFrame) -> DataFrame:
    """Mosaic tiles of merged region by medal won, over rows with a region."""
    return shares(won_rows(enriched), "world_region", "won")


def drill_down_rows(enriched: DataFrame, condition) -> DataFrame:
    """Rows meeting ``condition`` with country, region, sport and event known.

    The outcome is filled before the completeness check, so a missing medal
    never drops a row.
    """
    complete = (
        F.col("country").isNotNull()
        & F.col("world_region").isNotNull()
        & F.col("sport").isNotNull()
        & F.col("event").isNotNull()
    )
    return enriched.where(condition & complete).select(
        "country",
        "world_region",
        outcome("medal").alias("outcome"),
        membership_flag("world_region", ASIA_LABELS).alias("in_asia"),
        membership_flag("world_region", AFRICA_LABELS).alias("in_africa"),
        "sport",
        "event",
    )


def sport_complete_entries(enriched: DataFrame, sport: str = DRILL_SPORT) -> DataFrame:
    """Entries of ``sport`` ready for drill-down tests."""
    return drill_down_rows(enriched, F.col("sport") == F.lit(sport))


def marathon_entries(enriched: DataFrame, events: Sequence[str] = MARATHON_EVENTS) -> DataFrame:
    """Entries of the given events (the two marathons by default)."""
    return drill_down_rows(enriched, F.col("event").isin(*events))


def _won_share(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    tagged = rows.select(
        *by,
        merged_region("world_region").alias("world_region"),
        (F.col("outcome") != F.lit(NO_MEDAL)).alias("won"),
    )
    return shares(tagged, "world_region", "won", by)


def win_share_in_sport(enriched: DataFrame, sports: Sequence[str] = SHARE_SPORTS) -> DataFrame:
    """Mosaic tiles within each sport; shares are computed per sport."""
    rows = drill_down_rows(enriched, F.col("sport").isin(*sports))
    return _won_share(rows, ["sport"])


def win_share_in_events(enriched: DataFrame, events: Sequence[str] = MARATHON_EVENTS) -> DataFrame:
    """Mosaic tiles over the given events taken together."""
    return _won_share(marathon_entries(enriched, events))


def cohort_rows(enriched: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Every row as (outcome, in_cohort); an unknown region is outside."""
    return enriched.select(
        outcome("medal").alias("outcome"),
        membership_flag("world_region", labels).alias("in_cohort"),
    )


def cohort_test(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cells of the outcome by cohort test, with the test on every cell."""
    return chi_square_cells(rows, "outcome", "in_cohort", by)


def cohort_test_asia(enriched: DataFrame) -> DataFrame:
    return cohort_test(cohort_rows(enriched, ASIA_LABELS))


def cohort_test_africa(enriched: DataFrame) -> DataFrame:
    return cohort_test(cohort_rows(enriched, AFRICA_LABELS))


def sport_cohort_rows(enriched: DataFrame, sport: str | None = DRILL_SPORT) -> DataFrame:
    cond = F.lit(True) if sport is None else F.col("sport") == F.lit(sport)
    return drill_down_rows(enriched, cond).select(
        "sport", "outcome", F.col("in_africa").alias("in_cohort")
    )


def cohort_test_in_sport(enriched: DataFrame, sport: str = DRILL_SPORT) -> DataFrame:
    return cohort_test(sport_cohort_rows(enriched, sport).drop("sport"))


def win_association_by_sport(enriched: DataFrame) -> DataFrame:
    """The Africa cohort test within every sport, one summary row each."""
    return chi_square_test(sport_cohort_rows(enriched, None), "outcome", "in_cohort", ["sport"])


def cohort_study_counts(enriched: DataFrame, sport: str = DRILL_SPORT) -> DataFrame:
    """The counted rows of the three cohort tests, tagged by ``test``.

    The entries are counted once, by outcome, region and whether they are
    complete rows of ``sport``. The tests then share these few rows: each
    belongs to the Asia and Africa tests, and to the one within the sport if
    it is complete.
    """
    complete = (
        F.col("country").isNotNull()
        & F.col("world_region").isNotNull()
        & F.col("sport").isNotNull()
        & F.col("event").isNotNull()
    )
    drilled = F.coalesce(complete & (F.col("sport") == F.lit(sport)), F.lit(False))
    keys = ["outcome", "world_region", "drilled"]
    counted = (
        enriched.select(outcome("medal").alias("outcome"), "world_region", drilled.alias("drilled"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    tests = [
        (F.lit("asia"), ASIA_LABELS),
        (F.lit("africa"), AFRICA_LABELS),
        (F.when(F.col("drilled"), F.lit("africa_athletics")), AFRICA_LABELS),
    ]
    tagged = F.array(
        *[F.struct(t.alias("test"), membership_flag("world_region", labels).alias("in_cohort")) for t, labels in tests]
    )
    return counted.select("outcome", "entries", F.inline(tagged)).where("test IS NOT NULL")


def cohort_association_cells(enriched: DataFrame) -> DataFrame:
    return chi_square_cells(cohort_study_counts(enriched), "outcome", "in_cohort", ["test"], weight="entries")


def cohort_outcome_shares(enriched: DataFrame) -> DataFrame:
    """Shares of medal outcome by cohort, for each of the three cohort tests.

    Per cell: its count ``n``, the outcome's share of all rows, the cohort's
    share of the outcome, the outcome's share of the cohort, and the cell's
    share of all rows.
    """
    cells = contingency_cells(cohort_study_counts(enriched), "outcome", "in_cohort", ["test"], weight="entries")

    def total(*keys: str):
        return F.sum("observed").over(Window.partitionBy("test", *keys))

    n = F.col("observed")
    return cells.select(
        "test",
        "outcome",
        "in_cohort",
        n.alias("n"),
        F.try_divide(total("outcome"), total()).alias("outcome_share"),
        F.try_divide(n, total("outcome")).alias("cohort_share_in_outcome"),
        F.try_divide(n, total("in_cohort")).alias("outcome_share_in_cohort"),
        F.try_divide(n, total()).alias("joint_share"),
    )


def medal_odds_model(enriched: DataFrame) -> DataFrame:
    """Odds of winning a medal by cohort and wealth, over all entries.

    A logistic model with indicators for countries in Asia and in Africa and
    the logarithm of GDP per head. Entries without a GDP are left out.
    """
    rows = enriched.where("gdp_per_capita > 0").select(
        is_medal("medal").alias("won"),
        membership_flag("world_region", ASIA_LABELS).cast("double").alias("from_asia"),
        membership_flag("world_region", AFRICA_LABELS).cast("double").alias("from_africa"),
        F.ln("gdp_per_capita").alias("ln_gdp_per_capita"),
    )
    return logistic_odds(rows, "won", ["from_asia", "from_africa", "ln_gdp_per_capita"])


def cohort_association_summary(cells: DataFrame) -> DataFrame:
    return cells.groupBy("test").agg(
        F.sum("observed").cast("bigint").alias("n"),
        F.max("chi2").alias("chi2"),
        F.max("dof").alias("dof"),
        F.max("p_value").alias("p_value"),
        F.max("reject").alias("reject"),
    )


def region_event_tests(enriched: DataFrame) -> DataFrame:
    """Per event and merged region: does the region win more or less often than
    all others together?

    An event's entries are few, so the tests are exact; their p-values are
    adjusted for the number of tests, and ``verdict`` says what remains.
    """
    known = "country is not null and world_region is not null and sport is not null and event is not null"
    rows = enriched.where(known).select(
        "event", merged_region("world_region").alias("world_region"), is_medal("medal").alias("won")
    )
    counts = rows.groupBy("event", "world_region").agg(F.count(F.lit(1)).alias("n"), F.count_if("won").alias("wins"))
    event = Window.partitionBy("event")
    with_others = counts.withColumns(
        {"other_n": F.sum("n").over(event) - F.col("n"), "other_wins": F.sum("wins").over(event) - F.col("wins")}
    )
    tested = with_others.withColumn("p_value", fisher_p_column("n", "wins", "other_n", "other_wins"))
    more = F.col("wins") * F.col("other_n") > F.col("other_wins") * F.col("n")
    verdict = F.when(F.col("p_adjusted") >= SIGNIFICANCE, "none").when(more, "more").otherwise("less")
    return adjust_p(tested, "p_value", "p_adjusted").withColumn("verdict", verdict)


def region_chi_square(enriched: DataFrame) -> DataFrame:
    """Test of medal won against merged region: n, chi2, dof, p_value, reject."""
    return chi_square_test(won_rows(enriched), "world_region", "won")


def expected_counts(enriched: DataFrame) -> DataFrame:
    """Observed and expected cells of merged region by medal won."""
    return chi_square_cells(won_rows(enriched), "world_region", "won").select(
        "world_region", "won", "observed", "expected"
    )


def medal_by_season_crosstab(entries: DataFrame) -> DataFrame:
    """Outcome by season counts (``summer``, ``winter``); absent pairs are 0
    and other season values count in neither column."""
    rows = entries.select(outcome("medal").alias("outcome"), "season")
    return crosstab(rows, "outcome", "season", ["Summer", "Winter"], ["summer", "winter"])


def win_by_sex_test(entries: DataFrame) -> DataFrame:
    """2x2 test of medal won against sex (F, M), with Yates' correction."""
    rows = entries.where(F.col("sex").isin("F", "M")).select("sex", is_medal("medal").alias("won"))
    return chi_square_cells(rows, "sex", "won", row_levels=["F", "M"], col_levels=[False, True]).select(
        "sex", "won", "observed", "expected", "chi2", "dof", "p_value", "reject"
    )


def entries_by_year_sex(entries: DataFrame) -> DataFrame:
    """``year, sex, n``: entries per games year and sex."""
    return group_count(entries, ["year", "sex"])


def female_indicator(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("sex").isin("F", "M")).select(
        "year", F.when(F.col("sex") == "F", F.lit(1)).otherwise(F.lit(0)).alias("is_female")
    )


def female_share_by_year(entries: DataFrame, level: float = 0.95) -> DataFrame:
    """Female share of entries per year with a t interval."""
    return mean_interval(female_indicator(entries), "year", "is_female", level)


def female_share_bootstrap(
    entries: DataFrame, replicates: int = 1000, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """Female share per year with a seeded percentile-bootstrap interval."""
    return bootstrap_share_interval(
        female_indicator(entries), "year", "is_female", replicates, level, seed
    )


def female_entries_by_country(enriched: DataFrame) -> DataFrame:
    """``country, gdp_per_capita, female_entries, position``, richest first."""
    rows = enriched.where(F.col("country").isNotNull() & F.col("gdp_per_capita").isNotNull())
    counted = rows.groupBy("country", "gdp_per_capita").agg(
        F.count_if(F.col("sex") == "F").alias("female_entries")
    )
    return with_position(
        counted, [F.col("gdp_per_capita").desc(), F.col("country").asc()]
    )


GDP_MODEL = ("gdp_per_capita", "female_entries")


def gdp_on_female_entries(points: DataFrame) -> DataFrame:
    y, x = GDP_MODEL
    return ols_coefficients(points, y, x)


def gdp_on_female_entries_summary(points: DataFrame) -> DataFrame:
    y, x = GDP_MODEL
    return ols_summary(points, y, x)


def gdp_on_female_entries_diagnostics(points: DataFrame) -> DataFrame:
    y, x = GDP_MODEL
    return ols_diagnostics(points, y, x, order_by="country")


def gdp_on_female_entries_log_fit(points: DataFrame) -> DataFrame:
    y, x = GDP_MODEL
    return fit_lines(points, [(x, y)], log_x=True).select("n", "slope", "intercept", "r2")


def entries_quality_report(
    entries: DataFrame, raw_codes: DataFrame, codes: DataFrame, profiles: DataFrame
) -> DataFrame:
    """One row per check with its count, over all years.

    The entries are read once and joined to the lookups. Each row is then
    reduced to what the checks need and a digest, by which identical rows are
    counted, so no other column is shuffled. Copies of a row collapse within
    each task first.
    """
    lookup = raw_codes.select("noc").distinct().join(codes, "noc", "left").select(
            "noc", F.lit(True).alias("_known"), "country"
        )
    profile_keys = profiles.select("country", F.lit(True).alias("_has_profile")).where(F.col("country").isNotNull())
    # JSON leaves null fields out, so a null and any text differ.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*entries.columns)), 256))
    medal = F.when(F.col("medal").isin("NA", *MEDAL_COLOURS) | F.col("medal").isNull(), F.col("medal")).otherwise("other")
    traits = ["_known", "country", "_has_profile", "age", "medal"]
    joined = (
        entries.withColumn("_digest", digest)
        .join(lookup, "noc", "left")
        .join(profile_keys, "country", "left")
        .select("_digest", "_known", "country", "_has_profile", "age", medal.alias("medal"))
        .groupBy("_digest", *traits)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    m = F.col("medal")
    c = F.col("_c")

    def weighted(condition):
        return F.coalesce(F.sum(F.when(condition, c)), F.lit(0))

    checks = {
        "rows": F.coalesce(F.sum(c), F.lit(0)),
        "repeated_rows": F.coalesce(F.sum(c - 1), F.lit(0)),
        "unknown_code_rows": weighted(F.col("_known").isNull()),
        "null_country_rows": weighted(F.col("_known") & F.col("country").isNull()),
        "no_profile_rows": weighted(F.col("country").isNotNull() & F.col("_has_profile").isNull()),
        "null_age_rows": weighted(F.col("age").isNull()),
        "null_medal_rows": weighted(m.isNull()),
        "na_medal_rows": weighted(m == F.lit("NA")),
        "medal_rows": weighted(m.isin(*MEDAL_COLOURS)),
        "other_medal_rows": weighted(m.isNotNull() & ~m.isin("NA", *MEDAL_COLOURS)),
    }
    counts = joined.agg(*[expr.cast("bigint").alias(name) for name, expr in checks.items()])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("n")) for n in checks]))
    )


def flag_unknown_codes(report_rows: list) -> list[str]:
    """Warnings for a collected quality report: entries whose code the
    lookup lacks cannot be attributed to a country."""
    notes = []
    for row in report_rows:
        if row["check"] == "unknown_code_rows" and row["n"] and row["n"] > 0:
            notes.append(f"{row['n']} entry rows carry a code missing from the code lookup")
    return notes


# SQL statements of the same results, over the input tables as views; the
# test suite checks the Spark jobs against them.
_MERGED = """CASE world_region WHEN 'ASIA (EX. NEAR EAST)' THEN 'ASIA'
  WHEN 'LATIN AMER. & CARIB' THEN 'LATIN AMERICA' WHEN 'SUB-SAHARAN AFRICA' THEN 'AFRICA'
  WHEN 'NORTHERN AFRICA' THEN 'AFRICA' ELSE world_region END"""
_OUTCOME = "CASE WHEN medal IN ('Gold', 'Silver', 'Bronze') THEN medal ELSE 'DidNotWinMedals' END"
_WON = "coalesce(medal IN ('Gold', 'Silver', 'Bronze'), false)"

_ENRICHED_BASE = f"""
WITH {_DIMS},
enriched AS (
  SELECT e.athlete_id, e.name, e.sex, e.age, e.team, e.noc, e.games, e.year, e.season, e.city,
         e.sport, e.event, CASE WHEN e.medal = 'NA' THEN NULL ELSE e.medal END AS medal,
         c.country, p.world_region, p.population, p.gdp_per_capita, p.gdp_total
  FROM athlete_entries e
  LEFT JOIN clean_codes c ON e.noc = c.noc
  LEFT JOIN clean_profiles p ON c.country = p.country
),
complete_medals AS (
  SELECT * FROM enriched
  WHERE country IS NOT NULL AND world_region IS NOT NULL AND season IS NOT NULL
    AND medal IN ('Gold', 'Silver', 'Bronze')
),
drill AS (
  SELECT country, world_region, {_OUTCOME} AS outcome,
         coalesce(world_region = 'ASIA (EX. NEAR EAST)', false) AS in_asia,
         coalesce(world_region IN ('NORTHERN AFRICA', 'SUB-SAHARAN AFRICA'), false) AS in_africa,
         sport, event
  FROM enriched
  WHERE country IS NOT NULL AND world_region IS NOT NULL AND sport IS NOT NULL AND event IS NOT NULL
)
"""

ENRICHED_ENTRIES_SQL = _ENRICHED_BASE + "SELECT * FROM enriched"
MEDALS_BY_COUNTRY_SQL = _ENRICHED_BASE + """
SELECT country, CAST(count(*) AS BIGINT) AS medals FROM complete_medals GROUP BY country"""
MEDALS_BY_COUNTRY_SEASON_SQL = _ENRICHED_BASE + """
SELECT country, season, CAST(count(*) AS BIGINT) AS medals FROM complete_medals GROUP BY country, season"""
LEADING_COUNTRIES_SQL = _ENRICHED_BASE + f"""
SELECT country, CAST(count(*) AS BIGINT) AS medals FROM complete_medals GROUP BY country
HAVING count(*) >= {LEADING_THRESHOLD}"""
MEDALS_BY_REGION_SQL = _ENRICHED_BASE + f"""
SELECT {_MERGED} AS world_region, CAST(count(*) AS BIGINT) AS medals FROM complete_medals GROUP BY 1"""
DISTINCT_WORLD_REGIONS_SQL = _ENRICHED_BASE + "SELECT DISTINCT world_region FROM complete_medals"

_SHARES = """
SELECT {by} world_region, won, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(count(*)) OVER (PARTITION BY {part} world_region) AS DOUBLE)
         / sum(count(*)) OVER ({whole}) AS region_share,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY {part} world_region) AS won_share_in_region,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER ({whole}) AS joint_share
FROM ({rows}) r GROUP BY {by} world_region, won"""

WIN_SHARE_BY_REGION_SQL = _ENRICHED_BASE + _SHARES.format(
    by="",
    part="",
    whole="",
    rows=f"SELECT {_MERGED} AS world_region, {_WON} AS won FROM enriched WHERE world_region IS NOT NULL",
)
WIN_SHARE_IN_SPORT_SQL = _ENRICHED_BASE + _SHARES.format(
    by="sport,",
    part="sport,",
    whole="PARTITION BY sport",
    rows=f"""SELECT sport, {_MERGED} AS world_region, outcome <> 'DidNotWinMedals' AS won FROM drill
             WHERE sport IN ('Athletics', 'Table Tennis')""",
)
WIN_SHARE_IN_EVENTS_SQL = _ENRICHED_BASE + _SHARES.format(
    by="",
    part="",
    whole="",
    rows=f"""SELECT {_MERGED} AS world_region, outcome <> 'DidNotWinMedals' AS won FROM drill
             WHERE event IN ('Athletics Women''s Marathon', 'Athletics Men''s Marathon')""",
)
SPORT_COMPLETE_ENTRIES_SQL = _ENRICHED_BASE + "SELECT * FROM drill WHERE sport = 'Athletics'"
MARATHON_ENTRIES_SQL = _ENRICHED_BASE + """
SELECT * FROM drill WHERE event IN ('Athletics Women''s Marathon', 'Athletics Men''s Marathon')"""

EXPECTED_COUNTS_SQL = _ENRICHED_BASE + f"""
, cells AS (
  SELECT {_MERGED} AS world_region, {_WON} AS won FROM enriched WHERE world_region IS NOT NULL
), grid AS (
  SELECT r.world_region, w.won
  FROM (SELECT DISTINCT world_region FROM cells) r, (SELECT DISTINCT won FROM cells) w
), observed AS (
  SELECT g.world_region, g.won,
         (SELECT count(*) FROM cells c WHERE c.world_region = g.world_region AND c.won = g.won) AS observed
  FROM grid g
)
SELECT world_region, won, CAST(observed AS BIGINT) AS observed,
       CAST(sum(observed) OVER (PARTITION BY world_region) AS DOUBLE)
         * sum(observed) OVER (PARTITION BY won) / sum(observed) OVER () AS expected
FROM observed"""

MEDAL_BY_SEASON_CROSSTAB_SQL = f"""
SELECT {_OUTCOME} AS outcome,
       CAST(count_if(season = 'Summer') AS BIGINT) AS summer,
       CAST(count_if(season = 'Winter') AS BIGINT) AS winter
FROM athlete_entries GROUP BY 1"""

ENTRIES_BY_YEAR_SEX_SQL = "SELECT year, sex, CAST(count(*) AS BIGINT) AS n FROM athlete_entries GROUP BY year, sex"

FEMALE_ENTRIES_BY_COUNTRY_SQL = _ENRICHED_BASE + """
SELECT country, gdp_per_capita, CAST(count_if(sex = 'F') AS BIGINT) AS female_entries,
       CAST(row_number() OVER (ORDER BY gdp_per_capita DESC, country ASC) AS INTEGER) AS position
FROM enriched WHERE country IS NOT NULL AND gdp_per_capita IS NOT NULL
GROUP BY country, gdp_per_capita"""

GDP_ON_FEMALE_ENTRIES_LOG_FIT_SQL = (
    FEMALE_ENTRIES_BY_COUNTRY_SQL.replace(_ENRICHED_BASE, _ENRICHED_BASE + ", points AS (", 1)
    + """)
SELECT CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0
            THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END AS intercept,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN 1 - greatest(regr_syy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_sxy(y, x), 0)
                 / regr_syy(y, x) END AS r2
FROM (SELECT CAST(gdp_per_capita AS DOUBLE) AS y,
             CASE WHEN female_entries > 0 THEN ln(female_entries) END AS x FROM points)"""
)

ENTRIES_QUALITY_REPORT_SQL = f"""
WITH {_DIMS},
joined AS (
  SELECT e.*, k.noc IS NOT NULL AS known, c.country,
         EXISTS (SELECT 1 FROM clean_profiles p WHERE p.country = c.country) AS has_profile
  FROM athlete_entries e
  LEFT JOIN (SELECT DISTINCT noc FROM noc_codes) k ON e.noc = k.noc
  LEFT JOIN clean_codes c ON e.noc = c.noc
)
SELECT 'rows' AS "check", CAST(count(*) AS BIGINT) AS n FROM joined
UNION ALL SELECT 'repeated_rows', CAST((SELECT count(*) FROM athlete_entries)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM athlete_entries)) AS BIGINT)
UNION ALL SELECT 'unknown_code_rows', CAST(count_if(NOT known) AS BIGINT) FROM joined
UNION ALL SELECT 'null_country_rows', CAST(count_if(known AND country IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'no_profile_rows', CAST(count_if(country IS NOT NULL AND NOT has_profile) AS BIGINT) FROM joined
UNION ALL SELECT 'null_age_rows', CAST(count_if(age IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'null_medal_rows', CAST(count_if(medal IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'na_medal_rows', CAST(count_if(medal = 'NA') AS BIGINT) FROM joined
UNION ALL SELECT 'medal_rows', CAST(count_if(medal IN ('Gold', 'Silver', 'Bronze')) AS BIGINT) FROM joined
UNION ALL SELECT 'other_medal_rows',
  CAST(count_if(medal IS NOT NULL AND medal NOT IN ('NA', 'Gold', 'Silver', 'Bronze')) AS BIGINT) FROM joined"""

FEMALE_SHARE_BY_YEAR_SQL = f"""
WITH x AS (
  SELECT year, CASE WHEN sex = 'F' THEN 1.0 ELSE 0.0 END::DOUBLE AS v FROM athlete_entries
  WHERE sex IN ('F', 'M')
), g AS (
  SELECT year, count(*) AS n, avg(v) AS share, stddev_samp(v) AS s FROM x GROUP BY year
)
SELECT year, CAST(n AS BIGINT) AS n, share,
       CASE WHEN n = 1 THEN NULL WHEN s = 0 THEN share
            ELSE share - {t_quantile_duckdb_sql(0.975, "n - 1")} * s / sqrt(n) END AS ci_low,
       CASE WHEN n = 1 THEN NULL WHEN s = 0 THEN share
            ELSE share + {t_quantile_duckdb_sql(0.975, "n - 1")} * s / sqrt(n) END AS ci_high
FROM g"""
