"""Entry points: one function per analysis, each taking ``(spark, folder)``.

``folder`` holds the input tables (one Parquet per table). Each function
reads what it needs with explicit schemas, builds the plan and returns the
result as a DataFrame; jobs that also write tables put them under the
session's shared folder (see ``podium.session``), in a location fixed by the
job and the input folder so reruns overwrite rather than add.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.joins import unmatched_keys
from podium.operators.stats import regression_band as band
from podium.operators.summaries import group_count, histogram, kernel_density
from podium.plans import batch, exploration, history, ingest, people, reports, sql_views, standings, study
from podium.plans.cleaning import alias_proposals as _alias_proposals
from podium.plans.cleaning import clean_codes as _clean_codes
from podium.plans.cleaning import clean_codes_chained as _clean_codes_chained
from podium.plans.cleaning import clean_profiles as _clean_profiles
from podium.session import ensure_checkpoint_dir, job_dir, run_dir, run_together
from podium.sources import delimited
from podium.sources.published import publish, read_published
from podium.sources.tables import (
    ATHLETE_ENTRIES,
    COUNTRY_ALIASES,
    COUNTRY_PROFILES,
    ENTRY_LINES,
    GAMES_HOSTS,
    NOC_CODES,
    read_sources,
    read_table,
    table_path,
)
from podium.streaming import ingest as stream_ingest
from podium.streaming import medal_table as stream_medals
from podium.streaming import standings as stream_standings

# ---------------------------------------------------------------- helpers


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return _clean_codes(s.codes, s.aliases)


def _medals(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return reports.medal_entries(s.entries, _clean_codes(s.codes, s.aliases))


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_profiles(read_table(spark, folder, COUNTRY_PROFILES))


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return exploration.enriched_entries(
        s.entries, _clean_codes(s.codes, s.aliases), _clean_profiles(s.profiles)
    )


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ATHLETE_ENTRIES)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ENTRY_LINES)


# ---------------------------------------------------------- dimensions


def clean_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One country per code, spelled as the profiles spell it."""
    return _codes(spark, folder)


def clean_codes_chained(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup cleaning with ordered substring rewrites."""
    s = read_sources(spark, folder)
    return _clean_codes_chained(s.codes, s.aliases)


def clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed profile names and regions, with total GDP."""
    return _profiles(spark, folder)


# ------------------------------------------------------------- reports


def entries_with_country(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return reports.entries_with_country(s.entries, _clean_codes(s.codes, s.aliases))


def medal_entries(spark: SparkSession, folder: str) -> DataFrame:
    return _medals(spark, folder)


def medal_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.medal_table(_medals(spark, folder))


def medals_vs_gdp(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: medal counts with GDP per head and total GDP, ranked."""
    return reports.medals_vs_gdp(_medals(spark, folder), _profiles(spark, folder))


def medals_vs_gdp_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report written as Spark SQL over registered views."""
    return sql_views.medals_vs_gdp_sql(spark, read_sources(spark, folder))


def top_medal_countries(spark: SparkSession, folder: str) -> DataFrame:
    return medals_vs_gdp(spark, folder).where(F.col("position") <= 5)


def delegation_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delegation_sizes(_medals(spark, folder))


def delegation_report_by_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Delegation over all entries, with GDP and medals."""
    s = read_sources(spark, folder)
    return reports.delegation_report_by_entries(
        s.entries, _clean_codes(s.codes, s.aliases), _clean_profiles(s.profiles), _medals(spark, folder)
    )


def host_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Medal rows of host countries at home against their average elsewhere."""
    s = read_sources(spark, folder)
    return reports.host_effect(s.entries, _clean_codes(s.codes, s.aliases), read_table(spark, folder, GAMES_HOSTS))


def all_time_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Every country's medals so far and its rank after each games."""
    return standings.all_time_standings(_entries(spark, folder), _codes(spark, folder))


def medal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected medal rows per country at every games since 2000, beside the real ones."""
    return standings.medal_forecast(
        _entries(spark, folder), _codes(spark, folder), read_table(spark, folder, GAMES_HOSTS)
    )


def medals_beyond_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """Medals beyond what delegation and wealth explain; the coefficients of the
    model are published, see ``medals_beyond_wealth_coefficients``."""
    out = run_dir(spark, "medals_beyond_wealth", folder)
    # The model needs the report before its result does, so the report is written once.
    delegation_report_by_entries(spark, folder).write.parquet(out)
    surplus, model = standings.medals_beyond_wealth(spark.read.parquet(out))
    publish(model.coefficients(surplus), job_dir(spark, "medals_beyond_wealth_coefficients", folder))
    return surplus


def medals_beyond_wealth_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """The coefficient table of the last run of ``medals_beyond_wealth``."""
    return read_published(spark, job_dir(spark, "medals_beyond_wealth_coefficients", folder))


def trend_line_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Nine fitted lines with confidence bands over the range of the data."""
    return batch.trend_line_bands(
        {
            batch.FEMALE_ENTRIES: female_entries_by_country(spark, folder),
            batch.MEDALS_VS_GDP: medals_vs_gdp(spark, folder),
            batch.DELEGATION_VS_MEDALS: delegation_vs_medals(spark, folder),
            batch.DELEGATION_BY_ENTRIES: delegation_report_by_entries(spark, folder),
        }
    )


def cohort_outcome_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Medal outcome by regional cohort, as shares."""
    return exploration.cohort_outcome_shares(_enriched(spark, folder))


def medal_odds_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whether athletes from Asia or Africa win less often at equal wealth."""
    return exploration.medal_odds_model(_enriched(spark, folder))


def athlete_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Every athlete's games, years and medals."""
    return people.athlete_careers(_entries(spark, folder))


def delegation_vs_gdp(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delegation_vs_gdp(_medals(spark, folder), _profiles(spark, folder))


def delegation_vs_medals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delegation_vs_medals(_medals(spark, folder))


def delegation_sizes_by_entries(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return reports.delegation_sizes_by_entries(s.entries, _clean_codes(s.codes, s.aliases))


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_countries(_medals(spark, folder), _profiles(spark, folder))


def medal_table_by_games(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return reports.medal_table_by_games(s.entries, _clean_codes(s.codes, s.aliases))


def medals_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Medal rows per million inhabitants, ranked."""
    return reports.medals_per_capita(_medals(spark, folder), _profiles(spark, folder))


def medal_share_by_games(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's share of the medal rows of every games."""
    s = read_sources(spark, folder)
    return reports.medal_share_by_games(s.entries, _clean_codes(s.codes, s.aliases))


def delegation_headcount_approx(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return reports.delegation_headcount(s.entries, _clean_codes(s.codes, s.aliases))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_keys(_entries(spark, folder), read_table(spark, folder, NOC_CODES), "noc")


def entries_per_noc(spark: SparkSession, folder: str) -> DataFrame:
    return group_count(_entries(spark, folder), ["noc"])


def distinct_sports_events(spark: SparkSession, folder: str) -> DataFrame:
    return group_count(_entries(spark, folder), ["sport", "event"], "entries")


# -------------------------------------------------------- batch job, TSV


def country_medal_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job; writes three reports, returns medals-and-GDP."""
    out = job_dir(spark, "country_medal_reports", folder)
    return batch.country_medal_reports(spark, read_sources(spark, folder), out)


def report_trend_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three reports, read them back by position, fit eight lines."""
    out = run_dir(spark, "report_trend_fits", folder)
    reports_ = batch.build_reports(read_sources(spark, folder), spark)
    paths = batch.write_reports(reports_, out)
    return batch.report_trend_fits(spark, paths)


def tsv_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flagship report as TSV part files; return the written lines.
    The folder is the same for every run, so a rerun replaces the report."""
    out = job_dir(spark, "tsv_report_sink", folder)
    batch.write_report_parts(medals_vs_gdp(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def tsv_report_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flagship report as one ordered file; return numbered lines."""
    out = run_dir(spark, "tsv_report_single_file", folder)
    report = medals_vs_gdp(spark, folder)
    paths = batch.write_reports({batch.MEDALS_VS_GDP: report}, out)
    return batch.read_report_lines(spark, paths[batch.MEDALS_VS_GDP])


def report_tsv_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flagship report as part files and read it back by position."""
    out = run_dir(spark, "report_tsv_readback", folder)
    batch.write_report_parts(medals_vs_gdp(spark, folder), out)
    return batch.read_report(spark, out, batch.MEDALS_VS_GDP)


def medal_gdp_trends(spark: SparkSession, folder: str) -> DataFrame:
    return batch.trend_fits(medals_vs_gdp(spark, folder), batch.MEDALS_VS_GDP)


def delegation_gdp_trends(spark: SparkSession, folder: str) -> DataFrame:
    return batch.trend_fits(delegation_vs_gdp(spark, folder), batch.DELEGATION_VS_GDP)


def delegation_medal_trends(spark: SparkSession, folder: str) -> DataFrame:
    return batch.trend_fits(delegation_vs_medals(spark, folder), batch.DELEGATION_VS_MEDALS)


# Display range of the delegation joint plots: x from 0 to 200.
BAND_FROM, BAND_TO, BAND_POINTS = 0.0, 200.0, 100
MARGIN_VARIABLES = ["avg_delegation", "gdp_per_capita", "gdp_total"]


def regression_band(spark: SparkSession, folder: str) -> DataFrame:
    return band(
        delegation_vs_gdp(spark, folder),
        "avg_delegation",
        ["gdp_per_capita", "gdp_total"],
        BAND_FROM,
        BAND_TO,
        BAND_POINTS,
    )


def delegation_gdp_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(delegation_vs_gdp(spark, folder), MARGIN_VARIABLES)


def delegation_gdp_densities(spark: SparkSession, folder: str) -> DataFrame:
    return kernel_density(delegation_vs_gdp(spark, folder), MARGIN_VARIABLES)


# ------------------------------------------------------ exploration


def enriched_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched base table and publish it for later analyses, which
    find it by ``published_entries``, in this session or another one."""
    return publish(_enriched(spark, folder), job_dir(spark, "enriched_entries", folder))


def published_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched base table as last published."""
    return read_published(spark, job_dir(spark, "enriched_entries", folder))


def notebook_study(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration: publish the base table once, then take every
    distribution, test and regression from what was published."""
    return study.study_figures(enriched_entries(spark, folder))


def medals_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.medals_by_country(_enriched(spark, folder))


def medals_by_country_season(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.medals_by_country_season(_enriched(spark, folder))


def leading_countries(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.leading_countries(_enriched(spark, folder))


def medals_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.medals_by_region(_enriched(spark, folder))


def distinct_world_regions(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.distinct_world_regions(_enriched(spark, folder))


def win_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.win_share_by_region(_enriched(spark, folder))


def win_share_in_sport(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.win_share_in_sport(_enriched(spark, folder))


def win_share_in_events(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.win_share_in_events(_enriched(spark, folder))


def sport_complete_entries(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.sport_complete_entries(_enriched(spark, folder))


def marathon_entries(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.marathon_entries(_enriched(spark, folder))


def cohort_test_asia(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.cohort_test_asia(_enriched(spark, folder))


def cohort_test_africa(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.cohort_test_africa(_enriched(spark, folder))


def cohort_test_in_sport(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.cohort_test_in_sport(_enriched(spark, folder))


def cohort_association_study(spark: SparkSession, folder: str) -> DataFrame:
    """The three cohort tests in one job; the cells are written as side output."""
    out = run_dir(spark, "cohort_association_study", folder)
    cells = exploration.cohort_association_cells(_enriched(spark, folder))
    cells.write.mode("overwrite").parquet(out)
    return exploration.cohort_association_summary(spark.read.parquet(out))


def win_association_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.win_association_by_sport(_enriched(spark, folder))


def chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.region_chi_square(_enriched(spark, folder))


def expected_counts(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.expected_counts(_enriched(spark, folder))


def medal_by_season_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.medal_by_season_crosstab(_entries(spark, folder))


def win_by_sex_test(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.win_by_sex_test(_entries(spark, folder))


def entries_by_year_sex(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.entries_by_year_sex(_entries(spark, folder))


def female_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.female_share_by_year(_entries(spark, folder))


def female_share_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.female_share_bootstrap(_entries(spark, folder))


def female_entries_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.female_entries_by_country(_enriched(spark, folder))


def gdp_on_female_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of GDP per head on female entries. The points are
    computed first and checkpointed; coefficient, model and diagnostic
    tables are all written under the job's folder."""
    out = run_dir(spark, "gdp_on_female_entries", folder)
    points = exploration.female_entries_by_country(_enriched(spark, folder))
    points.write.mode("overwrite").parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    tables = {
        "coefficients": exploration.gdp_on_female_entries(points),
        "model": exploration.gdp_on_female_entries_summary(points),
        "diagnostics": exploration.gdp_on_female_entries_diagnostics(points),
    }
    run_together(
        [(lambda n=n, df=df: df.write.mode("overwrite").parquet(f"{out}/{n}")) for n, df in tables.items()]
    )
    return spark.read.parquet(f"{out}/coefficients")


def gdp_on_female_entries_summary(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.gdp_on_female_entries_summary(
        exploration.female_entries_by_country(_enriched(spark, folder))
    )


def gdp_on_female_entries_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.gdp_on_female_entries_diagnostics(
        exploration.female_entries_by_country(_enriched(spark, folder))
    )


def gdp_on_female_entries_log_fit(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.gdp_on_female_entries_log_fit(
        exploration.female_entries_by_country(_enriched(spark, folder))
    )


def entries_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation counts; entries with unknown codes are flagged as a warning.

    The report (one row per check) is checkpointed once, read for the
    unknown-code check and handed back, so the counts are not recomputed.
    """
    s = read_sources(spark, folder)
    ensure_checkpoint_dir(spark)
    report = exploration.entries_quality_report(
        s.entries, s.codes, _clean_codes(s.codes, s.aliases), _clean_profiles(s.profiles)
    ).checkpoint(eager=True)
    flagged = report.where(F.col("check") == F.lit("unknown_code_rows")).collect()
    for note in exploration.flag_unknown_codes(flagged):
        warnings.warn(note, stacklevel=2)
    return report


def alias_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Profile names that unmatched lookup names most likely mean."""
    s = read_sources(spark, folder)
    return _alias_proposals(s.entries, s.codes, s.aliases, s.profiles)


def region_event_tests(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.region_event_tests(_enriched(spark, folder))


# ------------------------------------------------------------ people


def disciplines_opened_to_women(spark: SparkSession, folder: str) -> DataFrame:
    return people.disciplines_opened_to_women(_entries(spark, folder))


def athlete_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return people.athlete_ranking(people.athlete_careers(_entries(spark, folder)))


def age_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return people.age_profiles(_entries(spark, folder))


def mean_age_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return people.mean_age_by_year(_entries(spark, folder))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return people.age_histogram(_entries(spark, folder))


def age_density(spark: SparkSession, folder: str) -> DataFrame:
    return people.age_density(_entries(spark, folder))


# ------------------------------------------------------------ ingest


def csv_scan_strings(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.scan_strings(_lines(spark, folder))


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.scan_typed(_lines(spark, folder))


def entries_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate delivered lines; write typed entries and the quarantine."""
    out = run_dir(spark, "entries_csv_ingest", folder)
    paths = ingest.write_ingest(_lines(spark, folder), out)
    return spark.read.parquet(paths["entries"])


def entry_medal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every version of each delivered entry's medal for later reports,
    which find it by ``published_medal_history``."""
    valid, _ = ingest.ingest(_lines(spark, folder))
    return publish(history.entry_medal_history(valid), job_dir(spark, "entry_medal_history", folder))


def published_medal_history(spark: SparkSession, folder: str) -> DataFrame:
    """The medal history as last published."""
    return read_published(spark, job_dir(spark, "entry_medal_history", folder))


#: Files that one batch of the ingest stream takes; a backlog is worked off batch by batch.
FILES_PER_BATCH = 1000


def entry_lines_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the line table until it has caught up."""
    out = job_dir(spark, "entry_lines_stream_ingest", folder)
    query = stream_ingest.start_ingest(
        spark,
        stream_ingest.exact_glob(table_path(folder, ENTRY_LINES)),
        f"{out}/tables",
        f"{out}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    query.awaitTermination()
    entries, _ = stream_ingest.read_ingested(spark, f"{out}/tables")
    return entries


def medal_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming medal table over the entries until caught up."""
    out = job_dir(spark, "medal_table_stream", folder)
    query = stream_medals.start_medal_table(
        spark,
        stream_ingest.exact_glob(table_path(folder, ATHLETE_ENTRIES)),
        _codes(spark, folder),
        f"{out}/table",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    return stream_medals.read_medal_table(spark, f"{out}/table")


def corrected_standings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the corrected standings over the line table until caught up."""
    out = job_dir(spark, "corrected_standings_stream", folder)
    query = stream_standings.start_standings(
        spark,
        stream_ingest.exact_glob(table_path(folder, ENTRY_LINES)),
        _codes(spark, folder),
        f"{out}/standings",
        f"{out}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    query.awaitTermination()
    return read_published(spark, f"{out}/standings")


# ------------------------------------------------------------- schema

LISTED_TABLES = [ATHLETE_ENTRIES, NOC_CODES, COUNTRY_PROFILES, COUNTRY_ALIASES, ENTRY_LINES]


def schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the five input tables as stored, with position and type."""
    rows = []
    for name in LISTED_TABLES:
        stored = spark.read.parquet(table_path(folder, name)).schema
        for pos, field in enumerate(stored.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )

