"""Every analysis that SQL can state, checked against DuckDB on the same tables.

Runs on the smallest table set and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from podium import queries as q
from podium.plans import cleaning, exploration, reports, standings

from .oracle import assert_same, duck

CASES = {
    "clean_codes": (q.clean_codes, cleaning.CLEAN_CODES_SQL),
    "clean_codes_chained": (q.clean_codes_chained, cleaning.CLEAN_CODES_CHAINED_SQL),
    "clean_profiles": (q.clean_profiles, cleaning.CLEAN_PROFILES_SQL),
    "entries_with_country": (q.entries_with_country, reports.ENTRIES_WITH_COUNTRY_SQL),
    "medal_entries": (q.medal_entries, reports.MEDAL_ENTRIES_SQL),
    "medal_table": (q.medal_table, reports.MEDAL_TABLE_SQL),
    "medals_vs_gdp": (q.medals_vs_gdp, reports.MEDALS_VS_GDP_SQL),
    "top_medal_countries": (q.top_medal_countries, reports.TOP_MEDAL_COUNTRIES_SQL),
    "delegation_sizes": (q.delegation_sizes, reports.DELEGATION_SIZES_SQL),
    "delegation_vs_gdp": (q.delegation_vs_gdp, reports.DELEGATION_VS_GDP_SQL),
    "delegation_vs_medals": (q.delegation_vs_medals, reports.DELEGATION_VS_MEDALS_SQL),
    "delegation_sizes_by_entries": (q.delegation_sizes_by_entries, reports.DELEGATION_SIZES_BY_ENTRIES_SQL),
    "unmatched_countries": (q.unmatched_countries, reports.UNMATCHED_COUNTRIES_SQL),
    "medal_table_by_games": (q.medal_table_by_games, reports.MEDAL_TABLE_BY_GAMES_SQL),
    "unmatched_codes": (q.unmatched_codes, reports.UNMATCHED_CODES_SQL),
    "entries_per_noc": (q.entries_per_noc, reports.ENTRIES_PER_NOC_SQL),
    "distinct_sports_events": (q.distinct_sports_events, reports.DISTINCT_SPORTS_EVENTS_SQL),
    "country_medal_reports": (q.country_medal_reports, reports.MEDALS_VS_GDP_SQL),
    "tsv_report_sink": (q.tsv_report_sink, reports.TSV_REPORT_SINK_SQL),
    "tsv_report_single_file": (q.tsv_report_single_file, reports.TSV_REPORT_SINGLE_FILE_SQL),
    "report_tsv_readback": (q.report_tsv_readback, reports.REPORT_TSV_READBACK_SQL),
    "medal_gdp_trends": (q.medal_gdp_trends, reports.MEDAL_GDP_TRENDS_SQL),
    "delegation_gdp_trends": (q.delegation_gdp_trends, reports.DELEGATION_GDP_TRENDS_SQL),
    "delegation_medal_trends": (q.delegation_medal_trends, reports.DELEGATION_MEDAL_TRENDS_SQL),
    "report_trend_fits": (q.report_trend_fits, reports.REPORT_TREND_FITS_SQL),
    "delegation_gdp_histograms": (q.delegation_gdp_histograms, reports.DELEGATION_GDP_HISTOGRAMS_SQL),
    "delegation_gdp_densities": (q.delegation_gdp_densities, reports.DELEGATION_GDP_DENSITIES_SQL),
    "medal_table_stream": (q.medal_table_stream, reports.MEDAL_TABLE_SQL),
    "enriched_entries": (q.enriched_entries, exploration.ENRICHED_ENTRIES_SQL),
    "medals_by_country": (q.medals_by_country, exploration.MEDALS_BY_COUNTRY_SQL),
    "medals_by_country_season": (q.medals_by_country_season, exploration.MEDALS_BY_COUNTRY_SEASON_SQL),
    "leading_countries": (q.leading_countries, exploration.LEADING_COUNTRIES_SQL),
    "medals_by_region": (q.medals_by_region, exploration.MEDALS_BY_REGION_SQL),
    "distinct_world_regions": (q.distinct_world_regions, exploration.DISTINCT_WORLD_REGIONS_SQL),
    "win_share_by_region": (q.win_share_by_region, exploration.WIN_SHARE_BY_REGION_SQL),
    "win_share_in_sport": (q.win_share_in_sport, exploration.WIN_SHARE_IN_SPORT_SQL),
    "win_share_in_events": (q.win_share_in_events, exploration.WIN_SHARE_IN_EVENTS_SQL),
    "sport_complete_entries": (q.sport_complete_entries, exploration.SPORT_COMPLETE_ENTRIES_SQL),
    "marathon_entries": (q.marathon_entries, exploration.MARATHON_ENTRIES_SQL),
    "expected_counts": (q.expected_counts, exploration.EXPECTED_COUNTS_SQL),
    "medal_by_season_crosstab": (q.medal_by_season_crosstab, exploration.MEDAL_BY_SEASON_CROSSTAB_SQL),
    "entries_by_year_sex": (q.entries_by_year_sex, exploration.ENTRIES_BY_YEAR_SEX_SQL),
    "female_entries_by_country": (q.female_entries_by_country, exploration.FEMALE_ENTRIES_BY_COUNTRY_SQL),
    "gdp_on_female_entries_log_fit": (
        q.gdp_on_female_entries_log_fit,
        exploration.GDP_ON_FEMALE_ENTRIES_LOG_FIT_SQL,
    ),
    "entries_quality_report": (q.entries_quality_report, exploration.ENTRIES_QUALITY_REPORT_SQL),
    "medals_per_capita": (q.medals_per_capita, reports.MEDALS_PER_CAPITA_SQL),
    "medal_share_by_games": (q.medal_share_by_games, reports.MEDAL_SHARE_BY_GAMES_SQL),
    "medals_vs_gdp_sql": (q.medals_vs_gdp_sql, reports.MEDALS_VS_GDP_SQL),
    "female_share_by_year": (q.female_share_by_year, exploration.FEMALE_SHARE_BY_YEAR_SQL),
    "all_time_standings": (q.all_time_standings, standings.ALL_TIME_STANDINGS_SQL),
    "regression_band": (q.regression_band, reports.REGRESSION_BAND_SQL),
}

SETS = ("sf0.001", "odd")


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, table_set, name):
    folder = os.path.join(data_dir, table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {table_set}")
    run, sql = CASES[name]
    assert_same(run(spark, folder), duck(folder), sql)


# The main reports also at the next table size, where more countries and
# ties appear.
LARGER = ("medals_vs_gdp", "delegation_vs_gdp", "delegation_vs_medals", "delegation_sizes", "win_share_in_sport")


@pytest.mark.parametrize("name", LARGER)
def test_matches_sql_larger(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    if not os.path.isdir(folder):
        pytest.skip("no table set sf0.01")
    run, sql = CASES[name]
    assert_same(run(spark, folder), duck(folder), sql)
