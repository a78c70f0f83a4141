"""Each job against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from tapline.plans import bronze, gold

CASES = [
    (gold.grouped_count, gold.GROUPED_COUNT_SQL),
    (gold.bronze_to_silver, gold.BRONZE_TO_SILVER_SQL),
    (gold.silver_to_gold, gold.SILVER_GOLD_SQL),
    (gold.preview, gold.PREVIEW_SQL),
    (gold.legacy_gold_replay, gold.LEGACY_GOLD_REPLAY_SQL),
    (gold.gold_by_day, gold.GOLD_BY_DAY_SQL),
    (gold.gold_change, gold.GOLD_CHANGE_SQL),
    (gold.normalized_grouped_count, gold.NORMALIZED_GROUPED_COUNT_SQL),
    (gold.type_country_rollup, gold.TYPE_COUNTRY_ROLLUP_SQL),
    (gold.type_country_cube, gold.TYPE_COUNTRY_CUBE_SQL),
    (gold.distinct_breweries_per_country, gold.DISTINCT_BREWERIES_PER_COUNTRY_SQL),
    (gold.top_cities, gold.TOP_CITIES_SQL),
    (gold.country_partition_skew, gold.COUNTRY_PARTITION_SKEW_SQL),
    (gold.website_hosts, gold.WEBSITE_HOSTS_SQL),
    (gold.geo_grid_counts, gold.GEO_GRID_COUNTS_SQL),
    (gold.missing_coordinates_by_country, gold.MISSING_COORDINATES_BY_COUNTRY_SQL),
    (gold.incremental_gold, gold.INCREMENTAL_GOLD_SQL),
    (gold.source_to_gold, gold.SOURCE_TO_GOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_its_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
