"""Compare built-in queries with their DuckDB reference SQL on typical, edge-case and empty data."""

import pytest

from arcmatch.catalog import all_queries
from tests.conftest import STRATEGY_CONFIGS
from tests.support import assert_same_rows, plain, run_sql

pytestmark = pytest.mark.concurrent

QUERIES = all_queries()

# One representative query per join usage pattern.
JOIN_QUERIES = (
    *(
        "distance_join",
        "distance_join_fine",
        "radius_sweep",
        "delivery_reach",
        "answer_searches",
    ),
    *(
        "hotel_radius_profile",
        "k_nearest_restaurants",
        "stay_and_dine",
        "price_autocorrelation",
    ),
    *("search_supply_gaps", "device_encounters", "restaurant_guest_share"),
)


@pytest.mark.parametrize("folder", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(spark, folders, name, folder):
    actual = QUERIES[name].run(spark, folders[folder]).toArrow()
    expected = run_sql(folders[folder], QUERIES[name].sql)
    assert actual.column_names == expected.column_names
    assert plain(actual).schema.types == plain(expected).schema.types
    assert_same_rows(actual, expected)
    assert len(actual) or folder != "odd", "the odd tables should exercise every query"


@pytest.mark.parametrize("strategy", ["salted", "crowded"])
@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_join_strategy_does_not_change_results(spark, folders, name, strategy):
    for key, value in STRATEGY_CONFIGS[strategy].items():
        spark.conf.set(key, str(value))
    query = QUERIES[name]
    assert_same_rows(
        query.run(spark, folders["odd"]), run_sql(folders["odd"], query.sql)
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_reference_sql_handles_empty_tables(spark, folders, name):
    expected_counts = {"estimate_pair_counts": 6, "fit_distance_decay": 1}
    assert len(
        QUERIES[name].run(spark, folders["empty"]).collect()
    ) == expected_counts.get(name, 0)
