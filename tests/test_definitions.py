"""Test that every query expressible in SQL matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from answerpace.definitions import sql_definitions
from answerpace.registry import all_queries
from tests.comparing import assert_same_rows, rows, run_sql, to_tuples

QUERIES = all_queries()
DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def sites(messy_site, small_site, empty_site):
    return {"messy": messy_site, "ordinary": small_site, "empty": empty_site}


@pytest.fixture(scope="module", params=DEFINITIONS)
def runs(request, spark, sites):
    """Run a query and its SQL definition on all sites concurrently; return a future per site."""

    def run_query_and_reference(data_dir):
        result = QUERIES[request.param](spark, data_dir).toArrow()
        return result, run_sql(data_dir, DEFINITIONS[request.param])

    with ThreadPoolExecutor() as pool:
        return {
            site: pool.submit(run_query_and_reference, data_dir)
            for site, data_dir in sites.items()
        }


@pytest.mark.parametrize("site", ["messy", "ordinary", "empty"])
def test_query_matches_sql_definition(runs, site):
    result, expected = runs[site].result()
    assert result.column_names == expected.column_names
    assert expected.num_rows or site == "empty"
    assert_same_rows(to_tuples(result), to_tuples(expected))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - DEFINITIONS.keys()))
def test_query_without_sql_definition_returns_no_rows_for_empty_tables(
    spark, empty_site, name
):
    assert rows(QUERIES[name](spark, empty_site)) == []
