"""Check every query's schema and unique key, and compare exact results with reference SQL or a row-by-row model.

The input is the sample tables plus synthetic edge-case rows.
"""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from bookfeed.cli import get_named_queries
from bookfeed.plans import (
    feed_sql,
    journal_sql,
    payees_sql,
    reconcile_sql,
    reports_sql,
    streams_sql,
)
from tests.helpers import assert_same_rows, read_tables, collect_rows, run_sql
from tests.models.results import ExpectedResults

QUERIES = get_named_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        feed_sql,
        journal_sql,
        payees_sql,
        reconcile_sql,
        reports_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
MODELLED_QUERIES = [name for name in QUERIES if hasattr(ExpectedResults, name)]
RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)


@pytest.fixture(scope="module")
def expected(odd_folder):
    return ExpectedResults(read_tables(odd_folder))


@pytest.fixture(scope="module")
def results(request, spark, odd_folder):
    """Map each selected query to a future of its schema and rows. Small queries leave cores idle, so four run at once."""

    def run_query(name):
        df = QUERIES[name](spark, odd_folder)
        return df.schema, collect_rows(df)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_expected_schema_and_unique_key(results, name):
    schema, rows = results[name].result()
    assert (
        schema.simpleString()
        == StructType.fromDDL(RESULT_SHAPES[name]["columns"]).simpleString()
    )
    key_indices = [schema.names.index(column) for column in RESULT_SHAPES[name]["key"]]
    assert not key_indices or len(
        {tuple(row[index] for index in key_indices) for row in rows}
    ) == len(rows)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, odd_folder, name):
    schema, rows = results[name].result()
    expected_columns, expected_rows = run_sql(odd_folder, SQL[name])
    assert expected_rows
    assert schema.names == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", MODELLED_QUERIES)
def test_query_matches_reference_model(results, expected, name):
    expected_rows = list(getattr(expected, name)())
    assert expected_rows
    assert_same_rows(results[name].result()[1], expected_rows)


@pytest.mark.parametrize("name", ["similar_payee_lookup"])
def test_similarity_search_has_no_false_positives_and_high_recall(
    results, odd_folder, name
):
    actual = set(results[name].result()[1])
    true_pairs = set(run_sql(odd_folder, payees_sql.ALL_SIMILAR_PAYEES)[1])
    assert actual <= true_pairs and len(actual) >= 0.98 * len(true_pairs) > 0
    assert all(similarity < 1 for *_, similarity in true_pairs - actual)


def test_only_estimates_predictions_and_similarity_search_lack_exact_reference():
    approximate_queries = (
        QUERIES.keys() - SQL.keys() - {*MODELLED_QUERIES, "similar_payee_lookup"}
    )
    assert {QUERIES[name].__module__ for name in approximate_queries} == {
        "bookfeed.plans.estimates",
        "bookfeed.plans.predictions",
    }
