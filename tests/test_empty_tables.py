"""Test that every query runs against empty input tables."""

import pytest

from saldo import schema
from saldo.catalog import discover_queries
from tests.helpers import collect_rows, write_table

QUERIES = discover_queries()

# These queries return one row per partition or column, even when the input is empty.
ZERO_COUNTS = {
    "month_close": [(0, 0)] * 64,
    "incremental_mart_update": [(0, 0)] * 373,
    "detail_layer_profile": [(0, 0, 0, 0)] * 36,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    landing_tables = (
        schema.LANDED_FILES,
        schema.LANDED_LINES,
        schema.EDITED_REPORT_LINES,
    )
    for spec in (*schema.DETAIL_TABLES, *landing_tables, schema.AUDIT_EVENTS):
        write_table(root, spec, [])
    return str(root)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    rows = collect_rows(QUERIES[name](spark, empty_dir).drop("run_date"))
    assert [row[2:] for row in rows] == ZERO_COUNTS.get(name, [])
