"""Every result with reference SQL equals that SQL run in DuckDB.

The Spark jobs pre-aggregate, fuse and reorder steps for scale; the
reference SQL states each result plainly, so agreement on the generated
tables and on the copy with NULLs and repeated rows checks both.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows, odd_dir
from libretto import jobs
from libretto.reference_sql import reference_sql

NAMES = sorted(reference_sql())


def _check(spark, data_dir: str, name: str) -> None:
    sql = reference_sql()[name]
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no copy of the tables with odd rows next to the test data")
    _check(spark, folder, name)
