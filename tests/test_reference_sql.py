"""Every query with reference SQL returns exactly the SQL's rows and columns.

Run over the dirty tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from cardledger.plans import catalog, reference_sql
from tests.conftest import data_dir, duck_for, rows_of, sql_rows

# Queries whose run needs a staged interruption are checked separately.
STAGED = {"rerun_after_stop", "restart_stream_upsert"}
NAMES = sorted(n for n in reference_sql.BY_QUERY if n not in STAGED)


@pytest.fixture(scope="module")
def duck():
    return duck_for(data_dir("odd"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, duck, name):
    df = getattr(catalog, name)(spark, data_dir("odd"))
    cols, expected = sql_rows(duck, reference_sql.BY_QUERY[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert rows_of(df) == expected
