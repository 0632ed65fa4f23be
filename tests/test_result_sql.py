"""Every query that has result SQL returns what the SQL returns, on two table sets."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tripscope.plans import (cleaning, exports, features, forest, linear, model_log, profiling,
                             result_sql, streams)

MODULES = (cleaning, profiling, features, linear, forest, model_log, exports, streams)
EXPECTED = result_sql()


def _query(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_matches_result_sql(spark, root, name, table_set):
    folder = os.path.join(root, table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {table_set} tables")
    got = _query(name)(spark, folder).toPandas()
    want = duck(folder, EXPECTED[name])
    assert_same(got, want)
