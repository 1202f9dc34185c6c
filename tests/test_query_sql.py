"""Each query with a SQL statement returns the same rows as that statement, on the
regular data and on the small dirty copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from compare import compare
from estatebook.plans import queries
from estatebook.plans.statements import query_sql

CASES = sorted(query_sql())


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_query_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    fn = getattr(queries, name)
    problems = compare(fn(spark, folder), folder, query_sql()[name])
    assert not problems, problems
