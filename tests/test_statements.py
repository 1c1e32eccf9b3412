"""Every query that has a SQL statement of its result matches it on three sets of tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` and
``sf0.01`` are clean tables at two sizes.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_root
from quadframe import jobs
from quadframe.sqlspec import statements

STATEMENTS = statements()


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_statement(spark, name, folder):
    root = str(data_root() / folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, root, STATEMENTS[name])
