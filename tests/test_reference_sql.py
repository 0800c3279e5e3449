"""Every job against its reference SQL, run by DuckDB over the same raw tables.

The "odd" tables carry nulls, repeated rows and repeated keys; sf0.001 is a
small clean-ish export. Both are read whole.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from rigwatch.plans import queries
from rigwatch.plans.reference_sql import REFERENCE_SQL

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, con, name):
    job = getattr(queries, name)
    assert_same_rows(job(spark, folder), con, REFERENCE_SQL[name])


def test_every_job_has_a_statement_or_a_bound_check():
    jobs = {
        n
        for n in dir(queries)
        if not n.startswith("_") and getattr(getattr(queries, n), "__module__", None) == queries.__name__
    }
    approximate = {"approx_daily_activity", "approx_litres_quantiles"}
    assert jobs - approximate == set(REFERENCE_SQL)
