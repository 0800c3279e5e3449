"""Physical-plan checks over every batch result: no Python UDFs, no Cartesian
products, and nested-loop joins only against a one-row side."""

from __future__ import annotations

import os
import re

import pytest

from conftest import data_root
from rigwatch.plans import queries
from rigwatch.plans.reference_sql import REFERENCE_SQL

PYTHON_EVAL = re.compile(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unconditioned_joins_have_a_one_row_side(node) -> bool:
    """Walk the optimized logical plan: every join without a condition must have
    a side that Catalyst knows holds at most one row."""
    if node.nodeName() == "Join" and not node.condition().isDefined():
        sides = (node.left().maxRows(), node.right().maxRows())
        if not any(m.isDefined() and m.get() <= 1 for m in sides):
            return False
    children = node.children()
    return all(_unconditioned_joins_have_a_one_row_side(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_plan_has_no_python_udf_and_no_cartesian_product(spark, name):
    df = getattr(queries, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert not PYTHON_EVAL.search(plan), name
    assert "CartesianProduct" not in plan, name
    assert _unconditioned_joins_have_a_one_row_side(df._jdf.queryExecution().optimizedPlan()), name


def test_plan_walker_catches_a_many_to_many_cross_join(spark):
    many = spark.range(10).crossJoin(spark.range(10).withColumnRenamed("id", "other"))
    one = spark.range(10).crossJoin(spark.range(10).agg({"id": "max"}))
    assert not _unconditioned_joins_have_a_one_row_side(many._jdf.queryExecution().optimizedPlan())
    assert _unconditioned_joins_have_a_one_row_side(one._jdf.queryExecution().optimizedPlan())
