"""Physical plans stay on the JVM and never form cartesian products."""

from __future__ import annotations

import pytest

from casebook.plans.reference import reference_sql
from tests.conftest import dataset
from tests.jobs import job

# Recurrences no window expresses run as ordered scans in Python.
PYTHON_SCANS = {"bank_daily_interest", "subs_payments_asked"}
NAMES = sorted(n for n in reference_sql() if not n.endswith("_stream")) + sorted(PYTHON_SCANS)


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, name):
    df = job(name)(spark, dataset("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in PYTHON_SCANS:
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = job("click_monthly_visits")(spark, dataset("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all("cookie_id" not in s and "page_id" not in s for s in schemas)
