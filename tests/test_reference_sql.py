"""Every job with reference SQL returns exactly the rows the SQL states.

Runs on the smallest generated dataset and on the dataset of odd rows (nulls,
repeated rows, repeated keys), when present.
"""

from __future__ import annotations

import os

import pytest

from casebook.plans.reference import reference_sql
from tests.compare import compare_with_sql
from tests.conftest import dataset
from tests.jobs import job

SQL = reference_sql()
DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(dataset(d))]


@pytest.mark.parametrize("root_name", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, root_name):
    root = dataset(root_name)
    df = job(name)(spark, root)
    assert compare_with_sql(df, root, SQL[name]) is None


def test_every_reference_sql_names_a_job():
    for name in SQL:
        assert callable(job(name))
