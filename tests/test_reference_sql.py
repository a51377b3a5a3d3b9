"""Every analysis with a SQL statement returns the same rows as that statement.

Runs each job on the ``sf0.01`` tables and on the ``odd`` tables (NULL ids and dates,
repeated rows, repeated keys, unlisted dishes) and compares with DuckDB.
"""

from __future__ import annotations

import os

import pytest

from tests.reference import assert_same_rows
from tiffin import jobs
from tiffin.plans import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, folder):
    base_dir = os.path.join(data_root, folder)
    if not os.path.isdir(base_dir):
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, name)
    assert_same_rows(job(spark, base_dir), base_dir, reference_sql(name))
