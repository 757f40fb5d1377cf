"""Each job with expected-result SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from conftest import data_dir
from helpers import SQL_DIR, duckdb_rows, rows_of, sql_text
from musterboard.plans import calendar, clicks, upkeep, weekly

JOBS = {}
for module in (calendar, clicks, upkeep, weekly):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, name, scale):
    df = JOBS[name](spark, data_dir(scale))
    expected, cols = duckdb_rows(sql_text(name), scale)
    assert [c for c in cols] == [c for c in df.columns if c in cols]
    assert rows_of(df, cols) == expected
