"""Every job runs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from conftest import DATA_ROOT
from musterboard.plans import calendar, clicks, nightly, upkeep, weekly

ODD = os.path.join(DATA_ROOT, "odd")
JOBS = [getattr(m, n) for m in (calendar, clicks, upkeep, weekly) for n in sorted(dir(m))
        if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
        and n not in ("decoded", "commands_of", "replay", "ingest_commands")] + [nightly.nightly_calendar_run]


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_odd_tables(spark, job):
    df = job(spark, ODD)
    df.collect()
