"""Every job that has a DuckDB statement of its result beside its code is compared with it.

The statement ``beatlog/plans/<job>.sql`` states what job ``<job>`` returns;
the job function of the same name in ``beatlog.plans`` must return the same
rows (order aside) on the sample tables and on the table copy with odd rows.
"""

from __future__ import annotations

import pytest

from beatlog import plans, streaming
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

JOBS = [(plans, n) for n in plans.jobs_with_sql()] + [(streaming, n) for n in streaming.jobs_with_sql()]
IDS = [n for _, n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("package,name", JOBS, ids=IDS)
def test_job_matches_sql(spark, package, name, folder):
    base = data_dir(folder)
    result = getattr(package, name)(spark, base)
    expected = duck(base).execute(package.job_sql(name)).fetchall()
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("package,name", JOBS, ids=IDS)
def test_columns_match_sql(spark, package, name):
    base = data_dir("sf0.001")
    result = getattr(package, name)(spark, base)
    cols = [d[0] for d in duck(base).execute(package.job_sql(name)).description]
    assert result.columns == cols
