"""Each named job equals the DuckDB SQL that states its result, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from clicktrail.plans import catalog
from compare import assert_same

JOBS_WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(catalog)
    if name.endswith("_SQL") and not name.startswith("_")
)


def test_every_sql_has_a_job():
    assert JOBS_WITH_SQL
    for name in JOBS_WITH_SQL:
        assert callable(getattr(catalog, name)), name


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, sf001, name):
    job = getattr(catalog, name)
    sql = getattr(catalog, f"{name.upper()}_SQL")
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    job = getattr(catalog, name)
    sql = getattr(catalog, f"{name.upper()}_SQL")
    assert_same(job(spark, odd_dir), sql, odd_dir)
