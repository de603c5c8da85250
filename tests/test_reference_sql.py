"""Each job with reference SQL returns exactly what the SQL computes (sf0.01)."""

from __future__ import annotations

import pytest

from kwhflow.plans import (form_jobs, id_map_jobs, intake_jobs, json_jobs, load_jobs,
                           reference_sql, serving_jobs, topic_jobs, workbook_jobs)
from tests.compare import as_bag, diff, duckdb_rows

MODULES = (id_map_jobs, json_jobs, serving_jobs, intake_jobs, form_jobs, workbook_jobs,
           topic_jobs, load_jobs)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_job_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    cols, expected = duckdb_rows(reference_sql.sql_for(name), sf001)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert as_bag(got) == as_bag(expected), diff(got, expected)
