"""Every job with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from popreg.plans import benchmarks, census, deltas, models, reference_sql, reference_sql_names, statistics
from tests.conftest import assert_same_rows, duck_for, scale_dir

JOB_MODULES = (census, models, benchmarks, deltas, statistics)


def job(name):
    for m in JOB_MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, data):
    directory = scale_dir(data)
    df = job(name)(spark, directory)
    con = duck_for(directory)
    rel = con.sql(reference_sql(name))
    duck_cols = rel.columns
    assert duck_cols == df.columns, f"columns {df.columns} != {duck_cols}"
    assert_same_rows(df, rel.fetchall())
