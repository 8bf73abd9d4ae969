"""Spark queries against their reference SQL run by DuckDB, at sf0.01."""

from __future__ import annotations

import pytest

from flightlake.operators.reference_sql import ORACLE_SQL
from flightlake.plans import reports as R

from .compare import diff, duckdb_rows, normalise, spark_rows

EXCLUDED_COLUMNS = {"processed_dttm"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(R, name)(spark, sf001)
    cols = [c for c in df.columns if c not in EXCLUDED_COLUMNS]
    got = spark_rows(df.select(*cols))
    want = duckdb_rows(sf001, ORACLE_SQL[name], cols)
    assert normalise(got) == normalise(want), diff(got, want)
