"""Each query against its reference SQL, run by DuckDB over the same raw tables."""

import decimal
import math
import os

import duckdb
import pytest


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("admission_records", "population_responses", "source_files", "patient_links"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_on_time_counts_match_sql(spark, data_dir, scale):
    from burdenmart.plans.inputs import landed_admissions
    from burdenmart.streaming.ingest import ON_TIME_COUNTS_SQL, on_time_counts

    folder = os.path.join(data_dir, scale)
    got = on_time_counts(landed_admissions(spark, folder))
    con = _duck(folder)
    con.sql("SET TimeZone='America/Sao_Paulo'")
    assert _sorted(got.collect()) == _sorted(con.sql(ON_TIME_COUNTS_SQL).fetchall())
