"""Small hand-built inputs for tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt
import json

from burdenmart import schemas

ADMISSION_COLUMNS = ["N_AIH", "ANO_CMPT", "MES_CMPT", "MUNIC_RES", "MUNIC_MOV", "SEXO", "IDADE",
                     "RACA_COR", "DIAS_PERM", "MORTE", "DIAG_PRINC", "DIAG_SECUN", "VAL_TOT",
                     "CNES"]

# Twelve hand-checkable admissions: ordinary rows, padding, blanks, unknown codes, a row
# kept only for its secondary code, a too-young patient, a year outside the study, a
# never-staged code, an unknown residence, a facility under two states, a missing
# facility and a missing record number.
GOLDEN = [
    ("1", "2011", "01", "320530", "320530", "1", "60", "01", "5", "0", "C349", None, "1000.00", "0000001"),
    ("2", "2011", "01", "320530", "320530", "1", "60", "01", " 3", "1", "C349", None, "500.00", "0000001"),
    ("3", "2011", "02", "530020", "530010", "3", "35", "03", "2", "0", "I219", None, "0.50", "0000002"),
    ("4", "2011", "02", "110012", "110012", "0", "80", "99", "", "", "J449", None, "", "0000003"),
    ("5", "2012", "01", "320530", "320530", "3", "79", "02", "10", "1", "A419", "F172", "2000.00", "0000001"),
    ("6", "2011", "01", "320530", "320530", "1", "34", "01", "1", "0", "C349", None, "100.00", "0000001"),
    ("7", "2010", "12", "320530", "320530", "1", "60", "01", "1", "0", "C349", None, "100.00", "0000001"),
    ("8", "2011", "01", "320530", "320530", "1", "60", "01", "1", "0", "J459", None, "100.00", "0000001"),
    ("9", "2012", "01", "999999", "320530", "1", "40", "04", "4", "0", "F172", None, "200.00", "0000004"),
    ("10", "2012", "01", "530010", "530010", "1", "50", "05", "6", "0", "Z720", None, "300.00", "0000004"),
    ("11", "2011", "01", "320530", "320530", "1", "60", "01", "1", "0", "C349", None, "100.00", None),
    (None, "2011", "02", "320530", "320530", "3", "70", "01", "7", "0", "I64", None, "100.00", "0000001"),
]

# Population elements: code, "Name - UF", year, value.
GOLDEN_POPULATION = [
    ("3205309", "Vitória - ES", "2011", "300000"),
    ("3205309", "Vitória - ES", "2012", "320000"),
    ("5300108", "Brasília - DF", "2011", "2500000"),
    ("5300108", "Brasília - DF", "2012", "..."),
    ("1100122", "Ji-Paraná - RO", "2011", "100000"),
    ("1100122", "Ji-Paraná - RO", "2012", None),
    ("3550308", "São Paulo - SP", "2011", "11000000"),
]

LANDED_AT = dt.datetime(2013, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def landed_rows(rows, state="ES", batch_year=2012, batch_month=1, version=1, src_file=None,
                landed_at=LANDED_AT):
    """Landed admission records (all source columns) from short tuples."""
    out = []
    for r in rows:
        d = dict(zip(ADMISSION_COLUMNS, r))
        full = {c: d.get(c) for c in schemas.SOURCE_COLUMNS + schemas.EXTRA_SOURCE_COLUMNS}
        full.update(src_file=src_file or f"RD_{state}_{batch_year}_{batch_month:02d}_v{version}",
                    state=state, batch_year=batch_year, batch_month=batch_month,
                    file_version=version, landed_at=landed_at)
        out.append(full)
    return out


def landed_df(spark, rows, **kw):
    return spark.createDataFrame(landed_rows(rows, **kw), schemas.LANDED_ADMISSIONS)


def population_body(elements) -> str:
    header = {f: f"title {f}" for f in schemas.POPULATION_FIELDS}
    body = [header]
    for code, name, year, value in elements:
        e = {f: None for f in schemas.POPULATION_FIELDS}
        e.update(D1C=code, D1N=name, D2C=year, V=value, NC="6", NN="Município")
        body.append(e)
    return json.dumps(body, ensure_ascii=False)


def responses_df(spark, bodies):
    """(response_id, periods, fetched_at, http_status, body) rows."""
    rows = [(rid, periods, dt.datetime(2024, 3, 1, 10, i, tzinfo=dt.timezone.utc), status, body)
            for i, (rid, periods, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.POPULATION_RESPONSES)
