"""Stays, re-sent files, label periods and overdue batches on small made-up rows."""

import datetime as dt

import numpy as np

from burdenmart import schemas
from burdenmart.plans.history import locality_history
from burdenmart.streaming.overdue import overdue_batches, report_overdue

DAY = dt.timedelta(days=1)


def landed(spark, rows):
    """Landed records from dicts of the columns that matter."""
    base = dict(ANO_CMPT="2015", MES_CMPT="01", IDADE="60", DIAG_PRINC="C349", state="ES", batch_year=2015,
                batch_month=1, file_version=1, src_file="f", landed_at=dt.datetime(2015, 3, 1))
    return spark.createDataFrame([tuple((base | r).get(c) for c in schemas.LANDED_ADMISSIONS.fieldNames())
                                  for r in rows], schemas.LANDED_ADMISSIONS)


def random_stays():
    rng, rows = np.random.default_rng(8), []
    for i in range(400):
        start = dt.date(2015, 1, 1) + int(rng.integers(0, 300)) * DAY
        rows.append(dict(N_AIH=None if i % 50 == 0 else str(i // 2 if i % 5 == 0 else i),
                         DT_INTER=None if i % 37 == 0 else f"{start:%Y%m%d}",
                         DIAS_PERM=[" 3", "0", "", None, "40", "1"][i % 6],
                         DIAG_PRINC=["C349", "I219", "A419", None][i % 4], DIAG_SECUN="F172" if i % 4 == 3 else None))
    return rows + rows[::7]  # repeated rows count once


def stays(rows, keep):
    """{record number: (first day, days)} by hand."""
    found = {}
    for r in {tuple(sorted(r.items(), key=str)) for r in rows if r["N_AIH"]}:
        r = dict(r)
        if keep(r):
            first, days = found.get(r["N_AIH"], (None, 0))
            start = r["DT_INTER"] and dt.datetime.strptime(r["DT_INTER"], "%Y%m%d").date()
            found[r["N_AIH"]] = (min(filter(None, (first, start)), default=None),
                                 days + int((r["DIAS_PERM"] or "").strip() or 0))
    return {k: v for k, v in found.items() if v[0]}


def test_labels_by_period(spark):
    names = {2011: "Old - ES", 2012: "Old - ES", 2015: "New - ES", 2016: "NEW - ES", 2018: "Old - ES"}
    rows = [("3205309", n, str(y)) for y, n in names.items()]
    rows += [("3205309", "Zebra - ES", "2011"), ("3205309", None, "2013"), (None, "x - ES", "2011"),
             ("3205309", "x - ES", None), ("5300108", "Other - GO", "2012"), ("1100122", "No state", "2011")]
    got = locality_history(spark.createDataFrame(rows, "D1C string, D1N string, D2C string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("320530", "Old", "ES", 2011, 2014), ("320530", "New", "ES", 2015, 2015),
        ("320530", "NEW", "ES", 2016, 2017), ("320530", "Old", "ES", 2018, None),
        ("530010", "Brasília", "DF", 2012, None), ("110012", "No state", "", 2011, None)], key=str)


def test_overdue_batches_are_reported_once(spark, tmp_path):
    expected = spark.createDataFrame(
        [("ES", 2015, 1), ("ES", 2015, 1), ("ES", 2015, 2), ("AC", 2015, 1), ("ES", 2015, 12)],
        "state string, batch_year int, batch_month int")

    def files(*landings):
        return landed(spark, [dict(batch_month=m, landed_at=at) for m, at in landings])

    folder = str(tmp_path)
    report_overdue(files((1, dt.datetime(2015, 4, 2))), expected, folder, 0)  # on its last moment
    assert overdue_batches(spark, folder).count() == 0
    late = files((3, dt.datetime(2015, 4, 30, 0, 0, 1)))
    for _ in range(2):  # repeated after a stop
        report_overdue(late, expected, folder, 1)
    report_overdue(files((2, dt.datetime(2015, 6, 1))), expected, folder, 2)
    got = sorted((r.state, r.batch_month, r.due_at) for r in overdue_batches(spark, folder).collect())
    assert got == [("AC", 1, dt.datetime(2015, 4, 2)), ("ES", 2, dt.datetime(2015, 4, 30))]
