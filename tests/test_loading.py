"""Loading admission files: re-sent batches, unreadable files, a stop halfway."""

import os

import pytest

from burdenmart import jobs
from burdenmart.plans import refresh
from burdenmart.plans.loading import load_sound_files
from burdenmart.plans.staging import stage_population
from burdenmart.sources import versioned
from burdenmart.streaming.ingest import publish_batches, read_staging
from tests.builders import GOLDEN, GOLDEN_POPULATION, landed_df, population_body, responses_df

OTHER_DIAGNOSIS = [("1", "2011", "03", "320530", "320530", "1", "60", "01", "5", "0", "A419",
                    None, "1.00", "0000001")]


def test_resent_batch_without_kept_rows_empties_its_batch(spark, tmp_path):
    table = str(tmp_path / "table")
    for name, rows, version in (("first", GOLDEN, 1), ("second", OTHER_DIAGNOSIS, 2)):
        landed_df(spark, rows, version=version).write.parquet(
            str(tmp_path / name / "admission_records.parquet"))
    assert jobs.stage_admissions(spark, str(tmp_path / "first"), table).count() == 11
    assert jobs.stage_admissions(spark, str(tmp_path / "first"), table).count() == 11
    assert jobs.stage_admissions(spark, str(tmp_path / "second"), table).count() == 0


def test_unreadable_file_is_named_and_skipped(spark, tmp_path):
    landed = tmp_path / "admission_records.parquet"
    landed_df(spark, GOLDEN).write.parquet(str(landed))
    # Deliberately not a Parquet file, made up for the test.
    (landed / "damaged.parquet").write_bytes(b"cut short")
    table = str(tmp_path / "table")
    assert jobs.stage_admissions(spark, str(tmp_path), table).count() == 11
    named = spark.read.parquet(os.path.join(table, "files_without_rows")).collect()
    assert "damaged.parquet" in {os.path.basename(r.file) for r in named}
    assert jobs.batch_audit(spark, str(tmp_path)).first().rows_read == len(GOLDEN)


def damage(file, at):
    """Overwrite some bytes, or cut the file there."""
    data = bytearray(file.read_bytes())
    if at > 0:
        data[at:at + 40] = b"damaged for this test, not real data...."
    file.write_bytes(bytes(data) if at > 0 else bytes(data[:at]))


def test_batches_fall_back_to_their_last_sound_version(spark, tmp_path):
    landing, many = tmp_path / "landing", GOLDEN[:2] * 2000
    for month, version, at in ((1, 1, 0), (1, 2, 2000), (2, 1, 0), (2, 2, 0), (3, 1, -10), (4, 1, 0),
                               (4, 2, -999), (4, 3, 0)):
        name = f"RD_ES_2012_{month:02d}_v{version}"
        folder = landing / f"src_file={name}"
        rows = [(f"{i}{version}", *r[1:]) for i, r in enumerate(many[:3000 + version])]
        (landed_df(spark, rows, batch_month=month, version=version).drop("src_file").coalesce(1)
         .write.option("parquet.page.size", 1024).option("compression", "none").parquet(str(folder)))
        if at:  # the first one keeps its footer and its first rows
            damage(next(folder.glob("*.parquet")), at)
            next(folder.glob(".*.parquet.crc")).unlink()
    staging = str(tmp_path / "staging")
    got = {(r.batch_month, r.file_version): (r.status, r.rows_read, r.rows_staged)
           for r in load_sound_files(spark, str(landing), staging).collect()}
    assert got == {
        (1, 1): ("staged", 3001, 3001), (1, 2): ("unreadable", None, 0), (2, 1): ("superseded", 3001, 0),
        (2, 2): ("staged", 3002, 3002), (3, 1): ("unreadable", None, 0), (4, 1): ("superseded", 3001, 0),
        (4, 2): ("unreadable", None, 0), (4, 3): ("staged", 3003, 3003)}
    assert read_staging(spark, staging).count() == 3001 + 3002 + 3003


def test_rows_of_a_stopped_load_never_come_back(spark, tmp_path, monkeypatch):
    staging, write = str(tmp_path / "staging"), versioned._ledger
    publish_batches(landed_df(spark, GOLDEN[:1], batch_month=2), staging)
    with monkeypatch.context() as m:  # stops after the data, before the ledger
        calls = []
        m.setattr(versioned, "_ledger", lambda p: write(p) if not calls else 1 / 0)
        unused = versioned._unused_version
        m.setattr(versioned, "_unused_version", lambda *a: (unused(*a), calls.append(1))[0])
        with pytest.raises(ZeroDivisionError):
            publish_batches(landed_df(spark, GOLDEN[:1]), staging)
    publish_batches(landed_df(spark, OTHER_DIAGNOSIS), staging)
    assert [r.batch_month for r in read_staging(spark, staging).collect()] == [2]


def test_fact_survives_a_stop_after_staging(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "star")
    population = stage_population(responses_df(
        spark, [(1, "2011,2012", 200, population_body(GOLDEN_POPULATION))]))
    refresh.apply_landed(spark, folder, landed_df(spark, OTHER_DIAGNOSIS), population)
    assert refresh.read_fact(spark, folder).count() == 0  # a first file without study rows
    refresh.apply_landed(spark, folder, landed_df(spark, GOLDEN[:2]), population)
    assert refresh.read_fact(spark, folder).count() == 1
    moved = [(*GOLDEN[0][:2], "05", *GOLDEN[0][3:])]
    resent = landed_df(spark, moved, version=2)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "members", stopped)
        with pytest.raises(RuntimeError):
            refresh.apply_landed(spark, folder, resent, population)
    refresh.apply_landed(spark, folder, resent, population)
    assert [r.qt_internacoes for r in refresh.read_fact(spark, folder).collect()] == [1]


def test_new_state_of_a_facility_reaches_months_that_are_not_rewritten(spark, tmp_path):
    folder = str(tmp_path / "star")
    population = stage_population(responses_df(
        spark, [(1, "2011,2012", 200, population_body(GOLDEN_POPULATION))]))
    refresh.apply_landed(spark, folder, landed_df(spark, GOLDEN[:1]), population)
    before = refresh.read_fact(spark, folder).collect()
    # made up for the test: the facility is also staged in the Federal District, without a month
    moved = [(*GOLDEN[0][:2], None, *GOLDEN[0][3:4], "530010", *GOLDEN[0][5:])]
    refresh.apply_landed(spark, folder, landed_df(spark, moved, batch_month=4), population)
    got = refresh.read_fact(spark, folder).collect()
    assert len(before) == 1 and len(got) == 2 and len({r.Id_estabelecimento for r in got}) == 2
    assert {r.qt_internacoes for r in got} == {1}
    stored = spark.read.parquet(os.path.join(refresh.fact_path(folder), "data"))
    assert stored.count() == 1
