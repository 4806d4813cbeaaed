import os

import pytest

from burdenmart.plans.study import current_run, published_table, run_study
from tests.builders import GOLDEN, GOLDEN_POPULATION, landed_df, population_body, responses_df


def _inputs(spark, folder, body):
    landed_df(spark, GOLDEN).write.parquet(os.path.join(folder, "admission_records.parquet"))
    responses_df(spark, [(1, "2011,2012", 200, body)]).write.parquet(
        os.path.join(folder, "population_responses.parquet"))


def test_failed_run_leaves_published_tables(spark, tmp_path):
    good, bad, warehouse = (str(tmp_path / n) for n in ("good", "bad", "warehouse"))
    _inputs(spark, good, population_body(GOLDEN_POPULATION))
    # A cut-short response body, made up for the test.
    _inputs(spark, bad, population_body(GOLDEN_POPULATION)[:40])
    first = run_study(spark, good, warehouse).collect()
    run_id = current_run(spark, warehouse)
    assert run_id is not None and len(first) == 7
    facts = sorted(published_table(spark, warehouse, "f_internacao").collect(), key=str)
    with pytest.raises(Exception):
        run_study(spark, bad, warehouse).collect()
    assert current_run(spark, warehouse) == run_id
    assert sorted(published_table(spark, warehouse, "f_internacao").collect(), key=str) == facts
    again = run_study(spark, good, warehouse).collect()
    assert sorted(again, key=str) == sorted(first, key=str)
    assert current_run(spark, warehouse) != run_id
