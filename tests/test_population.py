from burdenmart.plans.quality import population_revisions
from burdenmart.plans.staging import stage_population
from tests.builders import GOLDEN_POPULATION, population_body, responses_df


def test_latest_successful_response_per_period_list(spark):
    older = population_body(GOLDEN_POPULATION[:2])
    newer = population_body(GOLDEN_POPULATION[:3])
    other = population_body(GOLDEN_POPULATION[3:])
    # Made-up responses: a failed request and a cut-short body come in between.
    responses = responses_df(spark, [
        (10, "2011,2012", 200, older),
        (11, "2011,2012", 503, "<html><body>unavailable</body></html>"),
        (12, "2011,2012", 200, newer),
        (13, "2013", 200, older[:30]),
        (14, "2013", 200, other),
    ])
    staged = stage_population(responses)
    got = sorted((r.response_id, r.D1C, r.D2C, r.V) for r in staged.collect())
    expected = sorted([(12, c, y, v) for c, _, y, v in GOLDEN_POPULATION[:3]]
                      + [(14, c, y, v) for c, _, y, v in GOLDEN_POPULATION[3:]])
    assert got == expected
    assert staged.columns[:2] == ["response_id", "NC"] and staged.columns[-1] == "data_carga"


def test_revisions_between_last_two_valid_responses(spark):
    old = population_body(GOLDEN_POPULATION[:3])
    changed = [GOLDEN_POPULATION[0], ("3205309", "Vitória - ES", "2012", "321000"),
               GOLDEN_POPULATION[3]]
    responses = responses_df(spark, [
        (1, "2011,2012", 200, old),
        (2, "2011,2012", 200, population_body(changed)),
    ])
    got = {(r.D1C, r.D2C): (r.old_v, r.new_v, r.change)
           for r in population_revisions(responses).collect()}
    assert got == {("3205309", "2012"): ("320000", "321000", "revised"),
                   ("5300108", "2011"): ("2500000", None, "removed"),
                   ("5300108", "2012"): (None, "...", "added")}
