"""Key checks on stars that are broken on purpose."""

from types import SimpleNamespace

from burdenmart.plans.integrity import FACT_KEYS, fact_key_integrity


def test_missing_unknown_and_repeated_keys_are_counted(spark):
    members = {"calendar": [1, 2, 2], "patient": [1], "locality": [1, 3, 3, 3], "diagnosis": [], "facility": [1]}
    own = {name: key for keys in FACT_KEYS.values() for name, key in keys.values()}
    dims = {name: spark.createDataFrame([(k,) for k in found], f"{own[name]} long")
            for name, found in members.items()}
    admissions = spark.createDataFrame(
        [(1, 1, 1, None, 1), (2, 7, 3, 5, 1), (2, None, 3, 5, 9), (2, 1, 3, None, 9)],
        ", ".join(f"{key} long" for key in FACT_KEYS["f_internacao"]))
    population = spark.createDataFrame([], "Id_calendario long, Id_localidade long")
    star = SimpleNamespace(admissions=admissions, population_fact=population, sizes={"calendar": 3}, **dims)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fact_key_integrity(star).collect()}
    assert got == {("f_internacao", "Id_calendario"): (4, 0, 0, 1),
                   ("f_internacao", "Id_paciente"): (4, 1, 1, 0),
                   ("f_internacao", "Id_localidade"): (4, 0, 0, 1),
                   ("f_internacao", "Id_diagnostico"): (4, 2, 2, 0),
                   ("f_internacao", "Id_estabelecimento"): (4, 0, 2, 0),
                   ("f_populacao", "Id_calendario"): (0, 0, 0, 1),
                   ("f_populacao", "Id_localidade"): (0, 0, 0, 1)}
