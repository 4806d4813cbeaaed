from pyspark.sql import functions as F

from burdenmart import functions as X
from burdenmart.operators.filters import prefix_predicate
from burdenmart.plans.quality import quarantine_reason
from burdenmart.study import STUDY_PREFIXES


def _eval(spark, values, expr_fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_study_prefixes_are_47():
    assert len(STUDY_PREFIXES) == 47 and len(set(STUDY_PREFIXES)) == 47


def test_prefix_filter_boundaries(spark):
    kept = ["C000", "C14", "I70", "J449", "T659"]
    dropped = ["C16", "I26", "I71", "J45", "c349", " C349", "", None]
    got = _eval(spark, kept + dropped,
                lambda c: F.coalesce(prefix_predicate(c, STUDY_PREFIXES), F.lit(False)))
    assert got == [True] * len(kept) + [False] * len(dropped)


def test_cast_blank_safe(spark):
    assert _eval(spark, [" 7 ", "", "  ", None], lambda c: X.cast_blank_safe(c, "int")) == \
        [7, None, None, None]


def test_month_name_and_quarter(spark):
    assert _eval(spark, [0, 1, 3, 4, 12, 13], X.month_name, "int") == \
        ["Desconhecido", "Janeiro", "Março", "Abril", "Dezembro", "Desconhecido"]
    assert _eval(spark, [0, 1, 3, 4, 12, 13], X.month_quarter, "int") == [0, 1, 1, 2, 4, 0]


def test_decoders(spark):
    assert _eval(spark, ["1", "3", "2", " 1", None], X.decode_sex) == \
        ["Masculino", "Feminino", "Desconhecido", "Desconhecido", "Desconhecido"]
    assert _eval(spark, ["01", "05", "1", "99", None], X.decode_race) == \
        ["Branca", "Indígena", "Sem Informação", "Sem Informação", "Sem Informação"]


def test_age_band(spark):
    assert _eval(spark, [35, 39, 40, 79, 80, 120], X.age_band, "int") == \
        ["35 a 39 anos", "35 a 39 anos", "40 a 49 anos", "70 a 79 anos", "80 anos ou mais",
         "80 anos ou mais"]


def test_diagnosis_rules_edges(spark):
    codes = ["C00", "C14", "C15", "C16", "C1", "C24", "C25", "C32", "C33", "C349", "C35",
             "C53", "C67", "I19", "I20", "I25", "I26", "I60", "I69", "I70", "I71", "J39",
             "J40", "J44", "J45", "F17", "T65", "Z72", " C34", "c341"]
    groups = _eval(spark, codes, X.classify_diagnosis)
    fractions = [float(v) for v in _eval(spark, codes, X.attributable_fraction)]
    expected = {
        "C00": ("Câncer de Boca e Faringe", 0.59), "C14": ("Câncer de Boca e Faringe", 0.59),
        "C15": ("Câncer de Esôfago", 0.65), "C1": ("Câncer de Boca e Faringe", 0.59),
        "C25": ("Câncer de Pâncreas", 0.20), "C32": ("Câncer de Laringe", 0.80),
        "C33": ("Câncer de Pulmão", 0.78), "C349": ("Câncer de Pulmão", 0.78),
        "C53": ("Câncer do Colo do Útero", 0.09), "C67": ("Câncer de Bexiga", 0.38),
        "I20": ("Doença Isquêmica do Coração (IAM)", 0.25),
        "I25": ("Doença Isquêmica do Coração (IAM)", 0.25),
        "I60": ("Doença Cerebrovascular (AVC)", 0.15), "I69": ("Doença Cerebrovascular (AVC)", 0.15),
        "I70": ("Aterosclerose", 0.11), "J40": ("DPOC", 0.68), "J44": ("DPOC", 0.68),
        "F17": ("Doenças ligadas diretamente ao Tabaco", 1.0),
        "T65": ("Doenças ligadas diretamente ao Tabaco", 1.0),
        "Z72": ("Doenças ligadas diretamente ao Tabaco", 1.0),
    }
    for code, g, f in zip(codes, groups, fractions):
        assert (g, f) == expected.get(code, ("Outros", 0.0)), code


def test_place_label_split(spark):
    labels = ["Alone", "A - B - C", "Ji-Paraná - RO", None]
    assert _eval(spark, labels, X.place_name) == ["Alone", "A", "Ji-Paraná", None]
    assert _eval(spark, labels, X.place_state) == ["", "B", "RO", None]


def test_quarantine_reasons(spark):
    # Made-up staged values, some deliberately malformed for the test.
    rows = [("2011", "01", "60", "5", "0", "10.50"),
            ("2011", "13", "6x", " 5 ", "", "10.5"),
            ("", None, "  ", "", " ", "1.234"),
            ("20a1", "00", "60", "-1", "1", "abc")]
    df = spark.createDataFrame(rows, "ANO_CMPT string, MES_CMPT string, IDADE string, "
                                     "DIAS_PERM string, MORTE string, VAL_TOT string")
    got = [r[0] for r in df.select(quarantine_reason(df)).collect()]
    assert got == [None, "MES_CMPT,IDADE", "VAL_TOT", "ANO_CMPT,MES_CMPT,DIAS_PERM,VAL_TOT"]
