"""Parameters of the smoking study: diagnosis rules, code decodings, age bands, cohort limits.

Everything here is data. The operators take these values as arguments, so another study
is another set of values.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DiagnosisRule:
    """ICD-10 codes that begin with ``first`` to ``last`` (inclusive, compared as text).

    Both have the same length: three characters for a category, more for a finer code. The rule
    with the longest codes decides.
    """

    first: str
    last: str
    group: str
    fraction: str  # decimal(3,2) literal, kept as text so it stays exact


# Disease groups and smoking-attributable fractions by three-character ICD-10 category.
DIAGNOSIS_RULES: tuple[DiagnosisRule, ...] = (
    DiagnosisRule("C33", "C34", "Câncer de Pulmão", "0.78"),
    DiagnosisRule("C32", "C32", "Câncer de Laringe", "0.80"),
    DiagnosisRule("C15", "C15", "Câncer de Esôfago", "0.65"),
    DiagnosisRule("C00", "C14", "Câncer de Boca e Faringe", "0.59"),
    DiagnosisRule("C67", "C67", "Câncer de Bexiga", "0.38"),
    DiagnosisRule("C25", "C25", "Câncer de Pâncreas", "0.20"),
    DiagnosisRule("C53", "C53", "Câncer do Colo do Útero", "0.09"),
    DiagnosisRule("J40", "J44", "DPOC", "0.68"),
    DiagnosisRule("I20", "I25", "Doença Isquêmica do Coração (IAM)", "0.25"),
    DiagnosisRule("I60", "I69", "Doença Cerebrovascular (AVC)", "0.15"),
    DiagnosisRule("I70", "I70", "Aterosclerose", "0.11"),
    DiagnosisRule("F17", "F17", "Doenças ligadas diretamente ao Tabaco", "1.00"),
    DiagnosisRule("T65", "T65", "Doenças ligadas diretamente ao Tabaco", "1.00"),
    DiagnosisRule("Z72", "Z72", "Doenças ligadas diretamente ao Tabaco", "1.00"),
)
OTHER_GROUP = "Outros"
OTHER_FRACTION = "0.00"


def _expand(first: str, last: str) -> list[str]:
    letter, lo, hi = first[0], int(first[1:]), int(last[1:])
    return [f"{letter}{n:0{len(first) - 1}d}" for n in range(lo, hi + 1)]


def rule_prefixes(rules: tuple[DiagnosisRule, ...]) -> tuple[str, ...]:
    """The beginnings of all codes that some rule covers."""
    return tuple(p for rule in rules for p in _expand(rule.first, rule.last))


# The 47 three-character prefixes that admit a record into staging. Staging also admits
# I70 together with I60-I69, so the list is the union of the rule ranges.
STUDY_PREFIXES: tuple[str, ...] = rule_prefixes(DIAGNOSIS_RULES)

# Portuguese month names, January to December.
MONTH_NAMES: tuple[str, ...] = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)
UNKNOWN_MONTH = "Desconhecido"

# Sex codes of the admission files.
SEX_LABELS: dict[str, str] = {"1": "Masculino", "3": "Feminino"}
UNKNOWN_SEX = "Desconhecido"

# Race/colour codes of the admission files.
RACE_LABELS: dict[str, str] = {
    "01": "Branca", "02": "Preta", "03": "Parda", "04": "Amarela", "05": "Indígena",
}
UNKNOWN_RACE = "Sem Informação"

# Age bands: lower edges and labels; the last band is open-ended.
AGE_BAND_EDGES: tuple[int, ...] = (35, 40, 50, 60, 70, 80)
AGE_BAND_LABELS: tuple[str, ...] = (
    "35 a 39 anos", "40 a 49 anos", "50 a 59 anos",
    "60 a 69 anos", "70 a 79 anos", "80 anos ou mais",
)

MIN_AGE = 35
FIRST_YEAR, LAST_YEAR = 2011, 2021

# Municipality codes of the Federal District start with this prefix and are all Brasília.
FEDERAL_DISTRICT_PREFIX = "530"
FEDERAL_DISTRICT_NAME = "Brasília"
FEDERAL_DISTRICT_STATE = "DF"

# Population values that mean "not available".
POPULATION_SENTINELS: tuple[str, ...] = ("...",)


@dataclass(frozen=True)
class Study:
    """One study configuration; the defaults are the smoking study.

    ``states`` and ``batch_years`` choose the files to load, all by default. With ``count_once`` a
    municipality has its newest label only and a facility one state, so no admission joins twice.
    """

    rules: tuple[DiagnosisRule, ...] = DIAGNOSIS_RULES
    prefixes: tuple[str, ...] = STUDY_PREFIXES
    min_age: int = MIN_AGE
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    states: tuple[str, ...] | None = None
    batch_years: tuple[int, ...] | None = None
    count_once: bool = False


SMOKING = Study()


# Finer codes in place of two categories of the smoking study.
FINER_CODES = {"T65": "T652", "Z72": "Z720"}
_FINER_RULES = tuple(DiagnosisRule(FINER_CODES.get(r.first, r.first), FINER_CODES.get(r.last, r.last),
                                   r.group, r.fraction) for r in DIAGNOSIS_RULES)

# The four states of the south-east, each admission counted once.
REGIONAL = Study(rules=_FINER_RULES, prefixes=rule_prefixes(_FINER_RULES), first_year=2015,
                 last_year=2019, states=("SP", "MG", "RJ", "ES"),
                 batch_years=tuple(range(2015, 2021)), count_once=True)
