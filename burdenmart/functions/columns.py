"""Column expressions shared by staging, the dimensions, the facts and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
are pushed down where Spark can push them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenmart import study as S


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result mapped to NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or empty after trimming spaces."""
    return blank_to_null(c).isNull()


def cast_blank_safe(c: str | Column, type_: str, lenient: bool = False) -> Column:
    """Trim, map blank to NULL, then cast. Other junk raises (ANSI cast) unless lenient.

    Integer casts accept digits only: a value such as ``'35.5'`` is junk, not 35.
    """
    value = blank_to_null(c)
    if lenient:
        return value.try_cast(type_)
    return value.cast(type_)


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return _col(c).rlike(r"^[0-9]+\z")


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """OR of ``startswith``: case-sensitive, untrimmed; NULL never matches.

    An OR of ``startswith`` predicates reaches the Parquet scan as pushed filters.
    """
    col = _col(c)
    terms = [col.startswith(p) for p in prefixes]
    return F.coalesce(reduce(lambda a, b: a | b, terms), F.lit(False))


def decode(c: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact-text lookup of a code; anything else, NULL included, is ``default``."""
    col = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == code, label) if expr is None
                else expr.when(col == code, label))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def decode_sex(c: str | Column) -> Column:
    return decode(c, S.SEX_LABELS, S.UNKNOWN_SEX)


def decode_race(c: str | Column) -> Column:
    return decode(c, S.RACE_LABELS, S.UNKNOWN_RACE)


def band(c: str | Column, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Label of the band ``[edges[i], edges[i+1])``; the last band is open; NULL below."""
    col = _col(c)
    expr = None
    for i in range(len(edges) - 1, -1, -1):
        cond = col >= edges[i]
        expr = F.when(cond, labels[i]) if expr is None else expr.when(cond, labels[i])
    return expr


def age_band(c: str | Column) -> Column:
    return band(c, S.AGE_BAND_EDGES, S.AGE_BAND_LABELS)


def month_name(c: str | Column) -> Column:
    """1-12 to the month's name; anything else ``Desconhecido``."""
    names = F.array(*[F.lit(n) for n in S.MONTH_NAMES])
    col = _col(c)
    return F.when(col.between(1, 12), F.element_at(names, col.cast("int"))).otherwise(
        S.UNKNOWN_MONTH)


def month_quarter(c: str | Column) -> Column:
    """1-12 to the quarter 1-4; anything else 0."""
    col = _col(c)
    return F.when(col.between(1, 12), ((col - 1) / 3).cast("int") + 1).otherwise(0)


def _by_rule(c: str | Column, rules: Sequence[S.DiagnosisRule], value, other: Column) -> Column:
    """``value(rule)`` of the rule for a code, longer codes first; ``other`` if none fits."""
    arms = []
    for rule in sorted(rules, key=lambda r: -len(r.first)):
        start = F.substring(_col(c), 1, len(rule.first))
        fits = start == rule.first if rule.first == rule.last else (
            (start >= rule.first) & (start <= rule.last))
        arms.append(F.when(fits, value(rule)))
    return F.coalesce(*arms, other)


def classify_diagnosis(c: str | Column,
                       rules: Sequence[S.DiagnosisRule] = S.DIAGNOSIS_RULES) -> Column:
    """Disease group of a code by its first characters compared as text; else Outros."""
    return _by_rule(c, rules, lambda rule: rule.group, F.lit(S.OTHER_GROUP))


def attributable_fraction(c: str | Column,
                          rules: Sequence[S.DiagnosisRule] = S.DIAGNOSIS_RULES) -> Column:
    """Attributable fraction of a code as decimal(3,2); 0.00 when no rule matches."""
    def decimal(text: str) -> Column:
        return F.lit(text).cast("decimal(3,2)")

    return _by_rule(c, rules, lambda rule: decimal(rule.fraction), decimal(S.OTHER_FRACTION))


def place_name(label: str | Column) -> Column:
    """Name part of ``"Name - UF"``: trimmed text before the first ``' - '``."""
    return F.trim(F.split_part(_col(label), F.lit(" - "), F.lit(1)))


def place_state(label: str | Column) -> Column:
    """State part of ``"Name - UF"``: trimmed text between the first and second ``' - '``.

    ``''`` when the label has no separator; NULL stays NULL.
    """
    return F.trim(F.split_part(_col(label), F.lit(" - "), F.lit(2)))


def override_by_prefix(code: str | Column, prefix: str, forced: str | Column,
                       fallback: str | Column) -> Column:
    """``forced`` for codes that start with ``prefix``, else ``fallback``."""
    forced_col = F.lit(forced) if isinstance(forced, str) else forced
    return F.when(_col(code).startswith(prefix), forced_col).otherwise(_col(fallback))


def truncate_code(c: str | Column, n: int = 6) -> Column:
    """First ``n`` characters of a code (a 7-digit municipality code to the 6 admissions use)."""
    return F.substring(_col(c), 1, n)
