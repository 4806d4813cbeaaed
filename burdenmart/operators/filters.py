"""Projections and filters of staging and the cohort."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.functions import cast_blank_safe


def select_present(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist in ``df``, in the order of ``wanted``."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def prefix_predicate(col: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the text starts with one of the prefixes (case-sensitive, untrimmed);
    NULL never matches.

    Prefixes are grouped by length and tested as ``substring(c, 1, L) IN (set)``, a hash
    lookup per length. It is equivalent to an OR of ``startswith`` and, unlike a long OR
    chain, stays small enough for whole-stage code generation.
    """
    c = F.col(col) if isinstance(col, str) else col
    by_length: dict[int, list[str]] = {}
    for p in prefixes:
        by_length.setdefault(len(p), []).append(p)
    out = None
    for length in sorted(by_length):
        term = F.substring(c, 1, length).isin(by_length[length])
        out = term if out is None else out | term
    return out


def filter_code_prefix(df: DataFrame, col: str, prefixes: Iterable[str]) -> DataFrame:
    """Rows whose code starts with one of the prefixes (case-sensitive, untrimmed)."""
    return df.filter(prefix_predicate(col, list(prefixes)))


def any_code_predicate(df: DataFrame, required: str, optional: Sequence[str],
                       prefixes: Iterable[str]) -> Column:
    """Principal code, or any optional code present in ``df``, starts with a prefix."""
    prefixes = list(prefixes)
    cond = prefix_predicate(required, prefixes)
    for c in optional:
        if c in df.columns:
            cond = cond | prefix_predicate(c, prefixes)
    return cond


def filter_any_code(df: DataFrame, required: str, optional: Sequence[str],
                    prefixes: Iterable[str]) -> DataFrame:
    """Keep rows whose principal or a present secondary code has a study prefix."""
    return df.filter(any_code_predicate(df, required, optional, prefixes))


def stamp_load_time(df: DataFrame, at=None, name: str = "data_carga") -> DataFrame:
    """Add the load time: ``at`` if given, else the local time when the job runs."""
    value = F.localtimestamp() if at is None else F.lit(at).cast("timestamp_ntz")
    return df.withColumn(name, value)


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose natural key has a NULL; blank strings stay."""
    return df.na.drop(how="any", subset=list(cols))


def cohort_predicate(year: Column, age: Column, min_age: int, first_year: int,
                     last_year: int) -> Column:
    """Age at least ``min_age`` and year within the study period (NULL fails)."""
    return (age >= min_age) & year.between(first_year, last_year)


def eligible(df: DataFrame, min_age: int, first_year: int, last_year: int) -> DataFrame:
    """Staged rows of the cohort: trimmed year in the period and trimmed age at least min_age."""
    return df.filter(cohort_predicate(cast_blank_safe("ANO_CMPT", "int"),
                                      cast_blank_safe("IDADE", "int"),
                                      min_age, first_year, last_year))


def drop_sentinels(df: DataFrame, col: str, sentinels: Iterable[str]) -> DataFrame:
    """Drop rows whose value is NULL or one of the sentinels."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(sentinels)))
