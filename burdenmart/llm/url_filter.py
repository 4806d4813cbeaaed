"""Verdicts on page addresses: configured rules first, then a list of blocked addresses.

The list is held as a blocked Bloom filter that every task looks up. Only possible hits go on to
an exact hash join with the list, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.bloom import bloom_filter, with_possible_hits

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path): a rule covers the host, its subdomains and all paths it begins.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z as a-z; else ''."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ? or #; else ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for addresses of the same page: without scheme, www., closing slashes, fragment
    and utm_ parameters, other parameters in order."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&", -1),
                                 lambda p: (p != "") & ~p.startswith("utm_")))
    return F.concat(F.regexp_replace(host(url), r"^www\.", ""),
                    F.regexp_replace(path(url), "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
                    .otherwise(""))


def _first_fit(rules: Sequence[tuple[str, str, str]], value) -> Column:
    """``value`` of the longest rule that fits the columns host and path; NULL if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    return F.coalesce(*[F.when(
        ((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p),
        F.lit(value(v, h + p))) for v, h, p in ordered], F.lit(None).cast("string"))


def judged_urls(pages: DataFrame, listed: DataFrame,
                rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides. Without one, pages whose canonical address is among the
    ``url`` values of ``listed`` are blocked and all others allowed. A NULL url or one without
    :// has an empty host and path and is allowed.
    """
    url = F.col("url")
    parsed = pages.select("page_id", host(url).alias("host"), path(url).alias("path"),
                          canonical(url).alias("page"))
    ruled = parsed.select("*", _first_fit(rules, lambda v, text: text).alias("rule"),
                          _first_fit(rules, lambda v, text: v).alias("ruled"))
    blocked = listed.select(canonical(url).alias("listed")).filter("listed <> ''").distinct()
    flagged = with_possible_hits(ruled, F.col("page"), bloom_filter(blocked, "listed"), "possible")
    sure = flagged.filter("NOT possible").withColumn("listed", F.lit(None).cast("string"))
    checked = flagged.filter("possible").join(blocked, F.col("page") == F.col("listed"), "left")
    return sure.unionByName(checked).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("listed").isNotNull(), "block").otherwise("allow"))
        .alias("verdict"))
