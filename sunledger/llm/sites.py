"""URL filter: host and path rules first, then naive Bayes over segmented names.

Concatenated host names are split into words by a unigram Viterbi search over
word counts taken from page titles. A multinomial naive Bayes model over the
words of host and path then judges the URLs that no rule covers. It learns from those
that a rule does cover, so a list of known sites also tells of sites with like names.
All of this runs over distinct names, so a host with very many pages costs as much as
any other.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path prefix, verdict): a rule covers its host and all subdomains; the longest that fits decides.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]

_KEY = 20  # letters by which words are looked up
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host with A-Z in lower case, path); both empty for a null URL or one without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.coalesce(F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def matched_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that covers host and path, or null; of equally long ones the last."""
    longest_first = sorted(rules, key=lambda r: len(r[0] + r[1]))[::-1]
    # One constant, so that a long list makes no long expression.
    known = F.from_json(F.lit(json.dumps([dict(zip(("site", "prefix", "verdict"), r)) for r in longest_first])),
                        "array<struct<site:string,prefix:string,verdict:string>>")
    first = F.get(F.filter(known, lambda r: ((host == r["site"]) | F.endswith(host, F.concat(F.lit("."), r["site"])))
                           & F.startswith(path, r["prefix"])), 0)
    return F.when(first.isNotNull(), F.struct(F.concat(first["site"], first["prefix"]).alias("rule"),
                                              first["verdict"].alias("verdict")))


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a name; letters outside known words cost as a rare word of their length."""
    lengths = sorted({len(word) for word in counts})
    best: list[tuple[float, int]] = [(0.0, 0)]
    unknown = (-math.inf, 0)  # where an unknown word that ends here best begins
    for end in range(1, len(name) + 1):
        unknown = max(unknown, (best[end - 1][0] + 4.0 * (end - 1), end - 1))
        choices = [(unknown[0] - 4.0 * end - math.log(total), unknown[1])]
        for length in lengths:
            n = counts.get(name[end - length:end]) if length <= end else None
            if n:
                choices.append((best[end - length][0] + math.log(n / total), end - length))
        best.append(max(choices))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Split each distinct `name` into words by the counts in `words` (word, n); returns name and parts.

    Only words that occur within a name reach it, by a join of the name's substrings
    with the first letters of words; a name with no known word stays whole.
    """
    total = words.agg(F.sum("n")).first()[0] or 1
    spots = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(_KEY), F.length("name") - i + 1)),
        lambda n: F.substring("name", i, n))))
    within = names.select("name", F.explode(F.array_distinct(spots)).alias("key")).join(
        words.withColumn("key", F.left("word", F.lit(_KEY))), "key").where(F.contains("name", "word"))
    known = within.groupBy("name").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [best_split(name, dict(zip(found or [], counts or [])), total)
                     for name, found, counts in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.list_(pa.string()))],
                                             ["name", "parts"])

    return names.join(known, "name", "left").select("name", "words", "counts").mapInArrow(
        run, "name string, parts array<string>")


def title_words(pages: DataFrame) -> DataFrame:
    """Counts of the words of two letters or more in the titles of all pages."""
    title = F.regexp_extract(F.coalesce(pages["html"], F.lit("")), r"(?is)<title[^>]*>(.*?)</title>", 1)
    words = pages.select(F.explode(F.regexp_extract_all(F.lower(title), F.lit(r"\p{L}{2,}"), 0)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, certainty: float = 0.9) -> DataFrame:
    """Judge the URL of every row of `pages` (page_id, url, html).

    Returns page_id, host, path, rule (host and path prefix of the longest rule that
    covers the URL, else null) and verdict, `allow` or `block`: the rule's, else
    that of naive Bayes, which learns from the URLs under a rule and blocks only at a
    probability above `certainty`, since rules tend to name few good sites. One row per
    input row. A null URL, or one without `://`, has an empty host and path and no words,
    so that only the shares of blocked and allowed URLs count. Without any rule that
    fits, all are allowed.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(pages["url"].cast("string"))
    rule = matched_rule(F.col("host"), F.col("path"), rules)
    urls = pages.select(pages["page_id"].cast("bigint").alias("page_id"), host.alias("host"), path.alias("path"))
    # Numbers say nothing about a site, so URLs fall together into few kinds.
    urls = urls.withColumn("kind", F.concat("host", F.lit("\n"), F.regexp_replace(
        F.translate("path", _UPPER, _LOWER), r"[^\p{L}]+", "/"))).withColumn("ruled", rule)
    kinds = urls.groupBy("kind").agg(*[
        F.count_if(F.col("ruled.verdict") == verdict).alias(verdict)
        for verdict in ("block", "allow")])
    named = kinds.select("*", F.explode(F.regexp_extract_all("kind", F.lit(r"\p{L}+"), 0)).alias("name"))
    parts = split_names(named.select("name").distinct(), title_words(pages))
    tokens = named.join(parts, "name").select("kind", "block", "allow", F.explode("parts").alias("word"))

    counts = tokens.groupBy("word").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow")).where(
        "block + allow > 0")
    blocked, allowed, known = (n or 0 for n in counts.agg(F.sum("block"), F.sum("allow"), F.count(F.lit(1))).first())
    weight = F.log((F.col("block") + 1) / (blocked + known + 1)) - F.log((F.col("allow") + 1) / (allowed + known + 1))
    odds = tokens.select("kind", "word").join(counts.select("word", weight.alias("weight")), "word").groupBy("kind").agg(
        F.sum("weight").alias("odds"))
    sizes = kinds.agg(F.sum("block"), F.sum("allow")).first()
    prior = math.log(((sizes[0] or 0) + 1) / ((sizes[1] or 0) + 1))
    least = math.log(certainty / (1 - certainty))
    method = F.when(F.coalesce("odds", F.lit(0.0)) + prior > least, "block").otherwise("allow")
    return urls.join(odds, "kind", "left").select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", method).alias("verdict"))
