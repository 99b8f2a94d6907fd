"""Benchmark decontamination by winnowed fingerprints, in DataFrame functions only.

Of the k-gram hashes in every sliding window of words, the smallest is kept as a
fingerprint, on both sides. Any run of words that a document shares with an item
over a whole window then shares a fingerprint. Documents with a common fingerprint
are extended at those places to whole windows, which are compared as text, so the
result is exact and no pair of a document and an item is formed before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.session import cut_lineage

_SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lower, _SPLIT), lambda w: w != "")


def _places(n: Column, length: int) -> Column:
    """0, 1, ... for each run of `length` among n elements; empty if there is none."""
    return F.when(n >= length, F.sequence(F.lit(0), n - length)).otherwise(F.array().cast("array<int>"))


def _gram(window: int) -> int:
    return (window + 1) // 2


def grams(words: Column, k: int) -> Column:
    """Hash of every run of k words."""
    return F.transform(_places(F.size(words), k), lambda i: F.xxhash64(F.slice(words, i + 1, k)))


def _fingerprinted(rows: DataFrame, window: int, *keep: str) -> DataFrame:
    """The rows' `keep` columns, once for each distinct smallest k-gram hash of all windows of `window` words."""
    k = _gram(window)
    inner = window - k + 1
    smallest = F.transform(_places(F.size("grams"), inner), lambda i: F.array_min(F.slice("grams", i + 1, inner)))
    return rows.select(*keep, grams(F.col("words"), k).alias("grams")).select(
        *keep, F.explode(F.array_distinct(smallest)).alias("print"))


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find windows of `window` consecutive benchmark words in `docs` (doc_id, text).

    `benchmark` has item_id and text; an item with fewer words is one window. Returns
    doc_id, n_words, n_hit (words inside any occurrence of a window), n_items (items
    with occurring windows), items_sha256 (of their ids, sorted as strings and joined
    by commas), hits (start and end word of every occurrence), contaminated
    (n_hit > 0) and text_key (xxhash64 of the text), one row per input row. Null texts and texts without words have
    neither words nor hits. Items with a null id count as one item named by an empty id.
    """
    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].cast("string").alias("text"),
                       F.xxhash64(docs["text"]).alias("text_key"))
    items = benchmark.select(F.coalesce(benchmark["item_id"].cast("string"), F.lit("")).alias("item_id"),
                             words_of(benchmark["text"]).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    windows = cut_lineage(items.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - length), lambda i: F.slice("words", i + 1, length))).alias("words")))
    found = None
    for size in sorted(r.length for r in windows.select("length").distinct().collect()):  # `window` values at most
        of_size = windows.where(F.col("length") == size)
        prints = cut_lineage(_fingerprinted(of_size.select("words").distinct(), size).distinct())
        seeds = _fingerprinted(rows.select("doc_id", "text_key", words_of(F.col("text")).alias("words")), size,
                               "doc_id", "text_key").join(prints, "print").groupBy("doc_id", "text_key").agg(
            F.collect_set("print").alias("prints"))
        seeds = seeds.select(F.col("doc_id").alias("seed_id"), F.col("text_key").alias("seed_key"), "prints")
        hit = rows.join(seeds, F.col("doc_id").eqNullSafe(F.col("seed_id")) & F.col("text_key").eqNullSafe(
            F.col("seed_key"))).dropDuplicates(["doc_id", "text_key"]).select(
            "doc_id", "text_key", "prints", words_of(F.col("text")).alias("words"))
        k = _gram(size)
        hit = hit.withColumn("grams", grams(F.col("words"), k))
        seeded = F.filter(_places(F.size("words"), k), lambda i: F.array_contains(
            F.col("prints"), F.get("grams", i)))
        # Extend each shared gram to all windows around it.
        around = F.filter(F.array_distinct(F.flatten(F.transform(seeded, lambda i: F.sequence(i - (size - k), i)))),
                          lambda i: (i >= 0) & (i <= F.size("words") - size))
        spans = hit.select("doc_id", "text_key", F.explode(F.transform(around, lambda i: F.struct(
            i.alias("start"), F.array_join(F.slice("words", i + 1, size), " ").alias("span")))).alias("at")).select(
            "doc_id", "text_key", "at.start", (F.col("at.start") + size).alias("end"), "at.span")
        wanted = of_size.select(F.array_join("words", " ").alias("span")).distinct()
        part = spans.join(wanted, "span")
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = rows.limit(0).select("doc_id", "text_key", F.lit(0).alias("start"), F.lit(0).alias("end"),
                                     F.lit("").alias("span"))
    found = cut_lineage(found)

    covered = F.aggregate(F.array_sort(F.collect_set(F.struct("start", "end"))), F.struct(
        F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("n")), lambda s, x: F.struct(
        F.greatest(s["upto"], x["end"]).alias("upto"),
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["upto"], x["start"]))).alias("n")))
    hits = found.groupBy("doc_id", "text_key").agg(
        covered["n"].alias("n_hit"), F.array_sort(F.collect_set(F.struct("start", "end"))).alias("hits"))
    named = found.select("doc_id", "text_key", "span").distinct().join(
        windows.select("item_id", F.array_join("words", " ").alias("span")).distinct(), "span").groupBy(
        "doc_id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "hits")
    named = named.select(F.col("doc_id").alias("named_id"), F.col("text_key").alias("named_key"), "items")
    both = hits.join(named, F.col("hit_id").eqNullSafe(F.col("named_id")) & F.col("hit_key").eqNullSafe(
        F.col("named_key")))
    counted = rows.select("doc_id", "text_key", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    return counted.join(both, F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("text_key").eqNullSafe(
        F.col("hit_key")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), "hits", "text_key")
