"""Quality rules whose thresholds adapt to each language and source.

One pass measures every text. Mergeable KLL quantile sketches of the measures are
built for each language and source and merged into one per language, so each
group gets an outlier fence of its own without sorting or collecting any group.
A text is rejected when a measure lies beyond its group's fence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.words import SPACE, find_words, inside, mix, runs, sums, text_slices
from sunledger.session import cut_lineage

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
BLANK = " \t\n\v\f\r"
WINDOW = 8

#: Measures with adaptive fences, and the slack that keeps a fence off ordinary texts in very uniform groups.
MEASURES = {"symbol_share": 0.05, "capital_share": 0.25, "repeat_share": 0.3, "dup_line_share": 0.35,
            "echo_share": 0.2}
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the words that lie in an 8-word window found twice or more in that text."""
    starts, rows = inside(bounds, WINDOW)
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(starts):
        keys = mix(runs(hashes, WINDOW)[starts] ^ mix(rows.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
        twice = starts[np.unique(np.concatenate([order[same], order[same + 1]]))]
        covered[twice] += 1
        np.subtract.at(covered, twice + WINDOW, 1)
    return sums((np.cumsum(covered)[:-1] > 0), bounds)


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """(lines with a word that equal an earlier line, lines with a word)"""
    lines = [line for line in (text or "").split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines)), len(lines)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        starts, ends, hashes, bounds = find_words(data, offsets)
        words = np.diff(bounds)
        chars = sums(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
        symbols = sums(SYMBOLS[data], offsets)
        capitals = sums((data >= 65) & (data <= 90), offsets)
        repeated = _repeated_words(hashes, bounds)
        lines = np.array([_repeated_lines(t.as_py()) for t in rows.column("text")], np.int64).reshape(-1, 2)
        echoes = np.zeros(len(hashes), bool)
        echoes[1:] = hashes[1:] == hashes[:-1]
        echoes[bounds[:-1][words > 0]] = False
        some = np.maximum(words, 1)
        shares = [symbols / np.maximum(chars, 1), capitals / np.maximum(chars, 1), repeated / some,
                  lines[:, 0] / np.maximum(lines[:, 1], 1), sums(echoes, bounds) / some]
        names = ["doc_id", "lang", "source", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 *MEASURES]
        yield pa.RecordBatch.from_arrays(
            [*map(rows.column, names[:4]),
             *map(pa.array, (words, chars, symbols, lines[:, 0], repeated)), *map(pa.array, shares)], names)


def row_key(docs: DataFrame) -> Column:
    """A hash of text, language and source that tells rows with the same doc_id, or none, apart."""
    columns = [docs[c].cast("string") for c in ("text", "lang", "source")]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts and measures of every text of `docs` (doc_id, text, lang, source), a row for each row."""
    schema = f"doc_id bigint, lang string, source string, row_key bigint, {COUNTS}, " + ", ".join(f"{m} double" for m in MEASURES)
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string"), docs["lang"].cast("string"),
                       docs["source"].cast("string"), row_key(docs).alias("row_key")).mapInArrow(_measure, schema)


def fences(measured: DataFrame, width: float = 4.0, smallest: int = 200) -> DataFrame:
    """The upper fence of each measure by language and source.

    A fence is the median plus `width` times the distance from the median to the
    upper quartile, plus the measure's slack. Sources with fewer than `smallest` texts
    share a fence from the merged sketches of the language's small sources, or of all
    its sources if the small ones have fewer than `smallest` texts together. No fence
    lies above the median fence of the language's sources, so that a source with many
    bad texts doesn't set its own standard.
    """
    def fence(sketch: str, slack: float) -> Column:
        upper, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.75, 0.5))
        return middle + width * (upper - middle) + slack

    groups = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    small = F.col("texts") < smallest
    langs = groups.groupBy(F.col("lang").alias("all_lang")).agg(
        F.sum(F.when(small, F.col("texts")).otherwise(0)).alias("small_texts"),
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES],
        *[F.kll_merge_agg_double(F.when(small, F.col(m))).alias(f"small_{m}") for m in MEASURES])
    own = cut_lineage(groups.join(langs, F.col("lang").eqNullSafe(F.col("all_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *[F.when(~small, fence(m, slack)).when(F.col("small_texts") >= smallest, fence(f"small_{m}", slack))
          .otherwise(fence(f"all_{m}", slack)).alias(f"own_{m}") for m, slack in MEASURES.items()]))
    usual = own.groupBy(F.col("of_lang").alias("usual_lang")).agg(
        *[F.percentile_approx(f"own_{m}", 0.5).alias(f"usual_{m}") for m in MEASURES])
    return own.join(usual, F.col("of_lang").eqNullSafe(F.col("usual_lang"))).select(
        "of_lang", "of_source", *[F.least(f"own_{m}", f"usual_{m}").alias(f"max_{m}") for m in MEASURES])


def judge_quality(docs: DataFrame, width: float = 4.0, smallest: int = 200) -> DataFrame:
    """Judge every text of `docs` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than 20 words, or over 30 % of the words in repeated 8-word
    windows), kept (not base_failed and within all fences of the text's language and
    source) and row_key (see `row_key`), with one row per input row. Null and empty texts have no
    words and are not kept; a null language or source is a group of its own.
    """
    measured = cut_lineage(measure_texts(docs))
    limits = fences(measured, width, smallest)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"max_{m}"))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measured.join(limits, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept"), "row_key")
