"""Collocations: the phrases of each language whose words belong together most.

A phrase scores by how often it occurs, against how often its two parts do at the cut
that speaks most against it. The search grows phrases from their prefixes, best first:
counts of words and word pairs give upper bounds for the scores of all longer phrases,
so only those that can still reach the threshold of their language are counted. The
threshold starts at a good pair's score and sinks until enough phrases above it survive.

Texts are cut once into slices of coded words. Each slice reports its distinct phrases
with counts, the sums over all slices go back to those that asked, and all arithmetic on
them is done there. Phrases are told apart by 64-bit hashes of their words and language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.blocks import look_up
from sunledger.llm.words import LOWER, find_words, mix, runs, text_slices
from sunledger.session import cut_lineage

LONGEST = 4
SCALE = 2_000_000
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_PLAIN = np.where(_BREAK, 32, LOWER).astype(np.uint8)
_SLICE = "lang string, tokens bigint, codes binary, keys array<bigint>, counts array<bigint>, words array<string>"
_ASKED = "slice bigint, key bigint, n bigint, parts bigint"
_PHRASE = "lang string, phrase string, a bigint, l bigint, r bigint, score bigint, absorbed boolean"
_TYPES = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of one language: each word's number in the slice's list of words, and -1 after every piece."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            seed = find_words(np.frombuffer(lang.encode() or b"-", np.uint8), np.array([0, len(lang.encode() or b"-")]))[2]
            for _, data, offsets in text_slices([batch.filter(pc.equal(batch.column("lang"), lang))]):
                breaks, data = np.cumsum(_BREAK[data]), _PLAIN[data]
                starts, ends, hashes, bounds = find_words(data, offsets)
                keys, first, codes, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")  # small numbers for common words
                place = np.empty(len(order), np.int32)
                place[order] = np.arange(len(order))
                last = np.zeros(len(starts) + 1, bool)
                last[1:-1] = breaks[starts[1:]] != breaks[starts[:-1]] if len(starts) else False
                last[bounds] = True
                codes = np.insert(place[codes], np.flatnonzero(last[1:]) + 1, np.int32(-1))
                raw, at = data.tobytes(), first[order]
                words = [raw[s:e].decode() for s, e in zip(starts[at].tolist(), ends[at].tolist())]
                keys = mix(keys[order] ^ mix(seed.sum(keepdims=True)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang]), pa.array([len(starts)], pa.int64()), pa.array([codes.tobytes()], pa.binary()),
                    pa.array([keys.view(np.int64)], pa.list_(pa.int64())), pa.array([counts[order]], pa.list_(pa.int64())),
                    pa.array([words], pa.list_(pa.string()))], [f.split()[0] for f in _SLICE.split(", ")])


def score(a: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """floor(SCALE * a / parts) for a <= parts, exact for counts up to 10^15."""
    parts = np.maximum(parts, 1)
    high, rest = np.divmod(a * 2000, parts)
    return high * 1000 + rest * 1000 // parts


class Slice:
    """Coded words of one slice with the corpus-wide counts that are known for its phrases."""

    def __init__(self, table: pa.Table, answers: pa.Table):
        self.slice, self.lang, self.floor = (table.column(c)[0].as_py() for c in ("slice", "lang", "floor"))
        codes = np.frombuffer(table.column("codes")[0].as_py(), np.int32)
        keys = np.append(table.column("keys")[0].values.to_numpy(), 0).view(np.uint64)
        known, totals = answers.column("key").to_numpy().view(np.uint64), answers.column("total").to_numpy()
        order = np.argsort(known)
        self.known, self.totals = known[order], totals[order]
        often = look_up(keys, self.known, self.totals, 0)
        often[-1] = 0  # the end of a piece
        self.codes, self.hashes, self.one = codes, keys[codes], often[codes]

    def counts(self, length: int) -> np.ndarray:
        """How often the phrase of `length` words from each place occurs anywhere; 0 if unknown or cut by an end."""
        if length == 1:
            return self.one
        out = np.zeros(len(self.codes), np.int64)
        places = self.places(length)
        out[places] = look_up(runs(self.hashes, length)[places], self.known, self.totals, 0)
        return out

    def places(self, length: int) -> np.ndarray:
        """Where phrases of `length` words start of which every word is frequent."""
        good, n = self.one > 0, len(self.codes) - length + 1
        return np.flatnonzero(np.logical_and.reduce([good[i:n + i] for i in range(length)])) if n > 0 else np.zeros(0, int)

    def distinct(self, length: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, first places and numbers of the phrases at `places`."""
        found = runs(self.hashes, length)[places] if len(places) else np.zeros(0, np.uint64)
        keys, first, counts = np.unique(found, return_index=True, return_counts=True)
        return keys, places[first], counts


def _report(part: Slice, found: list[tuple], parts: list[np.ndarray]) -> pa.Table:
    keys, counts = (np.concatenate([f[i] for f in found]) for i in (0, 2))
    return pa.table({"slice": np.full(len(keys), part.slice), "key": keys.view(np.int64), "n": counts.astype(np.int64),
                     "parts": np.concatenate(parts).astype(np.int64)})


def _pairs(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Pairs of frequent words."""
    part = Slice(table, answers)
    found = part.distinct(2, part.places(2))
    return _report(part, [found], [part.one[found[1]] + part.one[found[1] + 1]])


def _longer(table: pa.Table, answers: pa.Table, least: int, absorb: int) -> pa.Table:
    """Phrases of three and four words that can reach the threshold, be part of one that does, or absorb one.

    Whether a phrase is reported depends on its words alone, so that all slices agree.
    """
    part = Slice(table, answers)
    one, two, floor = part.one, part.counts(2), part.floor
    pair = score(two, one + np.append(one[1:], 0))  # the scores of pairs

    def bounds(at: np.ndarray) -> tuple[np.ndarray, ...]:
        """For three words: the most they can occur, score themselves, and let a longer phrase score."""
        most = np.minimum(two[at], two[at + 1])
        own = np.minimum(score(most, one[at] + two[at + 1]), score(most, two[at] + one[at + 2]))
        return most, own, np.maximum(score(most, one[at] + most), score(most, one[at + 2] + most))

    three = part.places(3)
    three = three[np.minimum(two[three], two[three + 1]) >= least]
    most, own, grown = bounds(three)
    covers = ((pair[three] >= floor) & (100 * most >= absorb * two[three])) | (
        (pair[three + 1] >= floor) & (100 * most >= absorb * two[three + 1]))
    four = part.places(4)
    four = four[np.minimum(np.minimum(two[four], two[four + 1]), two[four + 2]) >= least]
    left, right = bounds(four), bounds(four + 1)
    whole = np.minimum(left[0], right[0])
    reach = np.minimum(score(whole, one[four] + whole), score(whole, one[four + 3] + whole))
    four = four[(reach >= floor) | (left[1] >= floor) | (right[1] >= floor)]
    found = [part.distinct(3, three[(own >= floor) | (grown >= floor) | covers]), part.distinct(4, four)]
    return _report(part, found, [np.zeros(len(f[0])) for f in found])


def _judged(table: pa.Table, answers: pa.Table, absorb: int) -> pa.Table:
    """The slice's phrases that reach the threshold, and whether a longer one there absorbs them."""
    part, out = Slice(table, answers), []
    counts = [None, *(part.counts(k) for k in range(1, LONGEST + 1)), np.zeros(len(part.codes), np.int64)]
    words = table.column("words")[0].values
    for k in range(2, LONGEST + 1):
        at = np.flatnonzero(counts[k])
        a, lowest = counts[k][at], np.full(len(at), SCALE)
        left, right = np.zeros((2, len(at)), np.int64)
        for cut in range(1, k):
            l, r = counts[cut][at], counts[k - cut][at + cut]
            now = score(a, l + r)
            lower = now < lowest
            lowest[lower], left[lower], right[lower] = now[lower], l[lower], r[lower]
        more = np.maximum(counts[k + 1][at], np.where(at > 0, counts[k + 1][at - 1], 0))
        absorbed = (more > 0) & (100 * more >= absorb * a)
        good = np.flatnonzero(lowest >= part.floor)
        # Of a phrase's places those that show it absorbed come first.
        good = good[np.argsort(~absorbed[good], kind="stable")]
        _, first = np.unique(runs(part.hashes, k)[at[good]] if len(good) else good, return_index=True)
        rows = good[first]
        texts = [words.take(pa.array(part.codes[at[rows] + i])) for i in range(k)]
        out.append(pa.table({"lang": pa.array([part.lang] * len(rows), pa.string()),
                             "phrase": pc.binary_join_element_wise(*texts, " "), "a": a[rows], "l": left[rows],
                             "r": right[rows], "score": lowest[rows], "absorbed": absorbed[rows]}))
    return pa.concat_tables(out)


def _totals(asked: DataFrame, least: int) -> DataFrame:
    """Each request (slice, key, n) with the sum over all slices, if that is at least `least`."""
    total = F.sum("n").over(Window.partitionBy("key"))
    return cut_lineage(asked.withColumn("total", total).where(F.col("total") >= least).drop("n"))


def _best(phrases: DataFrame, limit: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.col("phrase"))
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def mine_phrases(docs: DataFrame, limit: int = 2000, least: int = 30, absorb: int = 80) -> DataFrame:
    """The `limit` best-scored phrases of two to four words of each language in `docs` (lang, text).

    Texts are lower-cased (A-Z), cut at . , ; : ! ? and line ends into pieces, and those at
    spaces and tabs into words. A phrase that occurs `a` >= `least` times scores
    floor(2000000 * a / (l + r)), with l and r the counts of its two parts at the cut that
    gives the lowest score. A phrase is dropped if one that contains it occurs at
    least `absorb` percent as often. Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score, ordered by falling score, then falling a, then phrase.

    A null language is `und`; null and empty texts have no words. Repeated rows count each.
    An empty table gives no rows. Other columns are not read.
    """
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), docs["text"].cast("string"))
    slices = cut_lineage(texts.mapInArrow(_code, _SLICE).withColumn("slice", F.monotonically_increasing_id()))
    coded = slices.select("slice", "lang", "codes", "keys", "words")
    words = slices.select("slice", F.explode(F.arrays_zip("keys", "counts")).alias("w")).select(
        "slice", F.col("w.keys").alias("key"), F.col("w.counts").alias("n"))
    known = _totals(words, least)

    def ask(parts: DataFrame, answers: DataFrame, work, schema: str) -> DataFrame:
        fields = [f.split() for f in schema.split(", ")]
        none = pa.schema([(name, _TYPES[kind]) for name, kind in fields]).empty_table()  # for slices of settled languages
        return parts.groupBy("slice").cogroup(answers.select("slice", "key", "total").groupBy("slice")).applyInArrow(
            lambda table, found: work(table, found) if table.num_rows else none, schema)

    pairs = _totals(ask(coded.drop("words").withColumn("floor", F.lit(0)), known, _pairs, _ASKED), least)
    known = known.unionByName(pairs.drop("parts"))
    once = pairs.groupBy("key").agg(F.first("slice").alias("slice"), F.first("total").alias("a"), F.first("parts").alias("parts"))
    scores = cut_lineage(once.join(slices.select("slice", "lang"), "slice").select(
        "lang", (SCALE * F.col("a") / F.col("parts")).cast("bigint").alias("score")))
    sizes = slices.groupBy("lang").agg(F.sum("tokens").alias("n"))
    waiting, settled, depth = cut_lineage(sizes), None, 2 * limit
    while not waiting.isEmpty():
        # The threshold is the score of a language's pair number `depth`, or 0 if it has fewer.
        ranked = scores.withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"))))
        floors = ranked.where(F.col("at") <= depth).where(F.col("at") == depth).select("lang", F.col("score").alias("pair"))
        floors = cut_lineage(waiting.join(floors, "lang", "left").select(
            "lang", "n", F.coalesce("pair", F.lit(0)).alias("floor")))
        parts = coded.join(floors.select("lang", "floor"), "lang")
        longer = _totals(ask(parts.drop("words"), known, lambda t, f: _longer(t, f, least, absorb), _ASKED), least)
        found = ask(parts, known.unionByName(longer.drop("parts")), lambda t, f: _judged(t, f, absorb), _PHRASE)
        found = found.groupBy("lang", "phrase").agg(*(F.first(c).alias(c) for c in ("a", "l", "r", "score")),
                                                    F.max("absorbed").alias("absorbed")).where("not absorbed")
        best = cut_lineage(_best(found, limit))
        done = best.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        floors = floors.join(done, "lang", "left")
        enough = (F.col("floor") == 0) | (F.coalesce("found", F.lit(0)) >= limit)
        now = best.join(floors.where(enough).select("lang", "n"), "lang")
        settled = now if settled is None else settled.unionByName(now)
        waiting = cut_lineage(floors.where(~enough).select("lang", "n"))
        depth *= 8
    if settled is None:
        settled = docs.sparkSession.createDataFrame([], _PHRASE + ", rank int, n bigint")
    return settled.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
