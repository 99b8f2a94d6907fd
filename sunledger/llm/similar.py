"""Exact Jaccard join of shingle sets by prefixes of tokens and token combinations.

Every document's tokens (hashes of word shingles) are ordered from rare to common
by their counts over all documents. Two sets that are similar enough share a token
in their short prefixes. Rare tokens are indexed alone. For tokens in more than
`frequent` documents the prefixes are extended by one token and pairs of tokens are
indexed instead, because sets whose first common token is frequent must share a
second one there. Documents with the same set are joined once, as one class.

Within a group of classes with a common index entry, all are compared with a few
hubs, then with more, until the group is connected or every member was a hub, so
large groups of near copies cost few comparisons and no link is missed. Short bit
marks of the sets rule out most pairs before their shingles are fetched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.blocks import in_blocks, look_up
from sunledger.llm.components import components
from sunledger.llm.words import LOWER, find_words, inside, mix, runs, sums, text_slices
from sunledger.session import cut_lineage

MARK_BITS = 1024
PAIRED = 256
_LOW = np.uint64(0xFFFFFFFF)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of each text, in order; a shorter text is one shingle."""
    _, _, hashes, bounds = find_words(LOWER[data], offsets)
    starts, rows = inside(bounds, words)
    tokens = [runs(hashes, words)[starts]] if len(starts) else [np.zeros(0, np.uint64)]
    texts = [rows]
    counts = np.diff(bounds)
    for short in range(1, words):
        own = np.flatnonzero(counts == short)
        if len(own):
            tokens.append(mix(runs(hashes, short)[bounds[:-1][own]] + np.uint64(short)))
            texts.append(own)
    tokens, texts = np.concatenate(tokens), np.concatenate(texts)
    order = np.argsort(texts, kind="stable") if len(texts) > 1 else slice(None)
    tokens, texts = tokens[order], texts[order]
    bounds = np.searchsorted(texts, np.arange(len(offsets))).tolist()
    for start, end in zip(bounds, bounds[1:]):
        tokens[start:end].sort()
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (texts[1:] != texts[:-1])
    return texts[new], tokens[new]


def _short(tokens: np.ndarray, ranges: int) -> np.ndarray:
    """Range number and 32 bits of each token: enough to count by, since counts only order the tokens."""
    return ((tokens >> np.uint64(32)) % np.uint64(ranges) << np.uint64(32)) | (tokens & _LOW)


def _combinations(prefix: np.ndarray, counts: np.ndarray, n: int, size: int, percent: int,
                  frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set of `n` tokens, single ones and pairs that begin with a frequent one, and their places.

    Pairs are for sets of up to `PAIRED` tokens, as their number grows with the square of the
    prefix. Larger sets, and those just small enough to be similar to a larger one, index frequent
    tokens alone; so do sets so small that one common token can be all that a similar one shares.
    """
    alone = n * 100 > PAIRED * percent or n * percent <= 100
    single = np.flatnonzero((counts[:size] > 1) & (alone | (counts[:size] <= frequent)))
    often = np.flatnonzero(counts[:size] > frequent) if n <= PAIRED else single[:0]
    pairs = [mix(prefix[i + 1:] ^ mix(prefix[i:i + 1])) for i in often]
    return (np.concatenate([prefix[single], *pairs]),
            np.concatenate([single, np.repeat(often, [len(p) for p in pairs])]).astype(np.int32))


def _marks(tokens: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of the set's tokens fall on them.

    Two sets differ in at least as many tokens as their marks differ in bits.
    """
    odd = np.bincount((tokens & np.uint64(MARK_BITS - 1)).astype(np.int64), minlength=MARK_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _index(docs: DataFrame, words: int, percent: int, frequent: int) -> DataFrame:
    """doc_id, n_shingles, the key of the set, and for sets that may have partners also entries, shingles and marks."""
    blocked, ranges = in_blocks(docs)

    def ask(table: pa.Table) -> pa.Table:
        found = [_short(shingle_sets(data, offsets, words)[1], ranges)
                 for _, data, offsets in text_slices(table.to_batches())]
        keys = np.sort(np.concatenate([*found, np.zeros(0, np.uint64)]))
        numbers, starts = np.unique(keys >> np.uint64(32), return_index=True)
        packed = [(keys[s:e] & _LOW).astype(np.uint32).tobytes()
                  for s, e in zip(starts, np.append(starts[1:], len(keys)), strict=True)]
        block = table.column("block")[0].as_py()
        return pa.table({"range": pa.array(numbers.astype(np.int32)), "from": pa.array([block] * len(packed), pa.int32()),
                         "keys": pa.array(packed, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(k.as_py(), np.uint32) for k in table.column("keys")]
        keys, counts = np.unique(np.concatenate(asked), return_counts=True)
        keys, counts = keys[counts > 1], counts[counts > 1]
        back = [keys[look_up(keys, np.unique(a), np.ones(len(np.unique(a)), np.int32), 0) > 0] for a in asked]
        return pa.table({"block": table.column("from"), "range": table.column("range"),
                         "keys": pa.array([k.tobytes() for k in back], pa.binary()),
                         "counts": pa.array([look_up(k, keys, counts, 0).astype(np.int32).tobytes() for k in back],
                                            pa.binary())})

    def order(table: pa.Table, answers: pa.Table) -> pa.Table:
        packed = answers.column("keys").to_pylist()
        known = np.frombuffer(b"".join(packed), np.uint32).astype(np.uint64) | np.repeat(
            answers.column("range").to_numpy().astype(np.uint64) << np.uint64(32), [len(k) // 4 for k in packed])
        counts = np.frombuffer(b"".join(answers.column("counts").to_pylist()), np.int32)
        by_key = np.argsort(known)
        known, counts = known[by_key], counts[by_key]
        out = []
        for rows, data, offsets in text_slices(table.to_batches()):
            texts, tokens = shingle_sets(data, offsets, words)
            often = look_up(_short(tokens, ranges), known, counts, 1)
            bounds = np.searchsorted(texts, np.arange(rows.num_rows + 1))
            sizes = np.diff(bounds)
            keys = np.stack([sums_of(tokens, bounds), sums_of(mix(tokens ^ np.uint64(1)), bounds)], 1)
            entries, places, sets, marks = [], [], [], []
            for i, n in enumerate(sizes.tolist()):
                size = n - -(-percent * n // 100) + 1 if n else 0
                own, common = tokens[bounds[i]:bounds[i + 1]], often[bounds[i]:bounds[i + 1]]
                first = np.argsort(common, kind="stable")[:size + 1]
                found, at = _combinations(own[first], common[first], n, size, percent, frequent)
                entries.append(found.view(np.int64) if len(found) else None)
                places.append(at if len(found) else None)
                sets.append(own.view(np.int64) if len(found) else None)
                marks.append(_marks(own) if len(found) else None)
            out.append(pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_key": pa.array([k.tobytes() for k in keys], pa.binary()),
                "entries": pa.array(entries, pa.list_(pa.int64())), "places": pa.array(places, pa.list_(pa.int32())),
                "shingles": pa.array(sets, pa.list_(pa.int64())),
                "marks": pa.array(marks, pa.list_(pa.int64()))}))
        return pa.Table.from_batches(out)

    requests = blocked.groupBy("block").applyInArrow(ask, "range int, `from` int, keys binary")
    answers = requests.groupBy("range").applyInArrow(answer, "block int, range int, keys binary, counts binary")
    return cut_lineage(blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        order, "doc_id bigint, n_shingles bigint, set_key binary, entries array<bigint>, places array<int>, "
        "shingles array<bigint>, marks array<bigint>"))


def sums_of(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's tokens modulo 2^64."""
    return sums(tokens.view(np.int64), bounds).view(np.uint64)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): each class of equal sets that links to others, with the smallest class that it reaches."""
    waiting = sets.select(F.explode(F.arrays_zip("entries", "places")).alias("e"), "node", "n", "marks").select(
        F.col("e.entries").alias("entry"), F.col("e.places").alias("at"), "node", "n", "marks")
    crowded = waiting.groupBy("entry").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    waiting = cut_lineage(waiting.join(crowded.select("entry"), "entry").withColumn("root", F.col("node")))
    known = cut_lineage(sets.join(waiting.select("node").distinct(), "node", "left_semi").select("node", "n", "shingles"))
    linked, hubs_each = sets.limit(0).select(F.col("node").alias("a"), F.col("node").alias("b")), 1
    while not waiting.isEmpty():
        # A component with most of a group's members gives all its hubs, and only the few others meet them.
        sizes = waiting.groupBy("entry", "root").agg(F.count(F.lit(1)).alias("own"))
        main = sizes.groupBy("entry").agg(F.sum("own").alias("all"), F.max(F.struct("own", "root")).alias("main")).where(
            "2 * main.own > all").select("entry", F.col("main.root").alias("main"))
        able = waiting.join(main, "entry", "left").where("main is null or root = main")
        hubs = able.groupBy("entry", F.pmod(F.xxhash64("node"), F.lit(hubs_each)).alias("part")).agg(
            F.min(F.struct("node", "at", "n", "root", "marks")).alias("hub"))
        # Sets that are similar enough differ in at most this share of their tokens. So do their marks, and the tokens
        # before the first common one, which are all different; pairs are formed at entries where that can hold.
        unlike = sum(F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("hub.marks")[i])) for i in range(MARK_BITS // 64))
        unlike = F.greatest(F.col("at") + F.col("hub.at"), unlike)
        pairs = waiting.join(hubs, "entry").where(
            (F.col("root") != F.col("hub.root")) & (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n"))
            & ((100 + percent) * unlike <= (100 - percent) * (F.col("n") + F.col("hub.n"))))
        pairs = pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
        left = known.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
        right = known.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        edges = pairs.join(left, "a").join(right, "b").where(
            100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")
        linked = components(linked.unionAll(edges))
        # Hubs have met all members of their groups. A group of one component is done.
        met = hubs.select("entry", F.col("hub.node").alias("node"))
        roots = linked.select(F.col("a").alias("node"), F.col("b").alias("now"))
        rest = waiting.join(met, ["entry", "node"], "left_anti").join(roots, "node", "left").select(
            "entry", "at", "node", "n", "marks", F.coalesce("now", "node").alias("root"))
        split = rest.groupBy("entry").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
        waiting = cut_lineage(rest.join(split.select("entry"), "entry"))
        hubs_each *= 8
    return linked


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, frequent: int = 5000) -> DataFrame:
    """Group the documents of `docs` (doc_id, text) whose shingle sets are similar.

    Two documents link when 100 * intersection >= `percent` * union of their sets of
    distinct `words`-word shingles (A-Z in lower case). Returns doc_id, n_shingles
    and component_id, the smallest doc_id reachable by links, itself included; one row
    per input row. A text with fewer words is one shingle; null texts and texts
    without words are empty sets and link with nothing. Rows without a doc_id link
    like others, but name a component only if none of it has an id.
    """
    index = _index(docs, words, percent, frequent)
    sets = index.where("entries is not null").groupBy(F.col("set_key").alias("node")).agg(
        F.first("n_shingles").alias("n"), F.first("entries").alias("entries"), F.first("places").alias("places"), F.first("shingles").alias("shingles"),
        F.first("marks").alias("marks"))
    linked = _links(cut_lineage(sets), percent)
    rows = index.select("doc_id", "n_shingles", "set_key").join(linked, F.col("set_key") == F.col("a"), "left").select(
        "doc_id", "n_shingles", F.coalesce("b", "set_key").alias("root"))
    smallest = rows.where("n_shingles > 0").groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, (F.col("root") == F.col("of")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
