"""Context-tree weighting over bytes: a language model fitted and applied with joins.

Every byte is eight binary decisions, each made in the contexts of the last 0 to
`depth` bytes. Krichevsky-Trofimov estimates of all depths are mixed by the
context-tree weights, which depend only on counts. So the counts are added up over
all texts and the weights are computed level by level, upwards by grouping and
downwards by joining with the parent. The lowest level, by far the largest, stays
packed in ranges of contexts: a range has at most 65,536 n-grams for each of its
contexts. The result is a price in log10 for every n-gram that occurs, of which
blocks of texts receive their own only.

A text is scored as its words in lower case (A-Z), joined by single spaces, and an
end mark, so that the score is a probability of its sequence of words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.blocks import by_range, in_blocks, look_up, packed, unpacked
from sunledger.llm.words import LOWER, find_words, mix, sums, text_slices
from sunledger.session import cut_lineage

END = 10
_CHUNK = 2 << 20
_BLOCK = 16 << 20
_VALUES = [np.float64, np.float32]  # counts of words, prices of n-grams


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: one in seven, by the CRC-32 of its id as text."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def plain_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray,
                depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts as they are scored, each after `depth` end marks, and the n + 1 offsets between them."""
    words, lengths = np.diff(bounds), ends - starts
    sizes = np.maximum(sums(lengths, bounds) + words, 1)
    offsets = np.concatenate([[0], np.cumsum(sizes + depth)])
    out = np.full(offsets[-1], 32, np.uint8)
    if len(starts):
        texts = np.repeat(np.arange(len(words)), words)
        before = np.cumsum(lengths + 1) - lengths - 1
        first = np.repeat(before[np.minimum(bounds[:-1], len(starts) - 1)], words)
        shift = np.repeat(offsets[texts] + depth + before - first - starts, lengths)
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - starts, lengths)
        out[within + shift] = data[within]
    for i in range(depth):
        out[offsets[:-1] + i] = END
    out[offsets[1:] - 1] = END
    return out, offsets


def ngrams(plain: np.ndarray, offsets: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(n-grams, their texts) in pieces: the `depth` bytes before each byte and the byte itself, as one number."""
    for start in range(depth, len(plain), _CHUNK):
        stop = min(start + _CHUNK, len(plain))
        grams = np.zeros(stop - start, np.uint64)
        for i in range(depth, -1, -1):
            grams = (grams << np.uint64(8)) | plain[start - i:stop - i]
        at = np.arange(start, stop)
        texts = np.searchsorted(offsets, at, "right") - 1
        inside = at >= offsets[texts] + depth
        yield grams[inside], texts[inside]


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 0.5, by Stirling's series at x + 8."""
    low = math.prod([x + i for i in range(1, 4)], start=x)
    high = math.prod([x + i for i in range(5, 8)], start=x + 4)
    y = x + 8
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(
        low) - F.log(high)


def _estimate(zeros: Column, ones: Column) -> Column:
    """ln of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _parent(depth: int) -> Column:
    """The node of the same decision with the oldest of `depth` context bytes left out."""
    context = F.shiftright("node", 8).bitwiseAND((1 << 8 * (depth - 1)) - 1)
    return F.shiftleft(context, 8).bitwiseOR(F.col("node").bitwiseAND(255))


def mixed_estimates(level: DataFrame, depth: int) -> DataFrame:
    """(node, one, left): what all shorter contexts say of each decision in contexts of `depth` bytes.

    `level` has those nodes (a context and one of 255 decisions within a byte) with
    their zeros and ones, and `deeper`, ln of the weighted probability of their
    children. `one` is the part of the chance of a 1 that contexts up to `depth`
    settle, and `left` the weight that remains for longer ones.
    """
    levels = []
    for d in range(depth, -1, -1):
        if levels:
            level = levels[-1].groupBy(_parent(d + 1).alias("node")).agg(
                F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("deeper"))
        own = _estimate(F.col("zeros"), F.col("ones"))
        level = level.withColumn("own", own).withColumn("most", F.greatest("own", "deeper")).withColumn(
            "weighted", F.col("most") + F.log(F.exp(F.col("own") - F.col("most")) + F.exp(
                F.col("deeper") - F.col("most"))) - math.log(2))
        levels.append(cut_lineage(level.select("node", "zeros", "ones", "weighted", F.exp(
            F.col("own") - math.log(2) - F.col("weighted")).alias("stay"))))
    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    above = levels.pop().select("node", (F.col("stay") * estimate).alias("one"), (1 - F.col("stay")).alias("left"))
    for d in range(1, depth + 1):
        above = above.select(F.col("node").alias("parent"), F.col("one").alias("one_above"),
                             F.col("left").alias("left_above"))
        above = levels.pop().withColumn("parent", _parent(d)).join(above, "parent").select(
            "node", (F.col("one_above") + F.col("left_above") * F.col("stay") * estimate).alias("one"),
            (F.col("left_above") * (1 - F.col("stay"))).alias("left"))
    return above


class _Lowest:
    """The decisions of some n-grams in their full contexts, with their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int):
        place, byte = np.arange(8, dtype=np.uint64), (grams & np.uint64(255))[:, None]
        decision = (np.uint64(1) << place) | (byte >> (np.uint64(8) - place))
        self.bits = (byte >> (np.uint64(7) - place) & np.uint64(1)).astype(bool)
        nodes, at = np.unique(((grams >> np.uint64(8) << np.uint64(8))[:, None] | decision).ravel(), return_inverse=True)
        self.at = at.reshape(self.bits.shape)
        repeated = np.repeat(counts, 8)
        self.ones = np.bincount(at.ravel(), repeated * self.bits.ravel(), len(nodes))
        self.zeros = np.bincount(at.ravel(), repeated * ~self.bits.ravel(), len(nodes))
        context = nodes >> np.uint64(8) & np.uint64((1 << 8 * (depth - 1)) - 1)
        self.parents = context << np.uint64(8) | nodes & np.uint64(255)


def _numpy_log_gamma(x: np.ndarray) -> np.ndarray:
    low, high, y = x * (x + 1) * (x + 2) * (x + 3), (x + 4) * (x + 5) * (x + 6) * (x + 7), x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(
        low) - np.log(high)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and their summed counts."""
    keys = np.concatenate([k for k, _ in parts] + [np.zeros(0, np.uint64)])
    counts = np.concatenate([c for _, c in parts] + [np.zeros(0, np.int64)])
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def _range(context: np.ndarray, ranges: int) -> np.ndarray:
    """Range of each context, the same as `_range_of` gives for a column."""
    return (context * np.uint64(40503) // np.uint64(65536) % np.uint64(ranges)).astype(np.int32)


def _range_of(context: Column, ranges: int) -> Column:
    return F.pmod(F.shiftright(context * 40503, 16), F.lit(ranges)).cast("int")


def _ask(ranges: int, depth: int):
    """Distinct words and n-grams of a block with their counts in training texts, dealt to ranges."""

    def count(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _merged([(k, c if known else np.zeros_like(c)) for known in (True, False)
                        for k, c in [np.unique(keys[training == known], return_counts=True)]])

    def run(table: pa.Table) -> pa.Table:
        found: tuple[list, list] = ([], [])
        for rows, data, offsets in text_slices(table.to_batches(), limit=4 << 20):
            training = np.array([not held_out(i) for i in rows.column("doc_id").to_pylist()])
            data = LOWER[data]
            starts, ends, hashes, bounds = find_words(data, offsets)
            found[0].append(count(hashes, np.repeat(training, np.diff(bounds))))
            plain, edges = plain_bytes(data, starts, ends, bounds, depth)
            for grams, texts in ngrams(plain, edges, depth):
                found[1].append(count(grams, training[texts]))
        block, out = table.column("block")[0].as_py(), []
        for kind, parts in enumerate(found):
            keys, counts = _merged(parts)
            numbers = _range(keys >> np.uint64(8) & np.uint64((1 << 8 * (depth - 1)) - 1), ranges) if kind else (
                mix(keys) % np.uint64(ranges)).astype(np.int32)
            out += [(kind, number, block, packed(keys[at]), counts[at].astype(np.int32).tobytes())
                    for number, at in by_range(numbers)]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)],
                        ["kind", "range", "from", "keys", "counts"])

    return run


def _asked(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(unpacked(k.as_py()), np.frombuffer(c.as_py(), np.int32))
            for k, c in zip(table.column("keys"), table.column("counts"), strict=True)]


def _answers(kind: int, blocks: list[int], keys: list[np.ndarray], values: list[np.ndarray]) -> pa.Table:
    return pa.table({"block": pa.array(blocks, pa.int32()), "kind": pa.array([kind] * len(blocks), pa.int32()),
                     "keys": pa.array([packed(k) for k in keys], pa.binary()),
                     "values": pa.array([v.astype(_VALUES[kind]).tobytes() for v in values], pa.binary())})


def _word_totals(table: pa.Table) -> pa.Table:
    """Counts over all training texts for every block that asked, and a summary for block -1."""
    asked = _asked(table)
    keys, counts = _merged(asked)
    summary = np.array([counts.sum(), (counts > 0).sum()])
    return _answers(0, [*table.column("from").to_pylist(), -1], [*(k for k, _ in asked), keys[:0]],
                    [*(look_up(k, keys, counts, 0) for k, _ in asked), summary])


def _next_level(depth: int):
    """Nodes one byte above the full contexts of a range, from the counts of all blocks."""

    def run(table: pa.Table) -> pa.Table:
        own = _Lowest(*_merged(_asked(table)), depth)
        nodes, at = np.unique(own.parents, return_inverse=True)
        weighted = _numpy_log_gamma(own.zeros + 0.5) + _numpy_log_gamma(own.ones + 0.5) - _numpy_log_gamma(
            own.zeros + own.ones + 1) - math.log(math.pi)
        return pa.table({"node": pa.array(nodes.astype(np.int64)), **{
            name: pa.array(np.bincount(at, values, len(nodes)))
            for name, values in (("zeros", own.zeros), ("ones", own.ones), ("deeper", weighted))}})

    return run


def _gram_answers(depth: int):
    """Prices of the n-grams of a range for every block that asked."""

    def run(table: pa.Table, above: pa.Table) -> pa.Table:
        asked = _asked(table)
        grams, counts = _merged(asked)
        own = _Lowest(grams, counts, depth)
        nodes = above.column("node").to_numpy().astype(np.uint64)
        order = np.argsort(nodes)
        one, left = (look_up(own.parents, nodes[order], above.column(c).to_numpy()[order], np.nan)
                     for c in ("one", "left"))
        one = one + left * (own.ones + 0.5) / (own.zeros + own.ones + 1)
        prices = np.where(own.bits, np.log10(one)[own.at], np.log10(1 - one)[own.at]).sum(1)
        return _answers(1, table.column("from").to_pylist(), [k for k, _ in asked],
                        [look_up(k, grams, prices, np.nan) for k, _ in asked])

    return run


def _score(depth: int):
    """Sums over each text of a block, from the answers to the block; the summaries pass through."""

    def known(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
        own = [(k.as_py(), v.as_py()) for k, v, of in zip(answers.column("keys"), answers.column("values"),
                                                          answers.column("kind"), strict=True) if of.as_py() == kind]
        keys = np.concatenate([unpacked(k) for k, _ in own] + [np.zeros(0, np.uint64)])
        order = np.argsort(keys)
        return keys[order], np.frombuffer(b"".join(v for _, v in own), _VALUES[kind])[order]

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["doc_id", "held_out", "n_words", "n_known", "known_score", "score", "n_bytes", "words", "distinct"]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(),
                 pa.int64()]
        out = []
        if not table.num_rows:
            totals = np.sum([np.frombuffer(v.as_py()) for v in answers.column("values")], axis=0).astype(int).tolist()
            return pa.table([pa.array([x], k) for x, k in zip([None] * 7 + totals, kinds, strict=True)], names)
        words, grams = known(answers, 0), known(answers, 1)
        for rows, data, offsets in text_slices(table.to_batches(), limit=4 << 20):
            data = LOWER[data]
            starts, ends, hashes, bounds = find_words(data, offsets)
            counts = look_up(hashes, *words, 0.0)
            plain, edges = plain_bytes(data, starts, ends, bounds, depth)
            score = np.zeros(rows.num_rows)
            for keys, texts in ngrams(plain, edges, depth):
                score += np.bincount(texts, look_up(keys, *grams, np.nan), rows.num_rows)
            ids = rows.column("doc_id")
            columns = [ids, [held_out(i) for i in ids.to_pylist()], np.diff(bounds), sums(counts > 0, bounds),
                       sums(np.log10(counts + 1), bounds), score, np.diff(edges) - depth]
            empty = [pa.nulls(rows.num_rows, pa.int64())] * 2
            out.append(pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in
                                        zip([*columns, *empty], kinds, strict=True)], names))
        return pa.Table.from_batches(out)

    return run


def score_texts(docs: DataFrame, depth: int = 5) -> DataFrame:
    """Score every text of `docs` (doc_id, text) with a model learnt from those that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end mark), n_known (tokens found
    in training texts), train_tokens, base_score (log10 probability under add-one
    word frequencies), score (under the context-tree model) and bits_per_byte, one row
    per input row. Null texts and texts without words have only the end mark. A
    document without an id is never held out.
    """
    blocked, blocks = in_blocks(docs, _BLOCK)
    requests = cut_lineage(blocked.groupBy("block").applyInArrow(
        _ask(blocks, depth), "kind int, range int, `from` int, keys binary, counts binary"))
    grams = requests.where("kind = 1").groupBy("range")
    above = mixed_estimates(cut_lineage(grams.applyInArrow(
        _next_level(depth), "node bigint, zeros double, ones double, deeper double")), depth - 1)
    above = above.select(_range_of(F.shiftright("node", 8), blocks).alias("range"), "node", "one", "left")
    schema = "block int, kind int, keys binary, values binary"
    answers = requests.where("kind = 0").groupBy("range").applyInArrow(_word_totals, schema).unionAll(
        grams.cogroup(above.groupBy("range")).applyInArrow(_gram_answers(depth), schema))
    scored = cut_lineage(blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(depth), "doc_id bigint, held_out boolean, n_words bigint, n_known bigint, known_score double, "
                       "score double, n_bytes bigint, words bigint, distinct bigint"))
    total = scored.agg(F.sum("words"), F.sum("distinct"), F.count(F.when(~F.col("held_out"), 1))).first()
    words, distinct, ends = (n or 0 for n in total)
    tokens = words + ends
    least = math.log10(tokens + distinct + (ends > 0) + 1)
    return scored.where("held_out is not null").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("known_score") + math.log10(ends + 1) - (F.col("n_words") + 1) * least).alias("base_score"), "score",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))
