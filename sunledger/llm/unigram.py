"""Token counts under a unigram vocabulary, shared between words with equal beginnings.

Each slice of texts is reduced to its distinct pre-tokens, which are visited as the
paths of a trie: in sorted order, a word keeps the forward scores of the prefix that
it shares with the word before, so every trie node is scored once. A terminal node
gives the number of tokens of the best segmentation, and texts only add those up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sunledger.llm.words import text_slices

SPACE = "▁"
_PRETOKEN = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")


def vocabulary_scores(model: bytes) -> dict[str, float]:
    """Log probability of each piece of a vocabulary file, by Zipf's law over the order of its ids."""
    vocabulary = SentencePieceProcessor(model_proto=model)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)
                      or vocabulary.is_byte(i))]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 2.7) - total for rank, piece in enumerate(pieces)}


class TrieCounter:
    """Best segmentations of words into pieces with log probabilities `scores`.

    A character without a piece of its own costs 10 more than the least probable
    piece and counts as a token for each of its UTF-8 bytes. Of segmentations with
    the same score, the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0

    def counts(self, words: Iterable[str]) -> dict[str, tuple[int, float]]:
        """(tokens, log probability) of each distinct word."""
        scores, longest = self.scores, self.longest
        best, tokens, before, out = [0.0], [0], "", {}
        for word in sorted(set(words)):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                last = word[end - 1]
                score, count = best[-1] + self.unknown, tokens[-1] + len(last.encode())
                for start in range(max(0, end - longest), end):
                    piece = scores.get(word[start:end])
                    if piece is not None:
                        piece += best[start]
                        if piece > score or piece == score and tokens[start] + 1 < count:
                            score, count = piece, tokens[start] + 1
                best.append(score)
                tokens.append(count)
            out[word] = tokens[-1], best[-1]
            before = word
        return out


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Count the tokens of every text of `docs` (doc_id, text) under a unigram vocabulary.

    Returns doc_id, n_tokens, n_pretokens and log_prob (of the best segmentation),
    one row per input row. Null and empty texts have no tokens. Other columns are
    not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TrieCounter(scores)
        for rows, _, _ in text_slices(batches, limit=4 << 20):
            words = [_PRETOKEN.findall(SPACE + t.replace(" ", SPACE)) if (t := x.as_py()) else []
                     for x in rows.column(1)]
            known = counter.counts({w for found in words for w in found})
            totals = [[known[w] for w in found] for found in words]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([sum(n for n, _ in t) for t in totals], pa.int64()),
                 pa.array([len(t) for t in totals], pa.int64()),
                 pa.array([math.fsum(s for _, s in t) for t in totals], pa.float64())],
                ["doc_id", "n_tokens", "n_pretokens", "log_prob"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_pretokens bigint, log_prob double")
