"""Collocations against counting every phrase, and scores too large for 64-bit products."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sunledger.llm.phrases import mine_phrases, score


def count_all(rows, limit, least, absorb):
    """The same result by counting every phrase of every text in memory."""
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= absorb * own[q[i:j]]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                lowest, cut = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-lowest, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        n = sum(a for p, a in own.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("limit", [3, 40, 2000])
def test_phrases_equal_a_full_count(spark, limit):
    rng = random.Random(limit)
    vocabulary = ["Of", "the", "naïve", "x", "\x00", *(f"w{i}" for i in range(30))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = [(rng.choice(["en", "fr", None, "und"]),
             "".join(w + rng.choice([" "] * 8 + ["\t", "  ", ". ", ",", "\n", "\x0b"])
                     for w in rng.choices(vocabulary, weights, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", "New York city hall opens at nine")] * 12 + [("en", None), ("en", ""), ("de", "?!"), (None, None)]
    rows += [("fr", "in spite of " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, slice int").repartition(5)
    got = sorted(tuple(r) for r in mine_phrases(docs, limit, least=8).collect())
    assert got == count_all(rows, limit, 8, 80)
    assert got


def test_no_documents_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert mine_phrases(spark.createDataFrame([("en", "one two")], "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bit_products():
    a, parts = np.array([3 * 10**14 + 7, 10**13, 0]), np.array([9 * 10**14 + 11, 2 * 10**13, 5])
    assert score(a, parts).tolist() == [2000000 * int(x) // int(y) for x, y in zip(a, parts)]
