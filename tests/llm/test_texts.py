"""Operators on single texts, against plain versions, exact round trips and the tokenizer libraries."""

import os
import random
import re
import textwrap
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

import pytest
from sunledger.llm.jobs import vocabulary
from sunledger.llm.licences import RULES, SENTENCES, find_licences, known_parts
from sunledger.llm.personal import SpanField, find_patterns, find_personal_data, find_spans, redact_documents
from sunledger.llm.pieces import PieceCoder, encode_documents
from sunledger.llm.quality import judge_quality
from sunledger.llm.unigram import TrieCounter, count_tokens, vocabulary_scores

DOC = "doc_id long, text string, lang string, source string, n_words int"
WORD = "[^\x20\x09-\x0D]+"


def documents(spark, texts):
    """Rows with a column that clashes with a result's name."""
    return spark.createDataFrame([(i, t, "en", None, -1) for i, t in enumerate(texts)], DOC)


def test_pieces_equal_the_library(spark):
    model = vocabulary()
    coder, library = PieceCoder(model), SentencePieceProcessor(model_proto=model)
    random.seed(7)
    letters = "   \u2581\n\tabcdethinrso<>/09é梦\u3000\x00\r.,\""
    texts = ["".join(random.choices(letters, k=random.randint(0, 30))) for _ in range(5000)]
    texts += [" " * n + end for n in range(40) for end in ("", "a", "\n")] + ["x" * 3000, "the" * 1000]
    for text in texts:
        ids = library.encode(text)
        assert coder.encode(text) == ids and coder.decode(ids) == library.decode(ids), repr(text)
    rows = encode_documents(documents(spark, [None, "", "a b", "a b"]), model, with_ids=True).collect()
    assert [(r.n_tokens, r.decoded) for r in rows] == [(0, ""), (0, ""), (2, "a b"), (2, "a b")]
    assert encode_documents(documents(spark, ["x"]).limit(0), model).count() == 0


def test_trie_counts_equal_the_library(spark):
    scores = vocabulary_scores(vocabulary())
    library = Tokenizer(models.Unigram([("<none>", 0.0), *scores.items()], unk_id=0))
    random.seed(8)
    words = {"".join(random.choices("aehinorst▁", k=random.randint(1, 14))) for _ in range(3000)}
    for word, (n, _) in TrieCounter(scores).counts(words).items():
        assert n == len(library.encode(word).tokens), word
    rows = count_tokens(documents(spark, [None, "the the", ""]), scores).collect()
    assert [(r.n_tokens, r.n_pretokens) for r in rows] == [(0, 0), (2, 2), (0, 0)]


def plain_patterns(text):
    found = []
    for order, (kind, pattern) in enumerate((
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": luhn and 14 <= len(digits) <= 19, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, (kind, *m.span())))
    return [span for *_, span in sorted(found)]


def test_patterns_equal_plain_expressions():
    random.seed(9)
    for _ in range(30000):
        text = "".join(random.choices("0123456789012345..  -+@@aZ%(", k=random.randint(0, 40)))
        assert find_patterns(text) == plain_patterns(text), text


@pytest.mark.parametrize("text", [
    "1.2.3." + "9" * 5000, "x" * 1_000_000 + " 7", "字" * 1_000_000 + "1", "a@" * 200_000, "+1" + " (" * 300_000, "12 " * 3000 + "a"])
def test_no_text_stops_the_search(text):
    assert find_spans(text, SpanField())[0] == []


def test_long_numbers_with_leading_zeros_are_read_as_numbers():
    assert find_patterns("1.2.3." + "0" * 5000 + "255") == [("ip", 0, 5009)]


def test_field_adds_mistyped_cards_and_leaves_other_numbers(spark):
    # Made-up personal data; the second card number fails its check digit.
    texts = [f"call +1 (555) 010-{i:04d} or 4111 1111 1111 1111 from 10.0.{i}.1 or a{i}@mail.example" for i in range(30)]
    texts += ["pay 4111111111111112 now", "version 3.0 of 2024", None, "", "x" * 100000]
    texts += ["the card 4111111111111111 is here"] * 3
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 1, 1)
    assert rows[30].n_card == 0 and rows[30].spans == "card:4:20"
    assert all(rows[i].spans == "" for i in (31, 32, 33, 34))
    hidden = {r.doc_id: r.text for r in redact_documents(documents(spark, texts)).collect()}
    assert hidden[30] == "pay [CARD] now" and hidden[31] == texts[31] and hidden[32] is None


def test_quality_counts_and_fences(spark):
    random.seed(10)
    words = ["".join(random.choices("aeioustn", k=random.randint(2, 7))) for _ in range(400)]
    good = ["\n".join(" ".join(random.choices(words, k=12)) + "." for _ in range(6)) for _ in range(250)]
    odd = [" ".join(w + "###" for w in random.choices(words, k=60)), "again and again we say this line \n" * 20,
           None, "", "one two", " ".join(random.choices(words, k=60)).upper()]
    rows = {r.doc_id: r for r in judge_quality(documents(spark, good + odd)).collect()}
    for i, text in enumerate(good + odd):
        found = re.findall(WORD, text or "")
        runs = Counter(tuple(found[j:j + 8]) for j in range(len(found) - 7))
        repeated = {k for j in range(len(found) - 7) if runs[tuple(found[j:j + 8])] > 1 for k in range(j, j + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        assert (rows[i].n_words, rows[i].n_repeat_words, rows[i].n_dup_lines, rows[i].word_chars) == (
            len(found), len(repeated), len(lines) - len(set(lines)), sum(map(len, found)))
    assert all(rows[i].kept for i in range(250)) and not any(rows[250 + i].kept for i in range(len(odd)))
    assert judge_quality(documents(spark, ["x"]).limit(0)).count() == 0


def test_bad_texts_do_not_raise_the_fence_of_their_source(spark):
    # Made-up texts; a third of those of the source "spam" are full of symbols.
    random.seed(11)
    rows = []
    for source, n in (("spam", 900), ("a", 210), ("b", 210), ("c", 30), ("d", 30)):
        for i in range(n):
            bad = source == "spam" and i % 3 == 0
            words = ["".join(random.choices("aeioustn", k=5)) + "##" * bad for _ in range(40)]
            rows.append((len(rows), " ".join(words), "en", source, int(bad)))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, DOC)).collect()}
    assert all(kept[i] != bool(bad) for i, *_, bad in rows)


def test_licences_by_rule_order(spark):
    mit = SENTENCES["mit-grant"].replace(" to ", "\nto ") + "\n\n" + SENTENCES["mit-notice"]
    texts = [mit, "Some text.\nLicensed under CC BY-NC 4.0.\nMore of it. Released under the MIT License.", None, "",
             "no licence here", SENTENCES["bsd-grant"], SENTENCES["bsd-grant"] + " " + SENTENCES["bsd-endorse"]]
    rows = {r.doc_id: list(r.licences) for r in find_licences(documents(spark, texts)).collect()}
    assert rows == {0: ["MIT"], 1: ["MIT", "CC-BY-NC-4.0"], 2: [], 3: [], 4: [], 5: ["BSD-2-Clause"], 6: ["BSD-3-Clause"]}


def test_every_known_sentence_is_found_in_its_own_text(spark):
    _, parts = known_parts(spark, SENTENCES)
    rows = {r.doc_id: r for r in find_licences(documents(spark, list(SENTENCES.values()))).collect()}
    assert [list(rows[i].sentence_ids) for i in range(len(SENTENCES))] == list(parts.values())
    alone = {wanted[0]: name for name, wanted in reversed(RULES) if len(wanted) == 1}
    for i, sentence in enumerate(SENTENCES):
        assert list(rows[i].licences) == ([alone[sentence]] if sentence in alone else []), sentence


def test_licence_files_with_title_copyright_line_and_wrapped_lines(spark):
    # The copyright line is made up for the test.
    top = "{} License\n{}Copyright (c) 2020 Some Author\n{}"
    terms = {"MIT": ["mit-grant", "mit-notice"], "BSD-3-Clause": ["bsd-grant", "bsd-endorse"]}
    texts, expected = [], []
    for name, sentences in terms.items():
        for gap in ("\n", ""):
            text = top.format(name, gap, gap) + "\n\n".join(textwrap.fill(SENTENCES[x], 60) for x in sentences) + "\n"
            texts += [text, text.replace("\n", "\r\n"), text.replace("\n", "\r"), textwrap.indent(text, " * ", lambda _: True)]
            expected += [[name]] * 4
    rows = {r.doc_id: list(r.licences) for r in find_licences(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_common_licences_in_full_and_in_short(spark):
    notice = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser "
              "General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or "
              "(at your option) any later version.\n")
    endorse = SENTENCES["bsd-endorse"].replace("the copyright holder", "Some University")
    cases = [(notice, "LGPL-2.1-or-later"), (SENTENCES["lgpl2.1-text"] + "\n\nHow to apply\n\n" + notice, "LGPL-2.1-only"),
             (SENTENCES["apache-text"], "Apache-2.0"), (SENTENCES["bsd-grant"] + "\n\n3. " + endorse, "BSD-3-Clause"),
             ("// SPDX-License-Identifier: MPL-2.0\n\nint x;", "MPL-2.0"), (SENTENCES["agpl3-text"], "AGPL-3.0-only"),
             (SENTENCES["isc-grant"], "ISC"),
             (SENTENCES["bsd-grant"] + "\n\n* " + endorse.replace("University", "Company Inc."), "BSD-3-Clause"),
             (SENTENCES["unlicense"], "Unlicense")]
    rows = {r.doc_id: list(r.licences) for r in find_licences(documents(spark, [text for text, _ in cases])).collect()}
    assert [rows[i] for i in range(len(cases))] == [[name] for _, name in cases]


def test_vocabulary_path_is_a_parameter():
    assert vocabulary(os.environ["TOKENIZER_DIR"]) == vocabulary()
