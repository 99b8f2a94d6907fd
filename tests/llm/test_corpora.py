"""Operators that relate texts to one another, against brute force on small built rows."""

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from sunledger.llm.archives import assemble, captured_pages, read_records, write_archives
from sunledger.llm.components import components
from sunledger.llm.context_tree import score_texts
from sunledger.llm.overlap import find_overlap
from sunledger.llm.similar import join_similar
from sunledger.llm.sites import RULES, best_split, filter_urls
from sunledger.session import scratch_path

WORD = "[^\x20\x09-\x0D]+"
WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "sen") for b in ("", "na", "mo", "li")]


def rows_of(spark, texts):
    """Rows with a column that clashes with a result's name, and repeated and missing texts."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, entries string")


def similar_texts():
    """Groups of near copies with a few changed words each, exact copies, and texts that share one passage."""
    random.seed(11)
    passage, texts = random.choices(WORDS, k=20), [None, "", " \n", "ba", "Ba", "ba ko", "ba ko"]
    for _ in range(6):
        base = random.choices(WORDS, k=90)
        for _ in range(7):
            copy = list(base)
            for place in random.sample(range(90), random.randint(0, 3)):
                copy[place] = random.choice(WORDS)
            texts += [" ".join(copy)] * random.randint(1, 2)
    for length in range(240, 340, 12):  # around the size from which frequent tokens are indexed alone
        text = [f"{a}{b}" for a, b in zip(random.choices(WORDS, k=length), random.choices(WORDS, k=length))]
        texts += [" ".join(text), " ".join(text[:-9]), " ".join(text[:-length // 12])]
    return texts + [" ".join(passage + random.choices(WORDS, k=12)) for _ in range(12)]


@pytest.mark.parametrize(("words", "percent", "frequent"), [(3, 90, 5000), (3, 85, 3), (1, 50, 2), (2, 34, 2), (5, 80, 1)])
def test_join_finds_every_link(spark, words, percent, frequent):
    texts = similar_texts() + ["x" * (9 << 20) + " ba"] * 2  # so long that a task cuts its texts into several slices
    sets = []
    for text in texts:
        found = re.findall(WORD, (text or "").lower())
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
        if all(smallest[smallest[i]] == smallest[i] for i in range(len(texts))):
            break
    rows = join_similar(rows_of(spark, texts), words, percent, frequent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), smallest[i]) for i, s in enumerate(sets)}


def test_long_text_with_many_copies(spark):
    """Copies of 4,000 words with one changed word each, of which every shingle is frequent."""
    words = [f"{a}{i}" for i, a in enumerate(random.choices(WORDS, k=4000))]
    texts = [" ".join([*words[:i * 90], "changed", *words[i * 90 + 1:]]) for i in range(40)]
    rows = join_similar(rows_of(spark, texts), frequent=5).collect()
    assert {r.component_id for r in rows} == {0} and len(rows) == 40


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.a: r.b for r in components(edges).collect()} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_overlap_finds_every_window(spark):
    random.seed(12)
    items = [" ".join(random.choices(WORDS, k=n)) for n in (25, 14, 10, 10, 4, 1)] + [None, "...", "mo! Zu"]
    texts = [None, "", "ba ko"] + [" ".join(random.choices(WORDS, k=40)) for _ in range(20)]
    for item in items[:4]:
        found = item.split()
        texts += ["Xu, " + item.upper() + " yo", " ".join(found[:9]), " ".join(found[3:] + found[:12])]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    windows = defaultdict(set)
    for i, text in enumerate(items):
        found = re.findall("[a-z]+", (text or "").lower())
        size = min(10, len(found))
        for at in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[at:at + size])].add(str(i))
    got = {r.doc_id: r for r in find_overlap(rows_of(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        found, hit, names = re.findall("[a-z]+", (text or "").lower()), set(), set()
        for window, of in windows.items():
            for at in range(len(found)):
                if tuple(found[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= of
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256) == (
            len(found), len(hit), len(names), digest)
    assert find_overlap(rows_of(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def log_chance(counts, context, bits, depth):
    """ln P of a bit string's last bit by mixing over all context lengths, straight from the definition."""
    def estimate(zeros, ones):
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weighted(node):
        own = estimate(*counts[node, bits[:-1]])
        if len(node) == depth:
            return own
        deeper = sum(weighted(longer) for longer in {k[0] for k in counts if len(k[0]) == len(node) + 1
                                                     and k[0].endswith(node) and k[1] == bits[:-1]})
        return math.log(.5 * math.exp(own) + .5 * math.exp(deeper))

    def chance(node):
        zeros, ones = counts[node, bits[:-1]]
        own = ((ones if bits[-1] == "1" else zeros) + .5) / (zeros + ones + 1)
        if len(node) == depth:
            return own
        stay = math.exp(estimate(zeros, ones) - math.log(2) - weighted(node))
        return stay * own + (1 - stay) * chance(context[len(context) - len(node) - 1:])

    return math.log(chance(b""))


def test_context_tree_by_definition(spark):
    texts = ["ab  Ab b", "b a", None, "", "ab ab", "ba c", "a"]
    depth, plain = 2, [" ".join(re.findall(WORD, (t or "").lower())).encode() + b"\n" for t in texts]
    out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = defaultdict(lambda: (0, 0))
    places = [[((b"\n" * depth + p)[i:i + depth], f"{p[i]:08b}") for i in range(len(p))] for p in plain]
    for known, held in zip(places, out, strict=True):
        for context, bits in known if not held else []:
            for n in range(8):
                for d in range(depth + 1):
                    key = context[depth - d:], bits[:n]
                    zeros, ones = counts[key]
                    counts[key] = (zeros + (bits[n] == "0"), ones + (bits[n] == "1"))
    rows = {r.doc_id: r for r in score_texts(rows_of(spark, texts), depth).collect()}
    words = Counter(w for t, held in zip(plain, out, strict=True) if not held for w in [*t.split(), b"\n"])
    total, kinds = sum(words.values()), len(words)
    for i, known in enumerate(places):
        expected = sum(log_chance(counts, context, bits[:n + 1], depth) for context, bits in known for n in range(8))
        assert math.isclose(rows[i].score, expected / math.log(10), rel_tol=1e-6)
        base = sum(math.log10((words[w] + 1) / (total + kinds + 1)) for w in [*plain[i].split(), b"\n"])
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].train_tokens == total
        assert rows[i].held_out == out[i]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_give_back_every_page(spark, compression):
    html = {1: "<p>é</p>\r\n\r\nWARC/1.0\r\n\r\n", 2: "same", 3: "same", 4: None, 5: "", 6: "y" * 200000, 7: "same"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.example/{i}\n", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "warc-test")
    write_archives(pages, path, captures_per_file=2, compression=compression)
    captures = assemble(read_records(spark, path))
    rows = {r.page_id: r for r in captured_pages(captures).collect()}
    refers = {3: 2, 7: 2, 5: 4}
    for i, text in html.items():
        payload = (text or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == ("revisit" if i in refers else "response", refers.get(i))
    nested = {r.page_id: r for r in captures.collect()}
    assert bytes(nested[1].capture.payload) == html[1].encode() and nested[1].request.uri == nested[1].uri


def test_urls_by_rule_and_by_words(spark):
    urls = ["https://www.casinoking.net/play", "http://kingsgarden.net/a?b://c", "HTTP://A.Example.ORG/es/1",
            "http://example.org/en/12", "http://notexample.org/en/12", "http://x.com/de/", "http://x.com/fr/1#?", None,
            "no url", "http://x.com", "https://garden.net/casino"]
    # Known sites to learn from; the names are made up.
    urls += ["http://bigcasino.biz/play", "http://casinorose.biz/", "http://rosegarden.info/a", "http://gardenpark.info/b",
             "http://parkkings.info/", "http://rosepark.info/c", "http://thegarden.info/d"]
    rules = [*RULES, ("biz", "/", "block"), ("info", "/", "allow")]
    titles = "king casino garden kings play the rose park big"
    pages = spark.createDataFrame([(i, u, f"<title>{titles}</title>") for i, u in enumerate(urls * 4)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert len(rows) == 72
    assert rows[0] == ("www.casinoking.net", "/play", None, "block")
    assert rows[1] == ("kingsgarden.net", "/a", None, "allow")
    assert rows[2] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[3][2:] == ("example.org/en/1", "block") and rows[4][2:] == ("org/", "allow")
    assert rows[5][2:] == ("com/de/", "block") and rows[6][2:] == ("com/fr/", "allow")
    assert rows[7] == rows[8] == ("", "", None, "allow") and rows[9][:3] == ("x.com", "", None)


def test_unseen_sites_are_judged_by_the_words_of_known_ones(spark):
    """Half of the made-up sites are under a rule; the others have names that no rule holds."""
    random.seed(2)
    bad, good = WORDS[::2], WORDS[1::2]
    names = [("".join(random.choices(words, k=3)), verdict) for words, verdict in ((bad, "block"), (good, "allow"))
             for _ in range(60)]
    rules = [(f"{name}.net", "/", verdict) for name, verdict in names[::2]]
    pages = spark.createDataFrame([(i, f"http://www.{name}.net/{i}", f"<title>{' '.join(WORDS)}</title>", "x")
                                   for i, (name, _) in enumerate(names)],
                                  "page_id long, url string, html string, word string")
    rows = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    unseen = [i for i in range(1, 120, 2) if rows[i].rule is None]
    assert len(unseen) > 50 and sum(rows[i].verdict == names[i][1] for i in unseen) >= 0.9 * len(unseen)
    others = [(f"other{i}.org", "/", "block") for i in range(3000)]
    assert {r.page_id: r for r in filter_urls(pages, others + rules).collect()} == rows
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(pages, []).collect()} == {"allow"}


def test_name_splits_equal_a_search_of_all_splits():
    random.seed(3)
    counts = {"a": 3, "ab": 9, "ba": 5, "abba": 2, "b" * 25: 1}
    total = sum(counts.values())

    def cost(words):
        return sum(math.log(counts[w] / total) if w in counts else -math.log(total) - 4.0 * len(w) for w in words)

    def splits(name):
        return [[]] if not name else [[name[:i], *rest] for i in range(1, len(name) + 1) for rest in splits(name[i:])]

    for _ in range(60):
        name = "".join(random.choices("abc", k=random.randint(1, 9)))
        assert math.isclose(cost(best_split(name, counts, total)), max(map(cost, splits(name))))
    assert best_split("ab" + "b" * 25, counts, total) == ["ab", "b" * 25]
    assert best_split("c" * 5000, counts, total) == ["c" * 5000]
