"""Personal data in texts: exact patterns, and a semi-Markov random field for what they miss.

Patterns with checks find e-mail and IP addresses, payment cards and phone
numbers. Around every digit or at sign, a semi-Markov conditional random field
then scores whole candidate spans (their shape, number of digits, separators and
surroundings) and picks the best boundaries and kinds together by dynamic
programming over spans of at most `LONGEST` tokens. It learns from the patterns'
own finds and adds spans such as cards with a mistyped digit.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LONGEST = 6  # tokens in a span

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_MARK = re.compile(r"[0-9@]")
#: The rest of a token with a digit or an at sign, and the next ones that hold one too, one space apart.
_REGION = re.compile(r"\S*+(?:[ ][^\s0-9@]*+[0-9@]\S*+)*+")
_NUMBER = re.compile(r"(?<![A-Za-z0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){8,}+(?![A-Za-z0-9])")
_PLACE = ["shape", "region"]
_TOKEN = re.compile(r"\S+")
_EDGES = "\"'.,;:!?<>[]{}|*"

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def find_patterns(text: str) -> list[Span]:
    """Spans (kind, start, end) of the exact patterns, by start and then by the order of `KINDS`."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))
                  ] if "." in text else []
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


class SpanField:
    """Semi-Markov conditional random field over the tokens of a region; a token outside spans scores 0."""

    def __init__(self, weights: dict[str, float] | None = None):
        self.weights = weights or {f"{kind}:bias": -4.0 for kind in KINDS}

    @staticmethod
    def tokens(region: str) -> list[tuple[int, int]]:
        """Tokens without the punctuation around them."""
        out = []
        for m in _TOKEN.finditer(region):
            bare = m[0].strip(_EDGES)
            if bare:
                start = m.start() + m[0].index(bare)
                out.append((start, start + len(bare)))
        return out

    @staticmethod
    def features(region: str, start: int, end: int, tokens: int) -> list[str]:
        span = region[start:end]
        digits = len(_DIGIT.findall(span))
        shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "9", span))[:24]
        marks = "".join(c for c in "+@.-() " if c in span)
        letters = any(c.isalpha() for c in span)
        return ["bias", f"digits={min(digits, 20)}", f"marks={marks}", f"shape={shape}", f"tokens={tokens}",
                f"first={'9' if span[0].isdigit() else span[0] if span[0] in '+(@' else 'a'}", f"letters={letters}",
                f"ats={min(span.count('@'), 2)}"]

    def candidates(self, region: str, spans: list[tuple[int, int]]) -> list[tuple[int, int, str, list[str]]]:
        """(first token, token after the last, kind, weighted features) of every possible span."""
        return [(i, j, kind, [f"{kind}:{f}" for f in features])
                for i in range(len(spans)) for j in range(i + 1, min(i + LONGEST, len(spans)) + 1)
                for features in [self.features(region, spans[i][0], spans[j - 1][1], j - i)] for kind in KINDS]

    def _score(self, features: list[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def fit(self, regions: list[tuple[str, list[Span]]], rounds: int = 20, rate: float = 0.3) -> SpanField:
        """Raise the conditional likelihood of the given spans by gradient steps, one region at a time."""
        prepared = []
        for region, gold in regions:
            tokens = self.tokens(region)
            places = {(tokens[i][0], tokens[j - 1][1]): (i, j) for i in range(len(tokens))
                      for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1)}
            kept = {(*places[s, e], kind) for kind, s, e in gold if (s, e) in places}
            if len(kept) == len(gold):
                prepared.append((len(tokens), self.candidates(region, tokens), kept))
        for step in range(rounds):
            for n, candidates, gold in prepared:
                scores = [self._score(f) for *_, f in candidates]
                forward, backward = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
                by_end: list[list[int]] = [[] for _ in range(n + 1)]
                by_start: list[list[int]] = [[] for _ in range(n + 1)]
                for c, (i, j, _, _) in enumerate(candidates):
                    by_end[j].append(c)
                    by_start[i].append(c)
                for j in range(1, n + 1):
                    forward[j] = _log_sum([forward[j - 1]] + [forward[candidates[c][0]] + scores[c] for c in by_end[j]])
                for i in range(n - 1, -1, -1):
                    backward[i] = _log_sum([backward[i + 1]]
                                           + [backward[candidates[c][1]] + scores[c] for c in by_start[i]])
                for (i, j, kind, features), score in zip(candidates, scores, strict=True):
                    chance = math.exp(min(0.0, forward[i] + score + backward[j] - forward[n]))
                    change = ((i, j, kind) in gold) - chance
                    if abs(change) > 1e-3:
                        for f in features:
                            self.weights[f] = self.weights.get(f, 0.0) + rate / (1 + step) * change
        return self

    def best(self, region: str) -> list[Span]:
        """The best-scored set of spans of a region."""
        tokens = self.tokens(region)
        best: list[tuple[float, Span | None, int]] = [(0.0, None, 0)]
        for j in range(1, len(tokens) + 1):
            choice = (best[j - 1][0], None, j - 1)
            for i in range(max(0, j - LONGEST), j):
                start, end = tokens[i][0], tokens[j - 1][1]
                features = self.features(region, start, end, j - i)
                for kind in KINDS:
                    score = best[i][0] + sum(self.weights.get(f"{kind}:{f}", 0.0) for f in features)
                    if score > choice[0]:
                        choice = (score, (kind, start, end), i)
            best.append(choice)
        found, j = [], len(tokens)
        while j:
            _, span, i = best[j]
            found += [span] if span else []
            j = i
        return found[::-1]


def _log_sum(values: list[float]) -> float:
    most = max(values)
    return most + math.log(sum(math.exp(v - most) for v in values)) if most > -math.inf else most


def regions(text: str) -> Iterator[tuple[int, str]]:
    """Starts and texts of the places that can hold personal data: around every digit and at sign."""
    done, mark = 0, _MARK.search(text)
    while mark:
        start = mark.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = _REGION.match(text, mark.start()).end()
        yield start, text[start:done]
        mark = _MARK.search(text, done)


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """(spans of the patterns, all spans): the field adds spans that touch none of the patterns'."""
    if not text:
        return [], []
    base, more = find_patterns(text), []
    taken = iter(sorted((s, e) for _, s, e in base))
    now, near = next(taken, None), []
    for at, region in regions(text):
        near = [span for span in near if span[1] > at]  # a phone number may reach into the next region
        while now and now[0] < at + len(region):
            near.append(now)
            now = next(taken, None)
        for kind, start, end in field.best(region):
            if all(end + at <= s or e <= start + at for s, e in near):
                more.append((kind, start + at, end + at))
    return base, in_order(base + more)


def _shape(text: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: "9" * min(len(m[0]), 5), text))


def _examples(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {}
        for text in batch.column(0):
            for _, region in regions(text.as_py() or ""):
                if len(region) > longest:
                    continue
                spans = find_patterns(region)
                numbers = [m.span() for m in _NUMBER.finditer(region)]
                unsure = any(all(e <= s2 or e2 <= s for _, s2, e2 in spans) for s, e in numbers)
                if not unsure:  # long numbers that fail a check say nothing either way
                    found.setdefault(_shape(region), region)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()),
                                                                                       pa.string())], _PLACE)


def fit_field(docs: DataFrame, examples: int = 1000, longest: int = 200) -> SpanField:
    """Fit the random field on one place of each shape, at most `examples` of the most common shapes of all texts.

    Only fitting leaves out places of more than `longest` characters; they are searched like others.
    """
    places = docs.select(docs["text"].cast("string")).mapInArrow(lambda batches: _examples(batches, longest), "shape string, region string")
    shapes = places.groupBy("shape").agg(F.count(F.lit(1)).alias("n"), F.min("region").alias("region"))
    rows = shapes.orderBy(F.desc("n"), "shape").limit(examples).collect()
    return SpanField().fit([(r.region, find_patterns(r.region)) for r in rows])


def find_personal_data(docs: DataFrame, examples: int = 1000) -> DataFrame:
    """Find personal data in every text of `docs` (doc_id, text).

    Returns doc_id, the pattern finds n_email, n_ip, n_card and n_phone, base_sha256
    (of those spans as kind:start:end, joined by commas) and spans (all spans,
    written likewise; offsets count characters, the end is exclusive). One row per
    input row; null and empty texts have no spans. Other columns are not read.
    """
    weights = fit_field(docs, examples).weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SpanField(weights)
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1):
                base, every = find_spans(text.as_py(), field)
                kinds = [kind for kind, _, _ in base]
                counts.append([kinds.count(kind) for kind in KINDS])
                digests.append(hashlib.sha256(written(base).encode()).hexdigest())
                spans.append(written(every))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(digests, pa.string()),
                                              pa.array(spans, pa.string())], names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    schema = "doc_id bigint, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string"
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")).mapInArrow(run, schema)


def redact(text: str, spans: str) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for span in spans.split(",") if spans else []:
        kind, start, end = span.split(":")
        if int(start) >= done:
            out += [text[done:int(start)], f"[{kind.upper()}]"]
        done = max(done, int(end))
    return "".join(out) + text[done:]


def redact_documents(docs: DataFrame, examples: int = 1000) -> DataFrame:
    """`docs` with every span of personal data in `text` replaced by its kind in brackets.

    All rows and columns stay; a null text stays null.
    """
    weights, place = fit_field(docs, examples).weights, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SpanField(weights)
        for batch in batches:
            texts = [t and redact(t, written(find_spans(t, field)[1])) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns[:place], pa.array(texts, batch.column(place).type), *batch.columns[place + 1:]]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
