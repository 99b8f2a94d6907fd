"""Main text of web pages: a recurrent network labels every block of a page with the whole page in view.

A page is read as a sequence of blocks, the texts between block-level tags. Each block is
described by the names on its path of tags, its hashed words, its length and its share of link text.
A bidirectional long short-term memory in numpy reads the sequence from both ends and
decides for every block whether it belongs to the article. It is fitted on composed pages
whose words come from a bounded sample of the table.
"""

from __future__ import annotations

import html as references
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.layouts import Composer
from sunledger.llm.words import LOWER, find_words

SAMPLE = 200  # pages whose words fill the composed ones
COMPOSED = 2500
_HIDDEN, _PATH, _WORD, _FADE = 16, 256, 64, 0.8
_INPUTS = _PATH + _WORD + 3
_BATCH_BYTES = 4 << 20

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                    "strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("script style title textarea noscript template iframe svg select".split())
_CLOSES = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"},
           "dd": {"dt", "dd"}}
_TAG = re.compile(r"""<(?:!--(?P<comment>)|[!?][^>]*+>?|(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)"""
                  r"""(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)[^>]*+>?)""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)
_ENDS = {name: re.compile(rf"</{name}\b[^>]*+>?", re.I) for name in _UNSEEN}


class Blocks:
    """The blocks of some pages: texts, paths, shares of link text, and where each page starts."""

    def __init__(self):
        self.texts: list[str] = []
        self.paths: list[int] = []
        self.links: list[float] = []
        self.starts = [0]
        self.known: dict[tuple, int] = {(): 0}
        self.vectors = [np.zeros(_PATH, np.float32)]

    def _path(self, parent: int, names: tuple[str, ...]) -> int:
        """Number of the path that adds an element; its vector is the element's names and the parent's, faded."""
        key = (parent, names)
        if key not in self.known:
            self.known[key] = len(self.vectors)
            vector = self.vectors[parent] * np.float32(_FADE)
            for name in names:
                vector[zlib.crc32(name.encode()) % _PATH] += 1
            self.vectors.append(vector)
        return self.known[key]

    def read(self, page: str) -> None:
        """Add the blocks of a page. Tags that don't match are closed as far as needed."""
        stack: list[tuple[str, int]] = [("", 0)]
        open_tags: dict[str, int] = {}
        text: list[str] = []
        linked = total = at = 0
        in_link = False

        def close(upto: int) -> None:
            while len(stack) > upto:
                open_tags[stack.pop()[0]] -= 1

        def end_block() -> None:
            nonlocal linked, total
            words = " ".join("".join(text).split())
            if words:
                self.texts.append(words)
                self.paths.append(stack[-1][1])
                self.links.append(linked / max(total, 1))
            text.clear()
            linked = total = 0

        while at < len(page):
            tag = _TAG.search(page, at)
            upto = tag.start() if tag else len(page)
            if upto > at:
                piece = references.unescape(page[at:upto])
                text.append(piece)
                total += len(piece)
                linked += len(piece) if in_link else 0
            if not tag:
                break
            at = tag.end()
            if tag["comment"] is not None:
                done = page.find("-->", tag.start() + 2)
                at = done + 3 if done >= 0 else len(page)
                continue
            name = (tag["name"] or "").lower()
            if name in _UNSEEN and not tag["end"]:
                done = _ENDS[name].search(page, at)
                at = done.end() if done else len(page)
            elif name == "br":
                text.append(" ")
            elif name in _INLINE:
                in_link = not tag["end"] if name == "a" else in_link
            elif name:
                end_block()
                in_link = False
                if tag["end"]:
                    if open_tags.get(name):
                        while stack[-1][0] != name:
                            close(len(stack) - 1)
                        close(len(stack) - 1)
                elif name not in _VOID:
                    if stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(name, ()):
                        close(len(stack) - 1)
                    names = {w for m in _NAMES.findall(tag["more"]) for w in re.findall("[a-z]+", m.lower())}
                    stack.append((name, self._path(stack[-1][1], (f"<{name}", *sorted(names)))))
                    open_tags[name] = open_tags.get(name, 0) + 1
        end_block()
        self.starts.append(len(self.texts))

    def inputs(self, start: int, end: int) -> np.ndarray:
        """One row for each of the blocks from `start` to `end`."""
        raw = [t.encode() for t in self.texts[start:end]]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
        _, _, hashes, bounds = find_words(LOWER[np.frombuffer(b"".join(raw), np.uint8)], offsets)
        counts = np.diff(bounds)
        out = np.empty((end - start, _INPUTS), np.float32)
        out[:, :_PATH] = [self.vectors[p] for p in self.paths[start:end]]
        rows = np.repeat(np.arange(end - start), counts)
        words = np.bincount(rows * _WORD + (hashes % np.uint64(_WORD)).astype(np.int64), minlength=(end - start) * _WORD)
        out[:, _PATH:-3] = words.reshape(-1, _WORD) / np.maximum(counts, 1)[:, None]
        out[:, -3], out[:, -2], out[:, -1] = np.log1p(counts) / 4, self.links[start:end], 1
        return out


def _steps(starts: np.ndarray, back: bool) -> list[np.ndarray]:
    """The blocks read at each step, one of every page that is not yet over; the longest pages come first."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    first = (starts[1:] - 1 if back else starts[:-1])[order]
    return [first[:n] + (-t if back else t) for t, n in enumerate(going)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Labeller:
    """Bidirectional long short-term memory with one output for each block."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 0):
        rng, h = np.random.default_rng(seed), _HIDDEN
        self.weights = weights or {
            "in": rng.normal(0, 0.1, (2, _INPUTS, 4 * h)).astype(np.float32),
            "on": rng.normal(0, 0.2, (2, h, 4 * h)).astype(np.float32),
            "out": rng.normal(0, 0.2, 2 * h + 1).astype(np.float32)}

    def _read(self, given: np.ndarray, on: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States, memories and gates of all blocks; `given` becomes the gates."""
        h, last = _HIDDEN, None
        states, memories = np.zeros((2, len(given), h), np.float32)
        for at in steps:
            z = given[at]
            if last is not None:
                z += states[last[:len(at)]] @ on
            z[:, :3 * h], z[:, 3 * h:] = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            memory = z[:, :h] * z[:, 3 * h:]
            if last is not None:
                memory += z[:, h:2 * h] * memories[last[:len(at)]]
            memories[at], states[at], given[at], last = memory, z[:, 2 * h:3 * h] * np.tanh(memory), z, at
        return states, memories, given

    def odds(self, blocks: Blocks) -> np.ndarray:
        """Log odds of each block to belong to the article."""
        n, starts = len(blocks.texts), np.array(blocks.starts)
        given = np.empty((2, n, 4 * _HIDDEN), np.float32)
        for i in range(0, n, 4096):
            given[:, i:i + 4096] = blocks.inputs(i, min(i + 4096, n)) @ self.weights["in"]
        states = [self._read(given[d], self.weights["on"][d], _steps(starts, d == 1))[0] for d in (0, 1)]
        return np.concatenate(states, 1) @ self.weights["out"][:-1] + self.weights["out"][-1]

    def _slopes(self, inputs: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        h, w = _HIDDEN, self.weights
        steps = [_steps(starts, back) for back in (False, True)]
        read = [self._read(inputs @ w["in"][d], w["on"][d], steps[d]) for d in (0, 1)]
        both = np.concatenate([r[0] for r in read], 1)
        error = ((_sigmoid(both @ w["out"][:-1] + w["out"][-1]) - labels) / len(labels)).astype(np.float32)
        out = {"out": np.append(error @ both, error.sum()), "in": np.empty_like(w["in"]), "on": np.empty_like(w["on"])}
        for d, (states, memories, gates) in enumerate(read):
            to_state = np.outer(error, w["out"][d * h:d * h + h])
            to_memory, to_gates, before = np.zeros_like(to_state), np.empty_like(gates), np.zeros_like(states)
            for t in range(len(steps[d]) - 1, -1, -1):
                at = steps[d][t]
                enter, keep, show, new = (gates[at, i * h:i * h + h] for i in range(4))
                shown = np.tanh(memories[at])
                change = to_memory[at] + to_state[at] * show * (1 - shown ** 2)
                last = steps[d][t - 1][:len(at)] if t else None
                old = memories[last] if t else 0
                slope = np.concatenate([change * new * enter * (1 - enter), change * old * keep * (1 - keep),
                                        to_state[at] * shown * show * (1 - show), change * enter * (1 - new ** 2)], 1)
                to_gates[at] = slope
                if t:
                    to_state[last] += slope @ w["on"][d].T
                    to_memory[last] += change * keep
                    before[at] = states[last]
            out["in"][d], out["on"][d] = inputs.T @ to_gates, before.T @ to_gates
        return out

    def fit(self, pages: list[tuple[str, list[int]]], passes: int = 6, rate: float = 0.01, at_once: int = 32) -> Labeller:
        """Lower the log loss on labelled pages by Adam steps of `at_once` pages."""
        ready = []
        for i in range(0, len(pages), at_once):
            blocks = Blocks()
            for page, _ in pages[i:i + at_once]:
                blocks.read(page)
            labels = np.array([x for _, own in pages[i:i + at_once] for x in own], np.float32)
            ready.append((blocks.inputs(0, len(blocks.texts)), np.array(blocks.starts), labels))
        means, squares = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for turn in range(passes):
            for batch in ready:
                step += 1
                for k, slope in self._slopes(*batch).items():
                    means[k] += 0.1 * (slope - means[k])
                    squares[k] += 0.01 * (slope ** 2 - squares[k])
                    pace = rate * (1 - turn / passes) / (1 - 0.9 ** step)
                    self.weights[k] -= pace * means[k] / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def fit_labeller(pages: DataFrame, sample: int = SAMPLE, composed: int = COMPOSED) -> Labeller:
    """Fit a labeller on `composed` pages with words of at most `sample` pages of the table."""
    html = pages["html"].cast("string")
    every = F.lit(max(1, pages.where(html != "").count() // sample))
    rows = pages.where((html != "") & (F.pmod(F.xxhash64(html), every) == 0)).select(html.alias("html")).limit(sample)
    blocks = Blocks()
    for row in rows.collect():
        blocks.read(row.html)
    composer = Composer(blocks.texts, seed=1)
    return Labeller().fit([composer.page() for _ in range(composed)])


def main_texts(pages: list[str], labeller: Labeller) -> list[str]:
    """The text of each page's article: its blocks in page order, joined by one space."""
    blocks = Blocks()
    for page in pages:
        blocks.read(page)
    chosen = (labeller.odds(blocks) > 0).tolist()
    return [" ".join(t for t, c in zip(blocks.texts[s:e], chosen[s:e]) if c) for s, e in zip(blocks.starts, blocks.starts[1:])]


def extract_articles(pages: DataFrame, sample: int = SAMPLE, composed: int = COMPOSED) -> DataFrame:
    """The main text of every page of `pages` (page_id, url, html).

    Returns page_id, url, text (the article without menus, headers, footers, notices, adverts,
    forms and comments; character references decoded, white space single) and n_chars, its
    length. One row per input row, repeated ones included. A null or empty page, or one without
    an article, gives an empty text. Other columns are not read.
    """
    weights = fit_labeller(pages, sample, composed).weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(weights)
        for batch in batches:
            texts, waiting, size = [], [], 0
            for page in batch.column("html"):
                waiting.append(page.as_py() or "")
                size += len(waiting[-1])
                if size > _BATCH_BYTES:
                    texts += main_texts(waiting, labeller)
                    waiting, size = [], 0
            texts += main_texts(waiting, labeller)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select(pages["page_id"].cast("bigint"), pages["url"].cast("string"), pages["html"].cast("string")
                        ).mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
