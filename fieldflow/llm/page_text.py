"""Main text of web pages: a recurrent network labels every block in the page's context."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only right after "="; elsewhere in a tag it is a plain character.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
                     r"|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_UNSEEN = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
           "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
_EMPTY = {"hr", "input", "link", "meta", "area", "base", "col", "embed", "source", "track"}
_ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

PATH_SIZE, WORD_SIZE, HIDDEN = 48, 16, 12


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float


def blocks_of(page: str) -> list[Block]:
    """Leaf blocks of a page in order: their tag path with class names, text and share of links.

    Character references are decoded, white space becomes single spaces, and
    blocks without text are left out.  Unclosed and stray tags are tolerated.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    at = linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            path = tuple(name for _, names in stack for name in names)
            found.append(Block(path, text, min(1.0, linked / len(text))))
        held.clear()
        linked = 0

    while at < len(page):
        tag = _MARKUP.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        held.append(piece)
        linked += len(piece) if in_link else 0
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name in _UNSEEN and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in _INLINE:
            if name == "a":
                in_link = 0 if closing else 1
            elif name == "br":
                held.append(" ")
        else:
            flush()
            if closing:
                open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if open_at is not None:
                    del stack[open_at:]
            elif name not in _EMPTY:
                if name in _ENDS_ITSELF and stack and stack[-1][0] == name:
                    stack.pop()
                words = " ".join("".join(x) for x in _NAMES.findall(rest)).lower() if rest else ""
                stack.append((name, ("<" + name, *re.findall(r"[^\W\d_]+", words))))
    flush()
    return found


@lru_cache(maxsize=100_000)
def _name_vector(name: str) -> np.ndarray:
    return np.random.default_rng(zlib.crc32(name.encode("utf-8"))).normal(0, 1, PATH_SIZE)


@lru_cache(maxsize=100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    return np.sum([_name_vector(name) for name in set(path)], axis=0) if path else np.zeros(PATH_SIZE)


@lru_cache(maxsize=400_000)
def _word_place(word: str) -> int:
    return zlib.crc32(word.lower().encode("utf-8", "replace")) % WORD_SIZE


def _inputs(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, length and share of links."""
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 2))
    for row, block in zip(rows, blocks):
        words = block.text.split(" ")
        row[:PATH_SIZE] = _path_vector(block.path)
        row[PATH_SIZE:-2] = np.bincount(list(map(_word_place, words)), minlength=WORD_SIZE) / len(words)
        row[-2:] = np.log1p(len(block.text)) / 5, block.linked
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _pass(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of an LSTM over (steps, pages, inputs), with what its gradient needs."""
    hidden = cell = np.zeros((x.shape[1], HIDDEN))
    one, states, kept = np.ones((x.shape[1], 1)), [], []
    for step in x:
        joined = np.hstack([step, hidden, one])
        z = joined @ weights
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        take, keep, give = np.split(gates, 3, axis=1)
        before, cell = cell, keep * cell + take * new
        shown = np.tanh(cell)
        hidden = give * shown
        states.append(hidden)
        kept.append((joined, take, keep, give, new, before, shown))
    return np.array(states), kept


def _slope(kept: list, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Gradient of the weights, given the loss's gradient for every hidden state."""
    total = np.zeros_like(weights)
    hidden = cell = 0.0
    for (joined, take, keep, give, new, before, shown), step in zip(reversed(kept), wanted[::-1]):
        hidden = hidden + step
        cell = cell + hidden * give * (1 - shown ** 2)
        z = np.hstack([cell * new * take * (1 - take), cell * before * keep * (1 - keep),
                       hidden * shown * give * (1 - give), cell * take * (1 - new ** 2)])
        total += joined.T @ z
        hidden = (z @ weights.T)[:, -HIDDEN - 1:-1]
        cell = cell * keep
    return total


@dataclass
class BlockLabeller:
    """A bidirectional LSTM that tells for every block whether it is main text."""

    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray

    @staticmethod
    def fresh(rng: np.random.Generator) -> "BlockLabeller":
        size = PATH_SIZE + WORD_SIZE + 2 + HIDDEN + 1
        return BlockLabeller(*(rng.normal(0, 0.1, (size, 4 * HIDDEN)) for _ in range(2)),
                             rng.normal(0, 0.3, 2 * HIDDEN + 1))

    def _run(self, pages: list[np.ndarray]):
        lengths = np.array([len(page) for page in pages])
        steps = np.arange(lengths.max())[:, None]
        x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]))
        for i, page in enumerate(pages):
            x[:len(page), i] = page
        turned = np.where(steps < lengths, lengths - 1 - steps, steps)  # each page read backwards
        column = np.arange(len(pages))
        there, kept = _pass(x, self.forward)
        back, kept_back = _pass(x[turned, column], self.backward)
        states = np.concatenate([there, back[turned, column]], axis=2)
        chance = _sigmoid(states @ self.out[:-1] + self.out[-1])
        return chance, states, kept, kept_back, turned, column, steps < lengths

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance of every block of every page; pages of like length run together."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        for at in range(0, len(order), 128):
            some = order[at:at + 128]
            chance = self._run([pages[i] for i in some])[0]
            for column, i in enumerate(some):
                found[i] = chance[:len(pages[i]), column]
        return found

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int, rate: float,
              rng: np.random.Generator) -> None:
        weights = [self.forward, self.backward, self.out]
        slow, fast = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            some = rng.choice(len(pages), min(32, len(pages)), replace=False)
            chance, states, kept, kept_back, turned, column, real = self._run([pages[i] for i in some])
            wanted = np.zeros_like(chance)
            for i, page in enumerate(some):
                wanted[:len(labels[page]), i] = labels[page]
            error = np.where(real, chance - wanted, 0.0) / real.sum()
            hidden = error[..., None] * self.out[:-1]
            slopes = [_slope(kept, self.forward, hidden[..., :HIDDEN]),
                      _slope(kept_back, self.backward, hidden[..., HIDDEN:][turned, column]),
                      np.append(np.einsum("tp,tph->h", error, states), error.sum())]
            for w, a, b, g in zip(weights, slow, fast, slopes):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= rate * a / (1 - 0.9 ** step) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)


# Elements and class names by which pages commonly mark what is main text and what is not.
_MAIN = ("<article", "<main", "<div article", "<div content", "<div post body", "<div entry content",
         "<section story", "<div main", "<div text")
_ASIDE = ("<nav", "<header", "<footer", "<aside", "<form", "<div ad", "<div ads", "<div advert",
          "<div sponsored", "<div banner", "<div sidebar", "<div menu", "<div nav", "<div cookie notice",
          "<div notice", "<div consent", "<div comments", "<section comments", "<div comment",
          "<ol comment list", "<div reply", "<div related", "<div share social", "<div newsletter",
          "<div breadcrumb", "<div header", "<div footer", "<div promo", "<ul menu", "<div popup",
          "<section related", "<div widget", "<div login form", "<div copyright", "<div disclaimer")


def practice_pages(words: list[str], number: int, rng: np.random.Generator):
    """Made-up page layouts with known main blocks, filled with the given words."""
    outer = ((), ("<div",), ("<div", "wrapper"), ("<div", "container"), ("<div", "page"))
    pool = np.array(words)
    for _ in range(number):
        base = ("<html", "<body", *outer[rng.integers(len(outer))])
        blocks, labels = [], []

        def add(path: tuple[str, ...], low: int, high: int, link: float, label: int) -> None:
            text = " ".join(rng.choice(pool, rng.integers(low, high)).tolist())
            blocks.append(Block(path, text, link))
            labels.append(label)

        def beside(path: tuple[str, ...]) -> None:
            own = (*path, *_ASIDE[rng.integers(len(_ASIDE))].split(" "))
            kind = rng.integers(3)
            for _ in range(rng.integers(1, 7)):
                inner = ((), ("<p",), ("<ul", "<li"), ("<div",), ("<h3",))[rng.integers(5)]
                add((*own, *inner), 1, (4, 15, 60)[kind], float(kind == 0), 0)

        for _ in range(rng.integers(0, 4)):
            beside(base)
        main = (*base, *_MAIN[rng.integers(len(_MAIN))].split(" "))
        if rng.random() < 0.8:
            add((*main, "<h1"), 2, 14, 0.0, 1)
        for _ in range(rng.integers(1, 14)):
            if rng.random() < 0.06:
                beside(main)
            inner = ("<p",) if rng.random() < 0.75 else (
                ("<h2",), ("<h3",), ("<ul", "<li"), ("<ol", "<li"), ("<blockquote",),
                ("<blockquote", "<p"), ("<pre",), (), ("<table", "<tr", "<td"), ("<div",),
                ("<figure", "<figcaption"))[rng.integers(11)]
            add((*main, *inner), 1, 120, float(rng.random() < 0.05), 1)
        for _ in range(rng.integers(0, 4)):
            beside(main if rng.random() < 0.2 else base)
        yield blocks, np.array(labels, float)


def fit_labeller(pages: DataFrame, key: str = "page_id", page: str = "html", sample: int = 200,
                 layouts: int = 1500, steps: int = 500) -> BlockLabeller:
    """Train on made-up layouts, whose words come from at most ``sample`` pages of the table."""
    short = pages.where(F.length(page) <= 100_000)
    keys = short.select(key).orderBy(F.xxhash64(key), key).limit(sample).collect()
    drawn = sorted(short.where(F.col(key).isin([row[0] for row in keys])).select(key, page).collect())[:sample]
    words = [word for row in drawn for block in blocks_of(row[1]) for word in block.text.split(" ")]
    rng = np.random.default_rng(5)
    practice = list(practice_pages(sorted(words)[::max(1, len(words) // 20_000)] or ["text"], layouts, rng))
    model = BlockLabeller.fresh(rng)
    model.learn([_inputs(blocks) for blocks, _ in practice], [labels for _, labels in practice],
                steps, 0.02, rng)
    return model


def main_texts(pages: DataFrame, model: BlockLabeller, keys: list[str], page: str = "html") -> DataFrame:
    """``keys`` and ``text``, the blocks that the model takes for main text, of every row.

    Blocks keep the page's order and are joined by an empty line.  A null page,
    or one without main text, gives an empty text; other columns are not read.
    """
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            out = []
            for at in range(0, len(rows), 512):
                found = [blocks_of(row or "") for row in rows[at:at + 512].to_pylist()]
                chances = model.chances([_inputs(blocks) for blocks in found])
                out += ["\n\n".join(b.text for b, chance in zip(blocks, own) if chance >= 0.5)
                        for blocks, own in zip(found, chances)]
            yield pa.array(out, pa.string())

    return pages.select(*keys, extract(F.col(page)).alias("text"))
