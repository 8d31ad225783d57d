"""Quality of documents, by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.samples import labelled_texts

BINS = 32
COARSE = 8

FEATURES = ("n_bytes", "n_words", "word_length", "distinct_words", "repeated_words", "capitals",
            "digits", "symbols", "sentence_marks", "other_scripts", "words_per_line",
            "distinct_lines")


def features(text: str) -> list[float]:
    """The values of FEATURES, taken over the whole text."""
    raw = text.encode("utf-8", "replace")
    count = np.bincount(np.frombuffer(raw, "uint8"), minlength=256)
    words, lines = text.split(), text.split("\n")
    size, number = max(1, len(raw)), max(1, len(words))
    marks = int(count[[33, 44, 46, 59, 63]].sum())
    symbols = int(count[33:48].sum() + count[58:65].sum() + count[91:97].sum()
                  + count[123:127].sum())
    return [float(np.log1p(len(raw))), float(np.log1p(len(words))), size / number,
            len(set(words)) / number, sum(map(eq, words, words[1:])) / number,
            int(count[65:91].sum()) / size, int(count[48:58].sum()) / size,
            (symbols - marks) / size, marks / number, int(count[128:].sum()) / size,
            number / len(lines), len(set(lines)) / len(lines)]


@dataclass
class AdditiveModel:
    """A lookup table for each feature and for a few pairs; a score is the sum of its entries."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, column, "right")
                         for edge, column in zip(self.edges, values.T)], axis=1)

    def chance(self, values: np.ndarray) -> np.ndarray:
        at = self.bins(values)
        odds = self.base + self.tables[np.arange(at.shape[1]), at].sum(axis=1)
        for i, j, table in self.pairs:
            odds += table[at[:, i] * COARSE // BINS, at[:, j] * COARSE // BINS]
        return 1 / (1 + np.exp(-odds))


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + 1.0)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def _shallow_tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values of a small tree over the bins, each split taken where it gains most."""
    spans = [(0, len(slope))]
    for _ in range(leaves - 1):
        best = (1e-9, None, 0)
        for span in spans:
            a, b = span
            if b - a < 2:
                continue
            left_s, left_w = np.cumsum(slope[a:b])[:-1], np.cumsum(weight[a:b])[:-1]
            all_s, all_w = slope[a:b].sum(), weight[a:b].sum()
            gain = (_gain(left_s, left_w) + _gain(all_s - left_s, all_w - left_w)
                    - _gain(all_s, all_w))
            at = int(np.argmax(gain))
            best = max(best, (float(gain[at]), span, a + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        spans.remove(best[1])
        spans += [(best[1][0], best[2]), (best[2], best[1][1])]
    values = np.empty(len(slope))
    for a, b in spans:
        values[a:b] = _leaf(slope[a:b].sum(), weight[a:b].sum())
    return values


def _cross(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a pair's table into four quarters."""
    best, values = 0.0, np.zeros_like(slope)
    for i, j in np.ndindex(COARSE - 1, COARSE - 1):
        parts = [np.s_[:i + 1, :j + 1], np.s_[:i + 1, j + 1:], np.s_[i + 1:, :j + 1],
                 np.s_[i + 1:, j + 1:]]
        sums = [(slope[p].sum(), weight[p].sum()) for p in parts]
        gain = float(sum(_gain(s, w) for s, w in sums))
        if gain > best:
            best, values = gain, np.zeros_like(slope)
            for p, (s, w) in zip(parts, sums):
                values[p] = _leaf(s, w)
    return best, values


def fit_additive_model(values: np.ndarray, labels: list[int], rounds: int = 250,
                       rate: float = 0.1, n_pairs: int = 4, pair_rounds: int = 30) -> AdditiveModel:
    """Boost a shallow tree on each feature in turn, again and again; then the best pairs.

    Without rows, or with one label only, every text gets the same score.
    """
    wanted = np.array(labels, float)
    share = (wanted.sum() + 0.5) / (len(wanted) + 1)
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) if len(column) else
             np.zeros(0) for column in values.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges,
                          np.zeros((values.shape[1], BINS)), [])
    if not 0 < wanted.sum() < len(wanted):
        return model
    at, odds = model.bins(values), np.full(len(wanted), model.base)

    def slopes(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return (np.bincount(cell, wanted - chance, size),
                np.bincount(cell, chance * (1 - chance), size))

    for _ in range(rounds):
        for i in range(values.shape[1]):
            step = rate * _shallow_tree(*slopes(at[:, i], BINS))
            model.tables[i] += step
            odds += step[at[:, i]]
    coarse, square = at * COARSE // BINS, (COARSE, COARSE)
    cells = {(i, j): coarse[:, i] * COARSE + coarse[:, j]
             for i, j in combinations(range(values.shape[1]), 2)}
    gains = {pair: _cross(*(x.reshape(square) for x in slopes(cell, COARSE ** 2)))[0]
             for pair, cell in cells.items()}
    model.pairs = [(*pair, np.zeros(square)) for pair in sorted(gains, key=gains.get)[-n_pairs:]]
    for _ in range(pair_rounds):
        for i, j, table in model.pairs:
            cell = cells[i, j]
            step = rate * _cross(*(x.reshape(square) for x in slopes(cell, COARSE ** 2)))[1]
            table += step
            odds += step.ravel()[cell]
    return model


def _measured(texts: list[str | None]) -> np.ndarray:
    return np.array([features(text or "") for text in texts], float).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> AdditiveModel:
    """Fit on at most ``rows`` labelled texts of ``docs`` (see ``labelled_texts``)."""
    texts, wanted = labelled_texts(docs, labels, "quality", rows)
    return fit_additive_model(_measured(texts), wanted)


def quality(model: AdditiveModel, text: str | Column = "text") -> Column:
    """Chance, 0 to 1, that a text is of good quality.  A null text scores as an empty one."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.chance(_measured(texts.to_pylist())), pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)
