"""Toxicity of documents from their sentences, by multiple-instance learning."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.chunks import MAX_CACHED_WORDS
from fieldflow.llm.samples import labelled_texts

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
# Inflected insults share a stem, so words are also known by their first letters.
_STEMS = (4, 5, 6, 7)


def _terms(sentence: str) -> set[str]:
    """Words of a sentence and their stems, marked with a final hyphen."""
    words = set(_WORD.findall(sentence.lower()))
    return words.union(*({word[:n] + "-" for word in words if len(word) >= n} for n in _STEMS))


@dataclass
class SentenceModel:
    """Log-odds that a sentence is toxic: a base value and a weight for each known term."""

    base: float
    weights: dict[str, float]

    def __post_init__(self):
        # whole words carry the sum of their terms' weights once they are met
        self.known: dict[str, float] = {}
        self.heads = {term.rstrip("-")[:min(_STEMS)] for term in self.weights}

    def weigh(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > MAX_CACHED_WORDS:
                self.known.clear()
            found = sum(self.weights.get(term, 0.0) for term in _terms(word))
            self.known[word] = found
        return found

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Chance that the text is toxic, and (start, stop, chance) of each likely sentence.

        Sentences combine by noisy-or: the text is clean only if each of them is.
        Those without a telling word count as clean, so length alone adds nothing;
        without any other sentence the chance is 0.
        """
        heads, head = self.heads, min(_STEMS)
        telling = {word: self.weigh(word) for word in set(_WORD.findall(text.lower()))
                   if word[:head] in heads}
        telling = {word: weight for word, weight in telling.items() if weight}
        clean, found = 0.0, []
        for sentence in _SENTENCE.finditer(text) if telling else ():
            words = _WORD.findall(sentence[0].lower())
            if telling.keys().isdisjoint(words):
                continue
            odds = self.base + sum(telling.get(word, 0.0) for word in set(words))
            clean -= float(np.logaddexp(0.0, odds))
            if odds >= 0:
                found.append((sentence.start(), sentence.end(), float(1 / (1 + np.exp(-odds)))))
        return float(min(1.0, max(0.0, -np.expm1(clean)))), found


@dataclass
class _Words:
    """Each text's sentences as numbers of words, and the numbers of every word's terms."""

    terms: list[str]
    of_word: list[np.ndarray]
    word: np.ndarray
    sentence: np.ndarray
    owner: np.ndarray

    @staticmethod
    def read(texts: Iterable[str]) -> "_Words":
        words: dict[str, int] = {}
        parts, sizes, owner = [np.zeros(0, "int32")], [], []
        for doc, text in enumerate(texts):
            for sentence in _SENTENCE.finditer(text):
                own = {words.setdefault(w, len(words)) for w in _WORD.findall(sentence[0].lower())}
                parts.append(np.fromiter(own, "int32", len(own)))
                sizes.append(len(own))
                owner.append(doc)
        terms: dict[str, int] = {}
        of_word = [np.array([terms.setdefault(t, len(terms)) for t in sorted(_terms(w))], "int32")
                   for w in words]
        return _Words(list(terms), of_word, np.concatenate(parts),
                      np.repeat(np.arange(len(sizes), dtype="int32"), sizes), np.array(owner, "int32"))

    def telling(self, labels: np.ndarray, least: float) -> np.ndarray:
        """Terms found in toxic texts more often than chance, by ``least`` standard deviations."""
        every, toxic = np.zeros(len(self.terms), "int64"), np.zeros(len(self.terms), "int64")
        doc = self.owner[self.sentence]
        edges = np.searchsorted(doc, np.arange(len(labels) + 1))
        for label, a, b in zip(labels, edges, edges[1:]):
            if a < b:
                own = np.unique(np.concatenate([self.of_word[w] for w in np.unique(self.word[a:b])]))
                every[own] += 1
                toxic[own] += label
        usual = labels.mean() * every
        return np.flatnonzero((toxic >= 3) & (2 * toxic > every) & (toxic - usual > least * usual ** 0.5))


def fit_sentence_model(texts: list[str], labels: list[int], least: float = 4.0, steps: int = 400,
                       rate: float = 0.05, penalty: float = 1e-4) -> SentenceModel:
    """Learn sentence scores from document labels alone.

    Gradient steps on the log-loss of the noisy-or with a squared penalty, over
    the terms that stand out in toxic texts.  Without both labels, or without
    such terms, every text scores low.
    """
    base = -9.0  # one weak word leaves a sentence clean
    if not 0 < sum(labels) < len(labels):
        return SentenceModel(base, {})
    words = _Words.read(texts)
    chosen = words.telling(np.array(labels), least)
    terms, owner = [words.terms[i] for i in chosen], words.owner
    place = np.full(len(words.terms), -1)
    place[chosen] = np.arange(len(chosen))
    known = [own[own >= 0] for own in (place[own] for own in words.of_word)]
    sizes = np.array([len(own) for own in known], "int64")
    at = np.flatnonzero(sizes[words.word])
    if not len(at):
        return SentenceModel(base, {})
    column = np.concatenate([known[w] for w in words.word[at]])
    row = np.repeat(words.sentence[at], sizes[words.word[at]])
    # words of a sentence that share a stem count it once
    row, column = np.unique(np.stack([row, column]), axis=1)
    told, row = np.unique(row, return_inverse=True)  # the other sentences count as clean
    owner = owner[told]
    wanted = np.array(labels, float)
    weights, slow, fast = np.full(len(terms), 1.0), 0.0, 0.0
    for step in range(1, steps + 1):
        odds = base + np.bincount(row, weights[column], len(owner))
        toxic = -np.expm1(np.bincount(owner, -np.logaddexp(0, odds), len(texts)))
        # d loss / d odds of a sentence: its chance, times 1 in clean texts and
        # 1 - 1 / P(toxic) in toxic ones
        push = np.where(wanted > 0, 1 - 1 / np.maximum(toxic, 1e-9), 1.0)[owner] / (1 + np.exp(-odds))
        slope = np.bincount(column, push[row], len(terms)) / len(texts) + penalty * weights
        slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope ** 2
        weights -= rate * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel(base, {t: float(v) for t, v in zip(terms, weights) if abs(v) > 0.3})


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> SentenceModel:
    """Fit on at most ``rows`` labelled texts of ``docs`` (see ``labelled_texts``)."""
    return fit_sentence_model(*labelled_texts(docs, labels, "toxic", rows))


def toxicity(model: SentenceModel, text: str | Column = "text") -> Column:
    """struct<score double, sentences array<struct<start, stop, score>>> of a text column.

    ``sentences`` locates those more likely toxic than not, in characters.  Null
    and empty texts score 0.
    """
    @F.arrow_udf("struct<score double, sentences array<struct<start int, stop int, score double>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()),
                                   ("score", pa.float64())]))
        for texts in batches:
            scored = [model.score(text or "") for text in texts.to_pylist()]
            found = [[{"start": a, "stop": b, "score": c} for a, b, c in s] for _, s in scored]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in scored], pa.float64()), pa.array(found, kind)],
                ["score", "sentences"])

    return score(F.col(text) if isinstance(text, str) else text)
