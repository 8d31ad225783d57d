"""Byte-level BPE encoding and decoding by replaying merges over many words at once."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.chunks import (
    SPLIT_PATTERN,
    WordEncoder,
    packed,
    parse_ranks,
    read_bytes,
    unpacked,
)

# Below this, single steps in Python cost less than steps over whole arrays.
FEW_WORDS = 2000

# Words merged in one replay; a bound on memory, not on results.
WORDS_AT_ONCE = 250_000


def merge_few(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """What ``MergeReplay`` gives, one position at a time: for few or self-overlapping words."""
    parts: list[bytes | None] = []
    first: list[int] = []
    for word in words:
        first.append(len(parts))
        parts.extend(word[i:i + 1] for i in range(len(word)))
        parts.append(None)  # ends a word; no pair reaches over it
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    where: dict[int, list[int]] = defaultdict(list)
    for at in range(len(parts) - 1):
        left, right = parts[at], parts[at + 1]
        if left is not None and right is not None:
            rank = ranks.get(left + right)
            if rank is not None:
                where[rank].append(at)
    due = list(where)
    heapq.heapify(due)

    while due:
        rank = heapq.heappop(due)
        positions = sorted(set(where.pop(rank, ())))
        for done, at in enumerate(positions):
            left = parts[at]
            if left is None or left == b"":
                continue
            right = parts[after[at]]
            if not right or ranks.get(left + right) != rank:
                continue  # a merge nearby has changed the pair
            gone = after[at]
            parts[at], parts[gone] = left + right, b""
            after[at] = after[gone]
            before[after[gone]] = at
            lower = False
            for start in (before[at], at):
                if start < 0 or not parts[start] or not parts[after[start]]:
                    continue
                found = ranks.get(parts[start] + parts[after[start]])
                if found is not None:
                    if found not in where:
                        heapq.heappush(due, found)
                    where[found].append(start)
                    lower |= found < rank
            if lower and done + 1 < len(positions):
                # the new pair goes first; the rest of this rank waits
                if rank not in where:
                    heapq.heappush(due, rank)
                where[rank].extend(positions[done + 1:])
                break

    encoded = []
    for at in first:
        ids = []
        while parts[at] is not None:
            ids.append(ranks[parts[at]])
            at = after[at]
        encoded.append(ids)
    return encoded


class MergeReplay:
    """Merges the words of a whole batch of texts together, in rank order.

    All words lie side by side in one array of parts.  An inverted index leads
    from a pair's rank to every position where the pair stands, so a merge
    visits just those positions and re-indexes just their neighbours.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], "int64")
        pairs = [(ranks[token[:i]] * self.size + ranks[token[i:]], rank)
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks]
        self.pairs, self.merged = np.array(sorted(pairs) + [(2 ** 62, -1)], "int64").T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, -1 where there is none."""
        keys = left * self.size + right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def _index(self, at: np.ndarray, rank: np.ndarray) -> None:
        at, rank = at[rank >= 0], rank[rank >= 0]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        starts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
        for start, stop, one in zip(starts, starts[1:], rank[starts[:-1]].tolist()):
            if one not in self.where:
                heapq.heappush(self.due, one)
                self.where[one] = []
            self.where[one].append(at[start:stop])

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of every word; words are not empty."""
        lengths = np.fromiter(map(len, words), "int64", len(words))
        begins = np.cumsum(np.concatenate([[1], lengths[:-1] + 1]))
        raw = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", "uint8")
        token = self.of_byte[raw]
        token[0] = token[begins + lengths] = -1  # between words; no pair reaches over it
        after, before = np.arange(1, len(raw) + 1), np.arange(-1, len(raw) - 1)
        after[-1] = len(raw) - 1
        pair = np.append(self._rank(token[:-1], token[1:]), -1)
        self.where: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._index(np.arange(len(raw)), pair)
        apart: set[int] = set()

        while self.due:
            rank = heapq.heappop(self.due)
            at = np.unique(np.concatenate(self.where.pop(rank)))
            at = at[pair[at] == rank]
            if len(at) > 1:
                gone = after[at]
                # pairs of one rank that share a part, or whose first merge lets a lower one in
                clash = gone[:-1] == at[1:]
                close = np.flatnonzero(after[gone[:-1]] == at[1:])
                then = self._rank(np.full(len(close), rank), token[at[close + 1]])
                clash[close] |= (then >= 0) & (then < rank)
                if clash.any():
                    for word in set(np.searchsorted(begins, at[:-1][clash], "right") - 1):
                        own = slice(begins[word], begins[word] + lengths[word])
                        token[own], pair[own] = -1, -1
                        apart.add(int(word))
                    at = at[pair[at] == rank]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone], pair[gone] = rank, -1, -1
            after[at] = after[gone]
            before[after[gone]] = at
            touched = np.concatenate([before[at], at])
            pair[touched] = self._rank(token[touched], token[after[touched]])
            self._index(touched, pair[touched])

        kept = np.flatnonzero(token >= 0)
        cuts = np.searchsorted(kept, np.append(begins, len(raw))).tolist()
        ids = token[kept].tolist()
        encoded = [ids[start:stop] for start, stop in zip(cuts, cuts[1:])]
        rest = sorted(apart)
        for word, own in zip(rest, merge_few([words[i] for i in rest], self.ranks)):
            encoded[word] = own
        return encoded


class ByteCodec:
    """Encodes texts with one rank file: all new words of a slice of texts together."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.replay = MergeReplay(ranks)
        tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.texts = WordEncoder(self.split, lambda words: packed(self.encode_words(words)))

    def encode_words(self, words: Iterable[str]) -> list[list[int]]:
        """Token ids of every word."""
        raw = [word.encode("utf-8") for word in words]
        found = [self.ranks.get(word) for word in raw]  # a word that is a token needs no merge
        rest = [i for i, rank in enumerate(found) if rank is None]
        ids = [[rank] for rank in found]
        for start in range(0, len(rest), WORDS_AT_ONCE):
            some = rest[start:start + WORDS_AT_ONCE]
            merge = self.replay if len(some) > FEW_WORDS else partial(merge_few, ranks=self.ranks)
            for i, own in zip(some, merge([raw[i] for i in some])):
                ids[i] = own
        return ids

    def encode(self, texts: Iterable[str | None]) -> pa.ListArray:
        """Token ids of every text; a null text has none."""
        return unpacked(self.texts(texts))

    def distinct_words(self, texts: Iterable[str | None]) -> list[str]:
        found: set[str] = set()
        for text in texts:
            found.update(self.split(text or ""))
        return list(found)

    def token_counts(self, words: list[str]) -> dict[str, int]:
        """Number of tokens of every word."""
        return dict(zip(words, map(len, self.encode_words(words))))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that every list of token ids stands for."""
        tokens = self.tokens.take(ids.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        _, edges, raw = tokens.buffers()
        starts = np.frombuffer(edges, "int32")[ends] if len(tokens) else np.zeros(len(ends), "int32")
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), raw])


@lru_cache(maxsize=2)
def codec_of(rank_file: bytes) -> ByteCodec:
    return ByteCodec(parse_ranks(rank_file))


def encode_texts(docs: DataFrame, rank_path: str, key: str = "doc_id",
                 text: str | Column = "text") -> DataFrame:
    """``key``, ``ids`` (array<int>) and ``decoded`` (binary) of every row of ``docs``.

    ``decoded`` are the bytes that the ids stand for.  A null or empty text has no
    ids.  Rows are independent, so null or repeated keys and repeated rows each
    give their own row; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(rank_path))

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(shared.value)
        for texts in batches:
            ids = codec.encode(text.as_py() for text in texts)
            yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    column = F.col(text) if isinstance(text, str) else text
    return docs.select(F.col(key), both(column).alias("coded")).select(key, "coded.*")
