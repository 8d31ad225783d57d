"""Byte-pair encoding and decoding of whole texts with a segment tree per word.

The leaves of a word's tree hold the ranks of its adjacent pairs, every inner
node the least of its two children, so the root names the leftmost pair of
lowest rank.  A merge changes three leaves and the nodes above them.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.chunks import SPLIT_PATTERN, WordEncoder, read_bytes

NO_PAIR = 1 << 62
# A leaf is rank * PLACES + place, so that of equal ranks the leftmost is least.
PLACES = 1 << 32

# Words of at most so many bytes are merged side by side; arrays do not pay for a lone long word.
SHORT_WORD = 64

# Bytes that vocabulary files write as the character of the same number; the
# others follow, in order, from character 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file."""
    others = [byte for byte in range(256) if byte not in PRINTABLE]
    return {chr(byte): byte for byte in PRINTABLE} | {
        chr(256 + i): byte for i, byte in enumerate(others)}


def merge_word(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """``ids`` after every merge: always the leftmost pair of lowest rank first.

    ``merges`` leads from a pair of ids to (rank * PLACES, id of the merged token).
    """
    last = len(ids) - 1
    width = 1 << max(last - 1, 0).bit_length()
    found = [merges.get(pair) for pair in zip(ids, ids[1:])]
    tree = [NO_PAIR] * width
    tree += [NO_PAIR if pair is None else pair[0] + i for i, pair in enumerate(found)]
    tree += [NO_PAIR] * (2 * width - len(tree))
    for i in range(width - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right

    def put(place: int, value: int) -> None:
        i = place + width
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1
            if tree[i] == value:
                return
            tree[i] = value

    after, before = list(range(1, last + 2)), list(range(-1, last))
    while last and tree[1] < NO_PAIR:
        at = tree[1] % PLACES
        gone = after[at]
        ids[at], ids[gone] = merges[ids[at], ids[gone]][1], -1
        following, leading = after[gone], before[at]
        after[at] = following
        if gone <= last - 1:
            put(gone, NO_PAIR)
        pair = None
        if following <= last:
            before[following] = at
            pair = merges.get((ids[at], ids[following]))
        put(at, NO_PAIR if pair is None else pair[0] + at)
        if leading >= 0:
            pair = merges.get((ids[leading], ids[at]))
            put(leading, NO_PAIR if pair is None else pair[0] + leading)
    return [one for one in ids if one >= 0]


class PairRanks:
    """The merges of a vocabulary as sorted arrays, to look up many pairs at once."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]], size: int):
        self.size = size
        rows = sorted((a * size + b, rank, merged) for (a, b), (rank, merged) in merges.items())
        self.pairs, self.ranks, _ = np.array([*rows, (NO_PAIR, NO_PAIR, -1)], "int64").T.copy()
        self.merged = np.zeros(len(rows) + 1, "int64")
        for _, rank, merged in rows:
            self.merged[rank // PLACES] = merged

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """rank * PLACES of each pair, or NO_PAIR; ids below 0 have no pairs."""
        keys = left * self.size + right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0),
                        self.ranks[at], NO_PAIR)


def merge_words(ids: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """What ``merge_word`` gives, for many words at once.

    ``ids`` has one word per row, filled up with -1, and 2 ** k + 1 columns; so
    has the result, with -1 where a merge has removed an id.
    """
    width = ids.shape[1] - 1
    ids = np.column_stack([ids, np.full(len(ids), -1)])  # one more column to point past the end
    tree = np.full((len(ids), 2 * width), NO_PAIR)
    places = np.arange(width)
    leaves = ranks(ids[:, :width], ids[:, 1:width + 1])
    tree[:, width:] = np.where(leaves < NO_PAIR, leaves + places, NO_PAIR)
    for i in range(width - 1, 0, -1):
        tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])
    after = np.tile(np.minimum(np.arange(1, width + 3), width + 1), (len(ids), 1))
    before = np.tile(np.arange(-1, width + 1), (len(ids), 1))

    row = np.flatnonzero(tree[:, 1] < NO_PAIR)
    while len(row):
        rank, at = np.divmod(tree[row, 1], PLACES)
        gone = after[row, at]
        following, leading = after[row, gone], before[row, at]
        ids[row, at], ids[row, gone] = ranks.merged[rank], -1
        after[row, at], before[row, following] = following, at
        pair = ranks(ids[row, at], ids[row, following])
        left = np.where(leading >= 0, ranks(ids[row, leading], ids[row, at]), NO_PAIR)
        # the leaf of ``gone`` may not exist, that of ``leading`` neither: those writes repeat ``at``
        here = np.where(pair < NO_PAIR, pair + at, NO_PAIR)
        nodes = [np.where(gone < width, gone, at) + width,
                 np.where(leading >= 0, leading, at) + width, at + width]
        tree[row, nodes[0]] = NO_PAIR
        tree[row, nodes[1]] = np.where(left < NO_PAIR, left + leading, NO_PAIR)
        tree[row, nodes[2]] = here
        for _ in range(width.bit_length() - 1):
            nodes = [node >> 1 for node in nodes]
            for node in nodes:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        row = row[tree[row, 1] < NO_PAIR]
    return ids[:, :-1]


class PairTreeCodec:
    """Encodes and decodes by one byte-level vocabulary file (JSON with vocab and merges)."""

    def __init__(self, vocabulary: bytes):
        content = json.loads(vocabulary)
        vocab, merges = content["model"]["vocab"], content["model"]["merges"]
        letters = byte_letters()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self.merges = {(vocab[a], vocab[b]): (rank * PLACES, vocab[a + b])
                       for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.of_byte = [0] * 256
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        own = {token["content"]: token["id"] for token in content.get("added_tokens") or []}
        self.tokens = [b""] * (max([*vocab.values(), *own.values()]) + 1)
        for token, number in vocab.items():
            self.tokens[number] = bytes(letters[letter] for letter in token)
        for token, number in own.items():
            self.tokens[number] = token.encode("utf-8")
        # whole-text tokens, the longest first; the text between them is encoded on its own
        self.own = {token: np.array([number], "<u4").tobytes() for token, number in own.items()}
        self.apart = re.compile("|".join(
            f"({re.escape(token)})" for token in sorted(own, key=len, reverse=True))) if own else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ranks = PairRanks(self.merges, len(self.tokens))
        #: Each text's ids as unsigned 32-bit little-endian numbers; none for a null text.
        self.encode = WordEncoder(self._split, self._encode_words)

    def _split(self, text: str) -> list[str]:
        parts = self.apart.split(text) if self.apart else [text]
        return [word for part in parts if part
                for word in ([part] if part in self.own else self.split(part))]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of every word, those of similar length together."""
        found = [self.own.get(word) for word in words]
        alike: defaultdict[int, list[tuple[int, bytes]]] = defaultdict(list)
        of_byte = np.array(self.of_byte)
        for i, word in enumerate(words):
            raw = word.encode("utf-8")
            if found[i] is None and len(raw) <= SHORT_WORD:
                alike[1 << max(len(raw) - 2, 0).bit_length()].append((i, raw))
            elif found[i] is None:
                ids = merge_word(of_byte[np.frombuffer(raw, "uint8")].tolist(), self.merges)
                found[i] = np.array(ids, "<u4").tobytes()
        for width, some in alike.items():
            lengths = np.fromiter((len(raw) for _, raw in some), "int64", len(some))
            ids = np.full((len(some), width + 1), -1)
            ids[np.arange(width + 1) < lengths[:, None]] = of_byte[
                np.frombuffer(b"".join(raw for _, raw in some), "uint8")]
            ids = merge_words(ids, self.ranks)
            packed = ids[ids >= 0].astype("<u4").tobytes()
            ends = np.cumsum((ids >= 0).sum(1) * 4).tolist()
            for (i, _), start, end in zip(some, [0, *ends], ends):
                found[i] = packed[start:end]
        return found

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for; broken characters become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec_of(vocabulary: bytes) -> PairTreeCodec:
    return PairTreeCodec(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary_path: str, key: str = "doc_id",
                      text: str | Column = "text") -> DataFrame:
    """``key``, ``ids`` and ``decoded`` of every row of ``docs``.

    ``ids`` are the text's token ids, packed as unsigned 32-bit little-endian
    numbers; ``decoded`` is the text they stand for.  A null or empty text has no
    ids and decodes to an empty text.  Rows are independent: repeated rows and
    null keys each give their own row, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(vocabulary_path))

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(shared.value)
        for texts in batches:
            ids = pa.array(codec.encode(text.as_py() for text in texts), pa.binary())
            decoded = pa.array((codec.decode(one.as_py()) for one in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    column = F.col(text) if isinstance(text, str) else text
    return docs.select(F.col(key), both(column).alias("coded")).select(key, "coded.*")
