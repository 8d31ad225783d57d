"""Small helpers that several operators share: encoding by distinct words, rank files and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldflow.session import checkpoint_root

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Words whose ids a worker keeps; a bound on memory, not on results.  Beyond it the half that came
# first stays, as frequent words come early.
MAX_CACHED_WORDS = 200_000

# Characters of text split into words at once; a bound on memory, not on texts.
CHARS_AT_ONCE = 2_000_000


class WordEncoder:
    """Encodes texts word by word and keeps the ids of words already met.

    ``encode`` gives the packed ids of a list of words: unsigned 32-bit
    little-endian numbers.  Texts are taken a slice at a time, and the new words of
    a slice are encoded together.
    """

    def __init__(self, split: Callable[[str], list[str]],
                 encode: Callable[[list[str]], Iterable[bytes]]):
        self.split, self.encode = split, encode
        self.known: dict[str, bytes] = {}

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        new = list(set(chain.from_iterable(texts)).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))
        if len(self.known) > MAX_CACHED_WORDS:
            self.known = dict(islice(self.known.items(), MAX_CACHED_WORDS // 2))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of every text; a null text has none."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self.split(text or ""))
            chars += len(text or "")
            if chars > CHARS_AT_ONCE:
                yield from self._joined(waiting)
                waiting, chars = [], 0
        yield from self._joined(waiting)


def packed(ids: list[list[int]]) -> Iterator[bytes]:
    """Each list as unsigned 32-bit little-endian numbers."""
    ends = np.cumsum([0, *map(len, ids)]).tolist()
    raw = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1]).tobytes()
    return (raw[4 * start:4 * stop] for start, stop in zip(ends, ends[1:]))


def unpacked(ids: Iterable[bytes]) -> pa.ListArray:
    """Packed ids as lists of numbers."""
    ids = list(ids)
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(ids), "<i4")))


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file."""
    import base64

    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
