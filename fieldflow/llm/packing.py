"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldflow.llm.chunks import WordEncoder, packed, read_bytes, settled

# Each length is ranked in this many independent parts, so that a length shared
# by most documents does not end in one task.
PARTS = 64

# Words given to the tokenizer in one call; a bound on memory, not on results.
WORDS_AT_ONCE = 5_000

# The tokenizer's own split pattern, for lower-case ASCII text.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> WordEncoder:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.encode_special_tokens = True

    merge = tokenizer.model.tokenize

    def encode(parts: list[str]) -> Iterable[bytes]:
        # lower-case ASCII letters are what lowering and splitting leave, so only merging remains
        letters = [part for part in parts if part.isascii() and part.isalpha()]
        ids = dict(zip(letters, chain.from_iterable(
            packed([[token.id for token in merge(part)] for part in letters[at:at + WORDS_AT_ONCE]])
            for at in range(0, len(letters), WORDS_AT_ONCE))))
        others = [part for part in parts if part not in ids]
        for at in range(0, len(others), WORDS_AT_ONCE):
            some = others[at:at + WORDS_AT_ONCE]
            found = tokenizer.encode_batch_fast(some, add_special_tokens=False)
            ids.update(zip(some, packed([one.ids for one in found])))
        return map(ids.__getitem__, parts)

    return WordEncoder(_parts, encode)


def _parts(text: str) -> list[str]:
    """Parts that the tokenizer encodes singly; few differ, even where most words do.

    It lowers a text and parts letters, digits and marks.  Words with other than
    ASCII characters are left to it whole.
    """
    if text.isascii():
        return ASCII_PARTS.findall(text.lower())
    return [part for word in text.split(" ")
            for part in (ASCII_PARTS.findall(word.lower()) if word.isascii() else (word,))]


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``length`` tokens: ``key``, piece, start, length, ids.

    A document's ids are its text's tokens followed by ``end_id``; ``ids`` holds
    them as little-endian unsigned 32-bit integers.  Only longer documents are
    cut, and only their last piece may be shorter.  Null and empty texts give the
    end id alone; repeated rows each give their own pieces; other columns are
    not read.  The tokenizer must drop white space, lower texts and split them by
    the pattern of ``ASCII_PARTS``, as parts are looked up singly.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for texts in batches:
            whole = (ids + end for ids in encoder(text.as_py() for text in texts))
            yield pa.array(([own[i:i + 4 * length] for i in range(0, len(own), 4 * length)]
                            for own in whole), pa.list_(pa.binary()))

    return (docs.select(F.col(key), F.posexplode(encode(F.col(text))).alias("piece", "ids"))
            .select(key, "piece", (F.col("piece").cast("long") * length).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fix the sets of lengths that no other choice can beat; ``counts`` keeps the rest.

    A set dominates when every other set holding its longest piece fits under it
    item by item: a piece no other fits beside; a pair that fills the sequence;
    the longest partner where only one more piece fits at all.  Gives
    (sequences, [(length, pieces in each), ...]) per fixed set.
    """
    fixed = []

    def fix(times: int, *lengths: int) -> None:
        for one in lengths:
            counts[one] -= times
        fixed.append((times, [(one, 1) for one in lengths]))

    for long in range(capacity, 0, -1):
        rest = capacity - long
        if counts[long] and 0 < rest:
            pairs = counts[long] // 2 if rest == long else min(counts[long], counts[rest])
            if pairs:
                fix(int(pairs), long, rest)
        while counts[long]:
            counts[long] -= 1
            left = np.flatnonzero(counts[:rest + 1])
            counts[long] += 1
            if not len(left):
                fix(int(counts[long]), long)
                continue
            least = int(left[0])
            second = least if counts[least] - (least == long) > 1 else (
                int(left[1]) if len(left) > 1 else capacity)
            if least + second <= rest:
                break  # two more fit: no single set is provably best
            partner = int(left[-1])
            times = counts[long] // 2 if partner == long else min(counts[long], counts[partner])
            fix(int(times), long, partner)  # while copies of both last, the set stays best
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit decreasing over lengths with counts, whole groups of sequences at a time."""
    groups: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity + 1) if groups.get(r)), 0)
            if room:
                number, content = groups[room].pop()
            else:
                room, number, content = capacity, -(-left // (capacity // length)), []
            each = room // length
            full = min(number, left // each)
            if full:
                groups[room - each * length].append((full, [*content, (length, each)]))
            left -= full * each
            if left and full < number:  # the last ones fill one sequence in part
                groups[room - left * length].append((1, [*content, (length, left)]))
                left, full = 0, full + 1
            if full < number and content:
                groups[room].append((number - full, content))
    return [group for some in groups.values() for group in some]


def _plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces in each, offset), sorted."""
    counts = counts.copy()
    rows, used, sequence = [], np.zeros(capacity + 1, "int64"), 0
    for number, content in reduce_by_dominance(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for length, each in content:
            rows.append((length, used[length], sequence, each, offset))
            used[length] += number * each
            offset += length * each
        sequence += number
    return np.array(sorted(rows), "int64").reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], capacity: int = 2048,
         length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of ``capacity``.

    Only the number of pieces of each length decides the plan, so the driver
    holds a table bounded by ``capacity`` whatever the number of pieces.  Equal
    pieces are interchangeable; ``order`` names the columns that tell pieces apart.
    Lengths must lie between 1 and ``capacity``.  An empty input gives no rows.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int")
    pieces = settled(pieces.withColumn("_part", part))
    sizes = pieces.groupBy(length, "_part").count().collect()  # at most capacity x PARTS rows
    table = np.zeros((capacity + 1, PARTS), "int64")
    for one, at, number in sizes:
        if not one or not 0 < one <= capacity:
            raise ValueError(f"a piece has {one} tokens; 1 to {capacity} fit a sequence")
        table[one, at] = number
    first = np.cumsum(table, axis=1) - table
    plan = _plan(table.sum(axis=1), capacity)
    shared = pieces.sparkSession.sparkContext.broadcast((first, plan))

    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def place(lengths: pa.Array, parts: pa.Array, ranks: pa.Array) -> pa.Array:
        starts, rows = shared.value
        size = lengths.to_numpy(zero_copy_only=False)
        rank = starts[size, parts.to_numpy(zero_copy_only=False)] + ranks.to_numpy(zero_copy_only=False)
        wide = 2 ** 48
        row = rows[np.searchsorted(rows[:, 0] * wide + rows[:, 1], size * wide + rank, "right") - 1]
        into, within = np.divmod(rank - row[:, 1], row[:, 3])
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + into),
                                           pa.array(row[:, 4] + within * size)],
                                          ["sequence_id", "offset"])

    ranked = Window.partitionBy(length, "_part").orderBy(*order)
    kept = [c for c in pieces.columns if c != "_part"]
    return (pieces.withColumn("_rank", (F.row_number().over(ranked) - 1).cast("long"))
            .withColumn("_place", place(F.col(length).cast("long"), F.col("_part"), F.col("_rank")))
            .select(*kept, "_place.*"))
