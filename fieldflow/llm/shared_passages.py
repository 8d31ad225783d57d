"""Removal of passages that earlier documents already hold, over suffix arrays of matching text.

Blocks of documents send their text in pieces to buckets.  All windows of a
piece share one minimizer, the 8 bytes of least hash, so equal windows of any two
documents meet in one bucket.  There a Burrows-Wheeler transform tells which
windows are equal, and each block hears only of windows that a smaller document
holds.  A block sends each distinct piece once, however many copies it has.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM = 8
BLOCK_BYTES = 8_000_000
POSITIONS_AT_ONCE = 2 ** 16  # a bound on memory, not on results
SEPARATOR = b"\xff"  # no UTF-8 text holds this byte


def _hashes(buffer: bytes) -> np.ndarray:
    """A hash of the 8 bytes from each position on; different bytes have different hashes."""
    found = np.ndarray((len(buffer) - GRAM + 1,), "<u8", buffer, strides=(1,))
    found = found * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found


def _pieces(texts: list[bytes], length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, and first window, last window and minimizer of every piece.

    Hashes take eight times the space of the text, so only a slice's are held at once.
    """
    buffer = b"".join(texts) + bytes(length)
    size = len(buffer) - length
    padded = np.zeros(size + 2, bool)
    before, inside, after = padded[:-2], padded[1:-1], padded[2:]
    at = 0
    for text in texts:
        inside[at:at + max(0, len(text) - length + 1)] = True
        at += len(text)
    change = np.ones(size + 1, bool)
    width, previous, keys = length - GRAM + 1, None, [np.zeros(0, "uint64")]
    for at in range(0, size, POSITIONS_AT_ONCE):
        end = min(at + POSITIONS_AT_ONCE, size)
        least, step = _hashes(buffer[at:end + length - 1]), 1
        while 2 * step <= width:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        if step < width:
            least = np.minimum(least[:step - width], least[width - step:])
        change[at] = least[0] != previous
        change[at + 1:end] = least[1:] != least[:-1]
        previous = least[-1]
        keys.append(least[inside[at:end] & (change[at:end] | ~before[at:end])])
    first = np.flatnonzero(inside & (change[:-1] | ~before))
    last = np.flatnonzero(inside & (change[1:] | ~after))
    return buffer, first, last, np.concatenate(keys)


def _distinct(ids: np.ndarray, texts: list[bytes], length: int, buckets: int):
    """A block's distinct pieces in the order of their buckets, and where each one stands.

    ``ids`` must ascend, so that the first to hold a piece is its least document.
    """
    buffer, first, last, key = _pieces(texts, length)
    starts = np.cumsum([0, *map(len, texts)])
    owner = ids[np.searchsorted(starts, first, "right") - 1] if len(first) else np.zeros(0, "int64")
    place: dict[bytes, int] = {}
    which = np.fromiter((place.setdefault(buffer[a:b], len(place)) for a, b in
                         zip(first.tolist(), (last + length).tolist())), "int64", len(first))
    seen = np.unique(which, return_index=True)[1]
    bucket = (key[seen] % np.uint64(buckets)).astype("int64")
    order = np.argsort(bucket, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return (buffer, starts, first, last, owner, rank[which], list(place), order, bucket[order],
            owner[seen][order])


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix in ``order``: its common prefix with the one before, or -1 from ``limit`` on.

    Breadth-first backward extension on the Burrows-Wheeler transform: the
    intervals of strings of one length give those of strings one longer, and the
    end of an interval not yet known is a common prefix of just that length.
    """
    size = len(order)
    place = np.empty(size, "int64")
    place[order] = np.arange(size)
    moved = place[order - 1]  # where the suffix one character longer stands
    begin = np.append(text[order], -1)
    found = np.full(size + 1, -1, "int16")
    found[0] = found[size] = 0
    mark = np.full(size + 1, -1, "int64")
    low, high, used = np.array([0]), np.array([size - 1]), 0
    for shared in range(limit):
        sizes = high - low + 1
        total = np.cumsum(sizes)
        if not len(total):
            break
        at = np.arange(total[-1]) + np.repeat(low - total + sizes, sizes)
        mine = np.repeat(np.arange(used, used + len(low)), sizes)
        longer = order[at] > 0  # nothing stands before the first character
        to, mine = moved[at[longer]], mine[longer]
        mark[to] = mine
        used += len(low)
        ends = to[(mark[to] != mark[to + 1]) | (begin[to] != begin[to + 1])]
        heads = to[(to == 0) | (mark[to] != mark[to - 1]) | (begin[to] != begin[to - 1])]
        ends.sort()
        heads.sort()
        new = found[ends + 1] < 0
        low, high = heads[new], ends[new]
        found[high + 1] = shared
    return found[:size]


def _least_holders(pieces: list[bytes], holders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every position of the joined pieces the least holder of the window there; their starts."""
    joined = SEPARATOR.join(pieces) + SEPARATOR
    text = np.frombuffer(joined, "uint8").astype("int16")
    size = len(text)
    rank = np.ndarray((size,), ">u8", joined + bytes(GRAM), strides=(1,)).astype("uint64")
    depth = GRAM
    while True:  # sort by twice as many bytes each time
        order = np.argsort(rank, kind="stable")
        ranked = rank[order]
        if depth > length:
            break
        dense = np.empty(size, "uint64")
        dense[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]])).astype("uint64")
        rank = (dense << np.uint64(32)) | np.concatenate([dense[depth:], np.zeros(min(depth, size), "uint64")])[:size]
        depth *= 2
    groups = np.flatnonzero(common_prefixes(text, order, length) >= 0)
    starts = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    owner = np.repeat(holders, np.diff(starts))[order]
    least = np.empty(size, "int64")
    least[order] = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, size)))
    return least, starts


def _may_match(pieces: list[bytes], length: int) -> np.ndarray:
    """Pieces that may share a window with another one.

    Half of a window's other bytes lie on one side of the minimizer, so pieces
    that share a window share the bytes on that side.  A piece with its minimizer
    in several places is always kept.
    """
    side = (length - GRAM + 1) // 2
    pad = bytes(length)
    joined = pad + b"".join(pieces) + pad
    starts = len(pad) + np.cumsum([0, *map(len, pieces)])
    hashes = _hashes(joined)
    inside = np.zeros(len(hashes), bool)
    inside[len(pad):starts[-1]] = True
    for back in range(1, GRAM):
        inside[starts[1:] - back] = False
    shown = np.where(inside, hashes, np.uint64(2 ** 64 - 1))
    # the minimizer of every window is the same, so it is the least of the middle ones
    least = np.minimum.reduceat(shown, starts[:-1])
    reach = np.repeat(least, np.diff(starts)) == shown[len(pad):starts[-1]]
    at = np.flatnonzero(reach) + len(pad)
    piece = np.searchsorted(starts, at, "right") - 1
    keep = np.zeros(len(pieces), bool)
    for low in (-side, 0):
        sign = np.zeros(len(at), "uint64")
        for step in [*range(0, side, GRAM), side]:
            sign = (sign ^ hashes[at + low + step]) * np.uint64(0x2545F4914F6CDD1D)
            sign ^= sign >> np.uint64(29)
        within = (at + low >= starts[piece]) & (at + low + side + GRAM <= starts[piece + 1])
        _, where, count = np.unique(sign[within], return_inverse=True, return_counts=True)
        keep[piece[within][count[where] > 1]] = True
    return keep


def _pack(pieces: list[bytes], holders: np.ndarray) -> bytes:
    batch = pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), pa.array(holders)],
                                       ["piece", "holder"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id",
                   text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Texts without the bytes that a document with a smaller key already holds.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller key; strings lie within one text and are judged on
    the input.  Gives ``key``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of runs removed.  Null texts count as empty; a null
    key counts as greater than any other; rows of equal keys do not shorten each
    other.  Columns named in ``carry`` come along in the struct ``carried``; others
    are not read.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                       F.struct(*(carry or [F.lit(True).alias("none")])).alias("carried"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    buckets = 4 * blocks
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)))
    last_key = 2 ** 63 - 1

    def read(table: pa.Table) -> tuple[pa.Table, np.ndarray, list[bytes]]:
        ids, texts = table["id"].to_pylist(), table["text"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i]))
        keys = [last_key if ids[i] is None else ids[i] for i in order]
        rows = table.select(["id", "carried"]).take(pa.array(order, pa.int64()))
        return rows, np.array(keys, "int64"), [texts[i] for i in order]

    def send(table: pa.Table) -> pa.Table:
        _, ids, texts = read(table)
        *_, pieces, order, bucket, holder = _distinct(ids, texts, length, buckets)
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist() if len(bucket) else [0]
        rows = [{"bucket": int(bucket[a]), "block": table["block"][0].as_py(), "first": a,
                 "pieces": _pack([pieces[i] for i in order[a:b]], holder[a:b])}
                for a, b in zip(edges, edges[1:])]
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("block", pa.int64()),
                                                     ("first", pa.int64()), ("pieces", pa.binary())]))

    def match(table: pa.Table) -> pa.Table:
        place: dict[bytes, int] = {}
        which, holders = [], []
        for row in table["pieces"]:
            batch = pa.ipc.open_stream(row.as_buffer()).read_all()
            which.append(np.array([place.setdefault(piece, len(place))
                                   for piece in batch["piece"].to_pylist()], "int64"))
            holders.append(batch["holder"].to_numpy())
        pieces = list(place)
        least = np.full(len(pieces), last_key)
        np.minimum.at(least, np.concatenate(which), np.concatenate(holders))
        windows = np.array([len(piece) - length + 1 for piece in pieces])
        chosen = np.flatnonzero(_may_match(pieces, length))
        spans: dict[int, list[tuple[int, int, int]]] = {}
        if len(chosen) > 1:
            found, starts = _least_holders([pieces[i] for i in chosen], least[chosen], length)
            for i, start in zip(chosen.tolist(), starts.tolist()):
                own = found[start:start + windows[i]]
                if (own < least[i]).any():
                    cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)]
                    spans[i] = [(a, b - a, int(own[a])) for a, b in zip(cuts, cuts[1:])]
        out = []
        for block, first, own, holder in zip(table["block"].to_pylist(), table["first"].to_pylist(),
                                             which, holders):
            told = [(first + at, *span) for at, (i, doc) in enumerate(zip(own.tolist(), holder.tolist()))
                    if i in spans or least[i] < doc
                    for span in spans.get(i, ((0, int(windows[i]), int(least[i])),)) if span[2] < doc]
            if told:
                out.append({"block": block, "spans": np.array(told, "int64").tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("spans", pa.binary())]))

    def apply(table: pa.Table, told: pa.Table) -> pa.Table:
        rows, ids, texts = read(table)
        buffer, starts, first, last, owner, piece, _, _, _, holder = _distinct(ids, texts, length, buckets)
        edge = np.zeros(len(buffer) + 1, "int32")

        def cover(begin: np.ndarray, windows: np.ndarray) -> None:
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + windows - 1 + length, -1)

        own = holder[piece] < owner if len(piece) else np.zeros(0, bool)
        cover(first[own], (last - first + 1)[own])
        spans = np.frombuffer(b"".join(told["spans"].to_pylist()), "int64").reshape(-1, 4)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        begin, end = (np.searchsorted(spans[:, 0], piece, side) for side in ("left", "right"))
        count = end - begin
        at = np.repeat(np.arange(len(piece)), count)
        row = spans[np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + begin[at]]
        use = row[:, 3] < owner[at]
        cover((first[at] + row[:, 1])[use], row[use, 2])
        gone = np.cumsum(edge[:starts[-1]]) > 0
        raw = np.frombuffer(buffer, "uint8")[:starts[-1]]
        out = []
        for a, b in zip(starts, starts[1:]):
            cut = gone[a:b]
            removed = int(cut.sum())
            out.append({"n_bytes": int(b - a), "n_removed": removed,
                        "n_spans": int(cut[0]) + int((cut[1:] & ~cut[:-1]).sum()) if removed else 0,
                        "kept": raw[a:b][~cut].tobytes() if removed else buffer[a:b]})
        found = pa.Table.from_pylist(out, pa.schema([("kept", pa.binary()), ("n_bytes", pa.int64()),
                                                     ("n_removed", pa.int64()), ("n_spans", pa.int64())]))
        return pa.table([*rows.columns, *found.columns], [*rows.column_names, *found.column_names])

    told = (docs.groupBy("block").applyInArrow(send, "bucket long, block long, first long, pieces binary")
            .groupBy("bucket").applyInArrow(match, "block long, spans binary"))
    schema = T.StructType([docs.schema["id"], docs.schema["carried"], *(
        T.StructField(name, kind) for name, kind in (
            ("kept", T.BinaryType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()),
            ("n_spans", T.LongType())))])
    found = docs.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(apply, schema)
    return (found if carry else found.drop("carried")).withColumnRenamed("id", key)
