"""Token counts that follow edits without encoding whole documents again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.byte_pairs import ByteCodec, codec_of
from fieldflow.llm.chunks import read_bytes

LEAF_WORDS = 50

COUNTS = pa.struct([("text", pa.string()), ("n_tokens_before", pa.int64()),
                    ("n_tokens", pa.int64()), ("n_chars_encoded", pa.int64())])


class TokenTree:
    """Leaves of text below a segment tree of character and token sums.

    Leaves meet only where a space follows another character than white space.
    A new token always starts there, so the leaves' counts add up.
    """

    def __init__(self, text: str, codec: ByteCodec, counts: dict[str, int],
                 leaf_words: int = LEAF_WORDS):
        """``counts`` gains the tokens of words that it lacks."""
        self.codec, self.counts, self.encoded = codec, counts, 0
        words = codec.split(text)
        starts, at = [0], leaf_words
        while at < len(words):
            if words[at][0] == " " and not words[at - 1][-1].isspace():
                starts.append(at)
                at += leaf_words
            else:
                at += 1
        parts = [words[a:b] for a, b in zip(starts, [*starts[1:], len(words)])]
        self.leaves = leaves = ["".join(part) for part in parts]
        self.width = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, (leaf, part) in enumerate(zip(leaves, parts), self.width):
            self.chars[i], self.tokens[i] = len(leaf), self._count(part)
        for i in range(self.width - 1, 0, -1):
            self._add_up(i)

    def _count(self, words: list[str]) -> int:
        new = [word for word in words if word not in self.counts]
        if new:
            self.counts.update(self.codec.token_counts(new))
        return sum(map(self.counts.__getitem__, words))

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, at: int) -> tuple[int, int]:
        """Leaf that holds character ``at``, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if at >= before + self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return min(node - self.width, len(self.leaves) - 1), before

    def edit(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` up to ``stop``."""
        start = max(0, min(start, self.chars[1]))
        stop = max(start, min(stop, self.chars[1]))
        (low, before), (high, before_high) = self._find(start), self._find(max(start, stop - 1))
        text = (self.leaves[low][:start - before] + new
                + self.leaves[high][stop - before_high:])
        # take in neighbours until both ends are cuts that no token crosses
        while low > 0 and not (text.startswith(" ") and not self._ends_in_space(low - 1)):
            low -= 1
            text = self.leaves[low] + text
        while high + 1 < len(self.leaves) and (not text or text[-1].isspace()
                                               or not self._starts_with_space(high + 1)):
            high += 1
            text += self.leaves[high]
        self.leaves[low:high + 1] = [text] + [""] * (high - low)
        self.encoded += len(text)
        touched = set()
        for i in range(low, high + 1):
            node = i + self.width
            self.chars[node] = len(self.leaves[i])
            self.tokens[node] = self._count(self.codec.split(self.leaves[i]))
            touched.add(node // 2)
        while touched and max(touched):
            for node in touched:
                self._add_up(node)
            touched = {node // 2 for node in touched if node > 1}

    def _ends_in_space(self, leaf: int) -> bool:
        """Also true of an empty leaf, which gives no cut."""
        return not self.leaves[leaf] or self.leaves[leaf][-1].isspace()

    def _starts_with_space(self, leaf: int) -> bool:
        return self.leaves[leaf].startswith(" ")


def count_after_edits(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text",
                      edits: str = "edits") -> DataFrame:
    """Token counts of every document before and after its edits.

    ``edits`` is array<struct<start int, stop int, text string>>: each edit
    replaces the characters from start up to stop of the text that the edits
    before it have left; places beyond the text mean its end.  Gives ``key``, the
    edited ``text``, ``n_tokens_before``, ``n_tokens`` and ``n_chars_encoded``, the
    characters that had to be encoded again.  Null texts count as empty, null
    edits as none, null places as 0 and null insertions as empty; repeated rows
    each give a row, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(rank_path))

    @F.arrow_udf("struct<text string, n_tokens_before bigint, n_tokens bigint, "
                 "n_chars_encoded bigint>")
    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = codec_of(shared.value)
        for texts, changes in batches:
            rows, counts = [], codec.token_counts(
                codec.distinct_words(text.as_py() for text in texts))
            for text, own in zip(texts, changes.to_pylist()):
                tree = TokenTree(text.as_py() or "", codec, counts)
                before = tree.n_tokens
                for change in own or ():
                    if change:
                        tree.edit(change["start"] or 0, change["stop"] or 0, change["text"] or "")
                rows.append({"text": tree.text, "n_tokens_before": before,
                             "n_tokens": tree.n_tokens, "n_chars_encoded": tree.encoded})
            yield pa.array(rows, COUNTS)

    return (docs.select(F.col(key), count(F.col(text), F.col(edits)).alias("counted"))
            .select(key, "counted.*"))
