"""Small made-up rows, odd ones among them, against brute force and exact round trips."""

import os
import tracemalloc

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldflow.llm.byte_pairs import codec_of, encode_texts
from fieldflow.llm.chunks import SPLIT_PATTERN, parse_ranks, read_bytes
from fieldflow.llm.components import connected_components
from fieldflow.llm.edit_counts import count_after_edits
from fieldflow.llm.fingerprints import similar_fingerprints, text_fingerprints
from fieldflow.llm.near_duplicates import fingerprint_links, near_duplicates
from fieldflow.llm.nearest_vectors import nearest_vectors
from fieldflow.llm.packing import _parts, pack, token_pieces
from fieldflow.llm.page_text import blocks_of, fit_labeller, main_texts
from fieldflow.llm.quality import fit_quality, quality
from fieldflow.llm.samples import held_out
from fieldflow.llm.shared_passages import _pieces, remove_repeats
from fieldflow.llm.toxicity import fit_sentence_model, fit_toxicity, toxicity

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen " * 400
TEXTS = ["", None, " ", "a", "  a\n b \t c  ", "Don't stop 123 éé \U0001f642", LONG, LONG,
         "the quick brown fox jumps over the lazy dog and runs away from the angry farmer again",
         "so THE quick brown fox jumps over the lazy dog and runs away from the angry farmer today"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """The texts above with columns whose names the operators use themselves."""
    rows = [(i, text, "x", 1, None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, ids string, length int, fingerprint string")


@pytest.fixture(scope="module")
def tiktoken_ranks():
    ranks = parse_ranks(read_bytes(tokenizer("byte_bpe_50k.tiktoken")))
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library_and_decodes_back(docs, tiktoken_ranks):
    path = tokenizer("byte_bpe_50k.tiktoken")
    found = encode_texts(docs, path).collect()
    assert {r.doc_id: r.ids for r in found} == {
        i: tiktoken_ranks.encode_ordinary(text or "") for i, text in enumerate(TEXTS)}
    assert all(bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode() for r in found)
    assert encode_texts(docs.limit(0), path).count() == 0


def test_merging_many_words_at_once_equals_the_library(tiktoken_ranks):
    draw = np.random.default_rng(3)
    texts = [" ".join("".join(draw.choice(list("aeinorst"), draw.integers(1, 14)))
                      for _ in range(40)) for _ in range(150)] + ["ab" * 900, "\n \n  a"]
    codec = codec_of(read_bytes(tokenizer("byte_bpe_50k.tiktoken")))
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.as_py() == tiktoken_ranks.encode_ordinary(text)


def test_counts_after_edits_equal_a_fresh_encoding(docs, tiktoken_ranks):
    edits = F.expr("array(named_struct('start', 3, 'stop', 9, 'text', ' new\n words'), "
                   "named_struct('start', 0, 'stop', 0, 'text', 'x'), null, "
                   "named_struct('start', 999999, 'stop', null, 'text', null))")
    found = count_after_edits(docs.withColumn("edits", edits), tokenizer("byte_bpe_50k.tiktoken"))
    for row in found.collect():
        old = TEXTS[row.doc_id] or ""
        assert row.text == "x" + old[:3] + " new\n words" + old[9:]
        assert row.n_tokens == len(tiktoken_ranks.encode_ordinary(row.text))
        assert row.n_chars_encoded < 1500


def test_packing_is_gapless_and_near_the_least_number(spark, docs):
    pieces = token_pieces(docs, tokenizer("word_bpe_49k.json"), length=64)
    rows = pack(pieces, ["doc_id", "piece", "ids"], 64).collect()
    assert len(rows) == pieces.count() and {r.doc_id for r in rows} == set(range(len(TEXTS)))
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    assert len(ends) <= -(-sum(r.length for r in rows) // 64) + 1
    assert pack(pieces.limit(0), ["doc_id"], 64).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 65)], "id int, length long"), ["id"], 64)


def test_classifiers_learn_from_labels_outside_the_held_out_rows(spark):
    # made up: a few words stand for insults, and marks after every word for junk
    draw = np.random.default_rng(1)
    words, rows = [f"word{i}" for i in range(300)], []
    for i in range(600):
        text = [". ".join(" ".join(draw.choice(words, 8)) for _ in range(6))][0]
        toxic, junk = i % 4 == 0, i % 5 == 0
        text = text.replace(". ", f" {draw.choice(['grumbler', 'grumblers'])}. ", 1) if toxic else text
        rows.append((i, text.replace(" ", "### ") if junk else text, int(toxic), int(not junk)))
    rows += [(900, None, None, None), (901, "", 7, 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs, labels = table.drop("toxic", "quality"), table.drop("text")
    for model, score, label in ((fit_toxicity(docs, labels), lambda m: toxicity(m)["score"], "toxic"),
                                (fit_quality(docs, labels), quality, "quality")):
        scored = table.select(label, held_out().alias("held"), score(model).alias("score")).collect()
        assert all(0 <= r.score <= 1 for r in scored)
        held = [r for r in scored if r.held and r[label] in (0, 1)]
        assert np.mean([(r.score >= 0.5) == r[label] for r in held]) > 0.95
    found = docs.where("doc_id = 4").select("text", toxicity(fit_toxicity(docs, labels)).alias("t")).first()
    assert any("grumbler" in found.text[s.start:s.stop] for s in found.t.sentences)
    empty = fit_toxicity(docs.limit(0), labels), fit_quality(docs.limit(0), labels)
    assert docs.select(toxicity(empty[0])["score"], quality(empty[1])).count() == len(rows)


def test_length_alone_does_not_make_a_text_toxic():
    # made up: one word stands for an insult
    texts = [f"Some words here. Number {i} follows{' you grumbler' * (i % 4 == 0)}. The end." for i in range(200)]
    model = fit_sentence_model(texts, [int(i % 4 == 0) for i in range(200)])
    plain = "A clean sentence of plain words. " * 20_000
    assert model.score(plain)[0] < 0.01
    assert model.score(plain + "You grumbler.")[0] > 0.5


def test_page_text_keeps_the_article_only(spark):
    page = ("<html><head><title>T</title><script>if (a</p>b) x()</script></head><body><nav><ul><li>"
            "<a href='/'>Home</a><li><a>About</a></ul></nav><article><h1>A  title</h1><p>One &amp; "
            "two<br>three<p>Last   words</article><div class='comments'><p>me too</div>"
            "<footer>(c) us</footer>")
    pages = spark.createDataFrame([(1, page, 5), (2, None, 5), (3, "", 5), (4, "<nav>x", 5)],
                                  "page_id long, html string, text int")
    found = main_texts(pages, fit_labeller(pages), ["page_id"])
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "A title\n\nOne & two three\n\nLast words", 2: "", 3: "", 4: ""}


def simhash(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_pairwise_comparison(docs):
    prints = [simhash(text) for text in TEXTS]
    least = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    least[i] = least[j] = min(least[i], least[j])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, least))}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_join_every_pair_in_reach_in_crowded_buckets(spark):
    draw = np.random.default_rng(2)
    near = [int(np.bitwise_xor.reduce([1 << int(b) for b in draw.integers(0, 62, 3)])) for _ in range(150)]
    prints = sorted({*near, *map(int, draw.integers(0, 2 ** 62, 100))})
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    part = {r.node: r.component for r in connected_components(links).collect()}
    for a in prints:
        for b in prints:
            if a != b and (a ^ b).bit_count() <= 4:
                assert part[a] == part[b]


def test_similar_fingerprints_equal_pairwise_comparison(spark, docs):
    prints = {r.doc_id: r.fingerprint for r in text_fingerprints(docs.drop("fingerprint"), ["doc_id"]).collect()}
    assert prints[6] == prints[7] and prints[0] == prints[1] == prints[2] == 0 and prints[3]
    draw = np.random.default_rng(4)
    base = [int(x) for x in draw.integers(-2 ** 62, 2 ** 62, 30)]
    values = base + [x ^ (1 << int(b)) ^ (1 << int(c)) for x in base for b, c in draw.integers(0, 62, (3, 2))]
    table = spark.createDataFrame([(x,) for x in [*values, None]], "fingerprint long")
    found = {(r.query, r.fingerprint) for r in similar_fingerprints(table, table, 3).collect()}
    assert found == {(a, b) for a in values for b in values if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}


def test_repeats_are_cut_as_by_comparing_all_strings(spark):
    draw = np.random.default_rng(6)
    shared = ["".join(draw.choice(list("abcé "), 90)) for _ in range(5)]
    texts = ["".join(draw.choice(list("abc "), draw.integers(0, 60))) + shared[i % 5][i % 7:]
             + "ab" * int(draw.integers(0, 60)) for i in range(40)] + ["", None, "short", LONG, LONG]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    first = {}
    raw = [(t or "").encode() for t in texts]
    for i, t in enumerate(raw):
        for at in range(len(t) - 49):
            first.setdefault(t[at:at + 50], i)
    for row in remove_repeats(table).collect():
        t = raw[row.doc_id]
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - 49):
            if first[t[at:at + 50]] < row.doc_id:
                gone[at:at + 50] = True
        assert bytes(row.kept) == bytes(np.frombuffer(t, "uint8")[~gone])
        assert (row.n_removed, row.n_bytes) == (gone.sum(), len(t))
    assert remove_repeats(table.limit(0)).count() == 0


def test_nearest_vectors_find_almost_all_and_skip_odd_ones(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(0, 1, (600, 32)).astype("float32")
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(i, rows[0][1], 0) for i in range(600, 640)]  # equal vectors
    rows += [(700, None, 0), (720, [0.0] * 32, 0), (740, [None] * 32, 0), (760, [float("nan")] * 32, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, tables=16).collect()
    all_rows = np.array([r[1] for r in rows[:640]], "float64")
    hits = 0
    for query in range(0, 640, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        score = all_rows @ all_rows[query]
        best = sorted((i for i in range(640) if i != query), key=lambda i: (-score[i], i))[:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert {r.query_id for r in found} == set(range(0, 640, 20))
    assert hits >= 0.9 * 320
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_vectors_of_uneven_lengths(spark):
    draw = np.random.default_rng(9)
    vectors = draw.normal(0, 1, (3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1::2] *= draw.uniform(1, 5, (1500, 1))
    vectors[7] *= 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()}
    score = vectors[::20] @ vectors.T
    score[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = {(20 * i, int(j)) for i, own in enumerate(np.argsort(-score, axis=1)[:, :20]) for j in own}
    assert len(found) == 3000 and len(found & best) >= 0.9 * 3000


def test_few_vectors_are_all_ranked(spark):
    vectors = np.random.default_rng(10).normal(0, 1, (15, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") < 3).orderBy("query_id", "rank").collect()
    score = vectors @ vectors.T
    assert [(r.query_id, r.vec_id) for r in found] == [
        (i, int(j)) for i in range(3) for j in np.argsort(-score[i]) if j != i]


def test_pieces_hold_the_ids_of_the_library(spark):
    draw = np.random.default_rng(5)
    parts = ["word", "Word.", "end,", "..", "x.,", "é.", "Σ.", "7.", "a\nb.", "it's", "'s.", " ", "  ", "\t", "<|x", "中,"]
    texts = [" ".join(draw.choice(parts, draw.integers(0, 30))) for _ in range(300)] + [None]
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for row in token_pieces(table, tokenizer("word_bpe_49k.json"), length=16).orderBy("doc_id", "piece").collect():
        ids = found.setdefault(row.doc_id, [])
        assert (row.start, row.length) == (len(ids), len(row.ids) // 4) and row.length <= 16
        ids.extend(np.frombuffer(row.ids, "<u4").tolist())
    assert found == {i: [*library.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}


def test_quotes_inside_a_tag_swallow_no_text():
    for tag in ("<p title=it's>", '<p title=5">', "<p title='a > b'>", '<p title = "a > b" id=x>', "<p it's>",
                "<p title=>", "<p title='x'y=\"z\">"):
        assert [b.text for b in blocks_of(f"{tag}Hello, don't \"drop\" this</p><p>or that")] == [
            "Hello, don't \"drop\" this", "or that"]


def test_words_that_differ_in_case_or_marks_share_their_parts(spark):
    assert set(_parts("Stop. stop, STOP\n(stop) 11")) == {"stop", ".", ",", "(", ")", "1"}
    texts = ["\u0130. i\u0307, I'LL it's''s", "A\x1fB\x85c \u3000D7.e,\tF", "x" * 30 + "\x00Y \u00e9A.B"]
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist()
             for r in token_pieces(table, tokenizer("word_bpe_49k.json")).collect()}
    assert found == {i: [*library.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}


def test_finding_pieces_takes_little_more_space_than_the_text():
    texts = [np.random.default_rng(i).bytes(100_000) for i in range(20)]
    tracemalloc.start()
    try:
        _pieces(texts, 50)
        assert tracemalloc.get_traced_memory()[1] < 12 * 2_000_000
    finally:
        tracemalloc.stop()
