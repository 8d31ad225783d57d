"""Every stage of the corpus pipeline on small made-up documents."""

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeats, drop_near_duplicates, drop_toxic, keep_good, pack_sequences

COLUMNS = "doc_id long, text string, lang string, n_chars long, _kept int"
WORDS = [f"word{i}" for i in range(400)]


def prose(seed, words=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words)) + "."


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en", len(text or ""), 5) for i, text in texts], COLUMNS)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Some texts with a word that stands for an insult, and some made of marks."""
    texts = [(i, prose(i) + " You grumbler." * (i % 4 == 0) if i % 5 else "### " * 60) for i in range(500)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0 and i % 5 > 0)) for i, _ in texts],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return documents(spark, [*texts, (None, None), (900, "")]), folder


def test_toxic_documents_go(spark, labelled):
    docs, folder = labelled
    kept = drop_toxic(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    toxic = {i for i in range(500) if i % 4 == 0 and i % 5}
    assert kept.columns == docs.columns and {None, 900} <= ids
    assert len(toxic & ids) < 0.05 * len(toxic) and len(ids) > 0.99 * (502 - len(toxic))


def test_poor_documents_go(spark, labelled):
    docs, folder = labelled
    kept = keep_good(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()} - {None, 900}
    assert kept.columns == docs.columns and ids == {i for i in range(500) if i % 5}


def test_one_of_each_near_duplicate_group_stays(spark):
    docs = documents(spark, [(1, prose(1, 400)), (2, prose(2, 400)), (3, prose(1, 400)), (2, prose(2, 400)),
                             (4, prose(1, 400) + " end"), (7, None), (8, ""), (None, prose(1, 400)), (2, prose(5, 400))])
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([
        (False, 1, prose(1, 400)), (False, 2, prose(2, 400)), (False, 2, prose(5, 400)), (False, 7, ""),
        (True, 0, prose(1, 400))])


def test_repeated_passages_go(spark):
    passage = "é" + prose(9)
    docs = documents(spark, [(1, "One. " + passage), (2, passage + " Two."), (3, None), (None, "x" + passage),
                             (2, "Short.")])
    rows = cut_repeats(spark, docs, "")
    assert rows.columns == docs.columns
    found = sorted((r.doc_id or 99, r.text, r.n_chars, r.lang, r._kept) for r in rows.collect())
    assert found == sorted([(1, "One. " + passage, 5 + len(passage), "en", 5), (2, " Two.", 5, "en", 5),
                            (2, "Short.", 6, "en", 5), (3, "", 0, "en", 5), (99, "x", 1, "en", 5)])


def test_all_pieces_are_packed(spark):
    docs = documents(spark, [(1, prose(1, 3000)), (2, None), (3, "a")])
    rows = pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {1, 2, 3} and max(r.length for r in rows) == 2048
    assert all(len(r.ids) == 4 * r.length for r in rows)


def test_stages_follow_each_other(spark, labelled):
    docs, folder = labelled
    docs.where("doc_id < 500").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    good = {i for i in range(500) if i % 5 and i % 4}
    assert len(ids & good) > 0.98 * len(good) and len(ids - good) < 10
