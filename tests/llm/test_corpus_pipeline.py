"""Every stage of the corpus pipeline, and all of them together, on small tables with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, english, odd_texts


@pytest.fixture(scope="module")
def item():
    return english(900, 40)


@pytest.fixture()
def tables(spark, scratch_dir, item):
    """A folder with a benchmark of one item and one without text."""
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def _rows(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", 7, 8, 9) for i, text in rows], SCHEMA)


def _kept(stage, spark, docs, tables):
    result = stage(spark, docs, tables)
    assert result.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in result.collect())


def test_good_texts_stay_with_their_repeats(spark, tables):
    good = english(1, 200)
    rows = [(1, good), (1, good), (None, good), (2, None), (3, ""), (4, "too short"), (5, "again and again " * 90)]
    assert _kept(corpus_pipeline.keep_good_texts, spark, _rows(spark, rows), tables) == {(1, good): 2, (None, good): 1}


def test_one_of_each_group_stays_and_no_other_text_is_lost(spark, tables):
    a, b, c, d = (english(i, 120) for i in range(4))
    rows = [(1, a), (1, a), (1, b), (2, a + " more"), (3, c), (None, d), (None, d), (None, a), (4, None), (5, ""), (6, None)]
    kept = _kept(corpus_pipeline.keep_one_of_each_group, spark, _rows(spark, rows), tables)
    texts = Counter(text for _, text in kept.elements())
    assert texts[b] == texts[c] == texts[d] == 1 and texts[None] == 2 and texts[""] == 1
    assert texts[a] + texts[a + " more"] == 1 and kept.total() == 7
    unique = _rows(spark, [(3, a), (2, a), (7, b)])
    assert _kept(corpus_pipeline.keep_one_of_each_group, spark, unique, tables) == {(2, a): 1, (7, b): 1}


def test_only_rows_with_a_benchmark_item_go(spark, tables, item):
    leak, clean = f"{english(5, 50)} {item} {english(6, 50)}", english(7, 100)
    rows = [(1, leak), (1, clean), (1, clean), (None, leak), (None, clean), (2, None), (3, "")]
    assert _kept(corpus_pipeline.drop_benchmark_leaks, spark, _rows(spark, rows), tables) == {
        (1, clean): 2, (None, clean): 1, (2, None): 1, (3, ""): 1}


def test_personal_data_goes_and_lengths_are_right(spark, tables):
    # A made-up address.
    rows = [(1, "write to a.b@mail.example.com"), (1, "plain"), (2, None)]
    result = corpus_pipeline.replace_personal_data(spark, _rows(spark, rows), tables).collect()
    assert all("a.b@mail" not in (r.text or "") and r.n_chars == (None if r.text is None else len(r.text)) for r in result)
    assert sorted(str(r.text) for r in result)[:2] == ["None", "plain"]


def test_all_stages_together(spark, tables, item):
    good = [english(100 + i, 150 + i) for i in range(30)]
    texts = [*odd_texts(), *good, good[3], good[4] + " end", f"{good[5][:400]} {item}"]
    docs = _rows(spark, enumerate(texts))
    docs.write.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables).collect()
    first = len(odd_texts())
    assert {r.doc_id for r in packed} == set(range(first, first + 30))
    used = Counter()
    for r in packed:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 1024


def test_empty_tables_pass_every_stage(spark, tables):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
