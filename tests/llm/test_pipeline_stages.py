"""The stages that turn documents into a training mix, on made-up rows and chained."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tablewright.llm.decontamination import drop_leaks, find_leaks
from tablewright.llm.near_duplicates import keep_one_of_each
from tablewright.llm.source_mixing import mix_documents
from tablewright.llm.suffix_dedup import cut_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cuts string, copy int, id int"


def made_text(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, shared passages, missing values and columns whose names clash."""
    near = made_text(1, 200)
    texts = [made_text(0), made_text(0), near, near.replace(" ", "  ", 1) + " end", made_text(2), None, "", " \n\t"]
    texts += [made_text(3)[:200] + " " + made_text(4), made_text(3)[:200] + "\n", made_text(5) + " " + made_text(3)[:200]]
    rows = [(k, t, "xx", "s" if k % 2 else None, len(t or ""), "kept", 7, 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, made_text(6), None, None, None, None, None, None)] * 2, SCHEMA)


def ids(table) -> list:
    return sorted((r.doc_id for r in table.collect()), key=lambda i: (i is None, i))


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [0, 2, 4, 5, 6, 7, 8, 9, 10, None, None]


def test_repeated_passages_are_cut_out(spark, docs):
    before = {r.doc_id: r for r in docs.where("doc_id is not null").collect()}
    got = cut_repeats(spark, docs.where("doc_id is not null"), "")
    after = {r.doc_id: r for r in got.collect()}
    assert got.columns == docs.columns
    assert set(before) - set(after) == {1, 9}  # a copy, and one of which only a line break is left
    assert after[10].text.strip() == made_text(5) and after[10].n_chars == len(after[10].text)
    for k in (0, 2, 4, 5, 6, 7, 8):
        assert after[k] == before[k]


def test_documents_with_benchmark_items_go(spark, docs, scratch):
    # The second item is a single common word, which is no evidence.
    items = spark.createDataFrame([(1, made_text(2)[20:300]), (2, made_text(0).split(" ")[0]), (3, None)], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    assert ids(find_leaks(docs, items)) == [4]
    assert ids(drop_leaks(spark, docs, scratch)) == [0, 1, 2, 3, 5, 6, 7, 8, 9, 10, None, None]


def test_mixed_documents_keep_their_columns(spark, docs):
    got = mix_documents(spark, docs, "")
    assert got.columns == [*docs.columns, "copy_"]
    rows = got.collect()
    assert all(r.copy == 7 and r.copy_ in (1, 2) for r in rows)
    assert {r.doc_id for r in rows} <= {0, 1, 2, 3, 4, 8, 9, 10}


def test_the_whole_pipeline(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = corpus_pipeline.run(spark, sf0001)
    assert got.columns == [*documents.columns, "copy"]
    assert 0 < got.select("doc_id").distinct().count() < documents.count()
    assert got.join(documents, "doc_id", "left_anti").isEmpty()


def test_every_stage_takes_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
