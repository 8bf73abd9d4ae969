"""The pipeline on made-up documents, each planted for one stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COMMON = "the of and to in that was with for his are this have from they which".split()


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(COMMON) + rng.choice(["", "", "s", "ing"]) + str(rng.randint(0, 99)) for _ in range(n))
    clean = [text(200) for _ in range(20)]
    item = text(15)
    near = clean[1].split()
    near[50] = "changed"
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [(100, clean[0].upper()), (101, " ".join(near)), (102, f"{text(20)} {item}"), (103, "?!"), (104, None)]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    path = str(tmp_path)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_was_planted_for_it(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns, name
        left.append({r.doc_id for r in docs.collect()})
    dropped = [before - after for before, after in zip(left, left[1:])]
    assert dropped == [{103, 104}, {0}, {101}, {102}]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == left[-1]


def test_empty_documents_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
