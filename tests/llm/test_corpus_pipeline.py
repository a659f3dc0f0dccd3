"""Every stage of the corpus pipeline on a small folder of odd tables."""

import random

import pytest

import corpus_pipeline
from lophoc.session import new_output_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, slot int, bag string, words bigint"  # the last three clash with names used inside
RUDE = ["grumbold", "snarkle", "vexlout"]


def words(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(3, 7))) for _ in range(n))


def row(i, text, source="web"):
    return (i, text, None, source, None, 1, "b", 2)


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents: toxic ones, copies, benchmark items, nulls, an empty and a very long text, and repeated rows."""
    out = new_output_dir(spark, "pipeline-test")
    toxic = [row(i, f"{words(20, i)} {RUDE[i % 3]} {words(9, 900 + i)}") for i in range(60)]
    clean = [row(i, words(60, i), ["web", "books", None][i % 3]) for i in range(100, 260)]
    item = words(40, 5000)
    odd = [row(300, None), row(301, ""), row(302, words(30_000, 302)), row(303, clean[0][1]), row(304, f"{words(50, 304)} {item} {words(50, 305)}"), clean[1], clean[1], row(None, words(30, 7))]
    spark.createDataFrame(toxic + clean + odd, SCHEMA).repartition(4).write.parquet(f"{out}/documents.parquet")
    labels = [(r[0], 1, int(r[0] < 60)) for r in toxic + clean] + [(None, None, None), (100, None, None), (9999, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "x")], "item_id bigint, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert docs.columns == columns
        ids[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    clean = set(range(100, 260))
    assert set(ids["toxicity"]) == clean | {300, 301, 302, 303, 304, None}
    kept = [i for i in ids["near-duplicates"] if i not in (300, 301)]  # null and empty texts are alike
    assert sorted(kept) == sorted(clean | {302, 304}) and len(ids["near-duplicates"]) > len(kept)
    assert set(ids["near-duplicates"]) - set(ids["benchmark-leaks"]) == {304}
    assert set(ids["source-mix"]) <= set(ids["benchmark-leaks"])
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == len(ids["source-mix"]) and all(r["n_tokens"] > 0 for r in tokens)


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
