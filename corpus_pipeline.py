"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
before the next stage reads it: a failed run can go on from the last one.  All
but the last return the columns of docs.  Rows without doc_id cannot be referred
to and leave at the second stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lophoc.llm.benchmark_leaks import find_items
from lophoc.llm.common import read_table, written
from lophoc.llm.mixing import mix, repeating_weights, sized, take
from lophoc.llm.near_duplicates import group_near_duplicates
from lophoc.llm.token_files import encode_documents
from lophoc.llm.toxicity import train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learnt from the folder's labels does not find toxic."""
    return without_toxic(docs, train(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document."""
    kept = group_near_duplicates(docs).filter("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    leaks = written(find_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 5, 2, 1 in turn, within two passes and 150 % of all words."""
    sizes = written(sized(docs), "document-sizes")
    return take(docs, mix(sizes, repeating_weights(sizes, (5.0, 2.0, 1.0)), ratio=1.5, max_epochs=2.0))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and where each document starts in them."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark-leaks", drop_leaks),
    ("source-mix", mix_sources),
    ("token-files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
