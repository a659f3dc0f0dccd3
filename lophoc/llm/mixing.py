"""Mix sources to target weights, repeating no source more than a given number of times.

Capped water-filling: the wanted total is shared by weight; a source that
would need more than `max_epochs` passes is clamped there, and the rest is
shared again among the others until none is above its cap.  Each round is one
aggregation over the sources that returns a single row.

A source's share is then taken as whole passes over all its documents plus a
fraction: documents follow one another in a seeded order until the words still
wanted are reached, and the last of them gives only its first words.

Null text has no words; a null source is a source of its own.  Repeated rows
are counted as often as they occur.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lophoc.llm.common import read_table, text_of, written
from lophoc.operators.ordering import global_position

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source are put in order within so many parts.
PARTS = 1024


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add `target` to sources (source, source_size, weight); weights are positive."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = (cap <= F.col("weight") * F.lit(level)) if clamped >= 0 else F.lit(False)
        used, weight, n = sources.agg(
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)), F.count_if(above)
        ).first()
        if n == clamped or not weight:
            break
        level, clamped = max(0.0, total - used) / weight, n
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if weight else cap)


def mix(docs: DataFrame, weights: DataFrame, ratio: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """Per row of docs (doc_id, source, size): source_size, target of its source, and taken, the words the mix takes.

    weights: source and weight, one row per source of docs.  The mix has `ratio` times all words.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = sizes["source"].eqNullSafe(weights["source"])
    sources = written(sizes.join(weights, same).select(sizes["source"], "source_size", F.col("weight").cast("double").alias("weight")), "source-sizes")
    total = ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = water_fill(sources, total, max_epochs).drop("weight")

    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = docs.withColumns({"order": order, "part": F.pmod(F.shiftright(order, 20), F.lit(PARTS))})
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("before_part"))
    placed = placed.join(parts, placed["source"].eqNullSafe(parts["of"]) & (placed["part"] == parts["in"])).drop("of", "in")
    placed = placed.join(sources.withColumnRenamed("source", "of"), placed["source"].eqNullSafe(F.col("of"))).drop("of")

    inside = Window.partitionBy("source", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before_row = F.col("before_part") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    wanted = F.round(F.col("target") - passes * F.col("source_size")).cast("bigint")
    part_taken = F.greatest(F.lit(0), F.least(F.col("size"), wanted - before_row))
    return placed.withColumn("taken", (passes * F.col("size") + part_taken).cast("bigint")).drop("order", "part", "before_part")


def repeating_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn."""
    sources = docs.select("source").distinct()
    ranked = global_position(sources, [F.col("source").asc_nulls_last()])
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    return ranked.select("source", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"))


def sized(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(text_of()).alias("size"))


def take(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows of docs as often as taken (doc_id, taken) says in words; a last part gives the first words of its text.

    A document is repeated in rows of its own, with n_chars (where docs has it) brought up to date.
    """
    taken = taken.groupBy("doc_id").agg(F.max("taken").alias("_taken"))
    words = F.greatest(word_count(text_of()), F.lit(1))
    rows = docs.join(taken.filter("_taken > 0"), "doc_id").withColumn("_words", words)
    rows = rows.withColumn("_left", F.explode(F.sequence(F.col("_taken"), F.lit(1), -F.col("_words"))))
    start = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("_left").cast("string"), F.lit("}+"))
    rows = rows.withColumn("text", F.when(F.col("_left") >= F.col("_words"), F.col("text")).otherwise(F.call_function("regexp_extract", "text", start, F.lit(0))))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to 150 % of their words, with weights 5, 2, 1 in turn and two passes at most."""
    docs = written(sized(read_table(spark, folder, "documents")), "document-sizes")
    out = mix(docs, repeating_weights(docs, (5.0, 2.0, 1.0)), ratio=1.5, max_epochs=2.0)
    return out.select("doc_id", "size", "source_size", "target", "taken")
