"""Find benchmark items inside documents, however long the documents are.

Texts are compared by shingles of five words, in lower case and without
punctuation.  An item is in a document if the document holds at least
`threshold` of the item's distinct shingles.

Candidates come from a one-sided MinHash search: an item is stored under the
smallest of its shingles by each of several hash functions.  If a document
holds a share c of the item, each of these shingles is in it with probability
c, whatever else the document holds, so its length does not matter.  Items are
partitioned by size: in each class there are as many functions as keep the
chance of missing an item below `miss`.  Candidates are then verified on all
shingles of item and document.

Items of fewer than five words have no shingle and match nothing, nor do null
or empty texts.  Repeated items or documents are each reported.  Columns other
than doc_id, item_id and text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.llm import bytehash
from lophoc.llm.common import read_table, text_of, text_slices

#: Items are searched for in blocks of at most this many characters, so that what every task holds is bounded.
BLOCK_CHARS = 8_000_000


def _shingles(batch: pa.RecordBatch, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row of each slice, and the hash and row (within the slice) of its shingles."""
    lower = pa.record_batch([pc.utf8_lower(batch.column(1).cast(pa.large_string()))], ["text"])
    for first, _, data, offsets in text_slices(lower, 0, max_bytes):
        hashes, rows, _, _ = bytehash.words(data, offsets)
        yield first, *bytehash.shingles(hashes, rows)


class ItemSearch:
    """A block of items and their MinHash values."""

    def __init__(self, ids: list[int], texts: list[str], threshold: float, miss: float):
        self.ids, self.threshold = np.array(ids, np.int64), threshold
        batch = pa.record_batch([pa.array(ids), pa.array(texts, pa.string())], ["id", "text"])
        found = [(h, first + r) for first, h, r in _shingles(batch)] or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        pairs = np.unique(np.stack([np.concatenate([r for _, r in found]).astype(np.uint64), np.concatenate([h for h, _ in found])]), axis=1)
        self.item, self.shingle = pairs[0].astype(np.int64), pairs[1]
        self.sizes = np.bincount(self.item, minlength=len(ids))
        self.first = np.r_[0, np.cumsum(self.sizes)]
        values, owners = [], []
        for item in np.flatnonzero(self.sizes):
            own, n = self.shingle[self.first[item] : self.first[item + 1]], self.sizes[item]
            # The least share that still counts is a whole number of shingles, so small sizes need fewer functions.
            least = math.ceil(threshold * n - 1e-9) / n
            functions = 1 if least == 1 else math.ceil(math.log(miss) / math.log(1 - least))
            smallest = np.unique([own[np.argmin(bytehash.mix(own ^ np.uint64(0x9E3779B97F4A7C15 * (f + 1) % (1 << 64))))] for f in range(functions)])
            values.append(smallest)
            owners.append(np.full(len(smallest), item))
        self.value = np.concatenate(values) if values else np.zeros(0, np.uint64)
        self.owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(self.value, kind="stable")
        self.value, self.owner = self.value[order], self.owner[order]
        self.maybe = np.zeros(1 << 20, bool)  # by the value's first 20 bits, to pass over most shingles quickly
        self.maybe[self.value >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Row, item id, shared and all distinct shingles of the item."""
        near = self.maybe[hashes >> np.uint64(44)]
        some, of = hashes[near], rows[near]
        lo, hi = np.searchsorted(self.value, some, "left"), np.searchsorted(self.value, some, "right")
        hit = hi > lo
        candidates = {(int(r), int(i)) for r, a, b in zip(of[hit], lo[hit], hi[hit], strict=True) for i in self.owner[a:b]}
        bounds: dict[int, np.ndarray] = {}
        for row, item in sorted(candidates):
            if row not in bounds:
                bounds = {row: hashes[np.searchsorted(rows, row, "left") : np.searchsorted(rows, row, "right")]}
            shared = int(np.isin(self.shingle[self.first[item] : self.first[item + 1]], bounds[row]).sum())
            if shared >= self.threshold * self.sizes[item] - 1e-9:
                yield row, int(self.ids[item]), shared, int(self.sizes[item])


def _search(items, threshold: float, miss: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(*items.value, threshold, miss)
        for batch in batches:
            for first, hashes, rows in _shingles(batch):
                found = list(search.find(hashes, rows))
                if found:
                    row, item, shared, size = map(np.array, zip(*found, strict=True))
                    yield pa.record_batch([batch.column(0).take(pa.array(first + row)), pa.array(item), pa.array(shared), pa.array(size)], ["doc_id", "item_id", "shared", "item_shingles"])

    return run


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, miss: float = 1e-9) -> DataFrame:
    """Pairs of document and item: doc_id, item_id, shared, item_shingles, containment.

    Every document is searched for every item.  Items are read in blocks of bounded size, each sent to all
    tasks; one block is in use at a time, and a benchmark of any size only means more passes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), text_of().alias("text"))
    found, ids, texts, size = None, [], [], 0

    def searched() -> DataFrame:
        block = spark.sparkContext.broadcast((ids, texts))
        out = docs.mapInArrow(_search(block, threshold, miss), "doc_id bigint, item_id bigint, shared bigint, item_shingles bigint")
        return out if found is None else found.unionByName(out)

    for item in items.filter("item_id IS NOT NULL").toLocalIterator():
        if size and size + len(item["text"]) > BLOCK_CHARS:
            found, ids, texts, size = searched(), [], [], 0
        ids.append(item["item_id"])
        texts.append(item["text"])
        size += len(item["text"])
    return searched().withColumn("containment", F.col("shared") / F.col("item_shingles"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and the share of it found."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
