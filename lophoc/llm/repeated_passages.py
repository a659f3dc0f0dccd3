"""Remove long passages that stand anywhere else in the corpus.

A byte goes if some string of `length` bytes covering it also starts at
another place, in the same document or another.  Overlaps count, and strings
are judged on the input, not on what is left of it.

Sorting every suffix of the corpus would move each byte many times over, so
only suffixes at content-defined places are compared.  Every string of
`length` bytes has an anchor: of the short stretches inside it, the one whose
hash is smallest.  Equal strings have equal anchors, so a string can only
repeat among those with the same anchor.  Neighbouring strings mostly share an
anchor and are first compared as one stretch; only where stretches with one
anchor differ are their strings compared one by one.  Prefix sums of a
polynomial hash give the hash of any stretch at once, and strings count as
equal only if both the anchor's and the string's 64-bit hashes agree.

Null text counts as empty and nothing is removed from texts under `length`
bytes.  A repeated row counts as another place.  Columns other than doc_id and
text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.llm import bytehash
from lophoc.llm.common import dealt_anew, read_table, text_of, text_slices, written

ANCHOR_BYTES = 96
#: Anchors with more differing surroundings than this are compared by a shuffle instead of inside one task.
LOCAL_MEMBERS = 512


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of strings with one anchor: row, anchor hash, stretch hash, first start, start after the last."""
    n_short, n_starts = len(data) - ANCHOR_BYTES + 1, len(data) - length + 1
    prefix = bytehash.prefix_sums(data)
    at = np.arange(n_short)
    hashes = bytehash.stretch_hashes(prefix, at, at + ANCHOR_BYTES)
    # Smallest hash first and, among equal ones, the last place; both depend on the string's content alone.
    low = np.uint64((1 << 28) - 1)
    ranked = (hashes & ~low) | (low - at.astype(np.uint64))
    width = length - ANCHOR_BYTES + 1
    blocks = np.concatenate([ranked, np.full(-n_short % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    to_right = np.minimum.accumulate(blocks, 1).ravel()
    to_left = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (low - (np.minimum(to_left[:n_starts], to_right[width - 1 : width - 1 + n_starts]) & low)).astype(np.int64)

    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n_starts]
    inside = np.arange(n_starts) + length <= offsets[row + 1]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])])
    after = np.r_[first[1:], n_starts]
    first, after = first[inside[first]], after[inside[first]]
    stretch = bytehash.stretch_hashes(prefix, first, after - 1 + length)
    return row[first], hashes[anchor[first]], stretch, first, after


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, _, data, offsets in text_slices(batch, 1, 1 << 19):
                if len(data) < length:
                    continue
                row, anchor, stretch, first, after = _anchors(data, offsets, length)
                yield pa.record_batch(
                    [pa.array(keys[begin + row]), _signed(anchor), _signed(stretch), pa.array((first - offsets[row]).astype(np.int32)), pa.array((after - offsets[row]).astype(np.int32))],
                    ["key", "anchor", "stretch", "first", "after"],
                )

    return run


def _cut_out(length: int):
    """The bytes of every asked stretch of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch.column(0), batch.column(1), strict=True):
                raw, asked = text.as_py().encode(), asked.values
                first, after = asked.field("first").to_numpy(), asked.field("after").to_numpy()
                yield pa.record_batch(
                    [asked.field("key"), asked.field("anchor"), asked.field("members"), asked.field("first"), pa.array([raw[a : b - 1 + length] for a, b in zip(first, after, strict=True)], pa.binary())],
                    ["key", "anchor", "members", "first", "bytes"],
                )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in run(batches):
            waiting.append(batch)
            if len(waiting) >= 1000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting = []
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return packed


def _strings(table: pa.Table, length: int):
    """Row, start in the text and hash (with the anchor's) of every string in a table of cut-out stretches."""
    raw = table.column("bytes").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    counts = np.diff(offsets) - length + 1
    row = np.repeat(np.arange(len(raw)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[row] + inside
    hashes = bytehash.stretch_hashes(bytehash.prefix_sums(data), start, start + length)
    anchor = table.column("anchor").to_numpy().view(np.uint64)[row]
    return row, table.column("first").to_numpy()[row] + inside, hashes, anchor


def _compare_inside(length: int):
    """Rows come sorted by anchor; those of one anchor are compared with one another."""
    def repeated(table: pa.Table) -> pa.RecordBatch:
        row, start, hashes, anchor = _strings(table, length)
        order = np.lexsort((hashes, anchor))
        same = (hashes[order][1:] == hashes[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
        twice = np.zeros(len(row), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        row, start = row[twice], start[twice]
        new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][: len(row)]
        begins = np.flatnonzero(new)
        ends = np.r_[begins[1:], len(row)][: len(begins)] - 1
        return pa.record_batch(
            [pa.array(table.column("key").to_numpy()[row[begins]]), pa.array(start[begins].astype(np.int32)), pa.array((start[ends] + 1).astype(np.int32))], ["key", "first", "after"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = pa.Table.from_batches([batch.slice(at, 2000)])
                held = pa.concat_tables([held, part]) if held is not None else part
                anchors = held.column("anchor").to_numpy()
                complete = int(np.searchsorted(anchors, anchors[-1], "left"))  # the last anchor's rows may go on
                if complete:
                    yield repeated(held.slice(0, complete).combine_chunks())
                    held = held.slice(complete)
        if held is not None and held.num_rows:
            yield repeated(held.combine_chunks())

    return run


def _string_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                table = pa.Table.from_batches([batch.slice(at, 2000)]).combine_chunks()
                row, start, hashes, anchor = _strings(table, length)
                yield pa.record_batch([pa.array(table.column("key").to_numpy()[row]), _signed(anchor), _signed(hashes), pa.array(start.astype(np.int32))], ["key", "anchor", "string", "first"])

    return run


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of starts (first, after) of strings that stand elsewhere too, per key; texts has key and text."""
    anchors = written(texts.mapInArrow(_anchor_rows(length), "key bigint, anchor bigint, stretch bigint, first int, after int"), "passage-anchors")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("differ")).filter("n > 1").drop("n")
    shared = written(anchors.join(dealt_anew(shared), "anchor"), "shared-anchors")
    runs = shared.filter("NOT differ").select("key", "first", "after")

    # Anchors with unlike surroundings: a stretch repeats as a whole, or its strings are compared one by one.
    unlike = shared.filter("differ")
    stretches = written(unlike.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "after")).alias("place")), "unlike-stretches")
    whole = stretches.filter("n > 1").select("anchor", "stretch")
    runs = runs.unionByName(unlike.join(whole, ["anchor", "stretch"]).select("key", "first", "after"))

    undecided = stretches.groupBy("anchor").agg(F.count("*").alias("members"), F.min("n").alias("fewest")).filter("fewest = 1").drop("fewest")
    asked = stretches.join(undecided, "anchor").select("place.key", F.struct("place.key", "anchor", "members", "place.first", "place.after").alias("one"))
    asked = asked.groupBy("key").agg(F.collect_list("one").alias("asked"))  # of one text each, so bounded by its length
    cut = written(
        texts.join(asked, "key").select("text", "asked").mapInArrow(_cut_out(length), "key bigint, anchor bigint, members bigint, first int, bytes binary"), "cut-stretches"
    )
    few = cut.filter(F.col("members") <= LOCAL_MEMBERS)
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = few.repartition(n, "anchor").sortWithinPartitions("anchor").mapInArrow(_compare_inside(length), "key bigint, first int, after int")
    strings = cut.filter(F.col("members") > LOCAL_MEMBERS).mapInArrow(_string_rows(length), "key bigint, anchor bigint, string bigint, first int")
    twice = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    many = strings.join(dealt_anew(twice), ["anchor", "string"]).select("key", "first", (F.col("first") + 1).alias("after"))
    return runs.unionByName(few).unionByName(many)


def _without(length: int):
    def keep(raw: bytes, runs: list | None) -> tuple[int, int, bytes]:
        kept, at, spans, removed = [], 0, 0, 0
        end = -1
        for first, after in sorted((r["first"], r["after"]) for r in runs or ()):
            if first > end:  # adjoining runs are one
                spans += 1
                kept.append(raw[at:first])
                end = first
            stop = max(end, after - 1 + length)
            removed += stop - end
            at = end = stop
        return removed, spans, b"".join([*kept, raw[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, _, _ in text_slices(batch, 1, 1 << 23):
                part = batch.slice(begin, end - begin)
                texts = part.column(1).cast(pa.large_binary())
                out = [keep(text.as_py(), runs.as_py()) for text, runs in zip(texts, part.column(2), strict=True)]
                removed, spans, kept = zip(*out, strict=True)
                yield pa.record_batch(
                    [part.column(0), pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the bytes that stay."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(texts.select("key", "text"), length)
    runs = runs.groupBy("key").agg(F.collect_list(F.struct("first", "after")).alias("runs"))
    return texts.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _without(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What passages of 400 repeated bytes take from each document, with a digest of the bytes that stay."""
    out = remove_repeated_passages(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
