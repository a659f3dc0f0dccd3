"""Group near-duplicate documents by weighted similarity of word shingles.

A document is the bag of its shingles of five words (in lower case, without
punctuation), each weighted by how often it occurs; two documents are linked
if the weighted Jaccard similarity of their bags is at least the threshold,
and groups are the connected components of the links.

Signatures come from darts: every shingle throws a Poisson stream of hashed
darts, in order of rank, at its weight's axis; those that land under its weight
count, each belongs to one coordinate, and the earliest dart of a coordinate is
the signature's value there.  Two documents share a value with a probability
equal to their similarity, and a document needs about as many darts as the
signature has coordinates, however long it is.

Documents that share a band of values are compared.  In small buckets that is
done pair by pair; pairs whose signatures leave doubt are decided by their full
shingle bags.  Large buckets that share documents make up a crowd, whose full
bags are compared in blocks: first within pieces of the crowd, which links most
of it, then everything outside its largest group with the whole crowd.  Only
pairs that are already in one group are never compared.

Null text counts as empty.  Equal texts are always one group, also empty ones;
a text under five words has one shingle of all its words.  Rows without doc_id
are left out; a repeated row is returned as often as it occurs.  Columns other
than doc_id and text are ignored.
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
from lophoc.llm.common import dealt_anew, read_table, text_of, text_slices, written
from lophoc.llm.components import components

BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS
#: Buckets up to this size are compared pair by pair.
SMALL = 12
#: Documents and bytes of shingle bags in a piece of a crowd, on average.
PIECE, PIECE_BYTES = 256, 1 << 21
#: Signatures agree with the true similarity to within this margin, but for about one pair in 10,000.
MARGIN = 0.13
SLOTS = 1 << 21

_U = np.uint64


def _bags(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row and how often each occurs."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][: len(rows)])
    return hashes[first], rows[first], np.diff(np.r_[first, len(rows)])


def dart_signatures(elements: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int, coordinates: int) -> np.ndarray:
    """Weighted MinHash signatures (n_rows x coordinates, 32 bits each); rows without elements get zeros."""
    best = np.full(n_rows * coordinates, np.iinfo(_U).max, _U)
    total = np.bincount(rows, weights, n_rows)
    reach = np.divide(coordinates * (math.log(coordinates) + 3), total, out=np.zeros(n_rows), where=total > 0)
    todo = total > 0
    while todo.any():
        low, width = 0.0, 1.0  # darts are thrown at parts of the weight axis: 0-1, 1-2, 2-4, 4-8, ...
        while True:
            some = np.flatnonzero(todo[rows] & (weights > low))
            if not len(some):
                break
            state, row, weight = bytehash.mix(elements[some] ^ bytehash.mix(np.array([int(low) + 1], _U))), rows[some], weights[some]
            rank = np.zeros(len(some))
            while len(state):
                state = bytehash.mix(state + _U(bytehash.BASE))
                rank = rank - np.log1p(-(state >> _U(11)).astype(float) * 2.0**-53) / width
                near = rank < reach[row]
                state, row, weight, rank = state[near], row[near], weight[near], rank[near]
                other = bytehash.mix(state ^ _U(0xA5A5A5A5A5A5A5A5))
                under = low + (other >> _U(40)).astype(float) * 2.0**-24 * width < weight
                value = (rank[under].astype(np.float32).view(np.uint32).astype(_U) << _U(32)) | (other[under] & _U(0xFFFFFFFF))
                np.minimum.at(best, row[under] * coordinates + (other[under] % _U(coordinates)).astype(np.int64), value)
            low, width = low + width, max(1.0, low + width)
        todo &= (best.reshape(n_rows, -1) == np.iinfo(_U).max).any(1)  # a coordinate without a dart: throw further
        reach[todo] *= 2
    best[best == np.iinfo(_U).max] = 0
    return (best & _U(0xFFFFFFFF)).astype(np.uint32).reshape(n_rows, -1)


def _shingle_bags(batch: pa.RecordBatch, column: int, max_bytes: int = 1 << 19):
    """First and last row of each slice with the distinct shingles, rows and counts in it."""
    lower = pa.record_batch([pc.utf8_lower(batch.column(column).cast(pa.large_string()))], ["text"])
    for first, last, data, offsets in text_slices(lower, 0, max_bytes):
        hashes, rows, _, _ = bytehash.words(data, offsets)
        yield first, last, *_bags(*bytehash.shingles(hashes, rows, short=True))


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, elements, rows, counts in _shingle_bags(batch, 1):
            n = last - first
            values = dart_signatures(elements, rows, counts.astype(float), n, COORDINATES)
            band = np.full((n, BANDS), 1, _U)
            for i in range(ROWS):
                band = bytehash.mix(band * _U(bytehash.BASE) + values[:, i * BANDS : (i + 1) * BANDS])
            band = bytehash.mix(band + np.arange(BANDS, dtype=_U))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * BANDS, BANDS, np.int32)), pa.array(band.ravel().view(np.int64)))
            short = values.astype(np.uint16)
            part = batch.slice(first, n)
            yield pa.record_batch([part.column(0), part.column(2), bands, pa.array([row.tobytes() for row in short], pa.binary())], ["doc_id", "text_key", "bands", "signature"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of equal signature values of each pair."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, COORDINATES) for i in (2, 3))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array((a == b).mean(1))], ["a", "b", "share"])


def _bag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, elements, rows, counts in _shingle_bags(batch, 1):
            cuts = np.searchsorted(rows, np.arange(last - first + 1))
            # Copies of a shingle in one text are numbered, which makes the bag a set.
            each = np.repeat(elements, counts) + np.concatenate([np.arange(c) for c in counts] or [np.zeros(0, int)]).astype(_U)
            ends = np.r_[0, np.cumsum(counts)][cuts]
            bags = [np.sort((bytehash.mix(each[a:b]) >> _U(32)).astype(np.uint32)).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(bags, pa.binary())], ["doc_id", "bag"])


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            shares.append(shared / max(1, len(both) - shared))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(shares, pa.float64())], ["a", "b", "share"])


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with `column` of either document."""
    left = table.select(F.col("doc_id").alias("a"), F.col(column).alias("of_a"))
    right = table.select(F.col("doc_id").alias("b"), F.col(column).alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")


def _bags_of(asked: DataFrame, texts: DataFrame) -> DataFrame:
    """Shingle bags (doc_id, bag) of at least the documents asked for."""
    # Texts are picked by a hash of their id, of which there are SLOTS at most, so that no text is shuffled; a few too many do no harm.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    picked = texts.withColumn("slot", slot).join(F.broadcast(asked.select(slot).distinct()), "slot", "left_semi").select("doc_id", "text")
    return written(picked.mapInArrow(_bag_rows, "doc_id bigint, bag binary"), "shingle-bags").dropDuplicates(["doc_id"])


def _decided(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) that are similar enough."""
    shares = written(_with_both(pairs, signatures, "signature").mapInArrow(_agreement, "a bigint, b bigint, share double"), "signature-shares")
    clear = shares.filter(F.col("share") >= threshold + MARGIN).select("a", "b")
    doubt = shares.filter(F.abs(F.col("share") - threshold) < MARGIN).select("a", "b")
    bags = _bags_of(doubt.select(F.explode(F.array("a", "b")).alias("doc_id")), texts)
    exact = _with_both(doubt, bags, "bag").mapInArrow(_similarity, "a bigint, b bigint, share double")
    return clear.unionByName(exact.filter(F.col("share") >= threshold - 1e-9).select("a", "b"))


def similar_bags(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each bag on the left is similar to each on the right."""
    sizes = [np.array([len(bag) for bag in bags]) for bags in (left, right)]
    values = [np.concatenate(bags) for bags in (left, right)]
    common = np.intersect1d(*values)
    cells = []
    for value, size in zip(values, sizes, strict=True):
        row, column = np.repeat(np.arange(len(size)), size), np.searchsorted(common, value)
        known = column < len(common)
        known[known] = common[column[known]] == value[known]
        order = np.argsort(column[known], kind="stable")
        cells.append((row[known][order], column[known][order]))
    shared, width = np.zeros((len(left), len(right)), np.float32), 1 << 13
    for start in range(0, len(common), width):
        sides = []
        for (row, column), size in zip(cells, sizes, strict=True):
            first, last = np.searchsorted(column, (start, start + width))
            side = np.zeros((len(size), width), np.float32)
            side[row[first:last], column[first:last] - start] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared >= (threshold - 1e-9) * (sizes[0][:, None] + sizes[1] - shared.astype(float))


def _block_links(threshold: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, bags = [], []
                for side in (0, 1):
                    docs = batch.column(side)[row].values
                    ids.append(docs.field("doc_id").to_numpy())
                    bags.append([np.frombuffer(bag.as_buffer(), np.uint32) for bag in docs.field("bag")])
                similar, both = similar_bags(*bags, threshold), np.concatenate(ids)
                # Every document takes over the least number among those it is similar to, until nothing changes.
                left, right = np.split(np.arange(len(both)), [len(ids[0])])
                while True:
                    right = np.minimum(right, np.where(similar, left[:, None], len(both)).min(0))
                    least = np.minimum(left, np.where(similar, right, len(both)).min(1))
                    if (least == left).all():
                        break
                    left = least
                yield pa.record_batch([pa.array(both), pa.array(both[np.r_[left, right]])], ["a", "b"])

    return links


def _pieces(crowds: DataFrame, deals: int) -> DataFrame:
    """Documents (doc_id, bag, crowd) packed into the pieces of their crowd, as often as they are dealt out."""
    count = F.ceil(F.greatest(F.count("*") / PIECE, F.sum(F.length("bag")) / PIECE_BYTES, F.lit(1.0)))
    dealt = crowds.join(dealt_anew(crowds.groupBy("crowd").agg(count.alias("pieces"))), "crowd")
    piece = F.explode(F.array(*[F.pmod(F.xxhash64(F.lit(i), "doc_id"), F.col("pieces")) + i * F.col("pieces") for i in range(deals)]))
    dealt = dealt.withColumn("piece", piece).filter("pieces > 1 OR piece = 0")
    # One key of all three has the pieces shuffled apart; by its columns, they would stay in the one task of their crowd.
    packed = dealt.groupBy(F.struct("crowd", "pieces", "piece").alias("key")).agg(F.collect_list(F.struct("doc_id", "bag")).alias("docs"))
    return packed.select("key.*", "docs")


def _crowd_links(large: DataFrame, found: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that, with those found before, join all similar documents of large buckets (doc_id, bucket)."""
    firsts = large.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    crowds = components(large.join(dealt_anew(firsts), "bucket").select(F.col("doc_id").alias("a"), "b"))
    crowds = crowds.select(F.explode(F.array("node", "component")).alias("doc_id"), F.col("component").alias("crowd")).distinct()
    crowds = written(_bags_of(crowds, texts).join(crowds, "doc_id"), "crowds")

    # Dealt out twice, pieces overlap, so that groups grow together across them.
    pieces = written(_pieces(crowds, 2), "crowd-pieces")
    schema = "a bigint, b bigint"
    within = pieces.select("docs", F.col("docs").alias("others")).mapInArrow(_block_links(threshold), schema)
    within = written(within.filter("a <> b").distinct(), "crowd-links")

    whole = pieces.filter("pieces > 1 AND piece < pieces")
    if whole.isEmpty():
        return within
    several = crowds.join(whole.select("crowd").distinct(), "crowd", "left_semi")
    groups = components(found.unionByName(within)).withColumnRenamed("node", "doc_id")
    grouped = several.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    counts = grouped.groupBy("crowd", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("crowd").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    rest = grouped.join(dealt_anew(largest), "crowd").filter("component <> largest").select("doc_id", "bag", "crowd")
    rest = _pieces(rest, 1).select("crowd", F.col("docs").alias("others"))
    rest = rest.join(whole.groupBy("crowd").agg(F.max("pieces").alias("pieces")), "crowd")
    rest = rest.select("crowd", "others", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)).alias("piece"))
    across = rest.join(whole, ["crowd", "piece"]).select("docs", "others").mapInArrow(_block_links(threshold), schema)
    return within.unionByName(written(across.filter("a <> b").distinct(), "crowd-links"))


def similar_groups(signatures: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Groups (node, component) of similar documents of signatures (doc_id, bands, signature)."""
    members = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    placed = written(members.join(dealt_anew(buckets), "bucket"), "buckets")
    small = placed.filter(F.col("n") <= SMALL).groupBy("bucket").agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
    small = small.select("ids", F.posexplode("ids").alias("i", "a")).select("a", F.explode(F.slice("ids", F.col("i") + 2, SMALL)).alias("b"))
    links = written(_decided(small.distinct(), signatures, texts, threshold), "similar-pairs")
    large = placed.filter(F.col("n") > SMALL)
    if not large.isEmpty():
        links = links.unionByName(_crowd_links(large, links, texts, threshold))
    return components(links)


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document: doc_id and class_id, the smallest doc_id of its group of near duplicates."""
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))
    keyed = texts.withColumn("text_key", F.concat(F.xxhash64("text").cast("string"), F.lit(":"), F.xxhash64(F.lit(1), "text").cast("string")))
    rows = written(keyed.mapInArrow(_signature_rows, "doc_id bigint, text_key string, bands array<bigint>, signature binary"), "signatures")

    # Equal texts are one document from here on: the first of them.
    firsts = rows.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    copies = written(rows.select("doc_id", "text_key").join(dealt_anew(firsts), "text_key").select("doc_id", "first_id"), "equal-texts")
    distinct = rows.join(copies.filter("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    distinct = written(distinct.select("doc_id", "bands", "signature"), "distinct-signatures")

    groups = similar_groups(distinct, texts, threshold)
    out = copies.join(groups, copies["first_id"] == groups["node"], "left")
    return out.select("doc_id", F.coalesce("component", "first_id").alias("class_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to; kept marks the one that stays."""
    out = group_near_duplicates(read_table(spark, folder, "documents"))
    return out.withColumn("kept", F.col("doc_id") == F.col("class_id"))
