"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both token sequences spell the same bytes.  Places where a token of each ends cut
a text into groups; tokens that overlap are linked.  How often two ids are linked
in the whole corpus tells which token of one vocabulary best stands for one of
the other.

The counts are held densely.  A first pass over the texts encodes them and finds
the distinct linked pairs of ids.  A minimal perfect hash gives each pair a number
below the number of pairs, so that a vector without gaps can count them; the pairs
are stored in the same order to verify what is looked up.  Every task counts into
such a vector, and the vectors are summed in a tree.  A second pass aligns the
texts again and looks their links up in the sums.  Pairs are handled in blocks of
BLOCK_PAIRS, which bounds what a task holds; the two vocabularies bound how many
blocks there can be, however large the corpus.

A null or empty text has no tokens, nor has one that either tokenizer cannot
spell exactly, byte for byte, after a leading space.  The strings of special
tokens are ordinary text.  Each row is handled for itself, repeated rows too, and
adds to the counts; an empty table gives no rows.  Columns other than doc_id and
text are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.llm import bytehash
from lophoc.llm.common import read_table, text_of, text_slices, written

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_PAIRS = 1 << 24
CHUNK = 1 << 16
#: Vectors that one step of the tree sums to one.
FAN_IN = 32


class Vocabularies:
    """A byte-level vocabulary given as ranks, and a vocabulary of pieces; ids are joined to pairs as first * pieces + second."""

    def __init__(self, ranks_path: str, pieces_path: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bytes = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        first = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            first[rank] = token
        second = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(len(self.pieces))))
        ]
        self.spelt = [np.array(tokens, object) for tokens in (first, second)]
        self.lengths = [np.array([len(t) for t in tokens], np.int64) for tokens in (first, second)]
        # Ids as text, each with the two marks that can follow.
        self.written = np.array([f"{i}{mark}" for tokens, marks in ((first, ",|"), (second, ",;")) for mark in marks for i in range(len(tokens))], object)

    def encode(self, texts: list[str]) -> list[list[np.ndarray]]:
        """Ids of every text in both vocabularies, none where a vocabulary cannot spell it."""
        nothing = np.zeros(0, np.int64)
        both = [[self.bytes.encode_to_numpy(" " + t, disallowed_special=()) for t in texts], [np.array(ids, np.int64) for ids in self.pieces.encode(texts, num_threads=1)]]
        for i, text in enumerate(texts):
            wanted = (" " + text).encode()
            if not text or any(b"".join(spelt[ids[i]]) != wanted for spelt, ids in zip(self.spelt, both, strict=True)):
                both[0][i] = both[1][i] = nothing
        return both


@lru_cache(maxsize=1)
def _vocabularies(ranks_path: str, pieces_path: str) -> Vocabularies:
    return Vocabularies(ranks_path, pieces_path)


class Alignment:
    """Token ids of several texts on end, in both vocabularies, with the byte at which each token ends."""

    def __init__(self, ids: tuple[np.ndarray, np.ndarray], lengths: list[np.ndarray]):
        self.ids = ids
        self.ends = [np.cumsum(n[i]) for i, n in zip(ids, lengths, strict=True)]

    def groups(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Where groups end, and the group of each token."""
        first, second = self.ends
        at = np.minimum(np.searchsorted(second, first), max(0, len(second) - 1))
        shared = first[second[at] == first] if len(second) else first[:0]
        return shared, [np.searchsorted(shared, ends) for ends in self.ends]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte at which each overlap of two tokens ends, and the ids of the two."""
        ends = np.sort(np.concatenate(self.ends), kind="stable")
        ends = ends[np.r_[True, ends[1:] != ends[:-1]]] if len(ends) else ends
        first, second = (ids[np.searchsorted(own, ends)] for ids, own in zip(self.ids, self.ends, strict=True))
        return ends, first, second


def _encode(ranks_path: str, pieces_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(ranks_path, pieces_path)
        sizes = [len(n) for n in vocabularies.lengths]
        for batch in batches:
            for lo, hi, _, _ in text_slices(batch, 1):
                ids = vocabularies.encode(batch.column(1).slice(lo, hi - lo).to_pylist())
                counts = [np.array([len(i) for i in own], np.int64) for own in ids]
                joined = Alignment(tuple(np.concatenate(own).astype(np.int64) for own in ids), vocabularies.lengths)
                shared, (first, second) = joined.groups()
                # In writing, each group's tokens of one side come before those of the other.
                tokens = np.empty(len(first) + len(second), np.int64)
                tokens[np.arange(len(first)) + np.searchsorted(second, first)] = joined.ids[0] + sizes[0] * np.isin(joined.ends[0], shared)
                tokens[np.arange(len(second)) + np.searchsorted(first, second, "right")] = 2 * sizes[0] + joined.ids[1] + sizes[1] * np.isin(joined.ends[1], shared)
                text, at = vocabularies.written[tokens].tolist(), np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
                digests = [sha256("".join(text[a:b])[:-1].encode()).hexdigest() if a < b else "" for a, b in zip(at, at[1:])]
                last = np.cumsum(counts[0])
                ends = np.r_[0, joined.ends[0]][np.r_[0, last]]  # byte at which each text ends
                groups = np.diff(np.searchsorted(shared, ends, "right"))
                packed = [pa.array([i.astype("<u2" if size <= 1 << 16 else "<u4").tobytes() for i in own], pa.binary()) for own, size in zip(ids, sizes, strict=True)]
                yield pa.record_batch(
                    [batch.column(0).slice(lo, hi - lo), *counts, groups, counts[0] + counts[1] - groups, pa.array(digests), *packed],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b"],
                )

    return run


ENCODED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, a binary, b binary"


def _aligned(batch: pa.RecordBatch, lengths: list[np.ndarray], most: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows of about `most` tokens: first row, row after the last, and row, first and second id of every link."""
    counts = batch.column("n_a").to_numpy()
    before = np.r_[0, np.cumsum(counts)]
    lo = 0
    while lo < len(batch):
        hi = min(len(batch), max(lo + 1, int(np.searchsorted(before, before[lo] + most, "right")) - 1))
        ids = tuple(
            np.frombuffer(b"".join(batch.column(name).slice(lo, hi - lo).to_pylist()), "<u2" if len(n) <= 1 << 16 else "<u4").astype(np.int64)
            for name, n in zip("ab", lengths, strict=True)
        )
        joined = Alignment(ids, lengths)
        ends, first, second = joined.links()
        text_ends = np.r_[0, joined.ends[0]][before[lo + 1 : hi + 1] - before[lo]]
        yield lo, hi, np.searchsorted(text_ends, ends), first, second
        lo = hi


def _distinct_pairs(lengths: list[np.ndarray], most: int = 1 << 22):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, new, size = np.zeros(0, np.int64), [], 0
        for batch in batches:
            for _, _, _, first, second in _aligned(batch, lengths):
                new.append(pd.unique(first * len(lengths[1]) + second))
                size += len(new[-1])
                if size > most:
                    known, new, size = np.unique(np.concatenate([known, *new])), [], 0
                    if len(known) > most:
                        yield pa.record_batch([known], ["pair"])
                        known = known[:0]
        yield pa.record_batch([np.unique(np.concatenate([known, *new]))], ["pair"])

    return run


class PerfectHash:
    """Numbers a fixed set of keys from 0 on without gaps.

    On each level, keys that are alone at their place in a row of bits set it, and the others go on to the next
    level.  A key's number is the count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        numbered, rest = 0, keys
        while len(rest):
            size = 2 * len(rest)
            at = self._place(rest, size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(np.r_[alone, np.zeros(-size % 64, bool)], bitorder="little").view("<u8")
            before = numbered + np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)]
            self.levels.append((bits, before, size))
            numbered, rest = int(before[-1]), rest[~alone[at]]
        self.keys = np.zeros(len(keys), keys.dtype)
        self.keys[self._numbers(keys)] = keys

    def _place(self, keys: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        level = len(self.levels) if level is None else level
        return (bytehash.mix(keys.astype(np.uint64) ^ np.uint64(bytehash.BASE * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (bits, before, size) in enumerate(self.levels):
            at = self._place(keys[rest], size, level)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[found]] = (before[at >> 6] + below)[found]
            rest = rest[~found]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, or -1 for a key that is not in the set."""
        numbers = self._numbers(keys)
        return np.where((numbers >= 0) & (self.keys[numbers] == keys), numbers, -1) if len(self.keys) else numbers


def _count(lengths: list[np.ndarray], shared):
    """One vector of counts per task, cut in chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        counts = np.zeros(ceil(len(pairs.keys) / CHUNK) * CHUNK, np.int64)
        for batch in batches:
            for _, _, _, first, second in _aligned(batch, lengths):
                which, links = pd.factorize(first * len(lengths[1]) + second)
                at, times = pairs.find(links), np.bincount(which, minlength=len(links))
                counts[at[at >= 0]] += times[at >= 0]
        task = TaskContext.get().partitionId()
        for chunk, part in enumerate(counts.reshape(-1, CHUNK)):
            if part.any():
                yield pa.record_batch([pa.array([chunk], pa.int32()), pa.array([task], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["chunk", "lane", "counts"])

    return run


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum neighbouring rows of one chunk and lane."""
    key, total = None, None
    for batch in batches:
        for chunk, lane, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (chunk, lane) != key:
                if key is not None:
                    yield pa.record_batch([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["chunk", "lane", "counts"])
                key, total = (chunk, lane), np.zeros(CHUNK, np.int64)
            total += np.frombuffer(counts, np.int64)
    if key is not None:
        yield pa.record_batch([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["chunk", "lane", "counts"])


COUNTS = "chunk int, lane int, counts binary"


def _tree_sum(vectors: DataFrame, tasks: int) -> DataFrame:
    """Sum the chunks of all tasks' vectors, FAN_IN tasks at a time."""
    while True:
        vectors = vectors.withColumn("lane", F.floor(F.col("lane") / FAN_IN).cast("int")).repartition("chunk", "lane").sortWithinPartitions("chunk", "lane").mapInArrow(_sum_chunks, COUNTS)
        tasks = ceil(tasks / FAN_IN)
        if tasks <= 1:
            return vectors


def _look_up(lengths: list[np.ndarray], shared):
    """Add the counts of each text's links to n_best and count_sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, most = shared.value
        for batch in batches:
            sums = [batch.column(name).to_numpy().copy() for name in ("n_best", "count_sum")]
            for lo, hi, rows, first, second in _aligned(batch, lengths):
                which, links = pd.factorize(first * len(lengths[1]) + second)
                at = pairs.find(links)[which]
                known = at >= 0
                rows, n = rows[known], counts[at[known]]
                sums[0][lo:hi] += np.bincount(rows[n == most[second[known]]], minlength=hi - lo)
                before = np.r_[0, np.cumsum(n)]
                sums[1][lo:hi] += np.diff(before[np.searchsorted(rows, np.arange(hi - lo + 1))])
            for name, values in zip(("n_best", "count_sum"), sums, strict=True):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values))
            yield batch

    return run


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Align every text's tokens in both vocabularies.

    Returns doc_id; n_a and n_b, the numbers of tokens; n_groups and n_links; n_best, how many links join a second
    id to the first id it is linked with most often in the corpus; count_sum, the corpus-wide counts of all links
    added up; groups_sha256, the digest of the groups written as `a1,a2|b1;a3|b2,b3`; and the ids themselves, a and
    b, as little-endian unsigned integers of 16 bits, or of 32 for vocabularies of over 65,536 ids.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))
    encoded = written(docs.mapInArrow(_encode(ranks_path, pieces_path), ENCODED), "encoded-texts")
    lengths = _vocabularies(ranks_path, pieces_path).lengths
    distinct = encoded.select("n_a", "a", "b").mapInArrow(_distinct_pairs(lengths), "pair bigint").distinct()
    distinct = written(distinct, "linked-pairs")
    blocks = max(1, ceil(distinct.count() / block_pairs))
    distinct = distinct.withColumn("block", F.pmod(F.xxhash64("pair"), F.lit(blocks)))

    def numbered(block: int) -> PerfectHash:
        return PerfectHash(np.sort(distinct.filter(F.col("block") == block).select("pair").toArrow().column(0).to_numpy()))

    most, sums = np.zeros(len(lengths[1]), np.int64), []
    for block in range(blocks):
        pairs = numbered(block)
        vectors = encoded.select("n_a", "a", "b").mapInArrow(_count(lengths, spark.sparkContext.broadcast(pairs)), COUNTS)
        sums.append(written(_tree_sum(vectors, encoded.rdd.getNumPartitions()), "pair-counts"))
        np.maximum.at(most, pairs.keys % len(lengths[1]), _collected(sums[-1], len(pairs.keys)))
    out = encoded.withColumn("n_best", F.lit(0).cast("bigint")).withColumn("count_sum", F.lit(0).cast("bigint"))
    for block in range(blocks):
        pairs = numbered(block) if blocks > 1 else pairs
        table = (pairs, _collected(sums[block], len(pairs.keys)), most)
        out = out.mapInArrow(_look_up(lengths, spark.sparkContext.broadcast(table)), out.schema)
        if blocks > 1:
            out = written(out, "looked-up-links")
    return out


def _collected(summed: DataFrame, size: int) -> np.ndarray:
    counts = np.zeros(ceil(size / CHUNK) * CHUNK, np.int64)
    for row in summed.select("chunk", "counts").toLocalIterator():
        counts[row["chunk"] * CHUNK : (row["chunk"] + 1) * CHUNK] = np.frombuffer(row["counts"], np.int64)
    return counts[:size]


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document's tokens in a byte-level vocabulary and one of pieces, from files in `tokenizers`."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents")
    return align_tokens(docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model")).drop("a", "b")
