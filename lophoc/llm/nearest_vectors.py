"""The vectors nearest to given ones by inner product, found through hash tables.

Each table cuts space into buckets along a few random projections with
normally distributed (2-stable) directions.  For a query, the chance that one
of its nearest vectors lies in a bucket follows from the query's own
projections and from how near its neighbours are, which a bounded sample of the
vectors tells.  The buckets are visited from the likeliest on, first the
query's own and then those beside it, until together they hold a neighbour
with the chance asked for.  What the tables find is merged and ranked by exact
inner products.  Where nothing tells near from far, as with random vectors,
this visits much of each table; where vectors form clusters, it visits little.

Inner products become angles by one more coordinate, which gives all vectors
the length of the longest.

Buckets are dealt into blocks of bounded size, one bucket over several blocks if
need be, and a query goes only to blocks that hold buckets it visits.  Of equal
vectors only the `k` + 1 smallest ids can be in any answer, so a vector that
much of the table repeats costs no more than others.

Vectors that are null, zero, or hold null or non-finite values take no part, nor
do those of another length than most, or without id.  Repeated rows count once.
An empty table, or one vector alone, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lophoc.llm import bytehash
from lophoc.llm.common import read_table

#: Every projection is cut in three: a middle part and two open ends.
PARTS = 3
MAX_FUNCTIONS = 7
BUCKET_ROWS = 64
BLOCK_ROWS = 1 << 16
#: Queries that one copy of a block answers.
QUERIES_PER_COPY = 1 << 20
SAMPLE_ROWS = 1 << 14

_normal_cdf = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)), otypes=[float])
_CDF_STEP = 1 / 512
_CDF = _normal_cdf(np.arange(-8, 8 + _CDF_STEP, _CDF_STEP))


def _below(x: np.ndarray) -> np.ndarray:
    """The chance that a standard normal value is below x, to about 1e-3."""
    return _CDF[((np.clip(x, -8, 8) + 8) / _CDF_STEP).astype(np.int32)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


@dataclass
class HashTables:
    """Random projections of every table, where they are cut, and a sample of the vectors."""

    directions: np.ndarray  # table, function, coordinate
    cuts: np.ndarray  # table, function, two cuts
    longest: float
    sample_ids: np.ndarray
    sample: np.ndarray
    nearest: int  # which of the sample's nearest vectors is as far as the last one wanted

    @classmethod
    def fit(cls, ids: np.ndarray, vectors: np.ndarray, rows: int, longest: float, k: int, tables: int, seed: int) -> HashTables:
        functions = min(MAX_FUNCTIONS, max(0, int(log(max(rows, 1) / BUCKET_ROWS, PARTS))))
        random = np.random.default_rng(seed)
        directions = random.standard_normal((tables, functions, vectors.shape[1] + 1))
        share = len(ids) / max(rows, 1)  # of the k nearest, so many lie in the sample, and hardly ever more than twice the deviation above
        nearest = ceil(k * share + 2 * (k * share * max(0, 1 - share)) ** 0.5)
        self = cls(directions, np.zeros((tables, functions, 2)), longest, ids, np.zeros(0), nearest)
        self.sample = self.lengthened(vectors)
        seen = np.einsum("tfd,nd->tfn", directions, self.sample)
        width = 1.2 * seen.std(axis=2)
        self.cuts[..., 0] = np.median(seen, axis=2) - width * random.random(width.shape)
        self.cuts[..., 1] = self.cuts[..., 0] + width
        return self

    @property
    def buckets(self) -> int:
        """Buckets of one table."""
        return PARTS ** self.directions.shape[1]

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors over the greatest length, with the coordinate that gives them length 1."""
        scaled = vectors / self.longest
        return np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]

    def buckets_of(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table, numbered through all tables."""
        seen = np.einsum("tfd,nd->tnf", self.directions, self.lengthened(vectors), optimize=True)
        parts = (seen[..., None] >= self.cuts[:, None]).sum(axis=-1)
        numbers = parts @ (PARTS ** np.arange(parts.shape[2])[::-1]) if parts.shape[2] else np.zeros(parts.shape[:2], np.int64)
        return (numbers + self.buckets * np.arange(len(numbers))[:, None]).T

    def visited(self, ids: np.ndarray, vectors: np.ndarray, chance: float) -> np.ndarray:
        """For each query, which buckets of all tables to search so that a neighbour is found with this chance."""
        queries = np.c_[vectors / np.linalg.norm(vectors, axis=1)[:, None], np.zeros(len(vectors))]
        likeness = queries @ self.sample.T
        likeness[ids[:, None] == self.sample_ids] = -1
        some = np.argpartition(-likeness, min(self.nearest, likeness.shape[1]) - 1, axis=1)[:, : self.nearest]
        near = np.clip(np.take_along_axis(likeness, some, axis=1).min(axis=1), 0, 1 - 1e-9)[:, None]
        added = self.sample[some, -1].mean(axis=1)[:, None]  # neighbours share the coordinate that gives them their length
        rest = np.maximum(1 - near**2 - added**2, 1e-9)
        out = []
        for directions, cuts in zip(self.directions, self.cuts, strict=True):
            own = queries @ directions.T
            middle = near * own + added * directions[:, -1]
            spread = np.sqrt(rest * np.maximum((directions[:, :-1] ** 2).sum(axis=1) - own**2, 1e-9) / max(1, queries.shape[1] - 2))
            below = _below((cuts - middle[..., None]) / spread[..., None])
            parts = np.stack([below[..., 0], below[..., 1] - below[..., 0], 1 - below[..., 1]], axis=-1)
            chances = np.ones((len(queries), 1))
            for f in range(parts.shape[1]):
                chances = (chances[:, :, None] * parts[:, f, None, :]).reshape(len(queries), -1)
            order = np.argsort(-chances, axis=1)
            ordered = np.take_along_axis(chances, order, axis=1)
            before = np.cumsum(ordered, axis=1) - ordered
            visit = np.zeros(chances.shape, bool)
            np.put_along_axis(visit, order, before < 1 - (1 - chance) ** (1 / len(self.directions)), axis=1)
            out.append(visit)
        return np.concatenate(out, axis=1)


class Blocks:
    """Runs of neighbouring buckets with at most `size` vectors; a larger bucket fills several blocks alone."""

    def __init__(self, counts: np.ndarray, per_table: int, size: int):
        self.first, self.shares = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64)
        self.ranges: list[tuple[int, int]] = []
        held = size
        for bucket, n in enumerate(counts.tolist()):
            if n == 0:
                continue
            if held + n > size or bucket // per_table != self.ranges[-1][0] // per_table:
                self.shares[bucket] = ceil(n / size)
                self.first[bucket] = len(self.ranges)
                self.ranges += [(bucket, bucket + 1)] * int(self.shares[bucket])
                held = n if n <= size else size
            else:
                self.first[bucket] = len(self.ranges) - 1
                self.ranges[-1] = (self.ranges[-1][0], bucket + 1)
                held += n

    def of(self, buckets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self.first[buckets] + (bytehash.mix(ids.astype(np.uint64)) % self.shares[buckets].astype(np.uint64)).astype(np.int64)


def _count(tables: HashTables, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tables.buckets * len(tables.directions), np.int64)
        for batch in batches:
            counts += np.bincount(tables.buckets_of(_matrix(batch.column(1), width)).ravel(), minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.record_batch([some.astype(np.int32), counts[some]], ["bucket", "n"])

    return run


_ROUTED = "block int, is_query boolean, id bigint, bucket int, visits binary, vector {}"


def _deal(tables: HashTables, blocks: Blocks, width: int):
    """A row of every vector for each table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for buckets in tables.buckets_of(_matrix(batch.column(1), width)).T:
                yield pa.record_batch(
                    [blocks.of(buckets, ids).astype(np.int32), pa.array(np.zeros(len(ids), bool)), batch.column(0), buckets.astype(np.int32), pa.nulls(len(ids), pa.binary()), batch.column(1)],
                    ["block", "is_query", "id", "bucket", "visits", "vector"],
                )

    return run


def _ask(tables: HashTables, blocks: Blocks, width: int, chance: float):
    """A row of every query for each block it visits, with one bit per bucket of the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                visits = tables.visited(batch.column(0).to_numpy(), _matrix(batch.column(1), width), chance)
                for block, (lo, hi) in enumerate(blocks.ranges):
                    rows = np.flatnonzero(visits[:, lo:hi].any(axis=1))
                    if len(rows):
                        bits = [row.tobytes() for row in np.packbits(visits[rows, lo:hi], axis=1)]
                        some = batch.take(pa.array(rows))
                        n = len(rows)
                        yield pa.record_batch(
                            [np.full(n, block, np.int32), pa.array(np.ones(n, bool)), some.column(0), np.full(n, lo, np.int32), pa.array(bits, pa.binary()), some.column(1)],
                            ["block", "is_query", "id", "bucket", "visits", "vector"],
                        )

    return run


class _Block:
    """The vectors of one block, in the order of their buckets."""

    def __init__(self, ids: np.ndarray, buckets: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, buckets))
        ids, buckets, vectors = ids[order], buckets[order], vectors[order]
        new = np.r_[True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)][: len(ids)]
        self.ids, self.vectors = ids[new], vectors[new]
        self.buckets, starts = np.unique(buckets[new], return_index=True)
        self.starts = np.r_[starts, len(self.ids)]

    def nearest(self, queries: np.ndarray, visits: np.ndarray, first: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, id and score of the k nearest vectors in the buckets that each query visits."""
        best = np.full((len(queries), k), -np.inf)
        at = np.zeros((len(queries), k), np.int64)
        unit = np.abs(self.vectors).max(initial=0) * np.abs(queries).max(initial=0) * 2.0**-36
        for i, bucket in enumerate(self.buckets):
            asking = np.flatnonzero(visits[:, bucket - first])
            for lo in range(self.starts[i], self.starts[i + 1], 4096) if len(asking) else ():
                hi = min(lo + 4096, self.starts[i + 1])
                # Rounded, since equal vectors can differ in the last bits; ties then go to the smaller id.
                scores = np.round(queries[asking] @ self.vectors[lo:hi].T / unit)
                better = scores.max(axis=1) >= best[asking].min(axis=1)
                rows, scores = asking[better], scores[better]
                all_scores = np.c_[best[rows], scores]
                all_at = np.c_[at[rows], np.broadcast_to(np.arange(lo, hi), scores.shape)]
                keep = np.argpartition(-all_scores, k - 1, axis=1)[:, :k]
                least = np.take_along_axis(all_scores, keep, axis=1).min(axis=1)
                tied = np.flatnonzero(((all_scores >= least[:, None]).sum(axis=1) > k) & (least > -np.inf))
                if len(tied):
                    keep[tied] = np.lexsort((self.ids[all_at[tied]], -all_scores[tied]), axis=1)[:, :k]
                best[rows] = np.take_along_axis(all_scores, keep, axis=1)
                at[rows] = np.take_along_axis(all_at, keep, axis=1)
        row, column = np.nonzero(best > -np.inf)
        found = at[row, column]
        return row, self.ids[found], (queries[row] * self.vectors[found]).sum(axis=1)


def _search(width: int, k: int):
    """Answer the queries of each block; its vectors come first, and queries pass by in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column("copy").to_numpy(), batch.column("block").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(keys)], strict=True):
                if lo == hi:
                    continue
                rows, key = batch.slice(lo, hi - lo), tuple(keys[lo, :2])
                if key != current:
                    current, parts, block = key, [], None
                ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"), width)
                if not keys[lo, 2]:
                    parts.append((ids, rows.column("bucket").to_numpy(), vectors))
                    continue
                if block is None:
                    if not parts:
                        continue
                    block, parts = _Block(*map(np.concatenate, zip(*parts, strict=True))), []
                bits = np.frombuffer(b"".join(rows.column("visits").to_pylist()), np.uint8).reshape(len(ids), -1)
                first = rows.column("bucket")[0].as_py()
                for start in range(0, len(ids), 512):
                    some = slice(start, start + 512)
                    row, found, score = block.nearest(vectors[some], np.unpackbits(bits[some], axis=1), first, k)
                    yield pa.record_batch([ids[some][row], found, score], ["query_id", "vec_id", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (id, vector) with an id and finite values, not all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, chance: float = 0.95, tables: int = 2, seed: int = 7) -> DataFrame:
    """For each query (id, vector), the k nearest of `vectors` (id, vector): query_id, rank, vec_id, score.

    A vector with the query's id is not its neighbour; ties go to the smaller id.  `chance` is the share of true
    neighbours to find.  More tables visit fewer buckets each but store every vector once more.  The hash tables are
    fitted to a sample of SAMPLE_ROWS vectors and hold all of them.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors.select("id", "vector")), usable(queries.select("id", "vector"))
    lengths = vectors.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("square"))
    most = lengths.orderBy(F.desc("n"), "width").first()
    if most is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, rows, longest = most["width"], most["n"], most["square"] ** 0.5 * (1 + 1e-12)
    vectors, queries = vectors.filter(F.size("vector") == width), queries.filter(F.size("vector") == width)

    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    fitted = HashTables.fit(sample.column(0).to_numpy(), _matrix(sample.column(1).combine_chunks(), width), rows, longest, k, tables, seed)

    vectors = vectors.withColumn("hash", F.xxhash64("vector"))
    repeated = vectors.groupBy("hash").agg(F.count("*").alias("n")).filter(F.col("n") > k + 1).select("hash")
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    fewest = vectors.join(repeated, "hash", "left_semi").withColumn("nth", first).filter(F.col("nth") <= k + 1)
    candidates = vectors.join(repeated, "hash", "left_anti").select("id", "vector").unionByName(fewest.select("id", "vector"))

    counts = np.zeros(fitted.buckets * tables, np.int64)
    for bucket, n in candidates.mapInArrow(_count(fitted, width), "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    cores = spark.sparkContext.defaultParallelism
    blocks = Blocks(counts, fitted.buckets, min(BLOCK_ROWS, max(1024, int(counts.sum()) // (2 * cores))))
    copies = ceil(max(1, queries.count()) / QUERIES_PER_COPY)

    schema = _ROUTED.format(vectors.schema["vector"].dataType.simpleString())
    held = candidates.mapInArrow(_deal(fitted, blocks, width), schema).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    asked = queries.mapInArrow(_ask(fitted, blocks, width, chance), schema).withColumn("copy", F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int"))
    tasks = min(4096, max(1, 2 * len(blocks.ranges) * copies))
    routed = held.unionByName(asked).repartition(tasks, "block", "copy").sortWithinPartitions("copy", "block", "is_query")
    found = routed.mapInArrow(_search(width, k + 1), "query_id bigint, vec_id bigint, score double").filter("query_id <> vec_id")
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    nearest = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return nearest.groupBy("query_id", "rank").agg(F.first("vec_id").alias("vec_id"), F.first("score").alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.filter("id % 20 = 0"))
