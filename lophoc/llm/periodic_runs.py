"""Find stretches of text that repeat a few words over and over, and keep each repeated part once.

A run is a stretch of consecutive words in which words `period` apart are equal,
with the smallest such period, at least two periods and `min_length` words long,
and not to be lengthened on either side.

Every run holds a Lyndon word of one period's length, one that is smaller than
all its own endings, under an order of the words or under its reverse.  The
longest Lyndon word at each place comes from the first phase of Baier's suffix
sorting, done once for each order.  From there the common extension of the place
and the one a period later, found by prefix hashes and binary search and then
checked word by word, gives the whole run.

Only stretches in which half a run's least length recurs can hold runs, so the
rest of a text is passed over.  Texts are handled whole, however long, in time
proportional to their length but for a logarithm.

Words are separated by ASCII white space.  Null and empty texts have no words.
Each row is handled for itself, so repeated rows and ids change nothing; an
empty table gives no rows.  Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.llm import bytehash
from lophoc.llm.common import text_of, text_slices

RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(values: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes are grouped by what is known of their first Lyndon word, at first one value.  From the greatest
    group down, each member lengthens the word of the nearest earlier suffix in a smaller group.  Suffixes that
    the same group lengthens equally often form a new group just above their old one.
    """
    n = len(values)
    order = sorted(range(n), key=values.__getitem__)
    place, group, last = [0] * n, [0] * n, [0] * n  # a group is known by its first place in `order`; last[group] is its last
    start = 0
    for at, i in enumerate(order):
        if values[i] != values[order[start]]:
            start = at
        place[i], group[i], last[start] = at, start, at
    length, before = [1] * n, [-1] * n
    end = n - 1
    while end >= 0:
        this = group[order[end]]
        lengthened: dict[int, int] = defaultdict(int)
        for i in sorted(order[this : end + 1]):
            j = i - 1
            while j >= 0 and group[j] >= this:
                j = before[j]
            before[i] = j
            if j >= 0:
                lengthened[j] += 1
        word = length[order[end]]
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in lengthened.items():
            moves[times, group[j]].append(j)
            length[j] += times * word
        for (_, old), members in sorted(moves.items(), reverse=True):
            to = last[old]
            new = to - len(members) + 1
            last[old], last[new] = new - 1, to
            for j in members:
                other, free = order[to], place[j]
                order[free], place[other] = other, free
                order[to], place[j], group[j] = j, to, new
                to -= 1
        end = this - 1
    return length


class _Extensions:
    """Common extensions of two places in a sequence."""

    def __init__(self, values: np.ndarray):
        self.values = values
        keys = bytehash.mix(values.astype(np.uint64) + np.uint64(1)) * bytehash.powers(bytehash.BASE, max(1, len(values)))[: len(values)]
        self.prefix = np.r_[np.uint64(0), np.cumsum(keys, dtype=np.uint64)]
        self.back = bytehash.powers(bytehash.INVERSE, len(values) + 1)

    def _equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (self.prefix[a + n] - self.prefix[a]) == (self.prefix[b + n] - self.prefix[b]) * self.back[b - a]

    def _search(self, most: np.ndarray, equal) -> np.ndarray:
        """The greatest n up to `most` for which equal(n) holds; it holds for all smaller ones too."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = equal(middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values from a on equal those from b on, for a < b."""
        return self._search(len(self.values) - b, lambda n: self._equal(a, b, n))

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values before a equal those before b, for a < b."""
        return self._search(a.copy(), lambda n: self._equal(a - n, b - n, n))


def find_runs(values: np.ndarray, min_length: int) -> set[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of whole numbers."""
    starts, periods = [], []
    for ordered in (values, values.max(initial=0) - values):
        lengths = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        at = np.flatnonzero(2 * lengths <= len(values))
        starts.append(at)
        periods.append(lengths[at])
    at, period = np.unique(np.stack([np.concatenate(starts), np.concatenate(periods)]), axis=1)
    extend = _Extensions(values)
    left, right = extend.before(at, at + period), extend.after(at, at + period)
    whole = left + right + period
    runs = set()
    for i in np.flatnonzero(whole >= np.maximum(min_length, 2 * period)):
        first, p, n = int(at[i] - left[i]), int(period[i]), int(whole[i])
        if (first, n, p) in runs:
            continue
        differs = np.flatnonzero(values[first : first + n - p] != values[first + p : first + n])
        if len(differs):  # different values had equal hashes: keep what is equal around the Lyndon word
            root = int(left[i])
            n = int(min(differs[differs >= root], default=n - p)) + p
            cut = int(max(differs[differs < root], default=-1)) + 1
            first, n = first + cut, n - cut
        if n >= max(min_length, 2 * p):
            runs.add((first, n, p))
    return runs


def recurring(values: np.ndarray, rows: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) of one row in which each value lies in `size` values that the stretch holds twice."""
    inside = np.ones(len(values), bool)
    while inside.any():
        edge = np.r_[True, (rows[1:] != rows[:-1]) | (inside[1:] != inside[:-1])]
        stretch = np.cumsum(edge)
        stretch[~inside] = 0
        keys, _ = bytehash.shingles(bytehash.mix(values.astype(np.uint64) + (stretch.astype(np.uint64) << np.uint64(32))), stretch, size)
        first = np.flatnonzero(stretch[: len(stretch) - size + 1] == stretch[size - 1 :]) if len(stretch) >= size else np.zeros(0, np.int64)
        keys, first = keys[stretch[first] > 0], first[stretch[first] > 0]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        twice = first[counts[which] > 1]
        cover = np.zeros(len(values) + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + size, -1)
        held = np.cumsum(cover[:-1]) > 0
        if (held == inside).all():
            begins = np.flatnonzero(edge & inside)
            ends = np.r_[np.flatnonzero(edge), len(values)]
            yield from zip(begins.tolist(), ends[np.searchsorted(ends, begins, "right")].tolist(), strict=True)
            return
        inside = held


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))


def _runs(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, _, _ in text_slices(batch, 1):
                parts = pc.ascii_split_whitespace(batch.column(1).slice(lo, hi - lo).cast(pa.large_string()))
                rows = pc.list_parent_indices(parts).to_numpy()
                words = parts.flatten()
                some = pc.greater(pc.binary_length(words), 0)
                words, rows = words.filter(some), rows[some.to_numpy(zero_copy_only=False)]
                counts = np.bincount(rows, minlength=hi - lo)
                firsts = np.r_[0, np.cumsum(counts)]
                numbers = words.dictionary_encode().indices.to_numpy()
                found: list[list[tuple[int, int, int]]] = [[] for _ in range(hi - lo)]
                again = np.zeros(len(numbers) + 1, np.int64)
                for start, end in recurring(numbers, rows, (min_length + 1) // 2):
                    row = rows[start]
                    for first, length, period in find_runs(numbers[start:end].astype(np.int64), min_length):
                        found[row].append((start + first - int(firsts[row]), length, period))
                        again[start + first + period] += 1
                        again[start + first + length] -= 1
                keep = np.cumsum(again[:-1]) == 0
                kept = pa.ListArray.from_arrays(_offsets(np.bincount(rows[keep], minlength=hi - lo)), words.filter(pa.array(keep)))
                table = np.array([r for of in found for r in sorted(of, key=lambda r: (r[0], r[2]))], np.int64).reshape(-1, 3)
                structs = pa.StructArray.from_arrays(list(table.T.copy()), ["start", "length", "period"])
                runs = pa.ListArray.from_arrays(_offsets(np.array([len(of) for of in found])), structs)
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(counts), runs, pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    return run


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Each document's runs, by start and then period, and its text with every repeated part kept once.

    Returns doc_id, n_words, runs and text.  A word goes if any run holds it after that run's first period; the
    words that stay are joined by single spaces.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))
    return docs.mapInArrow(_runs(min_length), f"doc_id bigint, n_words bigint, runs {RUN_TYPE}, text string")


def longest_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Per document the number of runs, the longest one (ties: first start, then period), and digests.

    exponent_milli is how often the period fits into the longest run, in thousandths.  runs_sha256 is the digest of
    all runs written as lines `start,length,period`; collapsed_sha256 that of the text without repeated parts.
    """
    found = periodic_runs(docs, min_length)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.expr("1000 * longest.length div -longest.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
