"""Delete blocks of lines that a later document shares with an earlier one.

Overlapping documents are found through what is rare in unrelated texts: a long
line, or a short one together with the line before it.  A few words that stand
alone between other lines do not make two documents overlap.  This depends on the
two texts only, not on the size of the corpus or the number of copies.  Each such
line points a document to the first document that holds it, so the number of
pairs grows with the lines, never with their copies.

Each pair is aligned with patience diff: common beginnings and ends are matched,
then lines that occur once in either text, of which the longest run in the same
order is kept, and so on between those matches.  Where only repeated lines are
left, the first is matched with the first, the second with the second.  All
aligned blocks are deleted from the document with the larger doc_id; the rest
stays.

Lines are compared without surrounding white space, and blank ones are never
compared on their own.  Null text counts as empty.  Rows without doc_id are
kept whole; repeated rows are one document and are each returned.  Columns
other than doc_id and text are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.llm.common import dealt_anew, read_table, text_of, text_slices, written

#: Lines of so many characters are long enough to be rare by themselves.
LONG = 24


def _in_order(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of matches, given by their second place, in which the first places rise too."""
    piles: list[int] = []  # the least end of a run of each length
    tops: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(matches):
        pile = bisect_left(piles, i)
        before.append(tops[pile - 1] if pile else -1)
        piles[pile : pile + 1] = [i]
        tops[pile : pile + 1] = [k]
    kept, k = [], tops[-1] if tops else -1
    while k >= 0:
        kept.append(matches[k])
        k = before[k]
    return kept[::-1]


def _numbered(lines: Sequence[int], start: int, end: int) -> dict[tuple[int, int], int]:
    """Places of the lines from start to end, by line and how often it stood there before."""
    seen: Counter[int] = Counter()
    places = {}
    for i in range(start, end):
        places[lines[i], seen[lines[i]]] = i
        seen[lines[i]] += 1
    return places


def align(old: Sequence[int], new: Sequence[int]) -> list[tuple[int, int]]:
    """Patience diff: pairs of positions (in old, in new) of aligned equal items, in order."""
    out: list[tuple[int, int]] = []
    todo = [(0, len(old), 0, len(new))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and old[a] == new[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and old[b - 1] == new[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        places, others = _numbered(old, a, b), _numbered(new, c, d)
        both = [(places[key], j) for key, j in others.items() if key in places]
        once = [(i, j) for i, j in both if (old[i], 1) not in places and (old[i], 1) not in others]
        if not once:
            out += _in_order(both)
            continue
        kept = _in_order(once)
        out += kept
        for (i, j), (k, m) in zip([(a - 1, c - 1), *kept], [*kept, (b, d)], strict=True):
            todo.append((i + 1, k, j + 1, m))
    return sorted(out)


def shared_blocks(old: Sequence[int], new: Sequence[int], blank: int) -> list[int]:
    """Positions in `new` of aligned blocks that hold more than blank items."""
    out, block = [], []
    for i, j in [*align(old, new), (-2, -2)]:
        if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
            if any(new[b] != blank for _, b in block):
                out += [b for _, b in block]
            block = []
        block.append((i, j))
    return out


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed = [
            shared_blocks(old.values.to_pylist(), new.values.to_pylist(), blank.as_py())
            for old, new, blank in zip(batch.column(1), batch.column(2), batch.column(3), strict=True)
        ]
        yield pa.record_batch([batch.column(0), pa.array(removed, pa.list_(pa.int32()))], ["doc_id", "removed"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, _, _ in text_slices(batch, 1, 1 << 23):
            part = batch.slice(first, last - first)
            rows = []
            for text, removed in zip(part.column(1), part.column(2), strict=True):
                lines, gone = text.as_py().split("\n"), {x for some in removed.as_py() or () for x in some}
                rows.append((len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text.as_py()))
            n_lines, n_removed, texts = zip(*rows, strict=True)
            yield pa.record_batch([part.column(0), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts)], ["doc_id", "n_lines", "n_removed", "text"])


def _line_hash(line: Column) -> Column:
    """A hash of the line that is odd for long lines."""
    return F.xxhash64(line).bitwiseAND(F.lit(-2)).bitwiseOR((F.length(line) >= LONG).cast("bigint"))


def remove_shared_blocks(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines, n_removed, and text without the lines removed."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))
    hashed = F.transform(F.split("text", "\n"), lambda x: _line_hash(F.regexp_replace(x, r"^\s+|\s+$", "")))
    lines = written(texts.filter("doc_id IS NOT NULL").select("doc_id", hashed.alias("lines")), "document-lines")

    blank = _line_hash(F.lit(""))
    filled = lines.select("doc_id", F.filter("lines", lambda x: x != blank).alias("lines"))
    each = filled.select("doc_id", "lines", F.posexplode("lines").alias("i", "line"))
    is_long = F.col("line").bitwiseAND(F.lit(1)) == 1
    with_previous = F.when(F.col("i") > 0, F.xxhash64(F.element_at("lines", F.greatest("i", F.lit(1))), "line"))
    each = each.select("doc_id", F.when(is_long, F.col("line")).otherwise(with_previous).alias("rare")).filter("rare IS NOT NULL")
    shared = each.groupBy("rare").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = shared.filter("first_id < last_id").drop("last_id")
    pairs = each.join(dealt_anew(shared), "rare").filter("first_id < doc_id").select("doc_id", "first_id").distinct()

    lines = lines.dropDuplicates(["doc_id"])
    both = pairs.join(lines.select("doc_id", F.col("lines").alias("new")), "doc_id").join(
        dealt_anew(lines.select(F.col("doc_id").alias("first_id"), F.col("lines").alias("old"))), "first_id"
    )
    removed = both.select("doc_id", "old", "new", blank.alias("blank")).mapInArrow(_aligned, "doc_id bigint, removed array<int>")
    removed = removed.groupBy("doc_id").agg(F.collect_list("removed").alias("removed"))
    return texts.join(removed, "doc_id", "left").select("doc_id", "text", "removed").mapInArrow(
        _without_lines, "doc_id bigint, n_lines bigint, n_removed bigint, text string"
    )


def line_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the blocks of lines they share with an earlier one."""
    return remove_shared_blocks(read_table(spark, folder, "documents"))
