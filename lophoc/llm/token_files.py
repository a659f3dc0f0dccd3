"""Encode texts as token ids in ORC files that training jobs can read in parts.

Rows are (doc_id, n_tokens, ids), in ascending doc_id order within and across
files.  ORC stores the ids with integer run-length encoding in stripes, keeps a
row index with the range of doc_id for every few thousand rows, and a Bloom
filter on doc_id, so that a reader takes the stripes it needs: a filter on
doc_id skips the others, and several tasks can share one file.

Null text counts as empty and gives only the end id.  A repeated row is encoded
as often as it occurs; rows without doc_id come first.  Columns other than
doc_id and text are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lophoc.llm.common import read_table, small_batches, text_of, text_slices
from lophoc.session import new_output_dir

#: Words that a worker remembers at most, about 350 bytes each.
CACHED_WORDS = 500_000


class WordEncoder:
    """Encodes texts word by word, remembering words.

    For BPE tokenizers that lower-case, mark the ends of words, and whose tokens never span a space or line feed.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {"": b""}

    def _learn(self, new: list[str]) -> None:
        """Plain lower-case words are what the model sees of them; others go through the whole tokenizer."""
        model = self.tokenizer.model
        other = []
        for word in new:
            if word.isascii() and word.isalpha() and word.islower():
                ids = [token.id for token in model.tokenize(word)]
                self.words[word] = pack(f"<{len(ids)}I", *ids)
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.words[word] = pack(f"<{len(found.ids)}I", *found.ids)

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words as little-endian unsigned 32-bit integers."""
        if len(self.words) > CACHED_WORDS:  # the words met first are the commonest
            self.words = dict(islice(self.words.items(), CACHED_WORDS // 2))
        found = list(map(self.words.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        # A word and the full stop or comma after it are quickly put together again, so not worth the memory.
        parts = [(w[:-1], w[-1]) if w[-1] in ".," and w[:-1].isalpha() else (w, "") for w in map(words.__getitem__, missing)]
        self._learn([w for w in dict.fromkeys(chain.from_iterable(parts)) if w not in self.words])
        for i, (word, mark) in zip(missing, parts, strict=True):
            found[i] = self.words[word] + self.words[mark]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        ids = []
        for _, _, data, offsets in text_slices(pa.record_batch([pa.array(texts, pa.string())], ["text"]), 0):
            values, starts = self.encode_slice(data, offsets)
            ids += [values[a:b].tobytes() for a, b in pairwise(starts)]
        return ids

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by `end`, and where each text starts in them; texts are UTF-8 bytes and their offsets."""
        lower = data.tobytes().lower()  # ASCII letters only
        if not any(token in lower for token in self.special):  # those count only as they are written
            data = np.frombuffer(lower, np.uint8)
        starts = np.zeros(len(data) + 1, bool)
        starts[1:] = blank = (data == ord(" ")) | (data == ord("\n"))
        mark = (data == ord(".")) | (data == ord(","))
        starts[1:-2] |= mark[1:-1] & blank[2:] & (data[:-2] >= ord("a")) & (data[:-2] <= ord("z"))  # a mark after a letter is a word of its own
        starts[offsets] = True
        starts = np.flatnonzero(starts)  # of words with the blank after them, and the end of the data
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        ids = self._ids(pc.ascii_rtrim(words.dictionary, " \n").to_pylist())
        after = np.searchsorted(starts, offsets[1:])  # words before the end of each text
        order = np.insert(words.indices.to_numpy(), after, len(ids))
        joined = pa.array([*ids, end], pa.large_binary()).take(pa.array(order))
        _, ends, values = joined.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(order) + 1] // 4
        return np.frombuffer(values, "<u4", ends[-1]) if ends[-1] else np.zeros(0, "<u4"), ends[np.r_[0, after + np.arange(1, len(offsets))]]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return WordEncoder(path)


def _encoded(path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch, 1, 1 << 21):
                values, starts = encoder.encode_slice(data, offsets, end)
                ids = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.view(np.int32)))
                yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(np.diff(starts)), ids], ["doc_id", "n_tokens", "ids"])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write docs (doc_id, text) as token files under `path`; every text ends with `end_id`.

    tokenizer: a tokenizers file whose model marks the ends of words.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", F.length("text"))
    rows = ordered.mapInArrow(_encoded(tokenizer, end_id), "doc_id bigint, n_tokens bigint, ids array<int>")
    with small_batches(docs.sparkSession):
        rows.write.option("compression", "zstd").option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens, ids and file_name (whose order is that of the documents) of token files."""
    return spark.read.schema("doc_id bigint, n_tokens bigint, ids array<int>").orc(path).withColumn("file_name", F.col("_metadata.file_name"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        values, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sums, pa.int64()), batch.column(3)], ["doc_id", "n_tokens", "ids_crc32", "file_name"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    rows = read_token_files(spark, path)
    sums = rows.mapInArrow(_checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint, file_name string")
    files = rows.groupBy("file_name").agg(F.sum("n_tokens").alias("in_file"))
    before = Window.orderBy(F.length("file_name"), "file_name").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file_name", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before_file"))
    inside = Window.partitionBy("file_name").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before_file") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return sums.join(files, "file_name").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write docs as token files, ending each text with id 1, and index what the files hold."""
    spark = docs.sparkSession
    path = new_output_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_index(spark, path)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back as an index of document starts and checksums."""
    return encode_documents(read_table(spark, folder, "documents"))
