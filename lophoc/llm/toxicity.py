"""Score texts for toxicity after undoing disguised spelling.

Writers hide words with digits, symbols, stretched letters and spaces.  That is
read as a noisy channel: each written character stands for one of a few
letters, a blank between single letters may be a real one or not, and the most
likely original is found with the Viterbi algorithm under a character language
model counted over all documents.  A logistic model over
the restored words and their beginnings, learnt from labelled documents, then
gives the score.

Null and empty texts get the score of a text without any sign.  Repeated rows
are each returned.  Labels that are null, or of unknown documents, are ignored;
without any label, every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.llm.common import read_table, text_of, text_slices, written

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 12_000
#: Words and beginnings that the classifier can weigh, at most.
SIGNS = 3_000
CACHED_WORDS = 150_000

#: Letters that a written character may stand for, besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "l", "+": "t", "*": "aeiou",
}
_EDGES = ".,;:?!\"'()[]{}<>*#%&$-_/\\=~^`|+"
_DISGUISED = re.compile(r"[^\W\d_][^\s]*[0-9@$!|+*]|[0-9@$!|+*][^\s]*[^\W\d_]")
_STRETCHED = re.compile(r"(.)\1\1")
_BROKEN = re.compile(r"[^\W\d_][.\-_*~][^\W\d_](?:[.\-_*~][^\W\d_])+\Z")
_SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")
#: After this many written characters the likeliest path is settled, so that a long text needs little memory.
SETTLED = 10_000

#: Letters a-z are 1-26, other letters 27, and all else is 0.
CLASSES = 28


def _classes(texts: Iterable[str]) -> np.ndarray:
    points = np.frombuffer("\n".join(texts).lower().encode("utf-32-le"), np.uint32)
    return np.where((points >= 97) & (points <= 122), points - 96, np.where(points >= 192, 27, 0)).astype(np.int64)


def _trigram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES**3, np.int64)
    for batch in batches:
        for first, last, _, _ in text_slices(batch, 0):
            c = _classes(batch.column(0).slice(first, last - first).to_pylist())
            if len(c) > 2:
                counts += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
    some = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(some), pa.array(counts[some])], ["trigram", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character class after two others, counted over all of docs (text)."""
    rows = docs.select(text_of().alias("text")).mapInArrow(_trigram_rows, "trigram bigint, n bigint").groupBy("trigram").agg(F.sum("n").alias("n"))
    counts = np.full(CLASSES**3, 0.1)
    for trigram, n in rows.collect():  # one row per trigram of 28 classes
        counts[trigram] += n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(2, keepdims=True))


def _along(path: tuple | None) -> str:
    """The letters of a path, which is a pair of the path before and its last letters."""
    parts = []
    while path:
        path, letters = path
        parts.append(letters)
    return "".join(reversed(parts))


class Restorer:
    """Finds the words behind disguised ones."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def _class(self, letter: str) -> int:
        return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0

    def decode(self, written: str) -> str:
        """The most likely text behind lower-case characters.

        A character written three times or more stands for one or two, and a blank for itself or nothing.
        """
        settled: list[str] = []
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for at, run in enumerate(re.finditer(r"(.)\1*", written, re.S), 1):
            char, n = run[1], len(run[0])
            letters = STANDS_FOR.get(char, "") or char
            counts = (0, 1) if char == " " else (n,) if n < 3 else (1, 2)
            ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in paths.items():
                for letter in letters:
                    c = self._class(letter)
                    for times in counts:
                        x, y, total = a, b, score
                        for _ in range(times):
                            total += self.model[x][y][c]
                            x, y = y, c
                        if (x, y) not in ahead or total > ahead[x, y][0]:
                            ahead[x, y] = total, (path, letter * times)
            paths = ahead
            if at % SETTLED == 0:
                state = max(paths, key=lambda s: paths[s][0])
                settled.append(_along(paths[state][1]))
                paths = {state: (0.0, None)}
        last = max(paths, key=lambda s: paths[s][0] + self.model[s[0]][s[1]][0])
        return "".join([*settled, _along(paths[last][1])])

    def unspaced(self, text: str) -> str:
        """The text with s p a c e d letters written together, as one word and as the words that they most likely spell."""
        def read(run: re.Match) -> str:
            joined = run[0][::2]
            if 2 * sum(map(str.isalpha, joined)) <= len(joined):
                return joined
            return f"{joined} {self.decode(' '.join(joined.lower()))}"

        return _SPACED.sub(read, text)

    def word(self, chunk: str) -> str:
        word = chunk.strip(_EDGES).lower()
        if word.isalpha() and not _STRETCHED.search(word):
            return word
        if _BROKEN.match(word):
            word = re.sub(r"[.\-_*~]", "", word)
        if _DISGUISED.search(word) or _STRETCHED.search(word):
            return self.decode(word)
        return word


def signs(word: str) -> list[str]:
    """What a word can tell: itself, and its first four to seven letters (marked with a star)."""
    return [word, *(word[:n] + "*" for n in (4, 5, 6, 7) if len(word) > n)] if len(word) > 2 else []


class SignFinder(dict):
    """Maps chunks of text to the numbers of the known signs in them, remembering chunks."""

    def __init__(self, restorer: Restorer, known: dict[str, int]):
        super().__init__()
        self.restorer, self.known = restorer, known

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        found = tuple(self.known[s] for s in signs(self.restorer.word(chunk)) if s in self.known)
        self[chunk] = found
        return found

    def find(self, text: str) -> set[int]:
        if len(self) > CACHED_WORDS:
            self.clear()
        return set(chain.from_iterable(map(self.__getitem__, set(self.restorer.unspaced(text).split()))))


def _sign_counts(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, counts = Restorer(model), (Counter(), Counter())
        words: dict[str, list[str]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found: set[str] = set()
                for chunk in set(restorer.unspaced(text).split()):
                    if chunk not in words:
                        words[chunk] = signs(restorer.word(chunk))
                    found.update(words[chunk])
                counts[toxic].update(found)
        names = list(counts[0] | counts[1])
        for at in range(0, len(names), 100_000):
            some = names[at : at + 100_000]
            yield pa.record_batch([pa.array(some, pa.string()), pa.array([counts[1][s] for s in some], pa.int64()), pa.array([counts[0][s] for s in some], pa.int64())], ["sign", "toxic", "clean"])

    return run


def _found_signs(model: np.ndarray, known: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SignFinder(Restorer(model), known)
        for batch in batches:
            found = [sorted(finder.find(text)) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "toxic", "signs"])

    return run


def choose_signs(rows: list[tuple[int, list[int]]], names: list[str], times: int = 4) -> list[int]:
    """Few signs that together cover the toxic rows (label, signs), the most telling first.

    A row counts for its first `times` signs only, so words that merely stand beside telling ones are not chosen.
    Of a word and its beginnings, one is chosen at most.
    """
    n, stems = len(names), np.array([name[:4] for name in names])
    free = np.ones(n, bool)
    labels = np.array([label for label, _ in rows])
    row = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    col = np.fromiter(chain.from_iterable(f for _, f in rows), np.int64, len(row))
    clean = np.bincount(col[labels[row] == 0], minlength=n)
    base = max(labels.mean(), 1e-9)
    least = max(3, 0.01 * labels.sum())
    left, chosen = labels * times, []
    while n and left.any():
        toxic = np.bincount(col[left[row] > 0], minlength=n)
        share = (toxic + 2 * base) / (toxic + clean + 2)
        worth = np.where(free & (toxic >= least) & (share > 3 * base), toxic * np.log(share / base), 0)
        if not worth.max():
            break
        chosen.append(int(worth.argmax()))
        free &= stems != stems[chosen[-1]]
        covered = row[col == chosen[-1]]
        left[covered] = np.maximum(0, left[covered] - 1)
    return chosen


def fit_logistic(rows: list[tuple[int, list[int]]], n: int, penalty: float = 0.02, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Weights of n signs and bias of a logistic model with a quadratic penalty; rows: (label, signs)."""
    x = np.zeros((len(rows), n + 1))
    x[:, n] = 1
    for i, (_, found) in enumerate(rows):
        x[i, found] = 1
    y = np.array([label for label, _ in rows], float)
    weights, ridge = np.zeros(n + 1), np.full(n + 1, penalty)
    for _ in range(rounds):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * weights)
        weights -= step * min(1, 4 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights[:n], float(weights[n])


class ToxicityModel:
    """All that scoring needs: the letter model, the signs and their weights."""

    def __init__(self, letters: np.ndarray, known: dict[str, int], weights: np.ndarray, bias: float):
        self.letters, self.known, self.weights, self.bias = letters, known, weights, bias


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from docs (doc_id, text) and labels (doc_id, toxic); the classifier sees `sample` labelled documents at most."""
    letters = letter_model(docs)
    labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = written(labels.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "labelled-sample")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))
    rows = written(rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"), "labelled-texts")  # `sample` rows at most

    n_toxic, n = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not n:
        return ToxicityModel(letters, {}, np.zeros(0), -math.inf)
    counts = rows.mapInArrow(_sign_counts(letters), "sign string, toxic bigint, clean bigint").groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share, base = (F.col("toxic") + 0.5 * n_toxic / n) / (F.col("toxic") + F.col("clean") + 0.5), n_toxic / n
    telling = counts.filter((F.col("toxic") >= 2) & (share > 2 * base)).withColumn("weight", F.col("toxic") * F.log(share / max(base, 1e-9)))
    known = {r["sign"]: i for i, r in enumerate(telling.orderBy(F.desc("weight"), "sign").limit(SIGNS).collect())}
    found = rows.mapInArrow(_found_signs(letters, known), "doc_id bigint, toxic int, signs array<int>").orderBy("doc_id").collect()  # the sample
    rows = [(r["toxic"], r["signs"]) for r in found]
    number = {old: new for new, old in enumerate(choose_signs(rows, list(known)))}
    weights, bias = fit_logistic([(label, [number[i] for i in some if i in number]) for label, some in rows], len(number))
    return ToxicityModel(letters, {s: number[i] for s, i in known.items() if i in number}, weights, bias)


class Scorer:
    """Scores batches of texts in one task."""

    def __init__(self, model: ToxicityModel):
        self.finder, self.weights, self.bias = SignFinder(Restorer(model.letters), model.known), model.weights.tolist(), model.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = (texts.slice(at, 500).to_pylist() for at in range(0, len(texts), 500))
        logits = [self.bias + sum(self.weights[i] for i in self.finder.find(text or "")) for text in chain.from_iterable(parts)]
        return 1 / (1 + np.exp(-np.clip(np.array(logits, float), -700, 700)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of docs (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(scorer.score(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text")).mapInArrow(run, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of docs, with all their columns, whose score is below the threshold."""
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(scorer.score(batch.column(text)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a quarter of them is held out from learning, to measure the model on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    out = score(docs, train(docs, labels.filter(~held_out)))
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
