"""Runs of repeated words against brute force."""

import hashlib
import random
import re

import numpy as np

from lophoc.llm.periodic_runs import find_runs, longest_runs, lyndon_lengths, periodic_runs

SCHEMA = "doc_id bigint, text string, runs int, start string"
_random = random.Random(11)


def brute_runs(values, min_length):
    out, n = set(), len(values)
    for period in range(1, n // 2 + 1):
        equal = [values[i] == values[i + period] for i in range(n - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(min_length, 2 * period):
                    run = values[start : start + length]
                    if not any(run[q:] == run[: length - q] for q in range(1, period)):
                        out.add((start, length, period))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


def few_words(n, kinds):
    return [_random.choice("αbcdefgh"[:kinds]) * _random.choice([1, 2]) for _ in range(n)]


PHRASE = few_words(700, 8)
#: Made-up texts: null, empty, blank, one word, repeated phrases with odd white space, and a long text in which a long phrase recurs.
TEXTS = [None, "", " \n ", "one", "a " * 30, "\t x y\x0b z\n" * 9, "a b \x1c " * 20, "a b c " * 6 + "d " + "a b c " * 6]
TEXTS += [" ".join(few_words(_random.randint(2, 150), kinds)) for kinds in (1, 2, 2, 3, 3, 8) for _ in range(10)]
TEXTS += [" ".join(PHRASE * 3 + few_words(2000, 8) + PHRASE), " ".join(bin(i).count("1") % 2 * "x" + "y" for i in range(2048))]


def expected(text, min_length):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_runs(words, min_length)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_longest_lyndon_words():
    for _ in range(500):
        values = [_random.randrange(_random.choice([1, 2, 3, 5])) for _ in range(_random.randint(1, 14))]
        lengths = [next((j - i for j in range(i + 1, len(values)) if values[j:] < values[i:]), len(values) - i) for i in range(len(values))]
        assert lyndon_lengths(values) == lengths


def test_runs_of_numbers():
    for _ in range(500):
        values = [_random.randrange(_random.choice([1, 2, 3])) for _ in range(_random.randint(1, 50))]
        assert find_runs(np.array(values), 4) == set(brute_runs(values, 4))


def test_documents(spark):
    rows = [(i % 60, t, 1, "s") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for min_length in (12, 5):
        got = sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in periodic_runs(df, min_length).collect())
        assert got == sorted((i % 60, *expected(t, min_length)) for i, t in enumerate(TEXTS))
    assert periodic_runs(df.filter("doc_id < 0")).count() == 0


def test_longest_run_and_digests(spark):
    df = spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(TEXTS)], SCHEMA)
    for r in longest_runs(df).collect():
        _, runs, text = expected(TEXTS[r["doc_id"]], 12)
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        longest = (*best, best[1] * 1000 // best[2]) if best else (None,) * 4
        assert (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) == (len(runs), *longest)
        assert r["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(text.encode()).hexdigest()
