"""Aligned tokens against a plain version that compares every token with every other."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lophoc.llm.token_alignment import PerfectHash, align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id bigint, text string, n_a int, pair string"
#: Made-up texts: null, empty, blank, strings of special tokens, several scripts, control characters, and a long text.
TEXTS = [None, "", " ", "\n\n  x", "hello world", "hello world", "It's <|endoftext|> </s> <s> <unk> <0x41>", "naïve ▁ café", "日本語 résumé 😀👍🏽 ñ", "a\x00b\r\n\tc​　d", "Ὀδυσσεύς ﬁ ½ é"]
TEXTS += ["unbelievable tokenizers   overlap 12345.678 times! " * 40 + "x" * 300]


def plain(texts):
    a_ids, b_ids = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a_ids.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    rows, counts = [], Counter()
    for text in texts:
        a = a_ids.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_ids.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_ids.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_ids.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_ids.id_to_piece(i)) for i in b)]
        wanted = b" " + (text or "").encode()
        if not text or b"".join(a_bytes) != wanted or b"".join(b_bytes) != wanted:
            rows.append(([], [], [], ""))
            continue
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()
        links = [
            (x, y) for x, end, t in zip(a, a_ends, a_bytes, strict=True) for y, other, u in zip(b, b_ends, b_bytes, strict=True)
            if max(end - len(t), other - len(u)) < min(end, other)
        ]
        counts.update(links)
        groups, before = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if before < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))))
            before = end
        rows.append((a, b, links, ";".join(groups)))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[x, y] == most[y] for x, y in links), sum(counts[link] for link in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, links, groups in rows
    ]


@pytest.mark.parametrize("block_pairs", [1 << 24, 100])
def test_alignment(spark, block_pairs):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    aligned = align_tokens(df, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"), block_pairs)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[n] for n in names) for r in sorted(aligned.collect(), key=lambda r: r["doc_id"])] == plain(TEXTS)


def test_no_documents(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert align_tokens(df, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 50_000))
    hashed = PerfectHash(keys[::2])
    assert sorted(hashed.find(keys[::2])) == list(range(len(keys[::2])))
    assert (hashed.find(keys[1::2]) == -1).all()
