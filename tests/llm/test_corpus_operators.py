"""Each corpus operator on small built tables with odd rows, against plain Python."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lophoc.llm import benchmark_leaks, exact_duplicates, line_overlap, mixing, near_duplicates, page_text, personal_data, repeated_passages, token_files, toxicity
from lophoc.llm.bytehash import mix as spread_bits
from lophoc.session import new_output_dir

SCHEMA = "doc_id bigint, text string, source string, key string, runs int, score double"  # the last three clash with names used inside
_random = random.Random(5)


def words(n, seed=None):
    r = random.Random(seed) if seed is not None else _random
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 7))) for _ in range(n))


LONG = words(9000, 1)
#: Made-up texts: null, empty, white space, copies, a very long text and its near copy, one character repeated, and several scripts.
TEXTS = [None, "", "   ", "one two", "one two", words(200, 2), words(200, 2), LONG, LONG.replace("a", "q", 40), "z" * 1500, "é😀 ñandú " * 60, words(120, 3) + LONG[3000:3700], "a\n\nb\n", words(200, 2).upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "k", 1, 0.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def text(i):
    return TEXTS[i] or ""


def test_repeated_passages_match_brute_force(docs, nothing):
    length, starts = 400, Counter()
    raw = {i: text(i).encode() for i in range(len(TEXTS))}
    for b in raw.values():
        starts.update(b[p : p + length] for p in range(len(b) - length + 1))
    rows = repeated_passages.remove_repeated_passages(docs, length).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        b, gone = raw[row["doc_id"]], np.zeros(len(raw[row["doc_id"]]), bool)
        for p in range(len(b) - length + 1):
            if starts[b[p : p + length]] > 1:
                gone[p : p + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(b), gone.sum(), spans)
        assert bytes(row["kept"]) == np.frombuffer(b, np.uint8)[~gone].tobytes()
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_passages_with_many_surroundings_are_compared_by_shuffle(docs, monkeypatch):
    expected = sorted(map(tuple, repeated_passages.remove_repeated_passages(docs).collect()))
    monkeypatch.setattr(repeated_passages, "LOCAL_MEMBERS", 0)
    assert sorted(map(tuple, repeated_passages.remove_repeated_passages(docs).collect())) == expected


def test_exact_duplicates_keep_the_last_and_remember_earlier_calls(spark, docs, nothing):
    index = exact_duplicates.DigestIndex(spark, new_output_dir(spark, "test-index"), 4)
    groups = defaultdict(list)
    for i in range(len(TEXTS)):
        groups[text(i)].append(i)
    for row in exact_duplicates.deduplicate(docs, index).collect():
        own = groups[text(row["doc_id"])]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(own), len(own), row["doc_id"] == max(own))
        assert bytes(row["digest"]) == hashlib.sha256(text(row["doc_id"]).encode()).digest()
    later = spark.createDataFrame([(100, "one two"), (101, "new"), (102, "new")], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_duplicates.deduplicate(later, index).collect()}
    assert found == {100: (4, False), 101: (102, False), 102: (102, True)}
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_duplicates.deduplicate(later, index).collect()} == found  # a job run again
    assert index.entries().count() == len(groups) + 1
    assert exact_duplicates.deduplicate(nothing, index).count() == 0


def shingle_bag(value):
    found = re.findall(r"[^\W_]+", value.lower())
    n = min(5, len(found))
    return Counter(tuple(found[i : i + n]) for i in range(len(found) - n + 1)) if n else Counter()


def test_near_duplicates_match_brute_force(spark, nothing):
    base = [words(n, n) for n in (5, 30, 80, 400)]
    texts = [None, "", "one two", "One, two!"]
    for t in base:
        for changed in (0, 1, 2, 5, 12):
            w = t.split()
            for i in range(changed):
                w[(i * 37) % len(w)] = f"new{i}"
            texts.append(" ".join(w))
    bags, parent = [shingle_bag(t or "") for t in texts], list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            shared, every = sum((bags[i] & bags[j]).values()), sum((bags[i] | bags[j]).values())
            if (every and shared / every >= 0.8) or (texts[i] or "") == (texts[j] or ""):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id bigint, text string")
    rows = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["class_id"]) for r in rows) == sorted([(i, root(i)) for i in range(len(texts))] + [(3, root(3))])
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_chains_in_a_large_family_of_copies_stay_whole(spark):
    # Made-up copies of one text with one word changed, each with a copy of its own that is similar to it but not to the original.
    base, r = words(200, 77).split(), random.Random(3)
    texts = [" ".join(base)]
    for pair in range(200):
        w = list(base)
        for step, at in enumerate(r.sample(range(5, 195, 6), 5)):
            w[at] = f"new{pair}x{step}"
            if step in (0, 4):
                texts.append(" ".join(w))
    bags = [set(shingle_bag(t).elements()) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            if len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    rows = near_duplicates.group_near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert sorted((x["doc_id"], x["class_id"]) for x in rows) == [(i, root(i)) for i in range(len(texts))]


def test_dart_signatures_agree_with_weighted_similarity():
    elements = spread_bits(np.arange(400, dtype=np.uint64))
    a, b = np.r_[np.full(200, 3.0), np.full(100, 1.0)], np.r_[np.full(200, 1.5), np.full(200, 0.75)]
    signatures = near_duplicates.dart_signatures(np.r_[elements[:300], elements], np.repeat([0, 1], [300, 400]), np.r_[a, b], 2, 4000)
    a = np.r_[a, np.zeros(100)]
    assert abs((signatures[0] == signatures[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_benchmark_items_are_found_in_long_documents(spark, nothing):
    items = [words(n, 50 + n) for n in (5, 12, 40)]
    changed = items[2].split()
    changed[0] = "other"
    docs = [(0, LONG + ". " + items[0] + "!"), (1, LONG[:5000] + "\n" + items[1].upper() + " " + LONG), (2, " ".join(changed)), (3, " ".join(items[2].split()[:20])), (4, None), (5, LONG)]
    bench = spark.createDataFrame([*enumerate(items), (3, None), (4, "too short"), (1, items[1])], "item_id bigint, text string")
    found = benchmark_leaks.find_items(spark.createDataFrame(docs, "doc_id bigint, text string"), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 2)]
    assert benchmark_leaks.find_items(nothing, bench).count() == 0
    assert benchmark_leaks.find_items(spark.createDataFrame(docs, "doc_id bigint, text string"), bench.limit(0)).count() == 0


def test_mixing_reaches_targets_and_repeats(docs, nothing):
    sized = mixing.sized(docs)
    weights = mixing.repeating_weights(sized, (5.0, 2.0, 1.0))
    rows = mixing.mix(sized, weights, 1.5, 2.0).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text(i))) for i in range(len(TEXTS))}
    by_source = defaultdict(list)
    for r in rows:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        by_source[r["source"]].append(r)
    for own in by_source.values():
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert abs(sum(own[0]["target"] for own in by_source.values()) - 1.5 * sum(sizes.values())) < 1e-3
    assert sorted(map(str, mixing.mix(sized, weights, 1.5, 2.0).collect())) == sorted(map(str, rows))
    empty = mixing.sized(nothing)
    assert mixing.mix(empty, mixing.repeating_weights(empty, (1.0,)), 1.5, 2.0).count() == 0


def test_taken_words_become_rows(spark):
    docs = spark.createDataFrame([(1, "a b\nc d", 7), (2, "x", 1), (3, None, None)], "doc_id bigint, text string, n_chars bigint")
    taken = spark.createDataFrame([(1, 6), (2, 0), (3, 0)], "doc_id bigint, taken bigint")
    assert sorted(tuple(r) for r in mixing.take(docs, taken).collect()) == [(1, "a b", 3), (1, "a b\nc d", 7)]


def test_patience_diff_aligns_unique_lines_and_extends():
    assert line_overlap.align([1, 2, 3, 9, 9, 4], [7, 1, 2, 3, 8, 9, 4]) == [(0, 1), (1, 2), (2, 3), (4, 5), (5, 6)]
    assert line_overlap.align([], [1]) == [] and line_overlap.align([5, 5], [5, 5, 5]) == [(0, 0), (1, 1)]


def test_shared_blocks_leave_the_later_document(spark, docs):
    lines = [words(8, 100 + i) for i in range(12)]
    texts = ["\n".join(lines[:6]), "\n".join([words(5, 200), *lines[1:4], words(5, 201)]), None, words(9, 202)]
    # One made-up notice that stands in many unrelated texts is no sign of copying.
    texts += [f"{words(6, 300 + i)}\nAll rights reserved\n{words(6, 400 + i)}" for i in range(15)]
    rows = {r["doc_id"]: r for r in line_overlap.remove_shared_blocks(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()}
    assert {i: r["n_removed"] for i, r in rows.items() if r["n_removed"]} == {1: 3}
    assert rows[1]["text"] == f"{words(5, 200)}\n{words(5, 201)}" and rows[2]["text"] == ""
    assert line_overlap.remove_shared_blocks(docs).count() == len(TEXTS)


def test_a_passage_pasted_into_many_texts_stays_in_the_first(spark):
    # Made-up texts that share nothing but one passage and, far from it, one short line.
    passage = words(30, 500)
    texts = [f"{words(6, 510 + i)}\n{passage}\n{words(6, 540 + i)}\nThe end\n{words(6, 570 + i)}" for i in range(25)]
    rows = line_overlap.remove_shared_blocks(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    expected = {i: f"{words(6, 510 + i)}\n{words(6, 540 + i)}\n{words(6, 570 + i)}" if i else texts[0] for i in range(25)}
    assert {r["doc_id"]: r["text"] for r in rows} == expected


def test_disguised_words_raise_the_score(spark, nothing):
    rude, r = ["grumbold", "snarkle", "vexlout"], random.Random(9)
    rows = [(i, f"{words(20, i)} {r.choice(rude)} {words(9, 900 + i)}" if i % 4 == 0 else words(30, i), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    tests = ["so gru mb old", "what a SNARKLE!", "you gr0mbold gr" + "u" * 5 + "mbold", "s n a r k l e", "kind words only", None, ""]  # made-up insults
    found = toxicity.score(spark.createDataFrame([*enumerate(tests)], "doc_id bigint, text string"), model)
    assert {x["doc_id"] for x in found.collect() if x["score"] >= 0.3} == {1, 2, 3}
    assert toxicity.without_toxic(docs, model).filter("toxic = 0").count() == 300
    assert toxicity.score(nothing, toxicity.train(nothing, docs.select("doc_id", "toxic"))).count() == 0


def test_short_lines_pair_texts_only_in_company(spark):
    # Made-up texts: two short lines in a row are a passage, however many texts hold them; one alone is not.
    for copies in (2, 40):
        texts = [f"{words(6, 600 + i)}\nThe end\n{words(6, 700 + i)}" for i in range(copies)]
        texts += [f"{words(6, 800 + i)}\nRoses are red\n\nViolets are blue\n{words(6, 900 + i)}" for i in range(copies)]
        rows = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
        found = {r["doc_id"]: r["n_removed"] for r in line_overlap.remove_shared_blocks(rows).collect()}
        assert found == {i: 3 if i > copies else 0 for i in range(2 * copies)}


def test_spaced_letters_are_read_as_the_words_they_spell():
    plain = "you are an idiot and a fool but you are not an ass " * 50  # made-up insults
    at = toxicity._classes([plain])
    counts = np.full(toxicity.CLASSES**3, 0.1)
    np.add.at(counts, (at[:-2] * toxicity.CLASSES + at[1:-1]) * toxicity.CLASSES + at[2:], 1)
    counts = counts.reshape([toxicity.CLASSES] * 3)
    restorer = toxicity.Restorer(np.log(counts / counts.sum(2, keepdims=True)))
    assert restorer.unspaced("so y o u a r e a n i d 1 o t") == "so youareanid1ot you are an idiot"
    assert restorer.unspaced("an a s s") == "an ass ass"
    assert restorer.unspaced("rows 1 2 3 4") == "rows 1234"
    spelt = restorer.unspaced(" ".join(plain.replace(" ", "") * 40)).split()  # tens of thousands of letters
    assert spelt[1:5] == ["you", "are", "an", "idiot"] and spelt.count("idiot") > 1990
    assert restorer.word("id1ot" * 40_000).startswith("idiot")


def test_token_files_round_trip(docs, spark, nothing):
    from tokenizers import Tokenizer

    tokenizer, at = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    for row in sorted(token_files.encode_documents(docs).collect()):
        ids = [*tokenizer.encode(text(row["doc_id"]), add_special_tokens=False).ids, 1]
        assert tuple(row) == (row["doc_id"], at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert token_files.encode_documents(nothing).count() == 0


def test_word_encoder_matches_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_files.WordEncoder(path)
    texts = ["It's ΟΔΟΣ. İstanbul x\ttab\r\n", "éa, b.c. ... <|endoftext|> a.", "don't,12 3.5% wide 你好。", ""]
    for ids, value in zip(encoder.encode(texts), texts, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(value, add_special_tokens=False).ids


def test_main_text_of_pages(spark):
    declared = "<title>t</title><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n two<br>three<p>x</p><div class=comments><p>Nice</div></article><footer>c</footer>"
    plain = f"<div id=menu><a href='/'>Home</a></div><div><p>{'long text ' * 12}</p><p>short</p></div><div class='comment-list'>hey</div><script>if (a < b) '</p>'</script>"
    pages = spark.createDataFrame([(1, "u", declared), (2, None, plain), (3, "v", None), (4, "w", "no markup at all")], "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_pages(pages).collect()}
    assert found == {1: "A & B\nOne two three\nx", 2: f"{('long text ' * 12).strip()}\nshort", 3: "", 4: "no markup at all"}


@pytest.mark.parametrize("frame", ["<div class='layout has-sidebar'>{}</div>", "<form action='/'>{}<footer>end</footer></form>", "<div class='page sidebar-left'><header>top</header>{}</div>"])
def test_a_frame_around_the_page_is_no_side_part(frame):
    main = [f"{'long text ' * 12}{i}" for i in range(5)]
    page = frame.format("<nav><a href='/'>Home</a></nav><div class=sidebar>side</div>" + "".join(f"<p>{x}</p>" for x in main))
    assert page_text.extract("<div class=menu>foo</div>" + page) == "\n".join(main)
    long_talk = "<div class='comments'><h1>Talk</h1>" + "<p>I think so too</p>" * 200 + "</div>"
    assert page_text.extract(page + long_talk) == "\n".join(main)


@pytest.mark.parametrize("piece", ["<a ", "<aside>x<form>", "<!-- ", "<a '\"", "<div class=menu>"])
def test_broken_pages_take_little_time(piece):
    began = time.monotonic()
    page_text.extract(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - began < 5


def test_odd_tables_of_pages(spark):
    schema = "page_id bigint, url string, html string, text string, n int"  # the last two clash with names used inside
    assert page_text.extract_pages(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, "<p>" + "word " * 400_000, "x", 1), (2, "u", "<p>same", "x", 1), (2, "u", "<p>same", "x", 1), (None, None, None, None, None)]
    found = [tuple(r) for r in page_text.extract_pages(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found, key=str) == sorted([(1, None, ("word " * 400_000).strip()), (2, "u", "same"), (2, "u", "same"), (None, None, "")], key=str)


def test_teasers_do_not_replace_the_main_text():
    teasers = "".join(f"<article><h2><a href='/{i}'>Story {i}</a></h2><p>A short teaser of story {i}.</p></article>" for i in range(30))
    main = [f"{'long text ' * 12}{i}" for i in range(5)]
    body = "<div>" + "".join(f"<p>{x}</p>" for x in main) + "</div>"
    assert page_text.extract(teasers + body) == page_text.extract(body + teasers) == "\n".join(main)
    posts = [f"{'my answer ' * 20}{i}" for i in range(3)]
    assert page_text.extract("<p>Welcome</p>" + "".join(f"<article>{x}</article>" for x in posts)) == "\n".join(posts)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(t - 9 * (t > 9) for t in twice) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_strict_personal_data_matches_plain_patterns(spark, nothing):
    # Made-up addresses and numbers, with runs that a careless pattern would search for ever.
    texts = ["a@b.c.@d.e x@y", "x" * 5000 + "@a.b", "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1", "4111 1111 1111 1111-4111", "4111111111111111 +1 (269) 555-3296. +", "é😀 a.b@c.de 10.0.0.1", "9" * 3000, "a@b." + "c." * 3000 + "d", "", None]
    rows = personal_data.find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    for row in rows:
        value = texts[row["doc_id"]] or ""
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, value) if is_valid(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["base"]] == expected
        assert {tuple(s) for s in row["base"]} <= {tuple(s) for s in row["spans"]}
    assert len(rows) == len(texts) and personal_data.find_personal_data(nothing).count() == 0


def test_votes_tell_reliable_labelers_without_labels():
    truth = personal_data.estimate_votes({("phone", "111"): 60, ("phone", "11-"): 30, ("phone", "00-"): 50, ("phone", "10-"): 5})
    assert truth["phone", "111"] > 0.9 and truth["phone", "00-"] < 0.1


def test_aligned_lines_are_equal_and_in_order():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row, last = [0], row
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(row[-1], last[j + 1]))
        return row[-1]

    r = random.Random(8)
    for _ in range(300):
        old, new = ([r.randrange(r.choice([3, 30])) for _ in range(r.randrange(25))] for _ in range(2))
        pairs = line_overlap.align(old, new)
        assert all(old[i] == new[j] for i, j in pairs) and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(pairs) <= longest(old, new) and bool(pairs) == bool(longest(old, new))
    lines = [r.randrange(40) for _ in range(200)]
    assert line_overlap.align(lines, lines) == [(i, i) for i in range(200)]


def test_a_passage_that_the_first_documents_hold_twice_goes(spark):
    # Made-up texts of which each later one repeats a passage.
    passage = "a line of the passage that all share\nand another line that follows it"
    texts = [f"{passage}\nfirst text of its own\n{passage}", f"{passage}\nfirst text of its own\n{passage}", f"something else altogether\n{passage}\nand its end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in line_overlap.remove_shared_blocks(df).collect()}
    assert found == {0: texts[0], 1: "", 2: "something else altogether\nand its end"}
