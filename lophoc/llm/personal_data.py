"""Find personal data in texts: strict patterns, and a classifier trained without labels.

Strict patterns find e-mail and IP addresses, card and phone numbers; what they
find always counts.  Looser patterns propose further candidates: phone numbers
without a country code, spelled-out e-mail addresses, identity numbers, and
credentials.  Three labelers vote on each candidate and on the strict ones:

- shape: does it look as such data is generated (groups, length, digits)?
- gazetteer: does it hold a known ending, area code or key name?
- context: does a word such as "call" or "password" stand before it?

Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, without any labels; the resulting probabilities train
a final classifier of spans on votes and span features, which decides.

Everything that touches texts is a built-in function of Spark.  Null text
counts as empty.  Repeated rows are each returned.  Columns other than doc_id
and text are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.llm.common import read_table, text_of, written

# The look-behinds let a search skip the rest of a run of characters that cannot begin a match; \G is the end of the match before.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Looser patterns by kind.
LOOSE = {
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]++)++",
    "identity": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "credential": r"(?<![A-Za-z0-9])(?:(?:password|passwd|pwd|token|secret|api_?key)\x20?[=:]\x20?\"?[A-Za-z0-9+/_.-]{8,}+\"?|AKIA[0-9A-Z]{16}(?![0-9A-Za-z]))",
}
#: What a text must hold for a looser pattern to be tried at all.
HINTS = {"phone": "[0-9]{3}[ .-][0-9]{4}", "email": r"[\[(](?:at|AT)[\])]", "identity": "[0-9]-[0-9]{2}-[0-9]", "credential": "(?:[=:]|AKIA)"}

SHAPES = {
    "email": r"^[A-Za-z0-9]", "ip": r"^(?:[1-9][0-9]{0,2}\.){3}[0-9]{1,3}$", "card": r"^[3-6]", "phone": r"[0-9]{3}[\x20.-]?[0-9]{4}$",
    "identity": r"^(?!000|666|9)[0-9]{3}-(?!00)", "credential": r"(?:[0-9].*[A-Za-z]|[A-Za-z].*[0-9])",
}
GAZETTEERS = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|example|de|fr|es|uk|eu|vn)$", "ip": r"^(?!0|127\.|255\.)", "card": r"^(?:4|5[1-5]|3[47]|6011|65|35)",
    "phone": r"(?:^\+(?:1|33|34|44|49|84)\b|^\(?[2-9][0-9]{2})", "identity": r"^[0-8]", "credential": r"(?:^AKIA|(?i)password|token|secret|key)",
}
CUES = r"(?i)(?:call|phone|tel|mobile|fax|mail|contact|write|card|visa|account|ssn|social|ip|host|server|login|password|token|key)\W*$"

KINDS = ["email", "ip", "card", "phone", "identity", "credential"]
SPAN = "struct<start:int,end:int,text:string,before:string>"


def found_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first, with their places and the characters before each."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast(f"array<{SPAN}>")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        before = F.substring(piece["gap"], -24, 24)
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("text"), before.alias("before"))
        return F.struct(end.alias("at"), F.when(piece["match"].isNull(), so_far["spans"]).otherwise(F.concat(so_far["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Checksum of card numbers: every second digit from the right counts twice, less 9 if over 9."""
    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, i, F.lit(1))) - 48
        twice = digit * 2
        return total + F.when((F.length(digits) - i) % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _small_parts(ip: Column) -> Column:
    return F.forall(F.split(ip, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans by kind that count in any case; a match that fails its check is dropped."""
    none = F.array().cast(f"array<{SPAN}>")

    def spans(hint: Column, pattern: str, check=None) -> Column:
        found = found_spans(text, pattern)
        return F.when(hint, F.filter(found, check) if check else found).otherwise(none)

    return {
        "email": spans(text.contains("@"), EMAIL),
        "ip": spans(text.rlike(r"[0-9]\.[0-9]"), IP, lambda x: _small_parts(x["text"])),
        "card": spans(text.rlike("[0-9][ -]?[0-9]"), CARD, lambda x: F.length(_digits(x["text"])).between(16, 19) & passes_luhn(_digits(x["text"]))),
        "phone": spans(text.contains("+"), PHONE, lambda x: F.length(_digits(x["text"])).between(8, 15)),
    }


def _votes(kind: str, span: Column) -> Column:
    """Votes of the labelers, as one character each: 1 for, 0 against, - for no opinion."""
    yes = lambda test: F.when(test, "1").otherwise("0")
    return F.concat(yes(span["text"].rlike(SHAPES[kind])), yes(span["text"].rlike(GAZETTEERS[kind])), F.when(span["before"].rlike(CUES), "1").otherwise("-"))


def _features(kind: str, span: Column) -> Column:
    """Span features besides the votes: kind, length class and what stands before."""
    length = F.least(F.lit(5), F.floor(F.log2(F.length(span["text"])))).cast("string")
    before = F.when(span["before"].rlike(r"\w\s$"), "w").when(span["before"].rlike(r"\s$|^$"), "s").otherwise("x")
    return F.concat_ws("|", F.lit(kind), length, before)


def estimate_votes(counts: dict[tuple[str, str], int], rounds: int = 100) -> dict[tuple[str, str], float]:
    """Probability that candidates of each kind and vote pattern are personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth; each starts as right more often than wrong.
    """
    n = max((len(votes) for _, votes in counts), default=0)
    right, wrong = [0.8] * n, [0.3] * n  # shares of votes for, among true and among false candidates
    prior: dict[str, float] = defaultdict(lambda: 0.7)
    truth: dict[tuple[str, str], float] = {}
    for _ in range(rounds):
        for kind, votes in counts:
            yes, no = prior[kind], 1 - prior[kind]
            for i, vote in enumerate(votes):
                if vote != "-":
                    yes *= right[i] if vote == "1" else 1 - right[i]
                    no *= wrong[i] if vote == "1" else 1 - wrong[i]
            truth[kind, votes] = yes / (yes + no)
        for i in range(n):
            cast = [(truth[k], 1 - truth[k], c, k[1][i] == "1") for k, c in counts.items() if k[1][i] != "-"]
            right[i] = (4 + sum(t * c for t, _, c, one in cast if one)) / (5 + sum(t * c for t, _, c, _ in cast))
            wrong[i] = (1.5 + sum(f * c for _, f, c, one in cast if one)) / (5 + sum(f * c for _, f, c, _ in cast))
        for kind in {k for k, _ in counts}:
            own = [(truth[k], c) for k, c in counts.items() if k[0] == kind]
            prior[kind] = (3.5 + sum(t * c for t, c in own)) / (5 + sum(c for _, c in own))
    return truth


def span_classifier(counts: list[tuple[str, str, str, int]]) -> dict[str, float]:
    """Log odds of each feature value, learnt from (kind, votes, features, n); the key '' holds the bias."""
    patterns: dict[tuple[str, str], int] = defaultdict(int)
    for kind, votes, _, n in counts:
        patterns[kind, votes] += n
    truth = estimate_votes(patterns)
    true, false = defaultdict(float), defaultdict(float)
    for kind, votes, features, n in counts:
        for value in ("", features, *(f"{i}{v}" for i, v in enumerate(votes))):
            true[value] += truth[kind, votes] * n
            false[value] += (1 - truth[kind, votes]) * n
    bias = math.log((true[""] + 1) / (false[""] + 1))
    return {v: math.log((true[v] + 1) / (false[v] + 1)) - (bias if v else 0) for v in true}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, base (spans of the strict patterns) and spans (all), as arrays of (rank of kind, kind, start, end)."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))

    def described(kind: str, spans: Column, base: bool) -> Column:
        return F.transform(spans, lambda x: F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
            F.lit(base).alias("base"), _votes(kind, x).alias("votes"), _features(kind, x).alias("features"),
        ))

    strict = F.concat(*(described(kind, spans, True) for kind, spans in strict_spans(F.col("text")).items()))
    none = F.array().cast(f"array<{SPAN}>")
    loose = F.concat(*(
        described(kind, F.when(F.col("text").rlike(HINTS[kind]), found_spans(F.col("text"), pattern)).otherwise(none), False) for kind, pattern in LOOSE.items()
    ))
    found = written(texts.select("doc_id", strict.alias("base"), loose.alias("loose")), "private-spans")
    apart = F.filter("loose", lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    found = found.select("doc_id", "base", apart.alias("loose"))

    # One row per kind, vote pattern and feature value: a few hundred, however many documents.
    each = found.select(F.explode(F.concat("base", "loose")).alias("x")).groupBy("x.kind", "x.votes", "x.features").count()
    odds = span_classifier([tuple(row) for row in each.collect()])
    table = F.create_map(*(F.lit(x) for pair in odds.items() for x in pair)) if odds else F.create_map(F.lit(""), F.lit(0.0))

    def likely(x: Column) -> Column:
        values = [x["features"], *(F.concat(F.lit(str(i)), F.substring(x["votes"], i + 1, 1)) for i in range(3))]
        return sum((F.coalesce(F.element_at(table, v), F.lit(0.0)) for v in values), F.element_at(table, F.lit(""))) > 0

    place = lambda x: F.struct(x["rank"].alias("rank"), x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    spans = F.array_sort(F.transform(F.concat("base", F.filter("loose", likely)), place))
    return found.select("doc_id", F.transform("base", place).alias("base"), spans.alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest of the strict spans, and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    out = find_personal_data(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return out.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
