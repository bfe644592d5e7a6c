"""Find credentials in texts, in DataFrame operations only.

Three patterns find secrets that announce themselves: assignments, access keys
and long hexadecimal strings. Everything else is found by its randomness: a
window slides over each long token and the Shannon entropy of its characters
is kept up by adding the character that enters and taking away the one that
leaves. Each class of characters has its own window and threshold. Tokens on
an allow-list are left alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"(AKIA[A-Z0-9]{16,})"   # a shorter run can't hold a longer match
HEX = r"([0-9a-f]{24,})"
SPAN = "array<struct<start:int,kind:int,end:int>>"


SLICE = 256  # windows of a token that are searched together


@dataclass(frozen=True)
class CharacterClass:
    """Tokens of these characters are random where a window's entropy, in bits, reaches ``bits``."""

    characters: str
    window: int
    bits: float


CLASSES = (CharacterClass("0-9A-Fa-f", 24, 3.0), CharacterClass("A-Za-z0-9+/_=-", 24, 3.9))
#: Identifiers and placeholders that look random or long but guard nothing.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^(?:sha(?:1|256|384|512)|md5)[-=_]",
    r"(?i)example|placeholder|changeme|abcdefghijklmnop|0123456789",
)


def _matches(text: Column, pattern: str, kind: int, least: int = 0) -> Column:
    r"""Spans of all matches, in code points. ``pattern`` is one group.

    ``\G`` starts each match where the last one ended, so the text before a
    match is what lies between them and positions are sums of lengths.
    """
    every = F.lit(r"(?s)\G(.*?)" + pattern)
    skipped, found = F.regexp_extract_all(text, every, 1), F.regexp_extract_all(text, every, 2)
    values = F.regexp_extract_all(text, every, 3) if least else found
    rows = F.arrays_zip(skipped.alias("skipped"), found.alias("found"), values.alias("value"))

    def add(acc: Column, row: Column) -> Column:
        start = acc["at"] + F.char_length(row["skipped"])
        end = start + F.char_length(row["found"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        keep = F.char_length(row["value"]) >= least
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(rows, zero, add, lambda acc: acc["spans"])).otherwise(F.array().cast(SPAN))


def _random_part(token: Column, start: Column, rule: CharacterClass) -> Column:
    """From the first to the last window of a token whose entropy reaches the threshold.

    The state holds the count of every ASCII character in the window and the
    sum of n log n over them, which changes by two terms at each step. Tokens are
    cut in slices that overlap by a window, since finding a character takes as long as
    the text before it; so the work grows with the token's length.
    """
    w = rule.window
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(w + 2)])
    term = lambda n: F.element_at(terms, n + 1)
    most = w * (math.log2(w) - rule.bits) + 1e-9  # of the sum of n log n

    def slide(part: Column, acc: Column, i: Column) -> Column:
        enters = F.ascii(F.substring(part, i, F.lit(1))) + 1
        leaves = F.when(i > w, F.ascii(F.substring(part, i - w, F.lit(1))) + 1).otherwise(0)
        here = F.element_at(acc["counts"], enters)
        gone = F.when(leaves > 0, F.element_at(acc["counts"], F.greatest(leaves, F.lit(1)))).otherwise(0)
        change = (F.when(leaves == enters, 0.0)
                  .otherwise(term(here + 1) - term(here) + F.when(leaves > 0, term(gone - 1) - term(gone)).otherwise(0.0)))
        total = acc["total"] + change
        counts = F.transform(acc["counts"], lambda n, k: n + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int"))
        hit = (i >= w) & (total <= most)
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(hit & (acc["first"] < 0), i - w).otherwise(acc["first"]).alias("first"),
                        F.when(hit, i).otherwise(acc["last"]).alias("last"))

    zero = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                    F.lit(-1).alias("first"), F.lit(-1).alias("last"))

    def slices(whole: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.char_length(whole) - w, F.lit(0)), F.lit(SLICE))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring(whole, at + 1, F.lit(SLICE + w - 1)).alias("part")))

    def search(piece: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.char_length(piece["part"])), zero, lambda acc, i: slide(piece["part"], acc, i),
                           lambda acc: F.when(acc["first"] >= 0, F.struct((piece["at"] + acc["first"]).alias("first"), (piece["at"] + acc["last"]).alias("last"))))

    # one-element arrays keep an expression that is used more than once from being worked out each time
    found = F.flatten(F.transform(F.array(token), lambda whole: F.array_compact(F.transform(slices(whole), search))))
    return F.transform(F.array(found), lambda hits: F.struct(
        (start + F.array_min(hits["first"])).alias("start"), F.lit(KINDS.index("entropy")).alias("kind"), (start + F.array_max(hits["last"])).alias("end"),
        (F.size(hits) > 0).alias("found")))[0]


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))


def _random_spans(text: Column, known: Column, rule: CharacterClass, allowed: Sequence[str]) -> Column:
    """Random parts of tokens of one class that stand apart from ``known`` spans."""
    token = rf"((?<![{rule.characters}])[{rule.characters}]{{{rule.window},}})"

    def value(s: Column) -> Column:
        return F.substring(text, s["start"] + 1, s["end"] - s["start"])

    def suspect(s: Column) -> Column:
        mixed = value(s).rlike("[0-9]") & value(s).rlike("[A-Za-z]")
        for pattern in allowed:
            mixed &= ~value(s).rlike(pattern)
        return mixed

    tokens = F.filter(_apart(_matches(text, token, KINDS.index("entropy")), known), suspect)
    parts = F.transform(tokens, lambda s: _random_part(value(s), s["start"], rule))
    return F.transform(F.filter(parts, lambda p: p["found"]),
                       lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))


def secret_spans(docs: DataFrame, text_col: str = "text", classes: Sequence[CharacterClass] = CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``secrets``: spans ``start, kind, end`` in code points, by start and then kind.

    ``kind`` numbers ``KINDS``; the end is exclusive. Null and empty texts have
    no spans. An assigned value needs six characters.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    suspicious = text.rlike(f"{ASSIGN}|{ACCESS}|{HEX}|[{CLASSES[-1].characters}]{{{min(c.window for c in classes)},}}")
    base = F.concat(_matches(text, ASSIGN, 0, least=6), _matches(text, ACCESS, 1), _matches(text, HEX, 2))
    none = F.array().cast(SPAN)
    found = docs.withColumn("_spans", F.when(suspicious, base).otherwise(none))
    for rule in classes:
        spans = F.concat("_spans", _random_spans(text, F.col("_spans"), rule, allowed))
        found = found.withColumn("_spans", F.when(suspicious, spans).otherwise(none))
    return found.withColumn("secrets", F.array_sort("_spans")).drop("_spans")


def redacted(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``mask``; overlapping spans become one."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def cut(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        piece = F.when(s["start"] >= acc["at"], F.concat(gap, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], piece).alias("out"))

    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate("secrets", zero, cut, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.char_length(text))))
    return docs.withColumn(text_col, F.when(F.size("secrets") > 0, done).otherwise(F.col(text_col)))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts by kind, and where they stand."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
