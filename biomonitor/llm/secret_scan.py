"""Find secrets in texts: known forms, and strings too random to be words.

Known forms are credentials assigned to a name, cloud access keys and long
hexadecimal strings. Any other unbroken string is put through a battery of
randomness tests for the encoding its characters suggest: chi-squared
uniformity over the alphabet, the runs test and lag-one serial correlation. A
string that passes all three counts as random if it is far likelier as random
characters than as wording, which keeps to frequent letters and seldom changes
between letters, digits and signs. Over all strings of the collection that
decision holds the share of false discoveries to a set rate
(Benjamini-Hochberg).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.llm.common import let, read_table
from biomonitor.session import materialize

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
STRING = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# Encoding -> pattern and alphabet.
ENCODINGS = {
    "hex": (r"^[0-9a-fA-F]+$", "0123456789abcdef"),
    "base32": (r"^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}

# Ordinary strings: how often a lower-case letter (a), capital (A), digit (0) or
# sign (-) is followed by each, and the percentage of each letter in English,
# mixed with equal shares to allow for other languages.
FOLLOWERS = {"a": {"a": 0.92, "A": 0.03, "0": 0.02, "-": 0.03}, "A": {"a": 0.60, "A": 0.34, "0": 0.03, "-": 0.03},
             "0": {"a": 0.05, "A": 0.03, "0": 0.85, "-": 0.07}, "-": {"a": 0.50, "A": 0.20, "0": 0.20, "-": 0.10}}
LETTERS = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (
    12.7, 9.1, 8.2, 7.5, 7.0, 6.7, 6.3, 6.1, 6.0, 4.3, 4.0, 2.8, 2.8, 2.4, 2.4, 2.2, 2.0, 2.0, 1.9, 1.5, 1.0, 0.8,
    0.15, 0.15, 0.1, 0.07)))
EVEN_SHARE = 0.3
# How vowels and consonants alternate: (before, after) -> factor on the shares.
VOWEL, CONSONANT = "[aeiou]", "[b-df-hj-np-tv-z]"
ALTERNATION = {(CONSONANT, VOWEL): 1.6, (CONSONANT, CONSONANT): 0.711, (VOWEL, VOWEL): 0.523, (VOWEL, CONSONANT): 1.23}

REJECT_Z = 3.3          # two-sided 0.1% for each test of the battery
FALSE_DISCOVERIES = 0.001


def spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Array of (start, kind, end, value) for the matches of ``pattern``, in
    code points. ``keep`` filters by the pattern's second group."""
    def locate(pieces: Column) -> Column:
        found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if keep else 0)).alias("key"),
                             F.slice(pieces, 1, F.size(pieces) - 1).alias("gap"))
        start = F.struct(F.lit(0).alias("at"), F.expr(EMPTY_SPANS).alias("out"))

        def step(state: Column, m: Column) -> Column:
            begin = state["at"] + F.length(m["gap"])
            end = begin + F.length(m["value"])
            span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                            end.alias("end"), m["value"].alias("value"))
            kept = F.concat(state["out"], F.array(span))
            return F.struct(end.alias("at"), (F.when(keep(m["key"]), kept).otherwise(state["out"])
                                              if keep else kept).alias("out"))
        return F.aggregate(found, start, step, lambda state: state["out"])

    return F.when(F.rlike(text, F.lit(pattern)), let(F.split(text, pattern), locate)) \
        .otherwise(F.expr(EMPTY_SPANS))


EMPTY_SPANS = "cast(array() AS array<struct<start: int, kind: int, end: int, value: string>>)"


def known_spans(text: Column) -> Column:
    return F.concat(spans(text, ASSIGN, "assign", keep=lambda value: F.length(value) >= 8),
                    spans(text, ACCESS, "access"), spans(text, HEX, "hex"))


def rarity(body: Column) -> Column:
    """Minus log10 of the chance of a string under the model of ordinary ones.
    Capitals count as small letters where there are no others."""
    cased = F.when(F.rlike(body, F.lit("[a-z]")), body).otherwise(F.lower(body))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        cased, "[^A-Za-z0-9]", "-"), "[0-9]", "0"), "[A-Z]", "A"), "[a-z]", "a")

    def total(kinds: Column) -> Column:
        of = lambda text, part: F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))
        small = F.lower(body)
        terms = [F.regexp_count(kinds, F.lit(f"{a}(?={b})")) * -math.log10(chance)
                 for a, row in FOLLOWERS.items() for b, chance in row.items()]
        terms += [of(small, letter) * -math.log10((1 - EVEN_SHARE) * share / 100 + EVEN_SHARE / 26)
                  for letter, share in LETTERS.items()]
        terms += [F.regexp_count(small, F.lit(f"{a}(?={b})")) * -math.log10(factor)
                  for (a, b), factor in ALTERNATION.items()]
        return sum(terms, of(kinds, "0") * math.log10(10) + of(kinds, "-") * math.log10(2))
    return let(kinds, total)


def battery(value: Column) -> Column:
    """Test one string: ``passed`` (no test rejects randomness) and ``evidence``,
    log10 of how much likelier it is as a random string than as an ordinary one."""
    def tests(body: Column, alphabet: str) -> Column:
        size = len(alphabet)
        letters = F.array(*map(F.lit, alphabet))
        n = F.length(body).cast("double")
        squares = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.pow(
            n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
        chi = squares * size / n - n
        # Wilson-Hilferty: the cube root of chi-squared / df is close to normal.
        chi_z = (F.cbrt(chi / (size - 1)) - (1 - 2 / (9 * (size - 1)))) / (2 / (9 * (size - 1))) ** 0.5

        def order(codes: Column) -> Column:
            pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)),
                               lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            total = F.aggregate(codes, F.lit(0.0), lambda t, c: t + c)
            square = F.aggregate(codes, F.lit(0.0), lambda t, c: t + c * c)
            lagged = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + p["a"] * p["b"])
            serial = F.try_divide(n * lagged - total * total, n * square - total * total)
            changes = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + F.when(
                (p["a"] >= size / 2) != (p["b"] >= size / 2), 1.0).otherwise(0.0))
            runs_z = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            return F.struct(
                ((chi_z < REJECT_Z) & (F.abs(runs_z) < REJECT_Z)
                 & (F.abs(F.coalesce(serial, F.lit(1.0)) * F.sqrt(n)) < REJECT_Z)).alias("passed"),
                (rarity(plain) - n * math.log10(size)).alias("evidence"))
        codes = F.transform(F.split(body, ""), lambda c: (F.instr(F.lit(alphabet), c) - 1).cast("double"))
        return let(codes, order)

    plain = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")
    hexa, base32, base64 = (ENCODINGS[name] for name in ("hex", "base32", "base64"))
    return F.when(F.rlike(value, F.lit(hexa[0])), tests(F.lower(plain), hexa[1])) \
        .when(F.rlike(value, F.lit(base32[0])), tests(F.lower(plain), base32[1])) \
        .otherwise(tests(plain, base64[1]))


def discovery_cutoff(strings: DataFrame, rate: float = FALSE_DISCOVERIES) -> float:
    """The evidence from which strings count as random. An ordinary string has
    evidence of ``e`` or more with a chance of at most 10 ** -e, its p-value.

    Benjamini-Hochberg over a histogram of evidence in steps of 0.1, at most
    some thousand rows for any number of strings; infinite if none qualifies.
    """
    steps = (strings.groupBy(F.least(F.floor(F.col("evidence") * 10), F.lit(3000)).alias("step"))
             .agg(F.count("*").alias("n"),
                  F.sum(F.col("passed").cast("long")).alias("passed")).orderBy(F.desc("step")).collect())
    tested, found, cutoff = sum(row["n"] for row in steps), 0, float("inf")
    for row in steps:
        found += row["passed"]
        if found and 10 ** (-row["step"] / 10) * tested <= rate * found:
            cutoff = row["step"] / 10
    return cutoff


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``doc_id``, ``known`` and ``found``: arrays of (start, kind, end) ordered
    by start and kind; ``found`` holds the known forms and the random strings
    that touch none of them.

    A null text counts as empty and gives empty arrays. Every row gives a row,
    repeated rows too. Positions are code points, ends exclusive.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))

    def tested(s: Column) -> Column:
        return let(battery(s["value"]), lambda t: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
            F.coalesce(t["passed"], F.lit(False)).alias("passed"),
            F.greatest(t["evidence"], F.lit(0.0)).alias("evidence")))

    scanned = materialize(docs.select(
        "doc_id", F.sort_array(F.transform(known_spans(text), place)).alias("known"),
        F.transform(spans(text, STRING, "random"), tested).alias("strings")), "secret-spans")
    cutoff = discovery_cutoff(scanned.select(F.inline("strings")), rate)
    fresh = F.filter("strings", lambda s: s["passed"] & (s["evidence"] >= cutoff) & ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return scanned.select("doc_id", "known",
                          F.sort_array(F.concat("known", F.transform(fresh, place))).alias("found"))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mark: str = "[secret]", key: str = "doc_id") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; other texts stay as they
    are, and ``n_chars`` follows the new text. Rows are told apart by ``key``,
    which must be unique and not null."""
    found = find_secrets(docs.select(F.col(key).alias("doc_id"), "text")).where(F.size("found") > 0).select(F.col("doc_id").alias("__id"), "found")

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(
            s["end"].alias("at"), F.concat(state["out"], gap, F.lit(mark)).alias("out"))) \
            .otherwise(F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["out"].alias("out")))

    clean = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda state: F.concat(state["out"], F.substring(
                            F.col("text"), state["at"] + 1, F.length("text"))))
    return (docs.join(found, docs[key] == F.col("__id"), "left")
            .withColumn("text", F.when(F.col("found").isNotNull(), clean).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their
    spans, and all spans."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
