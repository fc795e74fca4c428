"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit in ``failures``
next to the measurements it used. A policy is a set of rules, that is a bit
mask, so another policy, or the effect of leaving a rule out, is worked out
from the ledger without reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.llm.common import let, read_table, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Rule name -> what fails it, over the measurement columns. The position of a
# rule is its bit, so rules are only ever appended.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "n_symbols > n_words",
    "repeated_lines": "n_lines >= 5 AND 2 * n_dup_lines > n_lines",
    "unbroken_text": "word_chars > 100 * n_words",
}

# Policy version -> the rules it enforces.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def repeated_words(found: Column) -> Column:
    """How many words lie in windows of five that the text holds twice or more.

    Windows are compared by 64-bit hashes. Equal windows are neighbours once
    sorted, so the cost is that of a sort, also for texts that repeat a lot.
    """
    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))

    def positions(s: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))
        index = F.sequence(F.lit(0), F.size(s) - 1)
        hits = F.filter(index, lambda i: same(i, i + 1) | same(i, i - 1))
        return F.sort_array(F.transform(hits, lambda i: F.get(s, i)["start"]))

    def covered(p: Column) -> Column:
        steps = F.zip_with(p, F.slice(p, 2, F.size(p)),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(
            grams, lambda g, i: F.struct(g.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")) \
            .otherwise(let(let(ordered, positions), covered))

    return F.when(F.size(found) <= WINDOW, F.lit(0).cast("long")).otherwise(let(hashed(found), count))


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add measurements and ``failures``, one bit per rule of ``RULES``.

    A null text counts as empty: all measurements are 0, and it fails
    ``too_few_words``. Repeated rows are measured alike and all stay. Columns
    of ``docs`` named like a measurement are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found, lines = F.col("__words"), F.col("__lines")
    measured = (
        docs.withColumns({
            "__words": words(body),
            "__lines": F.filter(F.split(body, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]"))),
        }).withColumns({
            "n_words": F.size(found).cast("long"),
            "word_chars": F.length(F.array_join(found, "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_words(found),
        }).drop("__words", "__lines"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def passing(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger rows that pass the policy.

    Rows are dropped by exploding an empty value: a plain filter would be moved
    below the measurements and repeat their work in its condition.
    """
    return ledger.withColumn("__passes", F.explode(F.when(passes(policy), F.array(F.lit(True))))).drop("__passes")


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only
    this rule rejects (what leaving the rule out would bring back).

    Documents are counted per distinct ``failures`` value first, so what is
    grouped per rule is at most two to the number of rules.
    """
    mask = policy_mask(policy)
    names = list(RULES)
    rules = F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[policy])))
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    counted = ledger.groupBy(failed.alias("failures")).agg(F.count("*").alias("docs"))
    return (counted.select("failures", "docs", rules.alias("r"))
            .groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("docs"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("docs"))
                       .otherwise(0)).alias("failed_only_here")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, and say whether it passes the base rules
    (length and repetition) and the full policy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")
