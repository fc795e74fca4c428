"""Score texts with a hierarchical Pitman-Yor language model.

Each context (the word before; the end of a text stands for the start of the
next) is a restaurant whose customers are the words seen after it. Customers
sit at tables, and every table is a customer of the parent restaurant that all
contexts share, whose own tables draw from a uniform distribution. Words seen
in few contexts thus count less than words seen in many. The seating is sampled
by Gibbs sweeps and the predictive probabilities of the samples are averaged.

Counts are rows per context and word, totals are rows per context or per word,
and sweeps join them. A word seen once after a context fills one table in any
seating, so only pairs seen more often take part in the sweeps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.llm.common import read_table, settings, slices
from biomonitor.llm.windows import WordCodes, mix
from biomonitor.session import materialize, ship_package

PART_ROWS = 1_000_000                    # rows seated in one task
SWEEPS = 3
DISCOUNT, STRENGTH = 0.8, 5.0            # of the contexts
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 50.0
ONE_BY_ONE = 32                          # customers seated singly, later ones in batches
COMMON_PAIR = 0.00001                    # at most 100,000 pairs are this common
END = np.uint64(0x5851F42D4C957F2D)      # stands for the end of a text
# Training saves every table that it reads again, so nothing needs a finished job's shuffle files.
TIDY = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def held_out(doc_id: int) -> bool:
    """Whether a document is kept from training: one in ten, by its id."""
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def tokens(texts: list[str | None], codes: WordCodes) -> tuple[np.ndarray, ...]:
    """Context, word and text number of every token; each text ends in ``END``,
    which is also the context of the next text's first word."""
    found = [np.append(codes.codes((text or "").encode().lower().split()), END) for text in texts]
    words = np.concatenate(found)
    return np.roll(words, 1), words, np.repeat(np.arange(len(texts)), [len(f) for f in found])


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for context and word; ``pair_key`` is the same for columns."""
    return (contexts << np.uint64(1) | contexts >> np.uint64(63)) ^ words


def pair_key() -> Column:
    context = F.col("context")
    return F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63)).bitwiseXOR(F.col("word"))


def seat(counts: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables each group of customers fills. ``new_table`` is
    the weight of opening a table next to that of the customers seated."""
    tables = np.minimum(counts, 1).astype(np.float64)
    seated, going = 1, np.flatnonzero(counts > 1)
    while len(going):
        batch = np.minimum(max(1, seated // ONE_BY_ONE), counts[going] - seated)
        chance = new_table[going] / (np.maximum(seated - discount * tables[going], 1e-9) + new_table[going])
        tables[going] += rng.binomial(batch, chance)
        seated += max(1, seated // ONE_BY_ONE)
        going = going[counts[going] > seated]
    return tables


def seated(rows: DataFrame, key: list[str], discount: float, sweep: int, size: int) -> DataFrame:
    """Sample ``tables`` for rows of ``customers`` and ``opening``, the weight of
    a new table. Parts and their order follow from ``key``, and so do the draws."""
    names = [name for name in rows.columns if name != "opening"]
    schema = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in names) + ", tables double"

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in key])
        rng = np.random.default_rng([table["part"][0].as_py(), sweep, len(key)])
        tables = seat(table["customers"].to_numpy(), table["opening"].to_numpy(), discount, rng)
        return table.select(names).append_column("tables", pa.array(tables))

    part = F.pmod(F.xxhash64(*key), F.lit(1 + size // PART_ROWS))
    return rows.withColumn("part", part).groupBy("part").applyInArrow(run, schema)


def count_pairs(docs: DataFrame) -> DataFrame:
    """``context``, ``word``, how often the pair occurs in training texts
    (``customers``) and in all texts (``uses``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches, "text"):
            context, words, doc = tokens(batch["text"].to_pylist(), codes)
            trained = np.array([not held_out(i) for i in batch["doc_id"].to_pylist()])
            _, first, pair = np.unique(pair_keys(context, words), return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(context[first].view(np.int64)), pa.array(words[first].view(np.int64)),
                 pa.array(np.bincount(pair, trained[doc]).astype(np.int64)), pa.array(np.bincount(pair))],
                ["context", "word", "customers", "uses"])

    return materialize(docs.mapInArrow(count, "context long, word long, customers long, uses long")
                       .groupBy("context", "word").agg(F.sum("customers").alias("customers"), F.sum("uses").alias("uses")),
                       "word-pairs")


def train(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, dict]:
    """Sample the seating. Returns pairs seen twice or more with their tables by
    sweep (``t1``, ...), contexts with their ``total`` and tables (``t1``, ...),
    words with their ``frequency`` and parent probabilities (``p1``, ...), and
    ``tokens``, ``kinds`` of words and probabilities of unseen words (``p1``, ...)."""
    seen = pairs.where("customers > 0")
    once = F.sum((F.col("customers") == 1).cast("double")).alias("once")
    contexts = materialize(seen.groupBy("context").agg(
        F.sum("customers").alias("total"), once, F.count("*").cast("double").alias("t0")), "contexts")
    words = materialize(seen.groupBy("word").agg(
        F.sum("customers").alias("frequency"), once, F.count("*").alias("tables")), "words")
    known = words.agg(F.coalesce(F.sum("frequency"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first().asDict()
    kinds = known["kinds"]
    repeated = seen.where("customers > 1")
    many = repeated.count()

    def add_parent(words: DataFrame, sweep: int, root_tables: float) -> tuple[DataFrame, float]:
        """Seat the parent restaurant, whose customers are the words' ``tables``."""
        opening = (ROOT_STRENGTH + ROOT_DISCOUNT * root_tables) / (kinds + 1)
        rows = materialize(seated(words.withColumnRenamed("tables", "customers").withColumn("opening", F.lit(opening)),
                                  ["word"], ROOT_DISCOUNT, sweep, kinds), "parent")
        customers, tables = rows.agg(F.sum("customers"), F.sum("tables")).first()
        weight = ROOT_STRENGTH + (customers or 0)
        known[f"p{sweep}"] = unseen = (ROOT_STRENGTH + ROOT_DISCOUNT * (tables or 0)) / (kinds + 1) / weight
        own = (F.col("customers") - ROOT_DISCOUNT * F.col("tables")) / weight
        return rows.withColumn(f"p{sweep}", own + unseen).drop("customers", "tables"), tables or 0

    words, root_tables = add_parent(words, 0, kinds)
    for sweep in range(1, SWEEPS + 1):
        opening = (STRENGTH + DISCOUNT * F.col("__context")) * F.col("__parent")
        rows = (repeated.join(contexts.select("context", F.col(f"t{sweep - 1}").alias("__context")), "context")
                .join(words.select("word", F.col(f"p{sweep - 1}").alias("__parent")), "word")
                .withColumn("opening", opening).drop("__context", "__parent"))
        repeated = materialize(seated(rows, ["context", "word"], DISCOUNT, sweep, many)
                               .withColumnRenamed("tables", f"t{sweep}"), "seating")
        tables = lambda key: repeated.groupBy(key).agg(F.sum(f"t{sweep}").alias("__more"))
        total = F.col("once") + F.coalesce("__more", F.lit(0.0))
        contexts = materialize(contexts.join(tables("context"), "context", "left")
                               .withColumn(f"t{sweep}", total).drop("__more"), "contexts")
        words, root_tables = add_parent(words.join(tables("word"), "word", "left").withColumn(
            "tables", total.cast("long")).drop("__more"), sweep, root_tables)
    return repeated, contexts, words, known


def pair_scores(pairs: DataFrame) -> tuple[DataFrame, dict]:
    """``pair`` (its hash), ``uses``, whether its word is ``known``, and its log10
    probabilities ``base`` and ``score``; and what ``train`` says of all words."""
    repeated, contexts, words, known = train(pairs)
    sweeps = range(1, SWEEPS + 1)
    tables = sum((F.col(f"t{s}") for s in sweeps), F.lit(0.0)) / SWEEPS
    with_own = lambda rows, tables: rows.select(
        "context", "word", "uses", (F.col("customers") - DISCOUNT * tables).alias("own"))
    own = with_own(pairs.where("customers <= 1"), F.col("customers")).unionByName(with_own(repeated, tables))
    parent = sum(((STRENGTH + DISCOUNT * F.coalesce(f"t{s}", F.lit(0.0))) * F.coalesce(f"p{s}", F.lit(known[f"p{s}"]))
                  for s in sweeps), F.lit(0.0)) / SWEEPS
    frequency = F.coalesce("frequency", F.lit(0))
    return materialize(
        own.join(contexts.drop("once"), "context", "left").join(words.drop("once"), "word", "left").select(
            pair_key().alias("pair"), "uses", (frequency > 0).cast("long").alias("known"),
            F.log10((frequency + 0.1) / (known["tokens"] + 0.1 * (known["kinds"] + 1))).alias("base"),
            F.log10((F.col("own") + parent) / (STRENGTH + F.coalesce("total", F.lit(0)))).alias("score")),
        "pair-scores"), known


def score(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model trained on
    those not held out: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen
    in training), ``train_tokens``, ``base_score`` (smoothed word frequencies)
    and ``score``, both log10 probabilities.

    Words are lower-cased (A-Z); a text ends in a token of its own, all there is
    to a null or empty text. Rows without an id are left out, rows that share
    one are added up. Common pairs are scored where the texts are read; the
    others, none of which makes up much of the texts, are joined to their scores.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    with settings(spark, TIDY):
        pairs, known = pair_scores(count_pairs(docs))
    total = pairs.agg(F.sum("uses")).first()[0] or 0
    common = pairs.where(F.col("uses") >= COMMON_PAIR * total).toArrow()
    order = np.argsort(common["pair"].to_numpy().view(np.uint64))
    table = spark.sparkContext.broadcast(
        [common["pair"].to_numpy().view(np.uint64)[order],
         *(common[name].to_numpy()[order] for name in ("known", "base", "score"))])

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text a row with the sums over its common pairs, under a key that
        spreads such rows, and a row for each other pair."""
        codes, (keys, *values) = WordCodes(), table.value
        for batch in slices(batches, "text"):
            ids = batch["doc_id"].to_numpy()
            context, words, doc = tokens(batch["text"].to_pylist(), codes)
            sizes, pair = np.bincount(doc), pair_keys(context, words)
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            is_common = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            sums = [np.bincount(doc[is_common], v[at[is_common]], len(ids)) for v in values]
            pair, doc = pair[~is_common], doc[~is_common]
            order = np.lexsort((pair, doc))
            pair, doc = pair[order], doc[order]
            first = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])][:len(pair)])
            none = np.zeros(len(first))
            columns = [np.r_[ids, ids[doc[first]]], np.r_[mix(ids.view(np.uint64)), pair[first]].view(np.int64),
                       np.r_[np.zeros(len(ids), np.int64), np.diff(first, append=len(pair))],
                       np.r_[sizes, none].astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(np.r_[sums[0], none].astype(np.int64)),
                 *(pa.array(np.r_[s, none]) for s in sums[1:])],
                ["doc_id", "pair", "n", "n_tokens", "n_known", "base_score", "score"])

    scores = pairs.where(F.col("uses") < COMMON_PAIR * total).select(
        "pair", "known", F.col("base").alias("pair_base"), F.col("score").alias("pair_score"))
    uses = docs.mapInArrow(use, "doc_id long, pair long, n long, n_tokens long, n_known long, base_score double, score double")
    added = lambda name, value: F.sum(F.col(name) + F.coalesce(F.col("n") * F.col(value), F.lit(0))).alias(name)
    return uses.join(scores, "pair", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), added("n_known", "known"), added("base_score", "pair_base"),
        added("score", "pair_score")).select(
            "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).alias("held_out"),
            "n_tokens", "n_known", F.lit(known["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def perplexity(scored: DataFrame, column: str = "score") -> float:
    """Perplexity per token of the held-out texts."""
    row = scored.where("held_out").agg(F.sum(column), F.sum("n_tokens")).first()
    return 10 ** (-row[0] / row[1])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on nine in ten of them."""
    return score(read_table(spark, data_dir, "documents"))
