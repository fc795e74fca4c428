"""Mix sources to target shares of a token budget.

The budget is cut into blocks of equal size. Sources receive blocks by the
Sainte-Lague method (highest quotients target / 1, 3, 5, ...), and so do the
shards of each source, which gives every shard an integer quota. Within a
shard, documents are laid end to end in a seeded order and the quota is taken
from the front, going round again when it exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomonitor.llm.common import read_table, words
from biomonitor.session import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000


def source_targets(sources: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights``, repeating. The
    total size is shared by weight; a source stops at ``max_repeats`` times its
    size and the excess is shared again. The result is the lesser of that limit
    and ``level * weight``, where ``level`` follows from the sources sorted by
    the level at which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    full_at = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    after = full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sources
            .withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
            .withColumn("limit", F.col("source_size") * max_repeats)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"),
                                              F.struct("full_at", "level"))).over(everything)["level"])
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target")))


def apportion(cells: DataFrame, group: list[str], cell: list[str], votes: str, seats: str) -> DataFrame:
    """Share the integer ``seats`` of each group among its cells in proportion
    to ``votes`` by highest quotients (Sainte-Lague), as column ``quota``.

    A cell's seats differ from its exact share of the seats by at most half a
    seat plus its share of half the number of cells, so only seats within that
    distance are ranked: about two per cell, however many seats there are.
    Ties go to the first cell in order.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(whole)), F.lit(0.0))
    slack = F.col("share") * F.count("*").over(whole) / 2 + 0.5
    exact = F.col("share") * F.col(seats)
    bounds = (cells.withColumn("share", share)
              .withColumn("low", F.greatest(F.ceil(exact - slack) - 1, F.lit(0)))
              .withColumn("high", F.floor(exact + slack) + 1)
              .withColumn("open", F.col(seats) - F.sum("low").over(whole)))
    order = Window.partitionBy(*group).orderBy(F.col("quotient").desc(), *(F.col(c).asc_nulls_last() for c in cell))
    won = (bounds.withColumn("seat", F.explode(F.sequence(F.col("low") + 1, F.col("high"))))
           .withColumn("quotient", F.col(votes) / (2 * F.col("seat") - 1))
           .withColumn("won", (F.row_number().over(order) <= F.col("open")) & (F.col(votes) > 0)))
    keys = list(dict.fromkeys(group + cell))
    return won.groupBy(*keys).agg(
        (F.first("low") + F.sum(F.col("won").cast("long"))).alias("quota"))


def mix(docs: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS, key: str = "doc_id") -> DataFrame:
    """How many words of each document the mix takes: ``doc_id``, ``size``,
    ``source_size``, ``target`` (its source's) and ``taken``, repeats counted.

    Needs ``doc_id``, ``source`` and ``text``. A null text has size 0 and gives
    nothing; a null source is a source of its own; rows with equal ids count
    each. The same rows and seed give the same result. Another ``key`` of the
    rows is returned too; it tells rows with equal ids apart and stands in for
    missing ones.
    """
    keys = [] if key == "doc_id" else [key]
    missing = [F.when(F.col("doc_id").isNull(), F.col(k)) for k in keys]
    sized = materialize(docs.select("doc_id", *keys, "source", F.size(words(F.col("text"))).cast("long").alias("size")),
                        "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals).withColumn(
        "seats", F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long"))
    quotas = apportion(targets, [], ["source"], "target", "seats")
    sources = materialize(
        targets.drop("seats").alias("t").join(quotas.alias("q"), F.expr("t.source <=> q.source"))
        .select("t.*", F.col("quota").alias("seats"),
                F.ceil(F.greatest("source_size", F.lit(1)) / shard_words).alias("shards")), "source-quotas")

    placed = (sized.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source"))
              .select("d.*", "source_size", "target", "seats",
                      F.pmod(F.xxhash64("doc_id", *missing, F.lit(seed)), F.col("shards")).alias("shard")))
    shards = (placed.groupBy("source", "shard")
              .agg(F.sum("size").alias("shard_size"), F.first("seats").alias("seats")))
    shards = shards.join(
        apportion(shards, ["source"], ["shard"], "shard_size", "seats")
        .select(F.col("source").alias("q_source"), F.col("shard").alias("q_shard"), "quota"),
        F.expr("source <=> q_source AND shard = q_shard")).select(
            F.col("source").alias("s_source"), F.col("shard").alias("s_shard"), "shard_size",
            F.least(F.col("quota") * block_words, F.col("shard_size") * MAX_REPEATS).alias("wanted"))

    seeded = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id", *missing), "doc_id", "size", *keys)
    end = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rounds = F.coalesce(F.expr("wanted div nullif(shard_size, 0)"), F.lit(0))
    front = F.col("wanted") - rounds * F.col("shard_size")
    return (placed.withColumn("end", end)
            .join(shards, F.expr("source <=> s_source AND shard = s_shard"))
            .select("doc_id", *keys, "size", "source_size", "target",
                    (rounds * F.col("size")
                     + F.greatest(F.lit(0), F.least("end", front) - F.col("end") + F.col("size"))
                     ).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 17, key: str = "doc_id") -> DataFrame:
    """The documents as the mix takes them: each row as often as its words are
    taken, rounded to whole documents, so some are left out and some repeat.

    Rows are told apart by ``key``, which must be unique and not null; empty
    documents are left out.
    """
    copies = mix(docs, seed, key=key).select(
        F.col(key).alias("__id"), F.expr("int(round(taken / nullif(size, 0)))").alias("__copies")
    ).where("__copies > 0")
    return (docs.join(copies, docs[key] == F.col("__id"))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed 5 : 2 : 1."""
    return mix(read_table(spark, data_dir, "documents"))
