"""Join texts whose sets of five-word shingles have a Jaccard similarity of
at least 0.8, and group them by these links.

Two sets that similar differ in few shingles, so in any fixed order they share
shingles near the front. Texts are indexed by such a prefix. Shingles that few
texts have come first and are indexed one by one. Where those do not suffice,
the prefix goes on into frequent shingles, which are indexed in pairs: the
prefix is extended until two similar texts must share a pair. Every link is
then verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.llm.common import read_table, slices
from biomonitor.llm.components import connected_components
from biomonitor.llm.windows import MULTIPLIER, WordCodes, mix, window_hashes
from biomonitor.session import materialize, ship_package

SHINGLE = 5
PERCENT = 80
FREQUENT = 8                # texts from which a shingle counts as frequent
MAX_FREQUENT = 1 << 19      # frequent shingles told apart from the rest: 4 MB
COUNTED_AT_ONCE = 8_000_000
BAND = 1.3                  # similar sets lie in the same or the next size band
SPREAD = 32                 # classes that a set's frequent shingles are counted in
RARE_SPREAD = 128           # the same for its rare shingles


def shingle_set(text: str | None, codes: WordCodes) -> np.ndarray:
    """Sorted distinct shingle hashes; a text under five words is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(codes.codes(words), min(SHINGLE, len(words))))


def node_names(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set."""
    return np.array([int(mix(s * MULTIPLIER).sum()) for s in sets], np.uint64).view(np.int64)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of frequent shingles, most frequent last.

    Tasks count whole runs of texts and report what they saw twice or more.
    The result is only a hint on where to use pairs: links do not depend on it.
    It is cut to ``MAX_FREQUENT`` so that it can be sent to all executors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, held, size = WordCodes(), [], 0

        def report() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            again = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes[again].view(np.int64)), pa.array(counts[again])], ["shingle", "texts"])

        for batch in slices(batches, "text"):
            held += [shingle_set(text, codes) for text in batch["text"].to_pylist()]
            size += sum(map(len, held[-batch.num_rows:]))
            if size > COUNTED_AT_ONCE:
                yield report()
                held, size = [], 0
        if held:
            yield report()

    counted = (docs.select("text").mapInArrow(count, "shingle long, texts long")
               .groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= FREQUENT)
               .orderBy(F.desc("texts"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow())
    return counted["shingle"].to_numpy().view(np.uint64)[::-1].copy()


def prefix_keys(shingles: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set: single shingles, and pairs of frequent ones.

    ``rank`` is 0 for rare shingles and rises with frequency. A text similar to
    this one lacks fewer than ``need`` of its shingles, so it shares one of any
    ``need`` rare ones. Frequent shingles are dealt into classes by hash. If no
    pair of a class is shared, all its shingles but one are lacking; the prefix
    ends when those add up to ``need``. The number of classes grows with the
    size band, which keeps classes small; a set is indexed for its own band and
    the next, so two similar sets meet in one they have in common.
    """
    size = len(shingles)
    need = size - -(-PERCENT * size // 100) + 1
    rare = shingles[rank == 0]
    if size < 2 or len(rare) >= need:
        return rare[:need] if size > 1 else rare[:0], rare[:0]
    frequent = shingles[rank > 0][np.argsort(rank[rank > 0], kind="stable")]
    band = int(np.log(size) / np.log(BAND))
    keys = []
    for level in (band, band + 1):
        classes = max(1, int(BAND ** (level - 1) / 20))
        of = (mix(frequent ^ MULTIPLIER) % np.uint64(classes)).astype(np.int64)
        first = np.zeros(len(frequent), bool)
        first[np.unique(of, return_index=True)[1]] = True
        end = int(np.searchsorted(np.cumsum(~first), need - len(rare))) + 1
        members: dict[int, list[int]] = {}
        for shingle, name in zip(frequent[:end].tolist(), of[:end].tolist()):
            members.setdefault(name, []).append(shingle)
        pairs = [pair for group in members.values() for pair in combinations(sorted(group), 2)]
        if pairs:
            a, b = np.array(pairs, np.uint64).T
            keys.append(mix(a * MULTIPLIER + b + np.uint64(level)))
    return rare, np.concatenate(keys) if keys else rare[:0]


def ranked(shingles: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Rank by frequency, 0 for rare shingles; ``table`` holds sorted hashes."""
    known, ranks = table
    if not len(known):
        return np.zeros(len(shingles), np.int64)
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    return np.where(known[at] == shingles, ranks[at], 0)


def by_class(shingles: np.ndarray, classes: int) -> np.ndarray:
    """How many of the shingles fall into each class."""
    return np.bincount((mix(shingles) % np.uint64(classes)).astype(np.int64), minlength=classes)


def profiles(docs: DataFrame, table: Broadcast) -> DataFrame:
    """``doc_id``, ``size`` of its set, how many of it are ``rare``, ``node`` (a
    hash of the set, shared by texts with equal sets), its ``single`` and
    ``paired`` index keys, and the rare and frequent shingles counted by class
    (``rare_spread``, ``spread``)."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        as_lists = lambda arrays: pa.array([a.view(np.int64) for a in arrays], pa.list_(pa.int64()))
        for batch in slices(batches, "text"):
            sets = [shingle_set(text, codes) for text in batch["text"].to_pylist()]
            ranks = [ranked(shingles, table.value) for shingles in sets]
            keys = [prefix_keys(shingles, rank) for shingles, rank in zip(sets, ranks)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int((rank == 0).sum()) for rank in ranks], pa.int64()), pa.array(node_names(sets)),
                 as_lists([k[0] for k in keys]), as_lists([k[1] for k in keys]),
                 *(pa.array([by_class(s[(rank == 0) == rare], classes) for s, rank in zip(sets, ranks)],
                            pa.list_(pa.int32())) for rare, classes in ((True, RARE_SPREAD), (False, SPREAD)))],
                ["doc_id", "size", "rare", "node", "single", "paired", "rare_spread", "spread"])

    return materialize(docs.mapInArrow(
        profile, "doc_id long, size long, rare long, node long, single array<long>, paired array<long>, "
                 "rare_spread array<int>, spread array<int>"), "profiles")


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes with a common key, from rows sorted by key."""
    last, group = None, []
    for batch in batches:
        a, b = [], []
        for key, node, size in zip(*(batch[name].to_pylist() for name in ("key", "node", "size"))):
            if key != last:
                last, group = key, []
            for other, other_size in group:
                if 100 * min(size, other_size) >= PERCENT * max(size, other_size):
                    a.append(min(node, other))
                    b.append(max(node, other))
            group.append((node, size))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def screened(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Whether the counts by class leave it ``possible`` that the sets of a pair
    are similar, and the ``least`` and ``most`` frequent shingles that only one
    of the two can have."""
    def differing(kind: str) -> Column:
        steps = F.zip_with(f"x.{kind}", f"y.{kind}", lambda x, y: F.abs(x - y))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    frequent = differing("spread")
    sizes = F.col("x.size") + F.col("y.size")
    return pairs.join(counts.alias("x"), F.col("a") == F.col("x.node")).join(
        counts.alias("y"), F.col("b") == F.col("y.node")).select(
            "a", "b", ((100 + PERCENT) * (differing("rare_spread") + frequent) <= (100 - PERCENT) * sizes).alias("possible"),
            frequent.cast("long").alias("least"), (sizes - F.col("x.rare") - F.col("y.rare")).alias("most"))


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Whether the whole sets of each pair are ``similar``, and how many
    frequent shingles only one of the two has (``apart``)."""
    kinds = ("rare", "frequent")
    left, right = (sets.select(F.col("node").alias(side), *(F.col(kind).alias(f"{side}_{kind}") for kind in kinds))
                   for side in "ab")
    both = {kind: F.size(F.array_intersect(f"a_{kind}", f"b_{kind}")) for kind in kinds}
    either = {kind: F.size(f"a_{kind}") + F.size(f"b_{kind}") - both[kind] for kind in kinds}
    similar = 100 * (both["rare"] + both["frequent"]) >= PERCENT * (either["rare"] + either["frequent"])
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", similar.alias("similar"), (either["frequent"] - both["frequent"]).cast("long").alias("apart"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to, for ``docs`` with ``doc_id`` and ``text``.

    A null text or one without words has no shingles and no links. Rows that
    share an id each count. A row without an id links no others; it belongs to
    the group of the rows with an equal set, or to none. Texts with equal sets
    are one node from the start, so copies cost no pairs. Rare shingles have
    few texts, whose pairs are all verified. Frequent pairs may have very many:
    there each text is measured against one hub of the key, the text with the
    fewest rare shingles. Only where that leaves several components, the texts
    outside a key's largest component are compared with the rest, and most such
    pairs are ruled out by their distances from the hub and their shingle counts.
    Whole sets are only fetched for pairs that the counts don't rule out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = frequent_shingles(docs)
    order = np.argsort(frequent)
    table = spark.sparkContext.broadcast((frequent[order], order + 1))
    found = profiles(docs, table)
    nodes = materialize(found.where("size > 0 AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id")), "nodes")
    indexed = found.join(nodes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    single = (indexed.select(F.explode("single").alias("key"), "node", "size")
              .repartition("key").sortWithinPartitions("key", "node")
              .mapInArrow(neighbours, "a long, b long").where("a <> b"))
    paired = materialize(indexed.select(F.explode("paired").alias("key"), "node", "size", "rare").distinct(), "paired-keys")
    hubs = paired.groupBy("key").agg(F.min(F.struct("rare", "node"))["node"].alias("hub"))
    starred = paired.join(hubs, "key")
    stars = starred.where("node <> hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"))
    pairs = materialize(single.unionByName(stars).distinct(), "candidates")

    counts = materialize(indexed.select("node", "size", "rare", "rare_spread", "spread").dropDuplicates(["node"]), "counts")
    checked = materialize(screened(pairs, counts), "screened-pairs")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches, "text"):
            sets = [shingle_set(text, codes) for text in batch["text"].to_pylist()]
            # Other texts may share the id of the one that is looked for.
            asked = node_names(sets) == batch["node"].to_numpy()
            batch, sets = batch.filter(pa.array(asked)), [s for s, wanted in zip(sets, asked) if wanted]
            often = [ranked(s, table.value) > 0 for s in sets]
            rare, frequent = ([s[part == kind] for s, part in zip(sets, often)] for kind in (False, True))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], *(pa.array([a.view(np.int64) for a in arrays], pa.list_(pa.int64()))
                                  for arrays in (rare, frequent))], ["node", "rare", "frequent"])

    def verified(pairs: DataFrame) -> DataFrame:
        involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        owners = nodes.join(involved, "node", "left_semi").select(F.col("first_id").alias("doc_id"), "node")
        # Equal rows are told apart where the join has brought them together.
        sets = materialize(docs.join(owners, "doc_id").dropDuplicates(["doc_id", "node", "text"]).select("node", "text")
                           .mapInArrow(expand, "node long, rare array<long>, frequent array<long>"), "shingle-sets")
        return materialize(measured(pairs, sets), "measured-pairs")

    compared = verified(checked.where("possible").select("a", "b")).select(
        "a", "b", "similar", F.col("apart").alias("least"), F.col("apart").alias("most")).unionByName(
            checked.where("NOT possible").select("a", "b", F.lit(False).alias("similar"), "least", "most"))
    links = compared.where("similar").select("a", "b")
    groups = connected_components(links)

    placed = materialize(
        starred.join(groups, "node", "left").withColumns({"a": F.least("hub", "node"), "b": F.greatest("hub", "node")})
        .join(compared, ["a", "b"], "left").select(
            "key", "node", "size", "rare", F.coalesce("component", "node").alias("component"),
            *(F.coalesce(bound, F.lit(0)).alias(bound) for bound in ("least", "most"))), "placed-keys")
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    split = (parts.groupBy("key").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("parts"))
             .where("parts > 1").select("key", "main"))
    crowded = materialize(placed.join(split, "key").join(counts.select("node", "spread"), "node"), "crowded-keys")
    outside = crowded.where("component <> main")
    # Two texts that share a rare shingle are compared already. All others
    # differ in all their rare shingles, and in as many frequent ones at least
    # as their distances from the hub do, and as their counts by class do.
    # Similar sets differ in few.
    in_classes = " + ".join(f"abs(x.spread[{i}] - y.spread[{i}])" for i in range(SPREAD))
    few = " AND ".join(f"{100 + PERCENT} * (x.rare + y.rare + {apart}) <= {100 - PERCENT} * (x.size + y.size)"
                       for apart in ("greatest(x.least - y.most, y.least - x.most, 0)", in_classes))
    missing = materialize(
        outside.alias("x").join(crowded.alias("y"), "key")
        .where(f"x.component <> y.component AND {few}")
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct().join(pairs, ["a", "b"], "left_anti"), "candidates")
    if not missing.isEmpty():
        groups = connected_components(links.unionByName(verified(missing).where("similar").select("a", "b")))

    placed_nodes = nodes.join(groups, "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = placed_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed_nodes.join(smallest, "component").select("node", "component_id")
    return (found.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("node")).alias("node"))
            .join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by near-equal texts."""
    return similar_groups(read_table(spark, data_dir, "documents"))
