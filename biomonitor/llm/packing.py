"""Pack tokenised documents into training sequences of one fixed length.

Only how many pieces there are of each length matters for packing, and that
histogram is small however large the collection is. Patterns are combinations
of two or three lengths that fill a sequence exactly. Non-negative least
squares finds how often each pattern has to be used for all of them together to
use up the histogram. The repeats are rounded, and what is left over is packed
largest first, each sequence filled up by the lengths that fit best.

Spark then numbers the pieces of each length, which tells every piece its
sequence and its place there. Pieces of one length are numbered in many
groups, so that a very common length is no burden to a single task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomonitor.llm.byte_level import WordEncoder
from biomonitor.llm.common import read_table, slices
from biomonitor.session import materialize, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 2048
END_ID = 0
SLICE_BYTES = 2 << 20
# Triples that are tried per longest length.
PARTNERS = 4
# Steps of the least-squares fit; more change the packing by a few sequences.
FIT_STEPS = 200


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut to pieces
    of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). All pieces of a
    document but the first are full. A null text counts as empty; rows with
    equal or missing ids are documents of their own.
    """
    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        for batch in slices(batches, "text", SLICE_BYTES):
            rows, pieces, starts, lengths, parts = [], [], [], [], []
            for row, ids in enumerate(map(encoder.encode, batch["text"].to_pylist())):
                ids += end
                size = len(ids) // 4
                first = size % capacity or capacity
                bounds = [0, *range(first, size + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    parts.append(ids[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, piece int, start long, length long, ids binary")


def full_patterns(counts: np.ndarray, partners: int = PARTNERS) -> np.ndarray:
    """Rows of three lengths, in falling order, that add up to the capacity and
    that all occur; a pair has 0 as its third. ``counts[l]`` is the number of
    pieces of length ``l``, up to the capacity.

    Each longest length comes with its pair and with the triples whose rarer
    member is most frequent, at most ``partners`` of them.
    """
    capacity = len(counts) - 1
    found = [np.zeros((0, 3), np.int64)]
    for longest in np.flatnonzero(counts[:capacity]):
        rest = capacity - longest
        second = np.arange((rest + 1) // 2, min(longest, rest) + 1)
        third = rest - second
        common = np.minimum(counts[second], np.where(third > 0, counts[third], counts[second]))
        best = np.argsort(-common, kind="stable")[:partners]
        best = np.union1d(best[common[best] > 0], np.flatnonzero((third == 0) & (common > 0)))
        found.append(np.stack([np.full(len(best), longest), second[best], third[best]], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern so that together they come closest to
    ``counts``: non-negative least squares by accelerated projected gradients.

    Misfits weigh with the square of the length, since short pieces find a
    place anywhere.
    """
    size = len(counts)
    target = counts.astype(float)
    target[0] = 0
    weight = (np.arange(size) / size) ** 2

    def used(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, repeats, size) for column in patterns.T)
        total[0] = 0
        return total

    def slope(misfit: np.ndarray) -> np.ndarray:
        misfit = misfit * weight
        return sum(misfit[column] for column in patterns.T)

    # The largest eigenvalue of the normal equations bounds the step length.
    direction = np.ones(len(patterns))
    for _ in range(20):
        direction = slope(used(direction))
        bound = np.linalg.norm(direction)
        direction /= bound
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        moved = np.maximum(ahead - slope(used(ahead) - target) / (1.05 * bound), 0)
        following = (1 + math.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - repeats)
        repeats, momentum = moved, following
    return repeats


def _fill(left: np.ndarray, space: int) -> list[int]:
    """Lengths from ``left`` that fill ``space`` as well as possible: exactly by
    one or two if they can, else the longest that fits comes first."""
    chosen: list[int] = []
    left = left.copy()
    while space > 0:
        if left[space]:
            return [*chosen, space]
        fitting = np.flatnonzero(left[:space])
        fitting = fitting[fitting > 0]
        if not len(fitting):
            break
        others = space - fitting
        pairs = fitting[(left[others] > 0) & ((others != fitting) | (left[fitting] > 1))]
        if len(pairs):
            return [*chosen, int(pairs[-1]), int(space - pairs[-1])]
        longest = int(fitting[-1])
        chosen.append(longest)
        left[longest] -= 1
        space -= longest
    return chosen


def _plan(counts: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> list[tuple[list[int], int]]:
    """Use the patterns as often as told while there are pieces for them, then
    pack the others largest first."""
    capacity = len(counts) - 1
    left = counts.copy()
    plan = []
    # Long pieces have the fewest partners, so their patterns come first.
    for at in np.flatnonzero(repeats)[::-1]:
        chosen = patterns[at][patterns[at] > 0]
        lengths, times = np.unique(chosen, return_counts=True)
        if n := int(min(repeats[at], (left[lengths] // times).min())):
            plan.append((chosen.tolist(), n))
            left[lengths] -= n * times
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        chosen = [longest, *_fill(left, capacity - longest)]
        left[longest] += 1
        lengths, times = np.unique(chosen, return_counts=True)
        n = int((left[lengths] // times).min())
        plan.append((chosen, n))
        left[lengths] -= n * times
    return plan


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Lengths of the pieces in a sequence, and how many sequences are filled
    so; together they use up ``counts`` exactly.

    Where long pieces abound, exact fills can use up the short pieces that
    others need; so the fit is also tried at half its repeats and at none, and
    the plan with the fewest sequences is taken.
    """
    counts = counts.astype(np.int64)
    counts[0] = 0
    patterns = full_patterns(counts)
    repeats = fit_repeats(patterns, counts) if len(patterns) else np.zeros(0)
    plans = [_plan(counts, patterns, np.rint(repeats * share).astype(np.int64)) for share in (1, 0.5, 0)]
    return min(plans, key=lambda plan: sum(n for _, n in plan))


def _places(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length and pattern: the first piece number that it takes, how
    many pieces a sequence takes, the pattern's first sequence, and the offset
    of the pieces in it."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            times = lengths.count(length)
            rows.append((length, taken.get(length, 0), times, sequence, offset))
            taken[length] = taken.get(length, 0) + times * repeats
            offset += times * length
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "times", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence that each
    piece goes to, and its place there. Sequences have no gaps.

    ``pieces`` needs a ``length`` from 1 to ``capacity``, else the job stops; its
    other columns are kept, but for those named like the two new ones.
    """
    ship_package(pieces.sparkSession)
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    saved = materialize(pieces.select(F.struct(*kept).alias("piece"), F.col("length").cast("long").alias("length"),
                                      F.monotonically_increasing_id().alias("row")), "pieces")
    invalid = saved.where(f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}").select("length").first()
    if invalid:
        raise ValueError(f"a piece has length {invalid['length']}, outside 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    for row in saved.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    places = _places(plan_sequences(counts))

    groups = 1 + math.isqrt(int(counts.sum()))
    dealt = saved.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "group").agg(F.count("*").alias("n")).select(
        "length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("row")) - 1
    numbered = dealt.withColumn("number", within).join(before, ["length", "group"]).select(
        "piece", "length", (F.col("number") + F.col("before")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places["length"] << 42) | places["first"]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            at = np.searchsorted(keys, (length << 42) | number, "right") - 1
            step, nth = np.divmod(number - places["first"][at], places["times"][at])
            yield pa.RecordBatch.from_arrays(
                [batch["piece"], pa.array(places["sequence"][at] + step),
                 pa.array(places["offset"][at] + nth * length)], ["piece", "sequence_id", "offset"])

    schema = f"piece {saved.schema['piece'].dataType.simpleString()}, sequence_id long, offset long"
    return numbered.mapInArrow(place, schema).select("piece.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; the ids of each piece are told by their checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(read_table(spark, data_dir, "documents"), path)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
