"""Remove passages of 20 words or more that an earlier text already holds.

Every run of 20 words is kept as a hash, and equal hashes mark a repeated
passage, of which all but the earliest are repeats. Runs are dealt into groups
by their first words; since few words make up much of any text, common
beginnings are followed further, until the group they lead to should fit into
memory. Each group is sorted by hash, so that equal runs are neighbours.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.llm.common import read_table, slices
from biomonitor.llm.common_words import COMMON_SHARE, common_words
from biomonitor.llm.windows import MULTIPLIER, WordCodes, mix, window_hashes
from biomonitor.session import ship_package

DEPTH = 20
GROUP_SUFFIXES = 2_000_000
SLICE_BYTES = 2 << 20        # a task holds some 30 bytes of hashes and places for each
SUFFIXES = "group_id int, docs binary, counts binary, starts binary, paths array<long>"


def beginnings(codes: np.ndarray, starts: np.ndarray, total: int, names: np.ndarray,
               shares: np.ndarray) -> np.ndarray:
    """A hash of the first words of each suffix: as many as it takes until
    suffixes that begin so should fit into one group."""
    share = np.full(len(codes), COMMON_SHARE)
    if len(names):
        at = np.minimum(np.searchsorted(names, codes), len(names) - 1)
        share = np.where(names[at] == codes, shares[at], share)
    expected = np.full(len(starts), float(total))
    begun = np.zeros(len(starts), np.uint64)
    going = np.arange(len(starts))
    for word in range(DEPTH):
        at = starts[going] + word
        begun[going] = begun[going] * MULTIPLIER + codes[at]
        expected[going] *= share[at]
        going = going[expected[going] > GROUP_SUFFIXES / 20]
        if not len(going):
            break
    return mix(begun)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers that mostly rise in small steps, as compressed steps: first the
    lowest byte of each, then the next ones, which are nearly all alike."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return zlib.compress(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes() if len(steps) else b"", 1)


def unpack(rows: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows, one row after the other."""
    steps = [np.frombuffer(zlib.decompress(row), np.uint8).reshape(np.dtype(kind).itemsize, -1) for row in rows.to_pylist()]
    return np.concatenate([np.cumsum(np.ascontiguousarray(s.T).view(kind).ravel(), dtype=kind) for s in steps])


def _row(group: int, docs: np.ndarray, starts: np.ndarray, paths: np.ndarray) -> dict:
    """One group's suffixes, sorted by document."""
    first = np.flatnonzero(np.diff(docs, prepend=docs[0] - 1)) if len(docs) else np.zeros(0, np.int64)
    return {"group_id": group, "docs": pack(docs[first]),
            "counts": pack(np.diff(first, append=len(docs)).astype(np.int32)),
            "starts": pack(starts.astype(np.int32)), "paths": paths.view(np.int64)}


def _places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every suffix."""
    return np.repeat(unpack(table["docs"], np.int64), unpack(table["counts"], np.int32)), unpack(table["starts"], np.int32)


ARROW_SUFFIXES = pa.schema([
    ("group_id", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()),
    ("starts", pa.binary()), ("paths", pa.list_(pa.int64()))])
REPEATS = pa.schema([("doc_id", pa.int64()), ("starts", pa.list_(pa.int32()))])


def group_repeats(table: pa.Table, groups: int) -> pa.Table:
    """Repeats of one group: suffixes whose first 20 words an earlier suffix has
    too, without their paths and dealt into new groups by document. Rows without
    paths hold repeats found before."""
    paths = table["paths"].combine_chunks().flatten().to_numpy()
    has_paths = pa.compute.list_value_length(table["paths"]).to_numpy() > 0
    docs, starts = _places(table.filter(pa.array(has_paths))) if has_paths.any() else (paths, paths)
    order = np.lexsort((starts, docs, paths))
    again = order[1:][paths[order][1:] == paths[order][:-1]]
    docs, starts = docs[again], starts[again]
    if not has_paths.all():
        before = _places(table.filter(pa.array(~has_paths)))
        docs, starts = np.append(docs, before[0]), np.append(starts, before[1])
    group = (mix(docs.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
    order = np.lexsort((starts, docs, group))
    parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
    return pa.Table.from_pylist([_row(int(group[part[0]]), docs[part], starts[part], paths[:0]) for part in parts],
                                ARROW_SUFFIXES)


def document_starts(table: pa.Table) -> pa.Table:
    """The repeats of a group of documents, one row per document."""
    docs, starts = _places(table)
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    first = np.flatnonzero(np.diff(docs, prepend=docs[0] - 1))
    offsets = pa.array(np.append(first, len(docs)).astype(np.int32))
    return pa.table([pa.array(docs[first]), pa.ListArray.from_arrays(offsets, pa.array(starts))], schema=REPEATS)


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``starts``: where 20 words begin that also begin earlier,
    in a text with a smaller id or before in the same text. Texts without such
    places have no row, others one."""
    total, names, shares = common_words(docs)
    groups = int(1 + total // GROUP_SUFFIXES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches, "text", SLICE_BYTES):
            batch = batch.sort_by("doc_id")
            texts = [codes.codes((text or "").encode().split()) for text in batch["text"].to_pylist()]
            sizes = np.array([len(t) for t in texts])
            words = np.concatenate(texts)
            ends = np.cumsum(sizes)
            suffixes = np.maximum(sizes - DEPTH + 1, 0)
            owner = np.repeat(np.arange(len(sizes)), suffixes)
            start = np.arange(len(owner)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
            if not len(owner):
                continue
            at = (ends - sizes)[owner] + start
            paths = window_hashes(words, DEPTH)[at]
            ids = batch["doc_id"].to_numpy()[owner]
            # What repeats among these texts needs no comparison with others:
            # only the earliest suffix of each path goes on to its group.
            earliest = np.zeros(len(owner), bool)
            earliest[np.unique(paths, return_index=True)[1]] = True
            again = np.flatnonzero(~earliest)
            rows = [_row(int(ids[0] % groups), ids[again], start[again], paths[:0])] if len(again) else []
            kept = np.flatnonzero(earliest)
            group = (beginnings(words, at[kept], total, names, shares) % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                rows.append(_row(int(group[part[0]]), ids[kept[part]], start[kept[part]], paths[kept[part]]))
            yield pa.RecordBatch.from_pylist(rows, ARROW_SUFFIXES)

    def repeats(table: pa.Table) -> pa.Table:
        return group_repeats(table, groups)

    # A text's repeats lie in most groups. They leave a group packed for many
    # texts together, as rows of their own would be groups times texts.
    return (docs.mapInArrow(deal, SUFFIXES).repartition(groups, "group_id")
            .groupBy("group_id").applyInArrow(repeats, SUFFIXES)
            .groupBy("group_id").applyInArrow(document_starts, "doc_id long, starts array<int>"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by spaces.

    A word goes if it lies in 20 words that also begin earlier; this is judged
    on the texts as given. A null text has no words, texts under 20 words lose
    none. Ids must be unique: rows that share one lose what repeats in any of
    them. Rows without an id are left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    repeats = repeated_starts(docs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            counts, removed, texts = [], [], []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"]):
                words = (text or "").encode().split()
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(
                        at + DEPTH, minlength=len(words) + 1)[:len(words) + 1]
                    keep = np.cumsum(edges[:len(words)]) == 0
                    left = [word for word, stays in zip(words, keep.tolist()) if stays]
                else:
                    left = words
                counts.append(len(words))
                removed.append(len(words) - len(left))
                texts.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(repeats, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without repeated passages, as a digest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
