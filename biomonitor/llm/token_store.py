"""Token ids of a collection in files with keyed access.

Documents are stored in ascending id order, in blocks. A block holds the raw
ids of its documents (little-endian unsigned 32-bit integers) and an index
from document id to place: a minimal perfect hash gives each id a slot of its
own, where a fingerprint shows whether the id is really there. Finding a
document takes the same time however many a block holds.

The files are Parquet, so that Spark writes them whole or not at all to any
storage, and a reader that wants few documents skips blocks by their range.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomonitor.llm.common import read_table, settings, slices, text_bytes
from biomonitor.session import materialize, run_folder, ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARD_BYTES = 32 << 20
BLOCK_IDS = 1 << 18
SLICE_BYTES = 1 << 20
KNOWN_BYTES = 128 << 20     # words kept with their ids by each task
ENTRY_BYTES = 150           # what Python needs for a word besides its bytes
WORDS_AT_ONCE = 1000
WORD_END = "</w>"           # ends the last token of each word in the vocabulary
LAST_LATIN = "\u024f"
PAUSES = (b".", b",")
# Blocks are large rows, of which Spark would else hold a whole file's at once:
# as one Parquet page, as one batch of the reader and as one batch for Python.
PAGE_CHECKS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}
FEW_AT_ONCE = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20, "spark.sql.parquet.columnarReaderBatchSize": 4}
LAYOUT = ("shard int, block int, first_id long, last_id long, shard_start long, n_ids long, "
          "keys binary, levels array<int>, bits binary, prints binary, places binary, offsets binary, payload binary")


def is_plain(word: str) -> bool:
    """Whether a lower-case word is one run of Latin letters, which the
    tokenizer neither changes nor splits before merging."""
    return word.isalpha() and (word.isascii() or max(word) <= LAST_LATIN)


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space and case and treats
    the words between white space apart. Words that recur are coded once, and
    new ones many at a time."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.whole, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.whole.encode_special_tokens = self.plain.encode_special_tokens = True
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.closing = np.zeros(self.plain.get_vocab_size(), bool)
        self.closing[[i for token, i in self.plain.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _learn(self, plain: list[bytes], others: Iterable[bytes]) -> None:
        """Code words: plain ones in runs, where a closing token ends each."""
        for word in others:
            ids = self.whole.encode(word.decode(), add_special_tokens=False).ids
            self.known[word] = np.array(ids, "<u4").tobytes()
        for start in range(0, len(plain), WORDS_AT_ONCE):
            run = plain[start:start + WORDS_AT_ONCE]
            coded = self.plain.encode_batch_fast([b" ".join(run).decode()], add_special_tokens=False)[0]
            ids = np.array(coded.ids, "<u4")
            raw, begin = ids.tobytes(), 0
            for word, end in zip(run, (4 * np.flatnonzero(self.closing[ids]) + 4).tolist(), strict=True):
                self.known[word] = raw[begin:end]
                begin = end

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.held > KNOWN_BYTES:
            self.known.clear()
            self.held = 0
        split = pa.compute.ascii_split_whitespace(texts.fill_null(""))
        words = split.values.dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        new = set(distinct).difference(self.known)
        # Letters and the mark behind them are tokens of their own.
        parts, plain, others = {}, set(), set()
        for word in new:
            text, mark = word.decode(), b""
            if word[-1:] in PAUSES and text[:-1].isalpha():
                text, mark = text[:-1], word[-1:]
                others.add(mark)
            lower = text.lower()
            if is_plain(lower):
                stem = lower.encode()
                plain.add(stem)
            else:
                stem = text.encode()
                others.add(stem)
            if stem != word:
                parts[word] = stem, mark
        self._learn(list(plain.difference(self.known)), others.difference(self.known))
        for word, (stem, mark) in parts.items():
            self.known[word] = self.known[stem] + (self.known[mark] if mark else b"")
        self.held += sum(len(word) + len(self.known[word]) + ENTRY_BYTES for word in new.union(plain, others))
        ids = pa.array([self.known[word] for word in distinct], pa.large_binary()).take(words.indices)
        _, ends, raw = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        return [raw[begin:end].to_pybytes() if end > begin else b"" for begin, end in zip(bounds, bounds[1:])]


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Minimal perfect hash of distinct keys: level sizes and bits.

    At each level keys hash into 1.5 times as many bits; those alone on their
    bit stay, the others go on to the next level. A key's slot is the number of
    set bits before its own.
    """
    levels, bits = [], []
    while len(keys):
        size = len(keys) * 3 // 2 + 1
        at = (_mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    return levels, np.concatenate(bits) if bits else np.zeros(0, bool)


def find_slots(keys: np.ndarray, levels: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each key; an unknown key gets any slot, or -1."""
    before = np.cumsum(bits) - bits
    slots = np.full(len(keys), -1, np.int64)
    start = 0
    for level, size in enumerate(levels):
        at = start + (_mix(keys, level) % np.uint64(size)).astype(np.int64)
        hit = (slots < 0) & bits[at]
        slots[hit] = before[at[hit]]
        start += size
    return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def _block(shard: int, number: int, start: int, docs: list[int | None], ids: list[bytes]) -> dict:
    """Documents without an id come first; the index holds the others."""
    keys = np.array([doc for doc in docs if doc is not None], "<i8")
    distinct, first = np.unique(keys, return_index=True)
    levels, bits = build_index(distinct)
    slots = find_slots(distinct, levels, bits)
    prints, places = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    prints[slots], places[slots] = _fingerprints(distinct), first + len(docs) - len(keys)
    offsets = np.cumsum([0, *(len(raw) // 4 for raw in ids)]).astype("<i8")
    return {"shard": shard, "block": number, "first_id": int(keys[0]) if len(keys) else None, "last_id": docs[-1], "shard_start": start,
            "n_ids": int(offsets[-1]), "keys": keys.tobytes(), "levels": levels,
            "bits": np.packbits(bits).tobytes(), "prints": prints.tobytes(), "places": places.tobytes(),
            "offsets": offsets.tobytes(), "payload": b"".join(ids)}


ARROW_LAYOUT = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("shard_start", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.binary()), ("levels", pa.list_(pa.int32())),
    ("bits", pa.binary()), ("prints", pa.binary()), ("places", pa.binary()), ("offsets", pa.binary()),
    ("payload", pa.binary())])


def write_store(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                shard_bytes: int = SHARD_BYTES) -> None:
    """Encode ``text`` of every document, append ``end_id`` and write the ids.

    A null text counts as empty. Rows with equal ids are stored one after
    another and keyed access finds the first. Rows without an id are stored
    before all others, in the order of a hash of their texts; they are listed,
    but cannot be asked for.
    """
    ship_package(docs.sparkSession)
    shards = 1 + text_bytes(docs) // shard_bytes
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordEncoder(tokenizer_path)
        shard, number, start, held, docs, ids = TaskContext.get().partitionId(), 0, 0, 0, [], []
        for batch in slices(batches, "text", SLICE_BYTES):
            for doc, raw in zip(batch["doc_id"].to_pylist(), coder.encode(batch["text"])):
                docs.append(doc)
                ids.append(raw + end)
                held += len(raw) // 4 + 1
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_block(shard, number, start, docs, ids)], ARROW_LAYOUT)
                    number, start, held, docs, ids = number + 1, start + held, 0, [], []
        if docs:
            yield pa.RecordBatch.from_pylist([_block(shard, number, start, docs, ids)], ARROW_LAYOUT)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .withColumn("among", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
     .repartitionByRange(int(shards), "doc_id", "among").sortWithinPartitions("doc_id", "among").drop("among")
     .mapInArrow(pack, LAYOUT).write.options(**PAGE_CHECKS).parquet(folder))


def _open(block: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the block has ``keys``: document places, and which are present."""
    levels = block["levels"]
    bits = np.unpackbits(np.frombuffer(block["bits"], np.uint8), count=sum(levels)).astype(bool)
    slots = find_slots(keys, levels, bits)
    present = slots >= 0
    present[present] = np.frombuffer(block["prints"], "<u4")[slots[present]] == _fingerprints(keys[present])
    return np.frombuffer(block["places"], "<u4")[np.where(present, slots, 0)].astype(np.int64), present


def get_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents asked for; only blocks whose
    range holds one of them are read, and absent ids give no row."""
    ship_package(spark)
    wanted = np.array(sorted(set(doc_ids)), np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                keys = wanted[(wanted >= block["first_id"]) & (wanted <= block["last_id"])]
                places, present = _open(block, keys)
                offsets = np.frombuffer(block["offsets"], "<i8") * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[present]), pa.array([block["payload"][offsets[p]:offsets[p + 1]]
                                                        for p in places[present]], pa.binary())], ["doc_id", "ids"])

    in_range = F.lit(False)
    for doc in wanted.tolist():
        in_range = in_range | ((F.col("first_id") <= doc) & (F.col("last_id") >= doc))
    return spark.read.parquet(folder).where(in_range).mapInArrow(look_up, "doc_id long, ids binary")


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document, found through the index: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    ship_package(spark)
    blocks = spark.read.parquet(folder)
    # One row per shard: their sizes give each shard its first position.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                keys = np.frombuffer(block["keys"], "<i8")
                places, present = _open(block, keys)
                if not present.all():
                    raise ValueError("a stored document is missing from its block's index")
                places = places + np.arange(len(keys)) - np.searchsorted(keys, keys)
                offsets, payload = np.frombuffer(block["offsets"], "<i8"), memoryview(block["payload"])
                unnamed = len(offsets) - 1 - len(keys)
                places = np.concatenate([np.arange(unnamed), places])
                crc = [zlib.crc32(payload[4 * a:4 * b]) for a, b in zip(offsets[places], offsets[places + 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), block["shard"], np.int32)),
                     pa.array([None] * unnamed + keys.tolist(), pa.int64()),
                     pa.array(block["shard_start"] + offsets[places]),
                     pa.array(offsets[places + 1] - offsets[places]), pa.array(crc, pa.int64())],
                    ["shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    with settings(spark, FEW_AT_ONCE):
        stored = materialize(blocks.drop("n_ids").mapInArrow(
            measure, "shard int, doc_id long, at long, n_tokens long, ids_crc32 long"), "stored-documents")
    return stored.join(starts, "shard").select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_store(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document to a new store and list it."""
    folder = f"{run_folder(spark, 'token-store')}/blocks"
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_store(read_table(spark, data_dir, "documents"), path, folder)
    return list_documents(spark, folder)
