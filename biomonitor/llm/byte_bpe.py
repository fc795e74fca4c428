"""Byte-level BPE ids of texts, and texts from ids.

A text is split into pre-tokens by a pattern and each pre-token is encoded on
its own. Long texts are cut into chunks that are encoded in parallel. A chunk
runs on past its nominal end to the next place where pre-tokenising from
anywhere before must arrive at the same boundary, and its neighbour starts
there: after a letter that no letter follows, since no pre-token goes on
beyond a run of letters. Ids of the chunks, put together, equal those of the
whole text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.llm.common import read_table, slices
from biomonitor.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESYNC = regex.compile(r"\p{L}(?=\P{L})")
LOOSE_SPACE = re.compile(r" \s|\s |^ | \Z")
MAX_KNOWN_WORDS = 1_000_000
CHUNK = 1 << 18
RANKS_FILE = "byte_bpe_50k.tiktoken"


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The ranks in ``tokenizer_dir``, or in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@functools.cache
def encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Ids of texts. Words after a single space recur, so their ids are kept:
    a space between two other characters always starts a new pre-token, which
    makes such words independent of what surrounds them."""

    def __init__(self, ranks_path: str):
        self.coder = encoding(ranks_path)
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return self.coder.encode_to_numpy(text).astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        for word in set(rest).difference(self.known):
            self.known[word] = self.whole(" " + word)
        return self.whole(first) + b"".join(map(self.known.__getitem__, rest))


def cut(text: str, chunk: int = CHUNK) -> list[str]:
    """Cut a text at resynchronisation points about ``chunk`` characters apart."""
    points = [0]
    while found := RESYNC.search(text, points[-1] + chunk - 1):
        points.append(found.end())
    return [text[a:b] for a, b in zip(points, points[1:] + [len(text)])]


def encode(docs: DataFrame, ranks_path: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Every row gives a row.
    """
    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", body.alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path)
        for batch in slices(batches, "text"):
            ids = [encoder.encode(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in batch.schema.names if name != "text"), pa.array(ids, pa.binary())],
                [*(name for name in batch.schema.names if name != "text"), "ids"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for row, doc, text in zip(*(batch[name].to_pylist() for name in ("row", "doc_id", "text"))):
                parts = cut(text, chunk)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(parts), pa.int64()), pa.array([doc] * len(parts), batch.schema.field("doc_id").type),
                     pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())],
                    ["row", "doc_id", "part", "text"])

    short = rows.where(F.length("text") <= chunk).mapInArrow(encoded, f"doc_id {key}, ids binary")
    long = (rows.where(F.length("text") > chunk)
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(pieces, f"row long, doc_id {key}, part int, text string")
            .repartition("row", "part")
            .mapInArrow(encoded, f"row long, doc_id {key}, part int, ids binary")
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
            .select("doc_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids")))
    return short.unionByName(long)


def decode(ids: bytes, ranks_path: str) -> bytes:
    """The text's bytes: those of its tokens, one after another."""
    return encoding(ranks_path).decode_bytes(np.frombuffer(ids, "<u4").tolist())


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: digests of both."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_dir)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of ids, SHA-256 of the ids in decimal joined by spaces, and
    SHA-256 of the decoded bytes."""
    ranks_path = ranks_file(tokenizer_dir)
    tokens = encode(docs, ranks_path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks_path)
        decimal = [str(i) for i in range(coder.n_vocab)]
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for raw in batch["ids"]:
                ids = np.frombuffer(raw.as_buffer(), "<u4").tolist()
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(coder.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    key = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(digests, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string")
