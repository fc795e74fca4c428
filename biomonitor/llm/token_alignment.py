"""Align the tokens of two tokenizers over the same texts.

Tokens are linked where their bytes overlap, and a text is cut into groups
where tokens of both end together. How often two ids are linked in a whole
collection tells which token of one vocabulary stands for which of the other,
for example to carry embeddings over to a new tokenizer.

Both tokenizers start a new token at a single space between other characters.
So texts fall into words that can be aligned apart, and equal words of a slice
of texts are aligned once. All words advance in lockstep: one vector holds the
next token of either side for each word, every step links the two and moves on
the one that ends first, and words that are through leave the vector. Long
words are cut into stretches that advance side by side.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from biomonitor.llm.byte_level import byte_level_encoding, spaced_words, token_bytes
from biomonitor.llm.common import read_table, slices
from biomonitor.session import materialize, run_folder, ship_package

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
MAX_KNOWN_WORDS = 150_000
STRETCH = 256
# Pairs of ids with at least this share of all links are counted where the
# links are read, at most a million of them; the others by a join.
COMMON_SHARE = 1e-6


class Tokenizers:
    """Both tokenizers, with the bytes that each of their ids stands for."""

    def __init__(self, byte_path: str, piece_path: str):
        self.first = byte_level_encoding(byte_path)
        self.second = SentencePieceProcessor(model_file=piece_path)
        self.first_bytes = token_bytes(byte_path)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(pieces)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of every word with a space before it by either tokenizer, as
        32-bit integers; none if their bytes are not those of the word."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        new = list(set(words).difference(self.known))
        a_bytes, b_bytes = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        for word, b in zip(new, self.second.encode(new, num_threads=1)):
            spaced = " " + word
            a = self.first.encode_ordinary(spaced)
            raw = spaced.encode()
            exact = b"".join(map(b_bytes, b)) == raw and b"".join(map(a_bytes, a)) == raw
            self.known[word] = (array("I", a).tobytes(), array("I", b).tobytes()) if exact else None
        return [self.known[word] for word in words]


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, a_stops: np.ndarray,
             b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge two tokenisations of many texts at once.

    ``a_ends`` and ``b_ends`` are the byte offsets where tokens end, running on
    from text to text. Text k has the tokens ``a_starts[k]`` to ``a_stops[k]``
    of the first kind, and begins in token ``b_starts[k]`` of the second.
    Returns the linked tokens of both kinds, and the tokens of both kinds that
    end together.
    """
    a, b, stop = a_starts, b_starts, a_stops
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        cuts.append((a[both], b[both]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not links:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(part) for part in (*zip(*links), *zip(*cuts)))


def _before(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


class AlignedSlice:
    """The distinct words of a slice of texts, aligned.

    ``words`` has the word numbers of all texts, those of text i from
    ``starts[i]`` to ``starts[i + 1]``. Texts that either tokenizer does not
    give back exactly count as having no words.
    """

    def __init__(self, coder: Tokenizers, texts: list[str | None]):
        split = [spaced_words(text) if text else [] for text in texts]
        distinct = list(set(chain.from_iterable(split)))
        number = dict(zip(distinct, range(len(distinct))))
        words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        starts = _before(np.array([len(found) for found in split], np.int64))
        coded = coder.encode(distinct)
        exact = np.array([ids is not None for ids in coded], bool)
        coded = [ids or (b"", b"") for ids in coded]
        broken = np.diff(_before(~exact[words])[starts]) > 0
        self.words = words[np.repeat(~broken, np.diff(starts))]
        self.starts = _before(np.where(broken, 0, np.diff(starts)))

        self.a, self.b = (np.frombuffer(b"".join(ids[side] for ids in coded), np.uint32).astype(np.int64)
                          for side in (0, 1))
        self.n_a, self.n_b = (np.array([len(ids[side]) // 4 for ids in coded], np.int64) for side in (0, 1))
        a_ends = np.cumsum(np.array([len(x) for x in coder.first_bytes])[self.a])
        b_ends = np.cumsum(np.array([len(x) for x in coder.second_bytes])[self.b])
        # Stretches of at most STRETCH tokens; the last of a word may be shorter.
        pieces = -(-self.n_a // STRETCH)
        nth = np.arange(pieces.sum()) - np.repeat(_before(pieces)[:-1], pieces)
        a_starts = np.repeat(_before(self.n_a)[:-1], pieces) + nth * STRETCH
        a_stops = np.minimum(a_starts + STRETCH, np.repeat(np.cumsum(self.n_a), pieces))
        b_starts = np.searchsorted(b_ends, _before(np.diff(a_ends, prepend=0))[a_starts], "right")
        link_a, link_b, cut_a, cut_b = lockstep(a_ends, b_ends, a_starts, a_stops, b_starts)

        word_of = np.repeat(np.arange(len(distinct)), self.n_a)
        order = np.argsort(link_a, kind="stable")
        self.links = (self.a[link_a[order]] * len(coder.second_bytes) + self.b[link_b[order]]).astype("<u4")
        self.n_links = np.bincount(word_of[link_a], minlength=len(distinct))
        self.a_last, self.b_last = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        self.a_last[cut_a] = self.b_last[cut_b] = True
        self.n_groups = np.bincount(word_of[cut_a], minlength=len(distinct))

    def per_text(self, of_word: np.ndarray) -> np.ndarray:
        """Sums over the words of each text."""
        return np.diff(_before(of_word[self.words])[self.starts])

    def text_links(self) -> list[memoryview]:
        """The links of each text in order, as pair numbers."""
        uses = self.n_links[self.words]
        nth = np.arange(uses.sum()) - np.repeat(_before(uses)[:-1], uses)
        links = memoryview(self.links[np.repeat(_before(self.n_links)[self.words], uses) + nth]).cast("B")
        bounds = (4 * _before(uses)[self.starts]).tolist()
        return [links[i:j] for i, j in zip(bounds, bounds[1:])]

    def groups(self, names: tuple[list[str], ...]) -> list[str]:
        """The groups of each text, as ``a1,a2|b1;a3|b2,b3``. ``names`` has the
        ids of the first kind with a comma and with a bar behind them, and
        those of the second with a comma and with a semicolon."""
        # A group's tokens of the first kind stand before those of the second.
        a_group = _before(self.a_last)[:-1]
        b_group = _before(self.b_last)[:-1]
        a_before = _before(np.bincount(a_group, minlength=1))
        b_before = _before(np.bincount(b_group, minlength=1))
        tokens = np.empty(len(self.a) + len(self.b), object)
        a_comma, a_bar, b_comma, b_semicolon = names
        tokens[np.arange(len(self.a)) + b_before[a_group]] = np.where(self.a_last, a_bar[self.a], a_comma[self.a])
        tokens[np.arange(len(self.b)) + a_before[b_group + 1]] = np.where(
            self.b_last, b_semicolon[self.b], b_comma[self.b])
        tokens = tokens.tolist()
        bounds = _before(self.n_a + self.n_b).tolist()
        written = ["".join(tokens[i:j]) for i, j in zip(bounds, bounds[1:])]
        words, starts = self.words.tolist(), self.starts.tolist()
        return ["".join([written[word] for word in words[i:j]])[:-1] for i, j in zip(starts, starts[1:])]


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per document, with the groups and links of its tokens.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens of either
    kind, groups and links; ``groups`` lists the ids, as ``a1,a2|b1;a3|b2,b3``;
    ``links`` holds a pair number for each link, in order, as little-endian
    unsigned 32-bit integers: the id of the first kind times the size of the
    second vocabulary, plus the id of the second kind.

    A space is put before every text. Texts that are null or empty, or that a
    tokenizer does not give back exactly, have no tokens. Rows with equal or
    missing ids are documents of their own.
    """
    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Tokenizers(byte_path, piece_path)
        if len(coder.first_bytes) * len(coder.second_bytes) > 2**32:
            raise ValueError("the vocabularies have too many pairs for 32-bit numbers")
        names = tuple(np.array([f"{i}{mark}" for i in range(len(ids))], object)
                      for ids, marks in ((coder.first_bytes, ",|"), (coder.second_bytes, ",;")) for mark in marks)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = AlignedSlice(coder, batch["text"].to_pylist())
            sums = [pa.array(found.per_text(n)) for n in (found.n_a, found.n_b, found.n_groups, found.n_links)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *sums, pa.array(found.groups(names), pa.string()),
                 pa.array(found.text_links(), pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")


def save_links(aligned: DataFrame) -> DataFrame:
    """Write aligned documents, whose links are read several times."""
    spark = aligned.sparkSession
    folder = f"{run_folder(spark, 'aligned')}/data"
    aligned.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(aligned.schema).parquet(folder)


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """How often each pair is linked in all texts: ``pair``, ``n``, and ``best``,
    whether its second id is linked to no other first id more often.
    ``second_size`` is the size of the second vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "links", SLICE_BYTES):
            pairs, n = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counts = materialize(aligned.select("links").mapInArrow(count, "pair long, n long")
                         .groupBy("pair").agg(F.sum("n").alias("n")), "linked-pairs")
    second = F.col("pair") % second_size
    highest = counts.groupBy(second.alias("b_id")).agg(F.max("n").alias("highest"))
    return materialize(counts.withColumn("b_id", second).join(highest, "b_id")
                       .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "linked-pairs")


def score_links(aligned: DataFrame, pairs: DataFrame, common_share: float = COMMON_SHARE) -> DataFrame:
    """``aligned`` with ``count_sum``, how often the pairs of its links are
    linked in all texts, added up, and ``n_best``, how many links are ``best``.

    Common pairs are looked up where the links are read; there are at most 1 /
    ``common_share`` of them. The few links of other pairs meet their counts in
    a join.
    """
    spark = aligned.sparkSession
    total = pairs.agg(F.sum("n")).first()[0] or 0
    common = pairs.where(F.col("n") >= common_share * total).toArrow().sort_by("pair")
    # A last pair that never occurs, so that every search ends on one.
    known = spark.sparkContext.broadcast([np.append(common[name].to_numpy(), last)
                                          for name, last in (("pair", 2**32), ("n", 0), ("best", False))])
    kept = [field for field in aligned.schema if field.name != "links"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = known.value
        for batch in slices(batches, "links", SLICE_BYTES):
            raw = batch["links"].to_pylist()
            links = np.frombuffer(b"".join(raw), "<u4")
            ends = _before(np.array([len(x) // 4 for x in raw], np.int64))
            at = np.searchsorted(codes, links)
            there = codes[at] == links
            sums = [np.diff(_before(np.where(there, values[at], 0))[ends]) for values in (counts, best)]
            rare = pa.ListArray.from_arrays(pa.array(_before(~there)[ends], pa.int32()),
                                            pa.array(links[~there].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch[field.name] for field in kept), *map(pa.array, sums), rare],
                                             [*(field.name for field in kept), "count_sum", "n_best", "rare"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    saved = materialize(aligned.mapInArrow(scored, f"{schema}, count_sum long, n_best long, rare array<long>")
                        .withColumn("row", F.monotonically_increasing_id()), "scored-links")
    more = (saved.select("row", F.explode("rare").alias("pair")).join(pairs, "pair")
            .groupBy("row").agg(F.sum("n").alias("more"), F.count_if("best").alias("more_best")))
    return saved.join(more, "row", "left").select(
        *(field.name for field in kept), (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all documents; their groups are told by a digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    piece_path = os.path.join(folder, PIECE_FILE)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = save_links(align(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_FILE), piece_path)
                         .withColumn("groups_sha256", digest).drop("groups"))
    second_size = SentencePieceProcessor(model_file=piece_path).vocab_size()
    return score_links(aligned, pair_counts(aligned, second_size))
