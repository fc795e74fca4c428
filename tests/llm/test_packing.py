"""Packing of small texts and made-up lengths, checked piece by piece."""

import os
import random

import numpy as np
import pytest

from biomonitor.llm import packing

TEXTS = [None, "", " ", "one  two\n three ", "It's <|endoftext|> plain text", "ünï cödé", "word " * 700 + "end"]
SCHEMA = "doc_id long, text string, length string, sequence_id int"


def test_pieces_hold_the_ids_of_the_whole_text(spark, tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = [0, 1, 2, None, 4, 5, 6]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in zip(ids, TEXTS)], SCHEMA)
    found = {}
    for row in packing.token_pieces(docs.union(docs), path, capacity=64).collect():
        assert row.length == len(row.ids) // 4 and (row.piece == 0 or row.length == 64)
        found.setdefault(row.doc_id, []).append((row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist()))
    for i, text in zip(ids, TEXTS):
        pieces = sorted(found[i])
        assert pieces[::2] == pieces[1::2]  # every row is there twice
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for piece in pieces[::2] for x in piece[2]] == want


def first_fit_decreasing(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, space in enumerate(free) if space >= length), None)
        if at is None:
            free.append(capacity - length)
        else:
            free[at] -= length
    return len(free)


@pytest.mark.parametrize("draw", [lambda r: r.randint(1, 50), lambda r: r.choice([17, 33, 50]),
                                  lambda r: min(50, int(r.expovariate(0.1)) + 1)])
def test_sequences_are_gapless_and_few(spark, draw):
    chance = random.Random(1)
    lengths = [draw(chance) for _ in range(3000)]
    pieces = spark.createDataFrame([(i % 7, n, "kept") for i, n in enumerate(lengths)],
                                   "doc_id long, length int, offset string").repartition(4)
    packed = packing.pack(pieces, 50)
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"]
    sequences = {}
    for row in packed.collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 50
    assert sorted(n for parts in sequences.values() for _, n in parts) == sorted(lengths)
    assert len(sequences) <= first_fit_decreasing(lengths, 50)


def test_a_plan_uses_every_piece_once():
    counts = np.random.default_rng(2).integers(0, 10_000, 301) * (np.arange(301) % 3 > 0)
    used = np.zeros(301, np.int64)
    for lengths, repeats in packing.plan_sequences(counts):
        assert sum(lengths) <= 300
        np.add.at(used, lengths, repeats)
    assert (used[1:] == counts[1:]).all()


def test_empty_tables_and_lengths_that_do_not_fit(spark, tokenizers):
    path = os.path.join(tokenizers, packing.TOKENIZER_FILE)
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], SCHEMA), path)).count() == 0
    for length in (0, 51, None):
        with pytest.raises(ValueError):
            packing.pack(spark.createDataFrame([(length,)], "length long"), 50)
