"""Alignment of small texts against a plain merge of two token lists."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from biomonitor.llm import token_alignment
from biomonitor.llm.byte_level import token_bytes

TEXTS = [None, "", " ", "plain words here", "Ünï cödé  and \n spaces ", "<|endoftext|> </s> are plain text", "a ▁ b",
         "日本語のテキスト", "unbrokenstringof" * 300 + " end", "plain words here", "tab\there's 12,345.67", "\x1c x\x00y"]


def merged(text, first, second, a_bytes, b_bytes):
    """Groups and links, byte by byte."""
    if not text:
        return [], []
    a, b = first(text), second(text)
    raw = (" " + text).encode()
    if b"".join(a_bytes[i] for i in a) != raw or b"".join(b_bytes(i) for i in b) != raw:
        return [], []
    a_of = [i for i, token in enumerate(a) for _ in a_bytes[token]]
    b_of = [i for i, token in enumerate(b) for _ in b_bytes(token)]
    links = [(a[i], b[j]) for i, j in sorted(set(zip(a_of, b_of)))]
    groups, start = [], 0
    for end in range(1, len(raw) + 1):
        if end == len(raw) or (a_of[end] != a_of[end - 1] and b_of[end] != b_of[end - 1]):
            groups.append((a[a_of[start]:a_of[end - 1] + 1], b[b_of[start]:b_of[end - 1] + 1]))
            start = end
    return groups, links


@pytest.mark.parametrize("common_share", [0, 0.01, 1])
def test_every_text_is_aligned_like_a_plain_merge(spark, tokenizers, common_share):
    from tokenizers import Tokenizer
    byte_path = os.path.join(tokenizers, token_alignment.BYTE_FILE)
    piece_path = os.path.join(tokenizers, token_alignment.PIECE_FILE)
    tokenizer, pieces = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    tokenizer.encode_special_tokens = True

    def piece_bytes(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    wanted = [merged(text, lambda t: tokenizer.encode(" " + t, add_special_tokens=False).ids, pieces.encode,
                     token_bytes(byte_path), piece_bytes) for text in TEXTS]
    counts = Counter(link for _, links in wanted for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)

    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, links string, n int").repartition(3)
    aligned = token_alignment.save_links(token_alignment.align(docs, byte_path, piece_path))
    scored = token_alignment.score_links(
        aligned, token_alignment.pair_counts(aligned, pieces.vocab_size()), common_share)
    stored = {row.doc_id: np.frombuffer(row.links, "<u4").tolist() for row in aligned.collect()}
    rows = {row.doc_id: row for row in scored.collect()}
    for i, (groups, links) in enumerate(wanted):
        row = rows[i]
        assert stored[i] == [a * pieces.vocab_size() + b for a, b in links]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(group[side]) for group in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    assert wanted[6] == ([], []) and wanted[8][0]  # the piece tokenizer reads the mark as a space


def test_repeated_and_missing_ids_and_empty_tables(spark, tokenizers):
    paths = [os.path.join(tokenizers, name) for name in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    rows = token_alignment.align(docs, *paths).collect()
    assert len(rows) == 3 and len({row.groups for row in rows}) == 1
    empty = token_alignment.align(docs.limit(0), *paths)
    assert token_alignment.score_links(empty, token_alignment.pair_counts(empty, 32_000)).count() == 0
