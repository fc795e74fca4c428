"""Byte-level BPE from a tokenizer file, encoding recurring words once."""

from __future__ import annotations

import functools
import json
import re

import tiktoken

from biomonitor.llm.byte_bpe import PATTERN

MAX_KNOWN_WORDS = 1_000_000
# A single space between other characters always starts a new token, so the
# words on both sides of it can be encoded apart.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
LOOSE_SPACE = re.compile(r" \s|\s |^ | \Z")


def spaced_words(text: str) -> list[str]:
    """Cut a text at its single spaces; other white space stays in the words."""
    return WORD_BREAK.split(text) if LOOSE_SPACE.search(text) else text.split(" ")


@functools.cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id of a tokenizer file, empty for special tokens.

    Printable bytes are written as themselves there, the others as the
    characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    letters = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"] for token in stored["added_tokens"]}
    names = stored["model"]["vocab"]
    tokens = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        if name not in special:
            tokens[i] = bytes(letters[c] for c in name)
    return tokens


@functools.cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer without special tokens; its ids are in order of merging."""
    ranks = {token: i for i, token in enumerate(token_bytes(path)) if token}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class WordEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers. The ids of words
    after a space are kept: word -> ids."""

    def __init__(self, path: str):
        self.coder = byte_level_encoding(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
        ids = self[word] = self.ids(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        return self.coder.encode_to_numpy(text).astype("<u4", copy=False).tobytes()

    def encode(self, text: str | None) -> bytes:
        opening, *words = spaced_words(text or "")
        return self.ids(opening) + b"".join(map(self.__getitem__, words))
