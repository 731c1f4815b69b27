"""Byte-level BPE vocabularies: fast encoding, and the bytes that each token stands for."""

from __future__ import annotations

import json
from functools import cache

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable ones for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


class ByteEncoder:
    """Token ids of texts by a `tokenizers` file of byte-level BPE.

    `special` says whether the strings of special tokens inside a text stand for those tokens.
    """

    def __init__(self, path: str, special: bool):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        letters = byte_letters()
        added = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, name)): at for name, at in vocabulary["model"]["vocab"].items() if name not in added}
        self.bytes_of = dict(zip(ranks.values(), ranks, strict=True)) | {at: name.encode() for name, at in added.items()}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.allowed = set(added) if special else set()
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = not special

    def encode(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:  # white space too long for its regular expressions
            return self.slow.encode(text, add_special_tokens=False).ids


@cache
def shared_encoder(path: str, special: bool = True) -> ByteEncoder:
    """One encoder for all tasks of a worker process."""
    return ByteEncoder(path, special)
