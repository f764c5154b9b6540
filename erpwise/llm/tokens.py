"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

import base64
from array import array

import tiktoken

#: How the vocabulary's authors split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for one id of its own wherever it occurs, the one after the last rank.
END_OF_TEXT = "<|endoftext|>"


class ByteTokenizer:
    """Ids of a byte-level BPE given as a file of ranks; none are added at the start or end of a text."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers in the machine's (little-endian) order."""
        ids = self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()
