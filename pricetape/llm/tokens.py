"""Byte-pair token ids of whole texts, as the byte_bpe_50k vocabulary gives them."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Mapping

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
# Written after each document.
END = 0
# Tokens of byte_bpe_50k that are never split, wherever a text has them.
WHOLE = {"<|endoftext|>": 50256}
# How byte_bpe_50k splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space in runs so long that the splitting pattern runs out of stack.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def byte_pair_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file by their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The ranks of byte_bpe_50k in ``tokenizer_dir``, or in the folder that TOKENIZER_DIR names."""
    return byte_pair_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


class Coder:
    """Turns texts into ids. Spark ships the ranks; each Python worker builds its encoder once."""

    _built: dict[str, tiktoken.Encoding] = {}

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.name = str(zlib.crc32(repr(sorted(self.ranks.items())).encode()))

    def _encoding(self) -> tiktoken.Encoding:
        if self.name not in self._built:
            self._built.clear()
            self._built[self.name] = tiktoken.Encoding(self.name, pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=WHOLE)
        return self._built[self.name]

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` and then END, as little-endian 32-bit integers; null counts as empty."""
        coder, parts, done = self._encoding(), [], 0
        text = text or ""
        for run in _LONG_BLANK.finditer(text) if len(text) >= 100_000 else ():
            # The last blank before a word belongs to what follows.
            end = run.end() - (run.end() < len(text))
            parts.append(coder.encode_to_numpy(text[done:run.start()], allowed_special="all"))
            parts.append(coder._encode_single_piece(text[run.start():end]))
            done = end
        return np.concatenate([*parts, coder.encode_to_numpy(text[done:], allowed_special="all"), [END]]).astype("<u4")
