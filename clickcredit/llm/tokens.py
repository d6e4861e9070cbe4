"""Byte-level BPE encoding from a tokenizer's JSON file, ready for Spark tasks."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import regex
import tiktoken

# How byte-level BPE cuts a text before merging bytes.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space that PRE_TOKEN's look-ahead would take too many steps for.
LONG_BLANK = regex.compile(r"\p{White_Space}{5000,}+")


def read_vocabulary(path: str | None = None) -> bytes:
    """The tokenizer file's bytes, to be shipped to the executors (about 1.5 MB).

    ``path`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def _byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.cache
def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """Encoder with the same ids as the tokenizer file, whose added tokens are one id each wherever a text names them."""
    parsed = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in parsed.get("added_tokens", ())}
    symbols = _byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a whole text; null is empty."""
    text, at, parts = text or "", 0, []
    for blank in LONG_BLANK.finditer(text):
        # Such a run is one pre-token, but for its last character if a word follows.
        end = blank.end() - (blank.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at : blank.start()], allowed_special="all"), encoding._encode_single_piece(text[blank.start() : end])]
        at = end
    parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts).astype(np.uint32)
