"""Token ids of texts by a byte-level BPE tokenizer file (``tokenizer.json`` layout)."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + n): b for n, b in enumerate(hidden)}


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a tokenizer file once per process; its ids are also the order of its merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _slow_encoding(path: str) -> Tokenizer:
    """The same tokenizer in a form that takes any text, at several times the cost."""
    return Tokenizer.from_file(path)


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of the whole text; null is empty. Special tokens spelled out in it count as themselves."""
    try:
        return encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4")
    except ValueError:  # its pattern can't take back about a million characters of white space
        return np.array(_slow_encoding(encoding.name).encode(text, add_special_tokens=False).ids, "<u4")
