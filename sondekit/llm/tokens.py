"""Token ids of whole texts by a public byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import tiktoken
import tokenizers

# How byte-level BPE cuts a text before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# ``tiktoken`` keeps a step to go back to for every white-space character of a run, and fails at a million.
LONG_RUN = 500_000
LONG_BLANK = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_sign() -> dict[str, int]:
    """The file writes each byte as one printable sign: itself where it is printable, else a sign from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer in a ``tokenizers`` JSON file, run by ``tiktoken``: the same ids at six times the speed."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    signs = _byte_of_sign()
    ranks = {bytes(signs[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tokenizers.Tokenizer:
    """The same tokenizer run by its own library, which takes white space of any length."""
    return tokenizers.Tokenizer.from_file(path)


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """All ids of a text; a special token's own string gives that token's id.  Null reads as empty."""
    if text and len(text) >= LONG_RUN and LONG_BLANK.search(text):
        return load_tokenizer(encoding.name).encode(text, add_special_tokens=False).ids
    return encoding.encode(text, allowed_special="all") if text else []


def encode_plain(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """All ids of a text, in which a special token's own string is ordinary text."""
    if len(text) >= LONG_RUN and LONG_BLANK.search(text):
        tokenizer = tokenizers.Tokenizer.from_file(encoding.name)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids
    return encoding.encode_ordinary(text)
