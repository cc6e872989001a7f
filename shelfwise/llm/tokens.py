"""Fast byte-level BPE encoding from a tokenizer's JSON file.

The file is read once on the Spark driver and travels to the tasks, so
executors need no copy of it.  Ids equal those of the ``tokenizers`` library
without added special tokens; a special token spelled out in a text counts as
that token there, and here.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> bytes:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the file's vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def encoding(file: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer whose ids follow the order of its merges."""
    spec, letters = json.loads(file), _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
