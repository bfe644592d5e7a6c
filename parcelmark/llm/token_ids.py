"""Fast ids of a byte-level BPE tokenizer, read from the JSON file of the library ``tokenizers``."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE divides a text before it merges bytes: endings after an apostrophe, letters, digits, marks, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves, the others for characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelIds:
    """Encode texts. With ``special``, special tokens that stand in a text are recognised."""

    def __init__(self, path: str, special: bool = True):
        self.path = path
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        marks = {t["content"]: t["id"] for t in parts["added_tokens"]}
        byte = byte_of_character()
        self.tokens = {bytes(map(byte.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in marks}
        self.special = set(marks) if special else set()
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=self.tokens, special_tokens=marks)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())
        except ValueError:  # the fast library gives up on very long runs of white space
            slow = Tokenizer.from_file(self.path)
            slow.encode_special_tokens = not self.special
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def byte_level_ids(path: str, special: bool = True) -> ByteLevelIds:
    """The encoder of a file, kept by each Python worker."""
    return ByteLevelIds(path, special)
