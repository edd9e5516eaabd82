"""Byte-level BPE token ids of whole texts with the tokenizers library.

The library encodes each distinct word once per worker; texts are then put
together from remembered words. A space between two non-space characters always
starts a new token, so this gives the ids of encoding the text in one piece;
texts with other runs of white space are encoded whole.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np

# A space next to other white space, where words can't be told apart by spaces alone.
WIDE_SPACE = re.compile(r"\s (?:\s|$)")
# Words remembered since the last change of memory, unless asked otherwise; as many earlier ones are kept.
_REMEMBERED = 100_000


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_PACK = [struct.Struct(f"<{n}I").pack for n in range(32)]


def _packed(ids: list[int]) -> bytes:
    return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else np.array(ids, "<u4").tobytes()


class _Words(dict):
    """Little-endian 32-bit token ids of words, each after ``before`` (a space or nothing)."""

    def __init__(self, tokenizer, before: str, remembered: int, starts: _Words | None = None):
        super().__init__()
        self.remembered = remembered
        self.starts = self if starts is None else starts
        self.earlier: dict[str, bytes] = {}
        self.tokenizer, self.tokenize, self.before = tokenizer, tokenizer.model.tokenize, before
        letters = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or 174 <= c <= 255]
        rest = [c for c in range(256) if c not in letters]
        self.names = {c: chr(c) for c in letters} | {c: chr(256 + i) for i, c in enumerate(rest)}
        self.named_before = before.translate(self.names)

    def _word(self, word: str) -> list[int]:
        """Ids of a word of letters only, which is always one piece for the merges."""
        if word.isascii():
            named = self.named_before + word
        else:
            named = (self.before + word).encode().decode("latin-1").translate(self.names)
        return [t.id for t in self.tokenize(named)]

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            found = self.earlier.get(word)
            if found is None:
                found = _packed(self._word(word))
        else:
            if word[:-1].isalpha() and word[-1] in ".,":
                return self[word[:-1]] + self.starts[word[-1]]
            # A line break between two words is a token of its own, so both words can be remembered.
            left, line, right = word.partition("\n")
            if left and right and not left[-1].isspace() and not right[0].isspace():
                return self[left] + self.starts[line] + self.starts[right]
            found = self.earlier.get(word)
            if found is None:
                found = _packed(self.tokenizer.encode(self.before + word, add_special_tokens=False).ids)
        if len(self) >= self.remembered:
            # Words still in use come back from here, so only rare ones are encoded again.
            self.earlier = dict(self)
            self.clear()
        self[word] = found
        return found


class Encoder:
    """Encodes texts with the tokenizer described by a tokenizers JSON document.

    More ``remembered`` words take more memory, about 150 bytes each, and less time.
    """

    def __init__(self, description: str, remembered: int | None = None):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.first = _Words(self.tokenizer, "", remembered or _REMEMBERED)
        self.later = _Words(self.tokenizer, " ", remembered or _REMEMBERED, self.first)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if WIDE_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *later = text.split(" ")
        return (self.first[first] if first else b"") + b"".join(map(self.later.__getitem__, later))


@lru_cache(maxsize=2)
def encoder(description: str, remembered: int | None = None) -> Encoder:
    """One encoder per worker process, tokenizer and number of remembered words."""
    return Encoder(description, remembered)


def description(tokenizer_file: str | None) -> str:
    """The tokenizer's JSON document, read once on the driver and sent to the workers."""
    return Path(tokenizer_file or default_tokenizer()).read_text()
