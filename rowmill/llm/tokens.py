"""Token ids of whole texts, by a public tokenizer file.

Most words of a corpus are repeated, so each process keeps the ids of the words
it has met. That is exact for tokenizers that drop white space and never join
two words; for others the whole text is encoded at once.
"""

from __future__ import annotations

import json
import os
import struct
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer

WORD_FILE = "word_bpe_49k.json"
# Letters, digits and marks of ASCII and Latin-1 that have one form only.
_LATIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# Marks of special tokens, and control characters that only some split functions take for white space.
_UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
_HELD_WORDS, _HELD_PIECES = 600_000, 1_000_000
_LONG = 64


def tokenizer_path(folder: str | None = None, name: str = WORD_FILE) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Known(dict):
    """A dictionary that works out missing entries and keeps those of short keys."""

    def __init__(self, find) -> None:
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self.find(key)
        if len(key) <= _LONG:
            self[key] = found
        return found


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("one two") == ids("one") + ids("two")
        self.words, self.pieces = _Known(self._word), _Known(self._piece)
        self.split = self._latin_split() if self.by_word else None

    def _latin_split(self):
        """The tokenizer's own pattern for cutting a word, and its names for Latin letters,
        if it lower-cases words and cuts them by a pattern; else None."""
        stated = json.loads(self.tokenizer.to_str())
        steps = (stated["pre_tokenizer"] or {}).get("pretokenizers", [])
        lower = any(n["type"] == "Lowercase" for n in (stated["normalizer"] or {}).get("normalizers", []))
        if not lower or [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"]:
            return None
        letters = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        self.names = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        return regex.compile(steps[0]["pattern"]["Regex"])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.translate(self.names)
        ids = [t.id for t in self.tokenizer.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if self.split is None or not (word.isascii() or _LATIN.fullmatch(word)):
            return self._whole(word)
        lowered = word.lower()
        if lowered.isalpha():
            return self.pieces[lowered]
        if lowered[:-1].isalpha():
            return self.pieces[lowered[:-1]] + self.pieces[lowered[-1]]
        return b"".join(map(self.pieces.__getitem__, self.split.findall(lowered)))

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for null."""
        text = text or ""
        if not self.by_word or any(mark in text for mark in _UNUSUAL):
            return self._whole(text)
        ids = b"".join(map(self.words.__getitem__, text.split()))
        for known, most in ((self.words, _HELD_WORDS), (self.pieces, _HELD_PIECES)):
            if len(known) > most:
                known.clear()
        return ids


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each process and file."""
    return TextEncoder(path)
