"""64-bit hashes of the words and word windows of a text, vectorised over its bytes.

Words are runs of characters other than ASCII white space. The hashes are the
same in every process, so they can be compared across tasks and runs.
"""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def seeds(n: int, stream: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers; each ``stream`` gives others."""
    return scramble(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 40)) | np.uint64(1)


_BYTE = seeds(256, 2)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = seeds(1024, 3)


def word_hashes(raw: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One hash for each word of the UTF-8 bytes ``raw``, in text order.

    With ``fold_case``, A-Z and a-z hash alike.
    """
    global _PLACE
    solid = ~SPACES[raw]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, dtype=np.uint64)
    if lengths.max() > len(_PLACE):
        _PLACE = seeds(2 * int(lengths.max()), 3)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = (_FOLDED if fold_case else _BYTE)[raw[solid]]
    return scramble(np.add.reduceat(codes * _PLACE[place], first))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; none when there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for j, factor in enumerate(seeds(width, 4)):
        total += words[j : j + n] * factor
    return scramble(total)
