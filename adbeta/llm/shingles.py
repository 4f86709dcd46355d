"""Word shingles as 64-bit numbers, for operators that compare texts as sets.

Words are what stands between ASCII white space, with A-Z lower-cased. A
shingle is ``width`` words in a row; a text with fewer words is one shingle,
and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Odd multipliers, one for each place in a shingle; further places reuse powers of the last.
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle numbers of a text (null: none)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    span = min(width, len(words))
    out = np.zeros(len(words) - span + 1, np.uint64)
    for place in range(span):
        out = mix(out * _PLACE + codes[place : len(codes) - span + 1 + place])
    return np.unique(out)
