"""Texts invented for the tests."""

from __future__ import annotations

import random

SYLLABLES = "ta re mi so lu ne ka vo di pa en or".split()


def prose(seed: int, n_words: int) -> str:
    """Invented words in sentences, the same for the same seed."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))
