"""Pieces of a text that a tokenizer treats one by one, and a memory of their results.

Tokenizers of this library's kinds never join characters across white space
(but for one space before a word), so a text's ids are those of its chunks in
a row. Words repeat, so most chunks are looked up and only new ones encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: White space as Unicode defines it (Python's ``\s`` also holds four separator codes).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A word with one space before it, white space up to the last one before a word, other white space.
SPACED = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

_WORDS = re.compile(f"[^{SPACE}]+")
_SEPARATOR_CODES = re.compile("[\x1c-\x1f]")


def words(text: str) -> list[str]:
    """What stands between white space."""
    return _WORDS.findall(text) if _SEPARATOR_CODES.search(text) else text.split()


class Memory(dict):
    """Results by chunk; ``fill`` works out those of new chunks, many at a time.

    A chunk that is asked for alone is filled in at once. :meth:`trim` starts
    anew when chunks and results together take ``most`` bytes, so memory is
    bounded whatever the vocabulary and however long its words. A task uses it
    in a ``with`` block and leaves it empty: Python processes outlive their
    tasks, and an executor has more of them than tasks at a time.
    """

    #: Bytes that an entry takes besides its characters: two objects and a place in the table.
    ENTRY = 200

    def __init__(self, fill: Callable[[list[str]], list], most: int = 192 << 20):
        super().__init__()
        self.fill, self.most, self.held = fill, most, 0

    def __missing__(self, chunk: str):
        found = self[chunk] = self.fill([chunk])[0]
        self.held += self.ENTRY + len(chunk) + (len(found) if isinstance(found, bytes) else 0)
        return found

    def _keep(self, new: list[str]) -> None:
        found = self.fill(new)
        self.update(zip(new, found, strict=True))
        self.held += len(new) * self.ENTRY + sum(map(len, new)) + sum(len(f) for f in found if isinstance(f, bytes))

    def __enter__(self) -> Memory:
        return self

    def __exit__(self, *_) -> None:
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.held = 0

    def trim(self) -> None:
        if self.held > self.most:
            self.forget()

    def learn(self, chunks: list[list[str]]) -> None:
        """Fills in all new chunks of these lists together."""
        self.trim()
        new = [c for c in set().union(*chunks) if c not in self]
        if new:
            self._keep(new)
