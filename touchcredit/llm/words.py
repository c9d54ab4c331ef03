"""Splitting texts into white-space separated chunks, with a memory of what each chunk became.

Tokenizers that never join across white space can work chunk by chunk.  Natural text repeats its
chunks, so most of the work is one dictionary lookup per chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

# The white space of Unicode.  str.split() also splits at the four separators 1c to 1f.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def chunks(text: str) -> list[str]:
    """The parts of a text between white space."""
    if any(c in text for c in SEPARATORS):
        return [c for c in SPACE.split(text) if c]
    return text.split()


class Memory(dict):
    """Chunk -> bytes, filled by ``make`` for the chunks that a text adds; emptied beyond ``limit`` entries.

    The limit only bounds memory: a forgotten chunk is made again.
    """

    def __init__(self, make: Callable[[list[str]], Iterable[bytes]], limit: int = 600_000):
        super().__init__()
        self.make, self.limit = make, limit

    def join(self, text: str | None) -> bytes:
        """The concatenated bytes of all chunks of a text; nothing for a null text."""
        parts = chunks(text or "")
        new = [c for c in dict.fromkeys(parts) if c not in self]
        if new:
            if len(self) + len(new) > self.limit:
                self.clear()
                new = list(dict.fromkeys(parts))
            self.update(zip(new, self.make(new), strict=True))
        return b"".join(map(self.__getitem__, parts))
