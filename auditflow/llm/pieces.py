"""Whole texts cut into white-space pieces, in groups of bounded size.

Tokenizers that drop white space give every white-space-separated piece the
same tokens wherever it stands, so a text can be cut at any ASCII white space
and each distinct piece tokenised once.  Groups are balanced by bytes: a
group holds many short texts or a part of one long text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

GROUP_BYTES = 4 << 20
CACHE_BYTES = 150 << 20
ENTRY_BYTES = 200  # of an entry besides what its length adds

_SPACE = re.compile(rb"[ \t\n\r\x0b\x0c]")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file on this machine.

    A plain file name is looked up in the folder that the environment
    variable TOKENIZER_DIR names; an absolute path is used as it is.
    """
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def safe_parts(text: bytes, most: int = GROUP_BYTES) -> Iterator[bytes]:
    """Consecutive parts of a text, each ending at white space.

    A part has about ``most`` bytes, and more only where a single piece is
    longer than that.
    """
    start = 0
    while len(text) - start > most:
        cut = _SPACE.search(text, start + most)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def piece_groups(texts: Iterable[bytes],
                 most: int = GROUP_BYTES) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Groups of (row number, pieces) that together hold about ``most`` bytes.

    Every row appears at least once, empty texts with no pieces; the parts of
    a long text follow each other.
    """
    group: list[tuple[int, list[bytes]]] = []
    size = 0
    for row, text in enumerate(texts):
        for part in safe_parts(text, most):
            if group and size + len(part) > most:
                yield group
                group, size = [], 0
            group.append((row, part.split()))
            size += len(part)
    if group:
        yield group


def entry_bytes(pieces: list[bytes]) -> int:
    """About what cache entries for these pieces take."""
    return ENTRY_BYTES * len(pieces) + 5 * sum(map(len, pieces))


class PieceCache(dict):
    """What each piece is worth, learned in batches and bounded in bytes.

    A piece's worth takes a few times its length at most, such as its token ids.
    """

    def __init__(self, learn, most: int = CACHE_BYTES):
        super().__init__()
        self._learn = learn
        self._most = most
        self._held = 0

    def prepare(self, group: list[tuple[int, list[bytes]]]) -> None:
        """Make every piece of the group present."""
        if self._held > self._most:
            self.clear()
            self._held = 0
        new = set()
        for _, pieces in group:
            new.update(pieces)
        new.difference_update(self.keys())
        if new:
            new = list(new)
            self._held += entry_bytes(new)
            self.update(zip(new, self._learn(new)))


def utf8_values(column) -> Iterator[bytes]:
    """The UTF-8 bytes of an Arrow string column, one value at a time; null is empty."""
    for value in column:
        buffer = value.as_buffer()
        yield b"" if buffer is None else buffer.to_pybytes()
