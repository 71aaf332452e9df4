"""Words of whole texts as 64-bit hashes, the same in every task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

from auditflow.llm.pieces import safe_parts

# Words are what \w+ matches.  Splitting at white space is faster, so all else becomes spaces.
_ASCII_BETWEEN = "".join(char for char in map(chr, range(128)) if not re.match(r"\w", char)).encode()
_TO_SPACES = bytes.maketrans(_ASCII_BETWEEN, b" " * len(_ASCII_BETWEEN))
_OTHER_BETWEEN = re.compile(r"[^\w\x00-\x7f]+")
# Base of the rolling hash; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def lower_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a text in order."""
    lower = text.decode().lower()
    if not lower.isascii():
        lower = _OTHER_BETWEEN.sub(" ", lower)
    return lower.encode().translate(_TO_SPACES).split()


def word_hashes(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """For each text, the hashes of its lower-cased words in order."""
    from xxhash import xxh64_digest

    for text in texts:
        digests = b"".join(b"".join(map(xxh64_digest, lower_words(part)))
                           for part in safe_parts(text))
        yield np.frombuffer(digests, ">u8").astype(np.uint64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of ``size`` words, modulo 2**64."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total *= np.uint64(BASE)
        total += words[i:i + count]
    return total
