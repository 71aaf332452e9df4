"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

A word starts as one symbol per byte.  The leaves of a segment tree hold the
merge rank of every adjacent pair together with its position, and each inner
node the smaller of its children, so the root names the leftmost pair of
lowest rank.  Merging it changes three leaves, which are updated up to the
root in logarithmic time; the word is done when no pair can be merged.

The trees of many words of like length lie side by side in NumPy arrays and
take their steps together.  A very long word has a tree to itself and merges all
its pairs of the lowest rank in one step, unless a merge would make a pair of
lower rank, which has to come next.  Normalising and splitting texts into words
follows the tokenizer file through the ``tokenizers`` library.

Null and empty texts have no tokens and decode to the empty text.  Repeated
rows are encoded each for itself, and an empty table gives an empty result.
Only the id and text columns are read, so further columns, whatever their
names, neither clash nor pass through.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.pieces import (
    CACHE_BYTES, PieceCache, entry_bytes, piece_groups, tokenizer_file, utf8_values)
from auditflow.llm.workers import map_batches

WORD_BPE = "word_bpe_49k.json"

_NONE = np.iinfo(np.int64).max
_POSITION_BITS = 32
_TREE_CELLS = 1 << 20  # leaves of all trees that are built at once
_LONG_WORD = 4096


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from
    code point 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class SegmentTreeBpe:
    """Merge rules of a tokenizer file, applied to batches of words."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str):
        self.size = len(vocab)
        symbols = byte_symbols()
        self._inside = np.array([vocab[s] for s in symbols], np.int64)
        self._last = np.array([vocab[s + word_end] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._ranks = order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Rank and position of pairs as one number; no merge sorts last."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        found = (self._keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self._ranks[at] << _POSITION_BITS | position, _NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit token ids of every word, in order.  Words are not empty."""
        out: list = [None] * len(words)
        widths: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > _LONG_WORD:
                out[i] = self._merge_long(word)
                continue
            widths.setdefault(max(1, (len(word) - 1).bit_length()), []).append(i)
        for bits, members in widths.items():
            step = max(1, _TREE_CELLS >> bits)
            for at in range(0, len(members), step):
                chosen = members[at:at + step]
                ids, counts = self._merge([words[i] for i in chosen], 1 << bits)
                ends = (np.cumsum(counts) * 4).tolist()
                data = ids.tobytes()
                for i, start, end in zip(chosen, [0, *ends], ends):
                    out[i] = data[start:end]
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of pairs; the number of rules if there is none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        found = (self._keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self._ranks[at], len(self._keys)).astype(np.int32)

    def _merge_long(self, word: bytes) -> bytes:
        """Token ids of one long word, with a tree of ranks alone."""
        length, none = len(word), len(self._keys)
        leaves = 1 << (length - 1).bit_length()
        symbols = np.append(self._inside[np.frombuffer(word, np.uint8)], -1)  # ends on no symbol
        symbols[length - 1] = self._last[word[-1]]
        after, before = np.arange(1, length + 2), np.arange(-1, length)
        tree = np.full(2 * leaves, none, np.int32)
        tree[leaves:leaves + length] = self._rank(symbols[:-1], symbols[1:])
        level = leaves
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        while (lowest := tree[1]) < none:
            nodes = np.ones(1, np.int64)
            while nodes[0] < leaves:  # down to all leaves of the lowest rank, from left to right
                nodes = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()
                nodes = nodes[tree[nodes] == lowest]
            at = nodes - leaves
            # Of pairs that overlap in a row, such as "aaaa", every other one is merged.
            number = np.arange(len(at))
            heads = np.append(True, at[1:] != after[at[:-1]])
            at = at[(number - np.maximum.accumulate(np.where(heads, number, 0))) % 2 == 0]
            new = np.full(len(at), self._merged[lowest])
            beside = np.concatenate([self._rank(new, symbols[after[after[at]]]), self._rank(new, new),
                                     self._rank(symbols[before[at]], new)])
            if beside.min() < lowest:
                at, new = at[:1], new[:1]
            gone = after[at]
            symbols[at], symbols[gone] = new, -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            changed = np.unique(np.concatenate([at, left[left >= 0]]))
            tree[leaves + gone] = none
            tree[leaves + changed] = self._rank(symbols[changed], symbols[after[changed]])
            nodes = np.unique(np.concatenate([gone, changed]) + leaves >> 1)
            while nodes[0]:
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
                nodes >>= 1
                nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
        return symbols[symbols >= 0].astype("<u4").tobytes()

    def _merge(self, words: list[bytes], leaves: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        # Each row has a spare cell at both ends, which holds no symbol.
        wide = leaves + 2
        symbols = np.full((n, wide), -1, np.int64)
        inside = np.arange(leaves) < lengths[:, None]
        symbols[:, 1:-1][inside] = self._inside[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.fromiter((w[-1] for w in words), np.int64, n)
        symbols[np.arange(n), lengths] = self._last[ends]
        place = np.broadcast_to(np.arange(leaves), (n, leaves))
        tree = np.full((n, 2 * leaves), _NONE, np.int64)
        tree[:, leaves:] = self._leaf(symbols[:, 1:-1], symbols[:, 2:], place)
        level = leaves
        while level > 1:
            np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2],
                       out=tree[:, level // 2:level])
            level //= 2
        after = np.tile(np.arange(1, wide + 1), (n, 1))
        before = np.tile(np.arange(-1, wide - 1), (n, 1))
        symbols, tree = symbols.ravel(), tree.ravel()
        after, before = after.ravel(), before.ravel()
        rows = np.arange(n)
        while True:
            best = tree[rows * 2 * leaves + 1]
            rows, best = rows[best < _NONE], best[best < _NONE]
            if not len(rows):
                break
            cells, nodes = rows * wide, rows * 2 * leaves + leaves
            at = (best & ((1 << _POSITION_BITS) - 1)) + 1
            gone = after[cells + at]
            following, previous = after[cells + gone], before[cells + at]
            new = self._merged[best >> _POSITION_BITS]
            symbols[cells + at] = new
            symbols[cells + gone] = -1
            after[cells + at] = following
            before[cells + np.minimum(following, wide - 1)] = at
            tree[nodes + gone - 1] = _NONE
            tree[nodes + at - 1] = self._leaf(new, symbols[cells + following], at - 1)
            left = np.maximum(previous, 1)  # the first symbol has no left pair
            tree[nodes + left - 1] = np.where(
                previous > 0, self._leaf(symbols[cells + previous], new, left - 1),
                tree[nodes + left - 1])
            self._update(tree, rows * 2 * leaves, leaves, (gone - 1, at - 1, left - 1))
        kept = symbols >= 0
        return symbols[kept].astype("<u4"), kept.reshape(n, wide).sum(axis=1)

    @staticmethod
    def _update(tree: np.ndarray, roots: np.ndarray, leaves: int, changed: tuple) -> None:
        """Recompute the ancestors of the changed leaves, level by level."""
        nodes = [leaves + leaf for leaf in changed]
        while leaves > 1:
            leaves //= 2
            nodes = [node >> 1 for node in nodes]
            for node in nodes:
                child = roots + 2 * node
                tree[roots + node] = np.minimum(tree[child], tree[child + 1])


class WordBpe:
    """A word-level BPE tokenizer file: text pieces to token ids and back."""

    # What the file's own split pattern does to lower-cased ASCII pieces.
    _ASCII_WORDS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t\n\r\x0b\x0ca-z0-9]+")
    # The same for Latin-1, whose characters are composed already.
    _LATIN_WORDS = re.compile(
        "'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]"
        "|[^ \t\n\r\x0b\x0c\x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.merger = SegmentTreeBpe(model["vocab"], model["merges"],
                                     model["end_of_word_suffix"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = re.compile(
            "(" + "|".join(map(re.escape, self._special)) + ")")
        self._special_start = {s.encode()[0] for s in self._special}
        self._byte = {s: b for b, s in enumerate(byte_symbols())}
        names = {**{i: s for s, i in model["vocab"].items()},
                 **{i: s for s, i in self._special.items()}}
        self.tokens = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self._words_known: dict = {}
        self._words_held = 0
        self.ids = PieceCache(self.encode_pieces)

    def _words(self, piece: bytes) -> list:
        """The piece's words as bytes, and special tokens as ids."""
        if self._special_start.isdisjoint(piece):
            if piece.isascii():
                return [piece.lower()] if piece.isalpha() else \
                    self._ASCII_WORDS.findall(piece.lower())
            text = piece.decode()
            if max(text) <= "ÿ":
                return [word.encode() for word in self._LATIN_WORDS.findall(text.lower())]
        out: list = []
        for part in self._special_split.split(piece.decode()):
            if part in self._special:
                out.append(self._special[part])
            elif part:
                split = self._splitter.pre_tokenize_str(self._normalizer.normalize_str(part))
                out.extend(bytes(map(self._byte.__getitem__, word)) for word, _ in split)
        return out

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Token ids of each piece as little-endian unsigned 32-bit integers."""
        split = [self._words(piece) for piece in pieces]
        known = self._words_known
        if self._words_held > CACHE_BYTES // 2:
            known.clear()
            self._words_held = 0
        known.update((i, i.to_bytes(4, "little")) for i in self._special.values())
        words = list(set(chain.from_iterable(split)).difference(known))
        self._words_held += entry_bytes(words)
        known.update(zip(words, self.merger.encode(words)))
        return (known[own[0]] if len(own) == 1 else b"".join(map(known.__getitem__, own))
                for own in split)

    def decode(self, ids: bytes) -> bytes:
        """The tokens of the ids in order, joined by spaces (the file names no decoder)."""
        tokens = self.tokens
        return b" ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def load_word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode(documents: DataFrame, tokenizer: str = WORD_BPE, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: id column, ``ids`` and ``n_tokens``.

    ``ids`` is binary, one little-endian unsigned 32-bit integer per token,
    as training readers map it.  Strings of special tokens inside a text
    become those tokens; none are added.
    """
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text"))

    def run(batches):
        bpe = load_word_bpe(tokenizer_file(tokenizer))
        for batch in batches:
            names = batch.column(0)
            done, parts = 0, []  # the group's rows so far; the last may go on
            for group in piece_groups(utf8_values(batch.column(1))):
                bpe.ids.prepare(group)
                for row, pieces in group:
                    if row == done + len(parts):
                        parts.append([])
                    parts[-1].append(b"".join(map(bpe.ids.__getitem__, pieces)))
                yield _encoded(names, done, parts[:-1])
                done, parts = done + len(parts) - 1, parts[-1:]
            yield _encoded(names, done, parts)

    return map_batches(rows, run, f"{_ddl(rows, id_col)}, ids binary, n_tokens bigint")


def _encoded(names: pa.Array, start: int, parts: list[list[bytes]]) -> pa.RecordBatch:
    ids = [b"".join(own) for own in parts]
    return pa.record_batch(
        [names.slice(start, len(ids)), pa.array(ids, pa.binary()),
         pa.array([len(own) // 4 for own in ids], pa.int64())],
        ["id", "ids", "n_tokens"])


def decode(encoded: DataFrame, tokenizer: str = WORD_BPE, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the text of each row's ``ids``, to what ``encode`` returned."""
    rows = encoded.select(id_col, "ids", "n_tokens")

    def run(batches):
        bpe = load_word_bpe(tokenizer_file(tokenizer))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [bpe.decode(ids or b"").decode() for ids in part.column(1).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())],
                                      ["id", "ids", "n_tokens", "decoded"])

    return map_batches(
        rows, run, f"{_ddl(rows, id_col)}, ids binary, n_tokens bigint, decoded string")


def _ddl(rows: DataFrame, id_col: str) -> str:
    return f"`{id_col}` {dict(rows.dtypes)[id_col]}"
