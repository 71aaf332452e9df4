"""Token ids that decode to the very bytes of a text, for training shards.

A byte-level vocabulary keeps letter case, white space and every character.
Texts are cut where the vocabulary's split pattern always ends a match: at
white space after another character.  Runs of white space too long for the
pattern are handed to the encoder directly, as the one piece they form.

Null and empty texts have no tokens, repeated rows are encoded each for
itself, and an empty table gives an empty result.  Only the id and text
columns are read.  Strings of special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.pieces import tokenizer_file
from auditflow.llm.workers import map_batches

BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
PART_CHARS = 1 << 18
GROUP_CHARS = 1 << 20
LONG_RUN = 10_000  # characters of white space in a row

# How these vocabularies split a text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space as the pattern means it, without the four ASCII separators.
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_RUN = re.compile(f"[{_SPACE}]{{{LONG_RUN},}}")


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> tuple:
    """Two encoders: one that splits texts, and one that takes a text as one piece."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tuple(tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                 for pattern in (PATTERN, "(?s).+"))


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART_CHARS:
        cut = _CUT.search(text, start + PART_CHARS)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def text_ids(encoders: tuple, text: str) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit integers."""
    splitting, single = encoders

    def ids(encoder, part: str) -> bytes:
        return np.array(encoder.encode_ordinary(part), "<u4").tobytes()

    if len(text) < LONG_RUN:
        return ids(splitting, text)
    out = []
    for part in _parts(text):
        start = 0
        for run in _LONG_RUN.finditer(part):
            # The last character of a run goes with what follows it.
            end = run.end() - (run.end() < len(part))
            out += [ids(splitting, part[start:run.start()]), ids(single, part[run.start():end])]
            start = end
        out.append(ids(splitting, part[start:]))
    return b"".join(out)


def encode(documents: DataFrame, tokenizer: str = BYTE_BPE, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Rows (doc_id, ids) of every whole text."""
    rows = documents.select(F.col(id_col).cast("bigint"), F.col(text_col))

    def run(batches):
        encoders = load_byte_bpe(tokenizer_file(tokenizer))
        for batch in batches:
            ids, size, done = [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                text = text.as_py() or ""
                ids.append(text_ids(encoders, text))
                size += len(text)
                if size > GROUP_CHARS or row == batch.num_rows:
                    yield pa.record_batch([batch.column(0).slice(done, len(ids)),
                                           pa.array(ids, pa.binary())], ["doc_id", "ids"])
                    ids, size, done = [], 0, row

    return map_batches(rows, run, "doc_id bigint, ids binary")
