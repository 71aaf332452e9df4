"""Token counts of whole texts, without keeping the tokens.

Texts are cut at white space, which this kind of tokenizer drops, so the
counts of the pieces add up to the count of the text.  The library encodes
each distinct piece once per cache fill, in batches balanced by bytes, and
only lengths leave the Arrow function.

Null and empty texts have zero bytes and tokens; repeated rows are counted
each for itself; an empty table gives an empty result.  Only the id and text
columns are read, so further columns neither clash nor pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.pieces import PieceCache, piece_groups, tokenizer_file, utf8_values
from auditflow.llm.workers import map_batches

WORD_BPE = "word_bpe_49k.json"
BATCH_BYTES = 1 << 20


def byte_batches(pieces: list[bytes], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The pieces in order, as text, in batches of about ``most`` bytes."""
    batch: list[str] = []
    size = 0
    for piece in pieces:
        if batch and size + len(piece) > most:
            yield batch
            batch, size = [], 0
        batch.append(piece.decode())
        size += len(piece)
    if batch:
        yield batch


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCache:
    """Cache of the library's token count for each piece."""
    import os

    # One thread for each task; Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def learn(pieces: list[bytes]) -> Iterator[int]:
        for batch in byte_batches(pieces):
            yield from map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))

    return PieceCache(learn)


def count_tokens(documents: DataFrame, tokenizer: str = WORD_BPE, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Id column, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    The tokenizer must drop white space, as word-level BPE files do.
    """
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text"))

    def run(batches):
        counts = piece_counts(tokenizer_file(tokenizer))
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            tokens = np.zeros(batch.num_rows, np.int64)

            def texts():
                for row, text in enumerate(utf8_values(batch.column(1))):
                    sizes[row] = len(text)
                    yield text

            for group in piece_groups(texts()):
                counts.prepare(group)
                for row, pieces in group:
                    tokens[row] += sum(map(counts.__getitem__, pieces))
            yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(tokens)],
                                  ["id", "n_bytes", "n_tokens"])

    return map_batches(
        rows, run, f"`{id_col}` {dict(rows.dtypes)[id_col]}, n_bytes bigint, n_tokens bigint")
