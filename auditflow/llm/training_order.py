"""Token sequences written in training order as fixed-stride binary shards.

Encoded documents are packed into sequences of equal length.  A Feistel
network over the sequence numbers, keyed by the seed, gives every sequence a
slot of its own; numbers that fall outside the range walk on along their
cycle until they are back inside.  Slots are dealt out in ranges, and each
range is written front to back: slot ``s`` starts at byte ``s % shard_slots *
stride`` of shard ``s // shard_slots``, so a reader that stopped resumes at
any step with one seek.

Shards are written under a temporary name and moved into place, so a task
that runs twice leaves the same files.  Documents are separated by an end
token, which also fills the last sequence of each packed part.  Null and empty texts
add only their end token, repeated rows are kept, and an empty table writes
no shard.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.staging import StagedTable, staged
from auditflow.llm.workers import map_batches

SEQUENCE_TOKENS = 2048
SHARD_SLOTS = 4096
TOKEN_TYPE = "<u2"
ROUNDS = 6


def slots(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """A permutation of ``range(total)``, keyed by the seed, at the given numbers."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        value = out[walking]
        left, right = value >> np.uint64(half), value & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0xFF51AFD7ED558CCD)
            mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def packed_sequences(encoded: DataFrame, end_token: int, length: int = SEQUENCE_TOKENS,
                     token_type: str = TOKEN_TYPE) -> DataFrame:
    """Rows (tokens, n_tokens, doc_ids): documents joined and cut to equal length.

    ``encoded`` has rows (doc_id, ids) as the encoder returns them.
    """

    def run(batches):
        end = np.array([end_token], token_type)
        rest, owners = np.zeros(0, token_type), []  # owners: (doc_id, tokens left)
        for batch in batches:
            parts = [rest]
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(ids or b"", "<u4").astype(token_type)
                parts += [own, end]
                owners.append((doc_id, len(own) + 1))
            tokens = np.concatenate(parts)
            whole = len(tokens) // length
            yield cut(tokens[:whole * length], owners)
            rest = tokens[whole * length:]
        if len(rest):
            filled = np.concatenate([rest, np.repeat(end, length - len(rest))])
            yield cut(filled, owners, len(rest))

    def cut(tokens, owners, used=length):
        rows, held = [], []
        for at in range(0, len(tokens), length):
            rows.append(tokens[at:at + length].tobytes())
            ids, room = [], used
            while room and owners:
                doc_id, left = owners[0]
                ids.append(doc_id)
                taken = min(room, left)
                room -= taken
                if taken == left:
                    owners.pop(0)
                else:
                    owners[0] = (doc_id, left - taken)
            held.append(ids)
        return pa.record_batch(
            [pa.array(rows, pa.binary()), pa.array([used] * len(rows), pa.int32()),
             pa.array(held, pa.list_(pa.int64()))], ["tokens", "n_tokens", "doc_ids"])

    return map_batches(encoded.select("doc_id", "ids"), run,
                       "tokens binary, n_tokens int, doc_ids array<bigint>")


def write_training_order(sequences: DataFrame, output: str, seed: int = 0,
                         shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Write the shards under ``output`` and return where every sequence went.

    ``output`` is a folder that all executors reach, as a path or URI that
    PyArrow opens.  Returns rows (slot, path, offset, n_tokens, doc_ids).
    """
    spark = sequences.sparkSession
    table = StagedTable(sequences, "sequences")
    place = table.rows.select("*", F.col("_metadata.file_path").alias("file"),
                              F.col("_metadata.row_index").alias("row"))
    # One row per file; running totals number the sequences without a sort.
    sizes = sorted(tuple(r) for r in place.groupBy("file").count().collect())
    starts = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).astype(np.int64)
    total = int(starts[-1])
    files = spark.createDataFrame(
        [(name, int(start)) for (name, _), start in zip(sizes, starts)], "file string, start bigint")

    @F.pandas_udf("bigint")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(slots(number.to_numpy(), total, seed))

    # Scattered sequences share little, so each is compressed for itself.
    @F.pandas_udf("binary")
    def compressed(tokens: pd.Series) -> pd.Series:
        return tokens.map(zstandard.ZstdCompressor().compress)

    shards = max(1, -(-total // shard_slots))
    # Each task writes a range of shards; the session sets the number of tasks, as for any shuffle.
    tasks = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    task_slots = -(-shards // tasks) * shard_slots
    ordered = (place.join(F.broadcast(files), "file")
               .select(slot(F.col("start") + F.col("row")).alias("slot"), "n_tokens", "doc_ids",
                       compressed("tokens").alias("tokens"))
               .repartitionById(tasks, F.expr(f"cast(slot div {task_slots} as int)"))
               .sortWithinPartitions("slot"))

    def write(batches):
        from pyarrow import fs

        system, folder = fs.FileSystem.from_uri(output)
        system.create_dir(folder, recursive=True)
        whole = zstandard.ZstdDecompressor()
        stream = path = draft = None
        try:
            for batch in batches:
                paths, offsets = [], []
                for at, tokens in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                    shard, index = divmod(at, shard_slots)
                    target = f"{folder}/shard-{shard:08d}.bin"
                    if target != path:
                        if stream is not None:
                            stream.close()
                            system.move(draft, path)
                        path, draft = target, f"{folder}/.{uuid.uuid4().hex}"
                        stream = system.open_output_stream(draft)
                    data = whole.decompress(tokens)
                    stream.write(data)
                    paths.append(target)
                    offsets.append(index * len(data))
                yield pa.record_batch([batch.column(0), pa.array(paths, pa.string()),
                                       pa.array(offsets, pa.int64()), *batch.columns[1:3]],
                                      ["slot", "path", "offset", "n_tokens", "doc_ids"])
        finally:
            if stream is not None:
                stream.close()
        if stream is not None:
            system.move(draft, path)

    written = staged(map_batches(ordered, write, "slot bigint, path string, offset bigint, "
                                                 "n_tokens int, doc_ids array<bigint>"), "slots")
    table.delete()
    return written
