"""SimHash fingerprints of whole texts, linked through a multi-index.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles.  Texts whose fingerprints differ in few bits are
near-duplicates, and so is everything reachable over such links.

To find the links, fingerprints are cut into two 32-bit segments.  If two
fingerprints differ in at most three bits, one of their segments differs in
at most one.  So a table of segment values is probed with each value and its
neighbours at one bit (of two neighbouring values only the one with the
cleared bit probes), and the complete distance of every match is verified.

Equal fingerprints are merged before the search, so groups of copies cost as
much as one text.  Null and empty texts have fingerprint zero and are linked
like any other.  Only the id and text columns are read; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.components import connected_components
from auditflow.llm.pieces import safe_parts, utf8_values
from auditflow.llm.staging import staged
from auditflow.llm.workers import map_batches

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENT_BITS = 32


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``size`` words of a text, in parts of bounded size.

    A-Z are lower-cased and words joined by single spaces.  A text with fewer
    words gives the hash of the whole sequence, one without words none.
    """
    from xxhash import xxh64_intdigest

    carried: list[bytes] = []
    hashed = False
    for part in safe_parts(text):
        words = carried + part.lower().split()
        if len(words) >= size:
            runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
            yield np.fromiter((xxh64_intdigest(run, SEED) for run in runs), np.uint64,
                              len(words) - size + 1)
            hashed = True
        carried = words[-(size - 1):] if size > 1 else []
    if carried and not hashed:
        yield np.array([xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The bits that are set in more than half of the text's shingle hashes."""
    counts, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, size):
        total += len(hashes)
        for at in range(0, len(hashes), 1 << 16):
            octets = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > total, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id column and ``bits``, the fingerprint as a signed 64-bit integer."""
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            bits = [fingerprint(text, shingle_words) for text in utf8_values(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    return map_batches(rows, run, f"`{id_col}` bigint, bits bigint")


def linked_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (node, other) of distinct fingerprints at most ``max_bits`` apart.

    ``nodes`` has one row (node, bits) per distinct fingerprint.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with one-bit neighbours find up to 3 differing bits")
    mask = (1 << SEGMENT_BITS) - 1
    segments = F.array(
        F.struct(F.lit(0).alias("part"), F.col("bits").bitwiseAND(mask).alias("value")),
        F.struct(F.lit(1).alias("part"),
                 F.shiftrightunsigned("bits", SEGMENT_BITS).alias("value")))
    table = nodes.select("node", "bits", F.explode(segments).alias("s")).select(
        "node", "bits", "s.part", "s.value")
    # The value itself, at flip = 0, and the value with each cleared bit set.
    ball = F.expr(
        f"filter(transform(sequence(-1, {SEGMENT_BITS - 1}), "
        "i -> IF(i < 0, 0L, shiftleft(1L, i))), flip -> (value & flip) = 0)")
    probes = table.select(F.col("node").alias("other"), F.col("bits").alias("other_bits"),
                          "part", "value", F.explode(ball).alias("flip")).select(
        "other", "other_bits", "part", (F.col("value").bitwiseOR(F.col("flip"))).alias("value"),
        "flip")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits
    once = (F.col("flip") != 0) | (F.col("bits") < F.col("other_bits"))
    # Spark takes the probes to be as small as the nodes they come from, which
    # are some 35 times fewer, and would broadcast them through the driver.
    return (table.join(probes.hint("merge"), ["part", "value"]).where(near & once)
            .select("node", "other"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Id column, ``bits`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.
    """
    marked = staged(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    nodes = staged(marked.groupBy("bits").agg(F.min(id_col).alias("node")), "distinct-fingerprints")
    components = connected_components(linked_fingerprints(nodes, max_bits))
    resolved = nodes.join(components.hint("merge"), "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(resolved.hint("merge"), "bits").select(id_col, "bits", "component_id")
