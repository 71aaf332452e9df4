"""Passages that repeat across documents, removed sentence by sentence.

Every run of several consecutive sentences is hashed.  Of equal runs in the
whole corpus the first by document id and place stays; a sentence goes when
any later run covers it, except where that run overlaps its own first copy, as
in one word said over and over.  Sentences end at ``.``, ``!`` or ``?`` before
white space and at line ends; very long ones, as in texts without punctuation, are
cut after the word of smallest hash in every window of a few words.  The words
alone decide these cuts, so a passage is found wherever in a sentence it starts.

Runs are compared lower-cased with single spaces.  Runs of a few words repeat
by chance, so a run of very short sentences, as in lists, takes in the next
ones until it has enough words.  What stays of a text is unchanged, byte
for byte.  Null counts as the empty text; of repeated rows the first keeps
its sentences; an empty table gives an empty result.  Only the id and text
columns are read.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.pieces import utf8_values
from auditflow.llm.staging import staged
from auditflow.llm.workers import map_batches

RUN_SENTENCES = 3
LEAST_WORDS = 12
MOST_HOT_RUNS = 1_000  # runs that are joined by broadcast, at most
LONGEST_SENTENCE = 16  # words
CUT_WINDOW = 8  # words; also the longest piece between two cuts

_SENTENCE = re.compile(r"(?:[^.!?\n]|[.!?](?!\s))*+(?:[.!?]?\s+|[.!?]?\Z)")
_WORD = re.compile(r"\s*\S+\s*")


def _pieces(sentence: str) -> list[str]:
    """A long sentence cut where its words say, whatever stands before them."""
    words = _WORD.findall(sentence)
    hashes = [zlib.crc32(word.strip().lower().encode()) for word in words]
    cuts = {len(words)}
    for start in range(len(words) - CUT_WINDOW + 1):
        window = hashes[start:start + CUT_WINDOW]
        cuts.add(start + window.index(min(window)) + 1)
    ends = sorted(cuts)
    return ["".join(words[start:end]) for start, end in zip([0, *ends], ends)]


def sentences(text: str) -> list[str]:
    """The text's sentences with the white space after them; joined they give the text."""
    out = []
    for sentence in _SENTENCE.findall(text):
        if len(sentence.split()) > LONGEST_SENTENCE:
            out.extend(_pieces(sentence))
        elif sentence:
            out.append(sentence)
    return out


def run_ends(counts: list[int], size: int, least_words: int) -> list[int]:
    """Where the run that starts at each sentence ends, given the sentences' word counts.

    A run has at least ``size`` sentences and ``least_words`` words; the last
    sentences of a text, from which no such run fits, are left out.
    """
    ends, end, words = [], 0, 0
    for place, own in enumerate(counts):
        while end < len(counts) and (end < place + size or words < least_words):
            words += counts[end]
            end += 1
        if end < place + size or words < least_words:
            break
        ends.append(end)
        words -= own
    return ends


def _runs(documents: DataFrame, size: int, least_words: int) -> DataFrame:
    """Rows (run, doc_id, place): hash and first sentence of every run."""

    def run(batches):
        from xxhash import xxh64_intdigest

        for batch in batches:
            ids, places, hashes = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                words = [own.lower().split() for own in sentences(text.decode())]
                keys = [" ".join(own) for own in words]
                ends = run_ends([len(own) for own in words], size, least_words)
                for place, end in enumerate(ends):
                    hashes.append(xxh64_intdigest("\n".join(keys[place:end])) - (1 << 63))
                    ids.append(doc_id)
                    places.append(place)
            yield pa.record_batch([pa.array(hashes, pa.int64()), pa.array(ids, pa.int64()),
                                   pa.array(places, pa.int32())], ["run", "doc_id", "place"])

    return map_batches(documents, run, "run bigint, doc_id bigint, place int")


def remove_repeated_passages(documents: DataFrame, run_sentences: int = RUN_SENTENCES,
                             least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Rows (doc_id, text, removed): what stays of every text, and how many sentences went."""
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    runs = staged(_runs(texts, run_sentences, least_words), "sentence-runs")
    at = F.struct("doc_id", "place")
    repeated = staged(runs.groupBy("run").agg(F.min(at).alias("first"), F.count("*").alias("n"))
                      .where("n > 1"), "repeated-runs")
    # A run with a large share of all rows would meet in one task.  There are few
    # of those, so their rows stay where they are and the few come to them.
    limit = runs.count() / MOST_HOT_RUNS
    hot = F.broadcast(repeated.where(F.col("n") > limit).select("run", "first"))
    found = runs.join(hot, "run").unionByName(
        runs.join(hot.select("run"), "run", "left_anti").join(
            repeated.where(F.col("n") <= limit).select("run", "first"), "run"))
    same_text = F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("first.place"))
    later = (found.where(at != F.col("first"))
             .groupBy("doc_id").agg(F.collect_set(F.struct(
                 "place", same_text.alias("first"))).alias("places")))
    marked = texts.join(later, "doc_id", "left")

    def run(batches):
        for batch in batches:
            kept, removed = [], []
            for text, places in zip(utf8_values(batch.column(1)), batch.column(2).to_pylist()):
                if not places:
                    removed.append(0)
                    kept.append(text.decode())
                    continue
                parts = sentences(text.decode())
                ends = run_ends([len(own.split()) for own in parts], run_sentences, least_words)
                gone = set()
                for own in places:
                    place, first = own["place"], own["first"]
                    if place < len(ends):
                        start = place if first is None else max(place, ends[first])
                        gone.update(range(start, ends[place]))
                removed.append(len(gone))
                kept.append("".join(own for i, own in enumerate(parts) if i not in gone))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.string()),
                                   pa.array(removed, pa.int64())], ["doc_id", "text", "removed"])

    return map_batches(marked, run, "doc_id bigint, text string, removed bigint")
