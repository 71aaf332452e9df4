"""Toxicity scores by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all their words.
A word's weight also grows with how much more often labelled toxic texts hold it
than others do (the log-likelihood ratio of its counts, beyond what chance
gives): with plain TF-IDF the subject of a text would decide which examples are
near, not its tone.  Document
frequencies are counted over all documents.  A word that no example holds can't
match any; it lengthens a text's vector like a word that only that text holds.

The examples stand in an inverted index whose postings are cut into blocks of
examples.  Each word knows its largest weight in every block, which bounds the
cosines of the whole block, so a search opens blocks from the best bound down
and stops when no unopened block can reach the k-th best example.  Words that
many examples hold have postings everywhere; their part of the cosine is taken
for many texts at once, as a matrix product, and tightens the bounds.  The nearest
examples, all that tie for the last place included, vote with their similarity.
A logistic curve fitted to the learned labels turns the share of toxic votes
into a probability.  Score and evidence (examples, labels, similarities) return.

A text's own label never touches its score.  The examples fall into folds by a
hash of their text; a text that is an example itself is scored by words, index
and curve learned from the other folds, any other text by those of all.  Ids
decide nothing: labels of equal texts are averaged into one example, and equal
texts get equal scores.

At most ``max_examples`` texts, chosen by that hash, are learned from;
everything else covers all documents.  Labels other than 0 and 1 are ignored.
Null, empty and unknown texts get the score of the examples' average share;
without labels every score is 0.  Only the named columns are read; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.pieces import safe_parts, utf8_values
from auditflow.llm.staging import staged
from auditflow.llm.workers import map_batches

MAX_EXAMPLES = 2_000
NEIGHBOURS = 10
FOLDS = 4
BLOCK = 64
COMMON_SHARE = 1 / 16  # of the examples that hold a word whose postings are kept as a full row
CHANCE = 3.84  # likelihood ratio that one word in twenty reaches by chance
TEXTS_AT_ONCE = 256
THRESHOLD = 0.3

_WORD = re.compile(r"\w+")


def word_counts(text: bytes) -> Counter:
    """How often each lower-cased word stands in a whole text."""
    held: Counter = Counter()
    for part in safe_parts(text):
        held.update(_WORD.findall(part.decode().lower()))
    return held


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Rows (digest, doc_id, text, toxic) of at most ``most`` different texts with their mean label."""
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    known = (documents.select("doc_id", digest.alias("digest"))
             .join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
             .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic"))
             .orderBy("digest").limit(most))
    chosen = documents.sparkSession.createDataFrame(
        [tuple(row) for row in known.collect()],  # three numbers for each of ``most`` texts
        "digest bigint, doc_id bigint, toxic double")
    return (documents.join(F.broadcast(chosen), "doc_id").where(digest == F.col("digest"))
            .select("digest", "doc_id", "text", "toxic").dropDuplicates(["digest"]))


class Vocabulary:
    """The words of the examples, with the weight of every word by its rarity."""

    def __init__(self, words: list[str]):
        self.number = {word: i for i, word in enumerate(words)}
        self.rarity = np.ones(len(words))
        self.unknown = 1.0

    def count(self, documents: DataFrame) -> None:
        """Learn the rarity of words from all documents."""
        number = documents.sparkSession.sparkContext.broadcast(self.number)

        def run(batches):
            known = number.value
            held, texts = np.zeros(len(known), np.int64), 0
            for batch in batches:
                for text in utf8_values(batch.column(0)):
                    words = {word for part in safe_parts(text)
                             for word in set(_WORD.findall(part.decode().lower()))}
                    held[[known[word] for word in words & known.keys()]] += 1
                    texts += 1
            found = np.flatnonzero(held)
            yield pa.record_batch([pa.array(np.append(found, -1)), pa.array(np.append(held[found], texts))],
                                  ["word", "texts"])

        counted = map_batches(documents.select("text"), run, "word bigint, texts bigint")
        held = np.zeros(len(self.number) + 1)
        for row in counted.groupBy("word").agg(F.sum("texts").alias("texts")).toLocalIterator():
            held[row.word] = row.texts
        self.rarity = np.log((1 + held[-1]) / (1 + held[:-1])) + 1
        self.unknown = math.log((1 + held[-1]) / 2) + 1 if held[-1] else 1.0

    def profile(self, text: bytes) -> tuple[np.ndarray, np.ndarray, float]:
        """Known words of a text, their weights, and the squared length of the others."""
        counts = word_counts(text)
        words = np.fromiter((self.number.get(word, -1) for word in counts), np.int64, len(counts))
        often = 1 + np.log(np.fromiter(counts.values(), float, len(counts)))
        known = words >= 0
        others = often[~known] * self.unknown
        return words[known], often[known] * self.rarity[words[known]], float(others @ others)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def evidence(words: list[np.ndarray], toxic: np.ndarray, size: int) -> np.ndarray:
    """Log-likelihood ratio of each word, for words that toxic texts hold more often."""
    flat = np.concatenate([*words, np.zeros(0, np.int64)]).astype(np.int64)
    lengths = [len(own) for own in words]
    all_toxic, all_other = toxic.sum(), (1 - toxic).sum()
    a = np.bincount(flat, np.repeat(toxic, lengths), size)
    b = np.bincount(flat, np.repeat(1 - toxic, lengths), size)
    if not all_toxic or not all_other:
        return np.zeros(size)
    share = all_toxic / (all_toxic + all_other)

    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-300) / np.maximum(expected, 1e-300)), 0)

    rest = all_toxic + all_other - a - b
    ratio = 2 * (part(a, (a + b) * share) + part(b, (a + b) * (1 - share))
                 + part(all_toxic - a, rest * share) + part(all_other - b, rest * (1 - share)))
    return np.where(a * all_other > b * all_toxic, ratio, 0)


class BlockMaxIndex:
    """Labelled examples in postings by word, with the largest weight in every block."""

    def __init__(self, profiles: list[tuple[np.ndarray, np.ndarray, float]], toxic: np.ndarray,
                 names: np.ndarray, size: int):
        """``profiles``: see ``Vocabulary.profile``; ``names`` identify the examples."""
        self.extra = np.sqrt(1 + np.maximum(evidence([own[0] for own in profiles], toxic, size) - CHANCE, 0))
        vectors = [self._unit(*own) for own in profiles]
        # Examples with the same heaviest word share blocks, which keeps bounds tight.
        leading = [own[0][vector.argmax()] if len(vector) else -1 for own, vector in zip(profiles, vectors)]
        order = np.lexsort((names, leading))
        self.toxic, self.names = toxic[order], names[order]
        self.share = float(toxic.mean()) if len(toxic) else 0.0
        self.blocks = max(-(-len(order) // BLOCK), 1)
        words = np.concatenate([profiles[i][0] for i in order] or [np.zeros(0, np.int64)])
        weight = np.concatenate([vectors[i] for i in order] or [np.zeros(0)])
        example = np.repeat(np.arange(len(order)), [len(vectors[i]) for i in order])
        common = np.flatnonzero(np.bincount(words, minlength=size) > COMMON_SHARE * len(order))
        self.row = np.full(size, -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.blocks * BLOCK))
        full = self.row[words] >= 0
        self.common[self.row[words[full]], example[full]] = weight[full]
        words, weight, example = words[~full], weight[~full], example[~full]
        cell = words * self.blocks + example // BLOCK
        sorted_ = np.argsort(cell, kind="stable")
        self.weight, self.example = weight[sorted_], example[sorted_].astype(np.int32)
        cells, starts = np.unique(cell[sorted_], return_index=True)
        self.starts = np.append(starts, len(sorted_))
        self.largest = np.maximum.reduceat(self.weight, starts) if len(starts) else np.zeros(0)
        self.block = (cells % self.blocks).astype(np.int32)
        self.word_cells = np.searchsorted(cells, np.arange(size + 1) * self.blocks)

    def _unit(self, words: np.ndarray, weights: np.ndarray, others: float) -> np.ndarray:
        weights = weights * self.extra[words]
        return weights / math.sqrt(float(weights @ weights) + others) if len(weights) else weights

    def nearest(self, profiles: list[tuple[np.ndarray, np.ndarray, float]], k: int,
                without: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and cosines of each text's k most similar examples, ties for the last place included.

        Examples that share no word are never near; ``without`` names one to
        leave out for each text.
        """
        for start in range(0, len(profiles), TEXTS_AT_ONCE):
            part = profiles[start:start + TEXTS_AT_ONCE]
            queries = [self._unit(*profile) for profile in part]
            common = np.zeros((len(part), len(self.common)))
            for own, (words, _, _), query in zip(common, part, queries):
                rows = self.row[words]
                own[rows[rows >= 0]] = query[rows >= 0]
            for at, scores in enumerate(common @ self.common):
                rare = self.row[part[at][0]] < 0
                yield self._best(scores, part[at][0][rare], queries[at][rare], k,
                                 without[start + at] if without else None)

    def _best(self, scores: np.ndarray, words: np.ndarray, query: np.ndarray, k: int,
              without: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Adds the rarer words to the scores, block by block from the best bound down."""
        first, last = self.word_cells[words], self.word_cells[words + 1]
        cells = _ranges(first, last)
        query = np.repeat(query, last - first)
        block = self.block[cells]
        by_block = scores.reshape(self.blocks, BLOCK)
        bounds = by_block.max(axis=1) + np.bincount(block, query * self.largest[cells], self.blocks)
        order = np.argsort(-bounds, kind="stable")
        done, step, kth = 0, 8, 0.0
        while done < len(order) and bounds[order[done]] > 0 and bounds[order[done]] + 1e-9 >= kth:
            opened = np.zeros(self.blocks, bool)
            opened[order[done:done + step]] = True
            own = opened[block]
            starts, ends = self.starts[cells[own]], self.starts[cells[own] + 1]
            postings = _ranges(starts, ends)
            scores += np.bincount(self.example[postings], np.repeat(query[own], ends - starts)
                                  * self.weight[postings], len(scores))
            if without is not None:
                scores[:len(self.names)][self.names == without] = 0
            done, step = done + step, 2 * step
            seen = by_block[order[:done]].ravel()
            if k < len(seen):
                kth = np.partition(seen, -k)[-k]
        blocks = np.sort(order[:done])
        seen = by_block[blocks]
        at, within = np.nonzero((seen > 0) & (seen >= kth - 1e-9))
        return blocks[at] * BLOCK + within, seen[at, within]

    def votes(self, found: tuple[np.ndarray, np.ndarray]) -> float:
        """Share of toxic votes, weighted by similarity; the average share without any."""
        rows, scores = found
        return float(scores @ self.toxic[rows] / scores.sum()) if len(rows) else self.share

    def named(self, found: tuple[np.ndarray, np.ndarray], most: int) -> list[dict]:
        """The best examples found, by the documents that name them."""
        rows, scores = found
        best = np.lexsort((self.names[rows], -scores))[:most]
        return [{"doc_id": name, "toxic": toxic, "similarity": score} for name, toxic, score in zip(
            self.names[rows[best]].tolist(), self.toxic[rows[best]].tolist(), scores[best].tolist())]


class Examples:
    """All labelled examples, and indexes without one fold each.

    Only texts' words travel to the tasks; an index is built where it is used.
    """

    def __init__(self, vocabulary: Vocabulary, rows: list):
        """``rows`` have (digest, doc_id, text, toxic)."""
        self.vocabulary = vocabulary
        self.fold = {row.digest: row.digest % FOLDS for row in rows}
        self._folds = np.array(list(self.fold.values()), np.int64)
        self._profiles = [(words.astype(np.int32), weights, others) for words, weights, others in (
            vocabulary.profile((row.text or "").encode()) for row in rows)]
        self._toxic = np.array([row.toxic for row in rows], float)
        self._names = np.array([row.doc_id for row in rows], np.int64)
        self._indexes: dict[int, BlockMaxIndex] = {}

    def without(self, fold: int) -> BlockMaxIndex:
        """The index learned from all other folds; from all folds if there is no such fold."""
        if fold not in self._indexes:
            own = np.flatnonzero(self._folds != fold)
            self._indexes[fold] = BlockMaxIndex([self._profiles[i] for i in own], self._toxic[own],
                                                self._names[own], len(self.vocabulary.number))
        return self._indexes[fold]


def fit_curve(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that gives the labels' probability."""
    if not len(votes):
        return 0.0, -math.inf
    # Labels drawn in a little, so that separable votes don't give an endless slope.
    low, high = 1 / ((1 - toxic).sum() + 2), 1 - 1 / (toxic.sum() + 2)
    target = low + toxic * (high - low)
    x = np.column_stack([votes, np.ones(len(votes))])
    curve = np.array([0.0, math.log(target.mean() / (1 - target.mean()))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (p - target) + 1e-3 * np.array([curve[0], 0])
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-9])
        curve = curve - np.clip(np.linalg.solve(bend, slope), -4, 4)
    return float(curve[0]), float(curve[1])


def toxicity_scores(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                    neighbours: int = NEIGHBOURS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Rows (doc_id, score, evidence), one per document.

    ``labels`` has rows (doc_id, toxic) to learn from.  ``evidence`` lists the
    nearest examples, ``neighbours`` at most, by one document each that holds
    their text.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    examples = staged(labelled_texts(texts, labels, max_examples), "examples")
    rows = examples.collect()  # at most max_examples texts
    vocabulary = Vocabulary(sorted({word for row in rows for word in word_counts((row.text or "").encode())}))
    vocabulary.count(texts)
    shared = context.broadcast(Examples(vocabulary, rows))

    def cross_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Votes on every example in each index that holds it, without itself."""
        known = shared.value
        for batch in batches:
            digests, ids, labels = (batch.column(name).to_pylist() for name in ("digest", "doc_id", "toxic"))
            profiles = [known.vocabulary.profile(text) for text in utf8_values(batch.column("text"))]
            for number in range(FOLDS + 1):
                index = known.without(number)
                own = [i for i, digest in enumerate(digests) if known.fold[digest] != number]
                found = index.nearest([profiles[i] for i in own], neighbours, [ids[i] for i in own])
                yield pa.record_batch(
                    [pa.array([number] * len(own), pa.int64()),
                     pa.array([index.votes(near) for near in found], pa.float64()),
                     pa.array([labels[i] for i in own], pa.float64())], ["number", "votes", "toxic"])

    votes = np.array([tuple(row) for row in map_batches(
        examples.repartition(context.defaultParallelism, "digest"), cross_votes,
        "number bigint, votes double, toxic double").collect()]).reshape(-1, 3)
    votes = votes[np.lexsort(votes.T)]  # the order of the sums stays the same
    curves = [fit_curve(*votes[votes[:, 0] == number, 1:].T) for number in range(FOLDS + 1)]

    def run(batches):
        known = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                profiles = [known.vocabulary.profile(text) for text in utf8_values(part.column(1))]
                numbers = np.array([known.fold.get(digest, FOLDS) for digest in part.column(2).to_pylist()])
                scores, near = [0.0] * len(numbers), [None] * len(numbers)
                for number in np.unique(numbers).tolist():
                    index, (slope, offset) = known.without(number), curves[number]
                    own = np.flatnonzero(numbers == number).tolist()
                    for row, found in zip(own, index.nearest([profiles[i] for i in own], neighbours)):
                        reached = slope * index.votes(found) + offset
                        scores[row] = 1 / (1 + math.exp(-reached)) if reached > -700 else 0.0
                        near[row] = index.named(found, neighbours)
                kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.float64()),
                                           ("similarity", pa.float64())]))
                yield pa.record_batch([part.column(0), pa.array(scores, pa.float64()),
                                       pa.array(near, kind)], ["doc_id", "score", "evidence"])

    digest = F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")
    return map_batches(texts.select("doc_id", "text", digest), run, "doc_id bigint, score double, evidence "
                       "array<struct<doc_id:bigint,toxic:double,similarity:double>>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for measuring, never for learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2
