"""Masked pseudo-likelihood of texts under a bidirectional window network.

Every word is predicted from the words on both sides of it; the sum of the
conditional log-probabilities scores the text.  Words are predicted in two
steps, first a class of words of like frequency, then the word in it, so that
a word costs two small softmaxes instead of one over the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sondeo.sources.tables import materialize, read_table

HELD = 1 << 17  # words kept in memory at most, about 20 MB a task; the rest stay in a table
OWN = 3072, 15_360  # words with an id of their own: those met LEARNABLE times, but so many at least and at most (a network of 3 MB)
LEARNABLE = 100
RARE = 1024  # last ids, shared by the other words of equal hash
WIDTH = 3  # words looked at on each side
DEPTH = 24  # size of a word's vector
STEP = 768  # words of the first training steps; later ones grow with what was learned
BATCH = 8192  # words scored at a time, and of the largest training steps
STRIDE = np.float32(0.3)  # most that a weight moves in one step
CALM = 60  # scores up to this size, of either sign, have exponentials and sums of them that a float holds
EDGE = 0  # id outside the text; words begin at 1
# For each place of the window, the words of a piece that have a neighbour there, and those neighbours.
NEIGHBOURS = [(slice(k, None), slice(None, -k)) for k in range(WIDTH, 0, -1)] + [(slice(None, -k), slice(k, None)) for k in range(1, WIDTH + 1)]


@dataclass
class WindowNetwork:
    """Word vectors for each place of the window, and the two output layers, whose last column is the bias.

    Words lie in classes of neighbouring ids.  A word costs a score for each
    class and for each word of its own class; that is least, on average, if the
    square roots of the probabilities add up to one in every class, so frequent
    words have small classes.
    """

    bounds: np.ndarray  # first word of each class, and the number of words
    inputs: np.ndarray  # 1 + words, DEPTH
    places: np.ndarray  # 2 * WIDTH, DEPTH: how much each place counts
    classes: np.ndarray  # classes, DEPTH + 1
    members: np.ndarray  # words, DEPTH + 1

    @classmethod
    def new(cls, frequencies: np.ndarray) -> WindowNetwork:
        """Small random vectors; the biases start at the corpus frequencies, from id 1 on."""
        share = (1 + frequencies) / (1 + frequencies).sum()
        _, bounds = np.unique(np.floor(np.cumsum(np.sqrt(share)) - np.sqrt(share) / 2), return_index=True)
        random = np.random.default_rng(5)
        draw = lambda rows: random.normal(0, 0.1, (rows, DEPTH)).astype(np.float32)
        layer = lambda shares: np.column_stack([draw(len(shares)), np.log(shares).astype(np.float32)])
        return cls(np.append(bounds, len(share)), draw(1 + len(share)), np.ones((2 * WIDTH, DEPTH), np.float32),
                   layer(np.add.reduceat(share, bounds)), layer(share))

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.places, self.classes, self.members]

    def _hidden(self, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the words around each of the places ``at`` say, and a last column of ones for the biases."""
        summed = np.zeros_like(vectors)
        for place, (word, near) in zip(self.places, NEIGHBOURS):
            summed[word] += vectors[near] * place
        hidden = np.ones((len(at), DEPTH + 1), np.float32)
        np.tanh(summed.take(at, 0), out=hidden[:, :DEPTH])
        return hidden

    def _calm(self) -> bool:
        """Whether no score can pass ``CALM``, as no hidden value passes one."""
        return all(np.abs(layer).sum(1).max() <= CALM for layer in (self.classes, self.members))

    def _by_class(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """Places of the predicted words in order of their classes, the words, their classes, and for each class its words' and its own slice."""
        at = WIDTH + np.flatnonzero(ids[WIDTH:-WIDTH] != EDGE)
        group = np.repeat(np.arange(len(self.bounds) - 1, dtype=np.uint16), np.diff(self.bounds))[ids[at] - 1]
        order, starts = _runs(group)
        at, group = at[order], group[order]
        found = group[starts]
        return at, ids[at].astype(np.int64) - 1, group, [
            (slice(*part), slice(*own)) for part, own in zip(
                zip(starts.tolist(), [*starts[1:].tolist(), len(at)]), zip(self.bounds[found].tolist(), self.bounds[found + 1].tolist()))]

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Log-probability of each word of a piece of :func:`pieces` given the words around it."""
        at, words, group, classes = self._by_class(ids)
        hidden, calm = self._hidden(self.inputs.take(ids, 0), at), self._calm()
        found = _log_share(_scores(hidden, self.classes, calm), group)
        for part, own in classes:
            found[part] += _log_share(_scores(hidden[part], self.members[own], calm), words[part] - own.start)
        return found[np.argsort(at)]

    def text_scores(self, texts: Iterable[np.ndarray]) -> Iterator[float]:
        """Summed log-probability of each text's words, for texts given as ids."""
        waiting, held = [], 0
        for ids in texts:
            waiting.append(ids)
            held += len(ids)
            if held >= BATCH:
                yield from self._summed(waiting)
                waiting, held = [], 0
        yield from self._summed(waiting)

    def _summed(self, texts: list[np.ndarray]) -> list[float]:
        if not texts:
            return []
        logs = np.concatenate([self.log_probabilities(p) for p in pieces(joined(texts), BATCH)])
        return np.bincount(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), logs, len(texts)).tolist()

    def learn(self, ids: np.ndarray, rate: float) -> int:
        """One step of gradient ascent on the log-probabilities of a piece's words; returns their number."""
        at, words, group, classes = self._by_class(ids)
        vectors = self.inputs.take(ids, 0)
        hidden, calm = self._hidden(vectors, at), self._calm()
        step = np.float32(rate / max(STEP, len(words)))
        back = _moved(self.classes, hidden, group, step, calm)
        for part, own in classes:
            back[part] += _moved(self.members[own], hidden[part], words[part] - own.start, step, calm)
        hidden = hidden[:, :DEPTH]
        pull, moved = np.zeros_like(vectors), np.zeros_like(vectors)
        pull[at] = back * step * (1 - hidden * hidden)
        for place, (word, near) in zip(self.places, NEIGHBOURS):
            moved[near] += pull[word] * place
            place += np.einsum("nd,nd->d", pull[word], vectors[near])
        order, starts = _runs(ids)
        self.inputs[ids[order[starts]]] += _limited(np.add.reduceat(moved.take(order, 0), starts))
        return len(words)


def _moved(layer: np.ndarray, hidden: np.ndarray, right: np.ndarray, step: np.float32, calm: bool) -> np.ndarray:
    """Move an output layer one step towards the right answers; returns what each word asks of its hidden values."""
    wrong = _missing(_scores(hidden, layer, calm), right)
    back = wrong.T @ layer[:, :DEPTH]
    change = wrong @ hidden
    change *= step
    biases = change[:, DEPTH].copy()  # these move freely
    layer += _limited(change)
    layer[:, DEPTH] += biases - change[:, DEPTH]
    return back


def _limited(change: np.ndarray) -> np.ndarray:
    """At most ``STRIDE`` for each number, so that words that fill a small corpus don't overshoot."""
    return np.minimum(np.maximum(change, -STRIDE, out=change), STRIDE, out=change)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``values``, and where each value begins in it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(values)])


def _scores(hidden: np.ndarray, layer: np.ndarray, calm: bool) -> np.ndarray:
    """One column of scores for each word, less its largest unless all are ``calm``; sums over columns are the fast ones."""
    scores = layer @ hidden.T
    if not calm:
        scores -= scores.max(0)
    return scores


def _log_share(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log-probability of each word's right answer."""
    chosen = scores[right, np.arange(len(right))]
    return chosen - np.log(np.exp(scores, out=scores).sum(0))


def _missing(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What each probability lacks: one minus it for the right answer, minus it for the others."""
    wrong = np.exp(scores, out=scores)
    wrong /= -wrong.sum(0)
    wrong[right, np.arange(len(right))] += 1
    return wrong


def _split(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


@dataclass
class Vocabulary:
    """The most frequent words by rank; the first ``own`` have ids of their own.

    The others share ``RARE`` ids by hash.  ``shares`` is the log of a word's
    part in the occurrences of its id, ``slots`` that of a word met once.
    """

    ranks: dict[bytes, int]
    own: int
    ids: np.ndarray
    shares: np.ndarray
    slots: np.ndarray

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, float, list[bytes]]:
        """Ids, summed log-shares, and the words that are not held, which count as met once."""
        ranks = np.fromiter(map(self.ranks.get, words, repeat(-1)), np.int64, len(words))
        other = np.flatnonzero(ranks < 0)
        rest = [words[k] for k in other.tolist()]
        slots = _slots(rest)
        ids = self.ids[ranks]
        ids[other] = 1 + self.own + slots
        return ids, float(self.shares[ranks[ranks >= self.own]].sum() + self.slots[slots].sum()), rest


def _slots(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words)) % RARE


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """Vocabulary of ``counts(word, n)``, and how often each id occurs."""
    held, least = 0, None
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        if (held := held + words) > HELD:
            break
        least = n
    table = counts.where(F.col("n") >= least if least else F.lit(False)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    own = min(len(words), max(OWN[0], min(OWN[1], int((n >= LEARNABLE).sum()))))
    slots = _slots(words[own:])
    rare = np.bincount(slots, n[own:], RARE)
    rest = counts.where(F.col("n") < least) if least else counts
    for row in rest.groupBy((F.crc32("word") % RARE).alias("slot")).agg(F.sum("n").alias("n")).collect():
        rare[row.slot] += row.n
    once = -np.log(np.maximum(1, rare))
    ids = np.concatenate([1 + np.arange(own), 1 + own + slots, [EDGE]]).astype(np.uint16)  # the last is for words not held
    shares = np.concatenate([np.zeros(own), np.log(n[own:]) + once[slots]])
    return Vocabulary({w: k for k, w in enumerate(words)}, own, ids, shares, once), np.concatenate([n[:own], rare])


def joined(texts: list[np.ndarray]) -> np.ndarray:
    """Ids of all texts in one row, with ``WIDTH`` edges around each."""
    edge = np.full(WIDTH, EDGE, np.uint16)
    return np.concatenate([edge, *(part for t in texts for part in (t, edge))])


def pieces(ids: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Cut :func:`joined` ids into even pieces of ``size`` or somewhat more, each with the ``WIDTH`` ids on either side."""
    inner = len(ids) - 2 * WIDTH
    bounds = np.linspace(0, inner, max(1, inner // size) + 1).astype(np.int64).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield ids[start:end + 2 * WIDTH]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all documents; each task sums up before the shuffle."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_split(text.as_py()))
                if len(counts) > 200_000:
                    yield _rows(counts)
                    counts.clear()
        yield _rows(counts)

    def _rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encoded(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``docs`` with ``ids, share, rest`` in place of ``text``: the ids of its words, as
    bytes, their summed log-shares and the words that the vocabulary does not hold."""
    @F.arrow_udf("struct<ids:binary,share:double,rest:array<binary>>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, shares, rest = zip(*(known.encode(_split(t.as_py())) for t in texts)) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays([pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(shares, pa.float64()),
                                           pa.array(rest, pa.list_(pa.binary()))], ["ids", "share", "rest"])

    return docs.withColumn("text", encode("text")).select(*(c for c in docs.columns if c != "text"), "text.*")


@dataclass
class Likelihood:
    """A trained network with its vocabulary."""

    vocabulary: Vocabulary
    network: WindowNetwork

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[float, int]]:
        """Summed log-probability of each text's words, and their number; 0 and 0 without words.

        Words that the vocabulary does not hold count as met once.
        """
        found = [self.vocabulary.encode(_split(t)) for t in texts]
        return ((score + share, len(ids)) for score, (ids, share, _) in zip(self.network.text_scores(ids for ids, _, _ in found), found))


def train(docs: DataFrame, **settings: float) -> Likelihood:
    """Train on every word of every document of ``docs(text)``; the settings are those of :func:`learned`."""
    known, frequencies = vocabulary(materialize(word_counts(docs)))
    return Likelihood(known, learned(materialize(encoded(docs.select("text"), known)), frequencies, **settings))


def learned(texts: DataFrame, frequencies: np.ndarray, rounds: int = 2, rate: float = 5.0, shards: int = 32) -> WindowNetwork:
    """Network trained on every word of ``texts(ids)``.

    The texts are dealt out to the rounds, so that each is learned once and whole.
    In each round every task starts from the same network, learns from its own
    documents and returns the network it ended with; the mean, weighted by the
    words seen, starts the next round.  Networks are averaged in ``shards``
    tasks first, so the driver receives that many at most.
    """
    network = WindowNetwork.new(frequencies)
    for number in range(rounds):
        part = texts.where(F.pmod(F.xxhash64("ids"), F.lit(rounds)) == number)
        network = _average(_trained(part, network, rate / (1 + number)), network, shards)
    return network


def _trained(texts: DataFrame, network: WindowNetwork, rate: float) -> DataFrame:
    """One row for each task: the words it learned from and its network."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WindowNetwork(network.bounds, *(p.copy() for p in network.parameters()))
        learned, waiting, held = 0, [], 0
        for ids in (i for batch in batches for i in batch.column(0)):
            waiting.append(np.frombuffer(ids.as_buffer(), np.uint16))
            held += len(waiting[-1])
            size = min(BATCH, max(STEP, learned // 16))
            if held >= size:
                learned += sum(own.learn(p, rate) for p in pieces(joined(waiting), size))
                waiting, held = [], 0
        if held:
            learned += sum(own.learn(p, rate) for p in pieces(joined(waiting), BATCH))
        if learned:
            yield _packed(learned, own.parameters())

    return texts.select("ids").mapInArrow(learn, "learned long, network binary")


def _packed(learned: int, parameters: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate([p.ravel() for p in parameters]).astype(np.float32)
    return pa.RecordBatch.from_arrays([pa.array([learned], pa.int64()), pa.array([flat.tobytes()], pa.binary())], ["learned", "network"])


def _mean(rows: Iterator[tuple[int, bytes]]) -> tuple[int, np.ndarray | float]:
    total, mean = 0, 0.0
    for learned, network in rows:
        total += learned
        mean = mean + (np.frombuffer(network, np.float32).astype(np.float64) - mean) * (learned / total)
    return total, mean


def _average(networks: DataFrame, before: WindowNetwork, shards: int) -> WindowNetwork:
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, mean = _mean((n.as_py(), w.as_py()) for b in batches for n, w in zip(*b.columns))
        if total:
            yield _packed(total, [mean])

    total, flat = _mean((r.learned, r.network) for r in networks.repartition(shards).mapInArrow(merged, networks.schema).toLocalIterator())
    if not total:
        return before
    sizes = np.cumsum([p.size for p in before.parameters()])[:-1]
    return WindowNetwork(before.bounds, *(part.reshape(p.shape).astype(np.float32) for part, p in zip(np.split(flat, sizes), before.parameters())))


def pseudo_likelihoods(docs: DataFrame, **settings: float) -> DataFrame:
    """``doc_id, log_likelihood, words`` of every row of ``docs(doc_id, text)``
    under a network trained on all of them with the settings of :func:`learned`.

    Repeated rows are learned and returned as often as they occur; null texts and
    texts without words score 0; other columns are ignored.  Texts are split into words twice: to count them, and to write
    the ids from which the network learns and scores.  Words too rare to be held
    in memory get their share of the probability from the table of counts.
    """
    counts = materialize(word_counts(docs))
    known, frequencies = vocabulary(counts)
    texts = materialize(encoded(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), known))
    network = learned(texts, frequencies, **settings)

    @F.arrow_udf("double")
    def scored(ids: pa.Array) -> pa.Array:
        return pa.array(network.text_scores(np.frombuffer(i.as_buffer(), np.uint16) for i in ids), pa.float64())

    more = (texts.select("row", F.explode("rest").alias("word")).join(counts.where("n > 1"), "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("more")))
    found = texts.select("row", "doc_id", (scored("ids") + F.col("share")).alias("score"), (F.length("ids") / 2).cast("long").alias("words"))
    return found.join(more, "row", "left").select(
        "doc_id", (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood"), "words")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a network trained on all of them; ``per_word`` compares texts of any length."""
    found = pseudo_likelihoods(read_table(spark, tables_dir, "documents"))
    return found.withColumn("per_word", F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words")))
