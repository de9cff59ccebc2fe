"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sondeo.llm.sampling import bounded_sample, in_fold
from sondeo.sources.tables import read_table

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
REMEMBERED = 200_000  # backed-off words kept per task


def _grams(word: str, order: int) -> list[str]:
    framed = f" {word} "
    return [framed[k:k + order] for k in range(max(1, len(framed) - order + 1))]


@dataclass
class LanguageModel:
    """Log frequencies of words, and of n-grams of each order, in every language.

    ``words`` and ``grams[order]`` map a text to its row in ``table``.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[int, dict[str, int]]
    table: np.ndarray
    seen: dict[str, np.ndarray] = field(default_factory=dict)

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency per language of a known word, else the mean over its
        n-grams of the longest order that knows any of them."""
        if (row := self.words.get(word)) is not None:
            return self.table[row]
        if (scores := self.seen.get(word)) is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            scores = self.seen[word] = self._backed_off(word)
        return scores

    def _backed_off(self, word: str) -> np.ndarray:
        for order in sorted(self.grams, reverse=True):
            known = self.grams[order]
            if rows := [known[g] for g in _grams(word, order) if g in known]:
                return self.table[rows].mean(0)
        return np.zeros(len(self.languages))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its share of the likelihood.

        Ties go to the first language in alphabetical order.  A null text or
        one without letters, such as one of fractions only, is undetermined, with score 0; so is every text
        for a model without languages.
        """
        counts = Counter(LETTERS.findall((text or "").lower()))
        if not any(map(str.isalpha, "".join(counts))) or not self.languages:
            return UNDETERMINED, 0.0
        total = np.fromiter(counts.values(), np.float64, len(counts)) @ np.array([self.word_scores(w) for w in counts])
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(texts: list[str | None], languages: list[str], words: int = 30_000, grams: int = 10_000,
        orders: tuple[int, ...] = (1, 2, 3, 4, 5)) -> LanguageModel:
    """Count words and n-grams per language; keep the ``words`` most frequent
    words and the ``grams`` most frequent n-grams of each order and language.

    Words seen once are left to the n-grams, which are counted over distinct
    words, as a word that was never seen is a new one, not a frequent one.
    """
    names = sorted(set(languages))
    counted = {name: Counter() for name in names}
    for text, name in zip(texts, languages):
        counted[name].update(LETTERS.findall((text or "").lower()))
    tables: list[np.ndarray] = []

    def rows(counts: dict[str, Counter], most: int, least: int) -> dict[str, int]:
        kept = sorted(set(chain.from_iterable((w for w, n in c.most_common(most) if n >= least) for c in counts.values())))
        freq = np.array([[counts[name][w] for name in names] for w in kept], np.float64).reshape(len(kept), len(names)) + 0.5
        totals = np.array([sum(counts[name].values()) + 0.5 * len(kept) + 1 for name in names])
        start = sum(map(len, tables))
        tables.append(np.log(freq / totals))
        return {w: start + k for k, w in enumerate(kept)}

    known = rows(counted, words, 2)
    pieces = {order: rows({name: Counter(g for w in c for g in _grams(w, order)) for name, c in counted.items()}, grams, 1)
              for order in orders}
    return LanguageModel(names, known, pieces, np.concatenate(tables))


def train(labelled: DataFrame, per_language: int = 1500, **options) -> LanguageModel:
    """Fit on a sample of ``labelled(doc_id, text, lang)`` of about ``per_language`` rows a language."""
    sample = bounded_sample(labelled, "lang", per_language).select("text", "lang").toArrow()
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist(), **options)


def language(text: Column, model: LanguageModel) -> Column:
    """Column of ``(lang_pred, score)`` for a text column."""
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identified(texts: pa.Array) -> pa.Array:
        found = [model.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return identified(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~in_fold(F.col("doc_id"), 3, 1)).select("doc_id", "text", "lang"))
    held = docs.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), language(F.col("text"), model).alias("found"))
    return held.select("doc_id", "held_out", "found.*")
