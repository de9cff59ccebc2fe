"""Language, toxicity, quality and likelihood models on small made-up texts."""

from __future__ import annotations

import math
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sondeo.llm import language, likelihood, quality, toxicity
from sondeo.llm.sampling import bounded_sample, share_of

ENGLISH = "the cat and the dog are in the house with a small green garden near the river".split()
SPANISH = "el gato y el perro viven en la casa con un jardin verde cerca del rio".split()


def made_up(words, count, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(5, 40))) for _ in range(count)]


def test_language_backs_off_to_ngrams(spark):
    texts = made_up(ENGLISH, 40, 1) + made_up(SPANISH, 40, 2)
    rows = [(k, t, "en" if k < 40 else "es") for k, t in enumerate(texts)] + [(90, "¿?", None), (91, None, "es")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.identify("The DOG, the river!")[0] == "en"
    assert model.identify("gatos perros jardines")[0] == "es"  # none of these words was seen
    odd = spark.createDataFrame([(None,), ("",), ("12 !!",), ("the house " * 50_000,)], "text string")
    found = odd.select(language.language(F.col("text"), model).alias("f")).select("f.*").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language.fit([], []).identify("the")[0] == "und"


def test_toxicity_on_held_out_texts(spark):
    texts = made_up(ENGLISH, 400, 3)
    rows = [(k, t + (" you idiot" if k % 4 == 0 else ""), int(k % 4 == 0)) for k, t in enumerate(texts)]
    model = toxicity.train(spark.createDataFrame(rows[:300], "doc_id long, text string, label int"))
    held = spark.createDataFrame(rows[300:] + [(900, None, 0), (901, "", 0)], "doc_id long, text string, label int")
    scores = held.select("label", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.label == 1) for r in scores)
    assert 0 < toxicity.fit(["a", "b"], [0, 0], 0.1).score("a") < 0.5


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(made_up(SPANISH, 30, 4))
    whole = toxicity.ngram_hashes(text, (3, 5))
    monkeypatch.setattr(toxicity, "BLOCK", 17)
    assert (toxicity.ngram_hashes(text, (3, 5)) == whole).all()


def test_quality_learns_structure_and_words(spark):
    texts = made_up(ENGLISH, 400, 5)
    rows = [(k, " ".join([t.split()[0]] * 30) if k % 3 == 0 else t, float(len(t)), int(k % 3 > 0)) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, metadata double, label int"
    model = quality.train(spark.createDataFrame(rows[:300], schema))
    held = spark.createDataFrame(rows[300:], schema).select("label", quality.quality(F.col("text"), F.col("metadata"), model).alias("s"))
    assert sum((r.s >= 0.5) == (r.label == 1) for r in held.collect()) >= 97
    odd = spark.createDataFrame([(None, None), ("", float("nan")), ("x" * 300_000, -1.0)], "text string, m double")
    assert all(0 <= r.s <= 1 for r in odd.select(quality.quality(F.col("text"), F.col("m"), model).alias("s")).collect())


def test_sum_of_squares_equals_all_pairs():
    slots, values = quality.features("one two three", 13.0)
    rows = [quality.features(t, None) for t in made_up(ENGLISH, 30, 6)]
    model = quality.fit(rows, [k % 2 for k in range(30)], 0.5, epochs=2)
    pairs = sum(model.factors[a] @ model.factors[b] * x * y
                for k, (a, x) in enumerate(zip(slots, values)) for b, y in list(zip(slots, values))[:k])
    assert abs(model.margins(slots, values, [0])[0][0] - model.bias - model.weights[slots] @ values - pairs) < 1e-9


def test_likelihood_prefers_word_order_of_the_corpus(spark):
    sentence = "we read the long book in the old garden every summer"
    texts = [" ".join([sentence] * 20)] * 60 + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    model = likelihood.train(docs, rounds=3)
    words = sentence.split() * 4
    mixed = random.Random(2).sample(words, len(words))
    (ordered, count), (shuffled, _), empty, null = model.scores([" ".join(words), " ".join(mixed), "", None])
    assert count == len(words) and shuffled < ordered < 0
    assert empty == null == (0.0, 0)
    assert list(likelihood.train(docs.limit(0)).scores(["new words"]))[0][1] == 2


def test_likelihoods_of_odd_rows(spark):
    rows = [(1, "a b a b", "x"), (1, "a b a b", "x"), (None, "a b", "y"), (2, None, "z"), (3, " \n ", None), (4, "a " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").withColumn("row", F.lit(0)).withColumn("rest", F.lit("r"))
    found = sorted(((r.doc_id or 0, r.words, r.log_likelihood) for r in likelihood.pseudo_likelihoods(docs).collect()))
    assert [f[:2] for f in found] == [(0, 2), (1, 4), (1, 4), (2, 0), (3, 0), (4, 50_000)]
    assert found[1] == found[2] and found[3][2] == found[4][2] == 0 and all(math.isfinite(f[2]) for f in found)
    assert likelihood.pseudo_likelihoods(docs.limit(0)).count() == 0


def test_probabilities_of_all_words_at_a_place_add_up_to_one():
    frequencies = np.array([900, 400, 400, 90, 20, 9, 1, 1, 0, 0, 0, 7])
    network = likelihood.WindowNetwork.new(frequencies)
    text = np.array([1, 5, 2, 12, 3, 3, 1], np.uint16)
    for _ in range(20):
        network.learn(likelihood.joined([text]), 5.0)
    for place in range(len(text)):
        total = 0.0
        for word in range(1, 1 + len(frequencies)):
            changed = text.copy()
            changed[place] = word
            total += np.exp(network.log_probabilities(likelihood.joined([changed]))[place])
        assert abs(total - 1) < 1e-5


def test_log_probabilities_stay_finite_under_very_large_weights():
    network = likelihood.WindowNetwork.new(np.array([900, 400, 400, 90, 20, 9, 1, 1, 0, 0, 0, 7]))
    text = likelihood.joined([np.array([1, 5, 2, 12, 3, 3, 1], np.uint16)])
    for layer in (network.classes, network.members):
        layer *= 5000
    assert np.isfinite(network.log_probabilities(text)).all()
    network.learn(text, 5.0)
    assert all(np.isfinite(p).all() for p in network.parameters())


def test_samples_stay_bounded_for_any_number_of_rows(spark):
    rows = spark.range(40_000).selectExpr("id AS doc_id", "CAST(id % 4 = 0 AS int) AS label")
    counts = {r.label: r["count"] for r in bounded_sample(rows, "label", 500).groupBy("label").count().collect()}
    assert all(400 < counts[label] < 600 for label in (0, 1))
    assert bounded_sample(rows, "label", 50_000).count() == 40_000
    assert share_of(rows.where("label = 0"), "label") == 0 and share_of(rows.limit(0), "label") == 0.5


def test_likelihood_learns_from_the_end_of_long_texts(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choices(ENGLISH, k=200) + ["left", "right"] * 100) for _ in range(60)]
    model = likelihood.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    (ordered, _), (doubled, _) = model.scores(["left right " * 20, "left left right right " * 10])
    assert ordered > doubled + 20


@pytest.mark.parametrize("held", [3100, 1 << 17])
def test_rare_words_score_by_their_own_counts(spark, monkeypatch, held):
    monkeypatch.setattr(likelihood, "HELD", held)
    often = "often"
    once = next(w for w in map("once{}".format, range(100_000)) if (crc32(w.encode()) - crc32(often.encode())) % 1024 == 0)
    frequent = " ".join(f"w{k}" for k in range(3100))
    texts = [frequent] * 60 + [often] * 50 + [once]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r for r in likelihood.pseudo_likelihoods(docs).collect()}
    assert len(found) == len(texts) and found[0].words == 3100
    assert abs(found[60].log_likelihood - found[110].log_likelihood - math.log(50)) < 1e-5


def test_documents_stay_without_labels_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(made_up(ENGLISH, 20, 7))], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(k, 1) for k in range(100, 120)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 20
