"""A learned intent tagger: labelled questions train a naive Bayes classifier
over the words of the normal form and over what the question rules make of it.

The rules' cue counts like several words, so it carries over to wordings that
no labelled question has, while the words tell apart what the rules cannot.
Training is one aggregation, so neither the questions nor the model's inputs
pass through the driver.  A deterministic hash of the question's normal form
holds out a share of the labelled rows to measure accuracy, so equal texts are
never on both sides.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_any, normalize_text
from .tagging import intent

SHEET_WORDS = ["hoja", "sheet", "workbook", "libro"]
CUE_WEIGHT = 8  # words that a cue of the rules counts for


def held_out(text: Column, share: float = 0.25, buckets: int = 1000) -> Column:
    """True for about ``share`` of the different texts, by a hash of their normal form."""
    return F.pmod(F.xxhash64(normalize_text(text)), F.lit(buckets)) < int(share * buckets)


def features_frame(questions: DataFrame, buckets: int = 1 << 14) -> DataFrame:
    """Questions with the hashed counts of their words and cues."""
    qn = normalize_text(F.col("text"))
    about_file = F.when(contains_any(qn, SHEET_WORDS), F.lit("#hojas")).otherwise(F.lit("#archivo"))
    cue = F.when(F.col("file_id").isNull(), F.concat(F.lit("#"), intent(qn))).otherwise(about_file)
    words = F.concat(F.filter(F.split(qn, " "), lambda w: w != ""), F.array_repeat(cue, CUE_WEIGHT))
    return HashingTF(inputCol="_words", outputCol="_x", numFeatures=buckets).transform(questions.withColumn("_words", words))


class IntentModel:
    """Label index and classifier."""

    def __init__(self, labels: list[str], classifier) -> None:
        self.labels, self.classifier = labels, classifier


def fit_intent_model(questions: DataFrame, label_col: str = "intent_label", holdout: float = 0.25) -> IntentModel:
    """Fit on the labelled questions outside the held-out share."""
    train = features_frame(questions.where(F.col(label_col).isNotNull() & ~held_out(F.col("text"), holdout)))
    indexer = StringIndexer(inputCol=label_col, outputCol="_y").fit(train)
    bayes = NaiveBayes(featuresCol="_x", labelCol="_y", probabilityCol="_p", predictionCol="_pred", rawPredictionCol="_raw")
    return IntentModel(list(indexer.labels), bayes.fit(indexer.transform(train)))


def predict_intents(model: IntentModel, questions: DataFrame) -> DataFrame:
    """question_id, intent and confidence (the winning class probability)."""
    scored = model.classifier.transform(features_frame(questions))
    out = IndexToString(inputCol="_pred", outputCol="intent", labels=model.labels).transform(scored)
    return out.select("question_id", "intent", F.array_max(vector_to_array(F.col("_p"))).alias("confidence"))
