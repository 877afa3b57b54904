"""Language identification from averaged subword embeddings, with a calibrated way to say "neither"."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.subwords import SubwordModel, learn, softmax, train
from tarmac.llm.toxicity import held_out

#: Texts of each language that the model learns from, at most by a small chance excess.
SAMPLE = 1000

#: A text is rejected if the chance that its language is right is lower.
LEAST_CONFIDENCE = 0.5

UNKNOWN = "und"


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> SubwordModel | None:
    """Learn from text and lang; None if no row has both.

    A fifth of the sample is kept out of the training. It sets the temperature that makes the model's
    probabilities match how often its answers are right.
    """
    return learn(labelled, F.col("lang"), sample, 0, _fit)


def _fit(texts: list, answers: list) -> SubwordModel:
    rest = [i for i in range(len(texts)) if i % 5 or len(texts) < 50]
    model = train([texts[i] for i in rest], [answers[i] for i in rest], 0, epochs=4)
    checks = [i for i in sorted(set(range(len(texts))) - set(rest)) if answers[i] in model.labels]
    if not checks:
        return model
    logits = np.stack([
        (model.scores[np.frombuffer(texts[i][0], np.uint32)] * np.frombuffer(texts[i][1], np.float32)[:, None]).sum(axis=0)
        for i in checks]) + model.bias
    right = np.array([model.labels.index(answers[i]) for i in checks])
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean()
    temperature = min(np.geomspace(0.25, 16, 49), key=loss)
    return SubwordModel(model.labels, model.scores / np.float32(temperature), model.bias / np.float32(temperature), 0)


def identify_language(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """Add lang_pred, score (its probability) and lang_rejected to `docs`, which has a text column.

    Existing columns of these names are replaced. Texts that are null or have no letter, and all texts if there
    is no model, are `und` with score 0 and rejected. Other texts always get a learned language; they are
    rejected if its probability is below LEAST_CONFIDENCE.
    """
    docs = docs.drop("lang_pred", "score", "lang_rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for batch in batches:
            text, model = batch.column("text"), shared.value
            names, scores = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            if model:
                has_letter = pc.match_substring_regex(text, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
                chances = model.probabilities(text)
                names = np.where(has_letter, np.array(model.labels, dtype=object)[chances.argmax(axis=1)], UNKNOWN)
                scores = np.where(has_letter, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(scores < LEAST_CONFIDENCE)],
                [*batch.schema.names, "lang_pred", "score", "lang_rejected"])

    added = {"lang_pred": F.lit(""), "score": F.lit(0.0), "lang_rejected": F.lit(False)}
    return docs.mapInArrow(identify, docs.withColumns(added).schema)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the given languages of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()).select("text", "lang"))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "lang_rejected")
