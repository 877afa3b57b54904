"""Toxicity scores from averaged subword embeddings, learned from labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.subwords import SubwordModel, learn, train

#: Texts of each label that the model learns from, at most by a small chance excess.
SAMPLE = {1: 2000, 0: 5000}

#: Toxic words are a few in a hundred, so short texts need some weight against chance.
NEUTRAL = 800


def learn_toxicity(labelled: DataFrame, sample: dict[int, int] = SAMPLE, text_hash: Column | None = None) -> SubwordModel | None:
    """Learn from text and toxic (0 or 1; other rows are ignored); None if there is nothing to learn from. See learn() for text_hash."""
    return learn(labelled.where("toxic in (0, 1)"), F.col("toxic").cast("int"), sample, NEUTRAL,
                 lambda texts, answers: train(texts, answers, NEUTRAL), text_hash)


def score_toxicity(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """Add score, the probability that a text is toxic, to doc_id, text and whatever else `docs` has.

    An existing score column is replaced. Null texts count as empty ones, and texts without letters get the
    model's score for no evidence. Without a model every score is 0.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if shared.value and 1 in shared.value.labels:
                scores = shared.value.probabilities(batch.column("text"))[:, shared.value.labels.index(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id"):
    """The quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxic_documents(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them; 0.3 or more counts as toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    hashed = docs.where(~held_out()).withColumn("text_hash", F.xxhash64("text"))
    model = learn_toxicity(hashed.join(labels, "doc_id"), text_hash=F.col("text_hash"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
