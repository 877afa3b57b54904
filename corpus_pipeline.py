"""From raw documents to token files: the stages of a training corpus, each written before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.contamination import find_passages
from tarmac.llm.language import identify_language, learn_languages
from tarmac.llm.mixing import mix_documents
from tarmac.llm.near_duplicates import keep_one_of_each
from tarmac.llm.token_files import default_tokenizer, token_digests
from tarmac.session import configure, fresh_location

#: <|endoftext|> of the default tokenizer.
END_ID = 49407


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, those without letters among them.

    If no document names its language, there is nothing to learn from, and every text with a letter stays.
    """
    configure(spark)
    model = learn_languages(docs.select("text", "lang"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\pL"))
    return identify_language(docs, model).where("not lang_rejected").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by four fifths."""
    configure(spark)
    return keep_one_of_each(docs, words=5, percent=80)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    configure(spark)
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("n_hit = 0").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share of the words."""
    configure(spark)
    mixed = mix_documents(docs)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files of the corpus and return what they hold of each document."""
    configure(spark)
    return token_digests(docs, default_tokenizer(), END_ID)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
