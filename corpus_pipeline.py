"""Prepare a text corpus for training: clean, de-duplicate, pseudonymise, mix, encode.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfold.llm import bpe, mixture, outliers, pseudonyms, simhash
from fleetfold.llm.common import store

SOURCE_WEIGHTS = [1, 2, 3]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    return outliers.judge_quality(docs).filter("kept").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.near_duplicates(docs).filter("is_first").select(docs.columns)


def replace_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for private values and their length brought up to date."""
    replaced = pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key(spark))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return replaced.withColumn("n_chars", length).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mixture.mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.withColumn("copy", F.explode(F.expr("array_repeat(1, CAST(copies AS INT))"))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    # The executors still hold the memory of the stages before, so their workers remember fewer words.
    ids = bpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY), remembered=50_000)
    encoded = docs.select("doc_id", "lang", "source", ids("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_first_copies),
    ("private data", replace_private_values),
    ("source mix", mix_by_source),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
