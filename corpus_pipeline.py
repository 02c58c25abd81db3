"""From raw documents to tokenised training text, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every stage as Parquet in the shared
checkpoint folder and reads it again, so a lost executor or a failed stage never reaches back further than that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.bpe_codec import encode_documents
from eventstrata.llm.byte_vocabulary import default_tokenizer_dir
from eventstrata.llm.jaccard_join import drop_near_copies
from eventstrata.llm.quality_machine import drop_low_quality, read_labels
from eventstrata.llm.recipe_dedup import drop_copies
from eventstrata.llm.rows import read_documents
from eventstrata.llm.source_mixing import mix_sources
from eventstrata.session import fresh_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, read_labels(spark, tables_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of those with equal texts."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by similar texts."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that all sources weigh the same, in random order."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids; the text is the one that the ids decode to."""
    path = os.path.join(default_tokenizer_dir(), "byte_bpe_50k.json")
    both = encode_documents(docs, path, keep_caches=False).withColumn("text", F.col("decoded")).drop("decoded")
    return both.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near-copy dedup", keep_one_near_copy),
    ("source mixing", mix),
    ("tokenising", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenised documents after all stages."""
    docs = read_documents(spark, tables_dir)
    root = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
