"""A training corpus from raw documents: filtered, de-duplicated, mixed and packed.

Each stage reads what the one before it kept, with its rows in any order, repeated or none at all. Between stages the documents are written to the folder that
the cluster shares, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordgraph.llm.mixing import mixed_corpus
from fjordgraph.llm.packing import pack_documents
from fjordgraph.llm.quality import fit_quality
from fjordgraph.llm.queries import GOOD_SCORE, TOXIC_SCORE, table
from fjordgraph.llm.simhash import without_near_duplicates
from fjordgraph.llm.tables import stored
from fjordgraph.llm.toxicity import fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null and empty texts are scored like any other."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    whole = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return model.scored(whole, ["doc"]).where(F.col("score") < TOXIC_SCORE).select("doc.*")


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; null and empty texts are scored like any other."""
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= GOOD_SCORE)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated until each source has its share of the words; a null source is one too."""
    return mixed_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and its place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the last stage's table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
