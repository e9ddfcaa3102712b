"""Each operator applied to a folder of Parquet tables, with its outcome as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import run_dir
from .divergence import check_quality
from .labels import id_fold
from .minhash import fingerprint_documents
from .mixing import mix_documents
from .neighbours import nearest_neighbours
from .packing import pack_documents, checksummed_pieces
from .quality import fit_quality
from .sharding import shard_documents
from .simhash import near_duplicates
from .token_files import read_token_files, write_token_files
from .toxicity import fit_toxicity

TOXIC_SCORE = 0.3
GOOD_SCORE = 0.5


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _held_out(folds: int, fold: int):
    return F.coalesce(id_fold(F.col("doc_id"), folds) == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four labelled documents; the fourth is held out."""
    docs, held_out = table(spark, base_dir, "documents"), _held_out(4, 2)
    model = fit_toxicity(docs, table(spark, base_dir, "labels").where(~held_out))
    scored = model.scored(docs.select("doc_id", "text", held_out.alias("held_out")), ["doc_id", "held_out"])
    return scored.select("*", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three labelled documents; the third is held out."""
    docs, held_out = table(spark, base_dir, "documents"), _held_out(3, 1)
    model = fit_quality(docs, table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot among 16 equal shards."""
    return shard_documents(table(spark, base_dir, "documents"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return check_quality(table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the smallest id of its group of near-duplicates."""
    found = near_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return checksummed_pieces(pack_documents(table(spark, base_dir, "documents")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their estimated likeness."""
    return fingerprint_documents(table(spark, base_dir, "documents"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place, length and checksum, read back from token files written for the purpose."""
    path = run_dir(spark, "token_files")
    write_token_files(table(spark, base_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    mix = mix_documents(table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for one embedding in twenty."""
    return nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
