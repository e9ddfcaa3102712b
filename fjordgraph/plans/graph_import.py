"""Loading a graph delivered as N-Triples files into a stored triple table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ntriples_lines import parsed_lines
from ..functions.terms import TRIPLE_COLUMNS
from .graph import read_graph, write_graph


def import_ntriples(spark: SparkSession, files_dir: str, out_dir: str) -> DataFrame:
    """Store the distinct triples of the text files under ``files_dir`` in ``out_dir/graph`` and return them.

    Lines that can't be stored go to ``out_dir/rejected_lines`` with their file and a reason; see
    ``functions.ntriples_lines``. Any split of a graph into files gives the same result, and repeated lines change nothing.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(files_dir).select("value", F.col("_metadata.file_path").alias("file"))
    parsed = parsed_lines(lines)
    write_graph(parsed.where("reason IS NULL").select(*TRIPLE_COLUMNS).distinct(), f"{out_dir}/graph")
    parsed.where("reason IS NOT NULL").select("file", F.col("value").alias("line"), "reason").write.parquet(f"{out_dir}/rejected_lines")
    return read_graph(spark, f"{out_dir}/graph").triples


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that an import set aside: ``file, line, reason``."""
    return spark.read.schema("file string, line string, reason string").parquet(f"{out_dir}/rejected_lines")
