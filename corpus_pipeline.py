"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. ``run`` writes every stage's result as Parquet in
the shared folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.common import stored
from stayscope.llm.encoding import read_definition
from stayscope.llm.line_dedup import drop_common_lines
from stayscope.llm.packing import pack_pieces, token_pieces
from stayscope.llm.quality_model import fit_quality_model, keep_predicted_good
from stayscope.llm.quality_rules import keep_good
from stayscope.llm.queries import tokenizer_file
from stayscope.llm.simhash import drop_near_duplicates
from stayscope.sources.tables import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier takes for good.

    It is fitted on labelled raw documents: those that the rules keep hold hardly any bad ones.
    """
    model = fit_quality_model(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels"))
    return keep_predicted_good(docs, model)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars``, if there, follows the text."""
    cleaned = drop_common_lines(docs, counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in the training sequences."""
    return pack_pieces(token_pieces(docs, read_definition(tokenizer_file("word_bpe_49k.json"))))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
