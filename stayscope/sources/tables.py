"""Loading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "hotel_sheet", "review_sheet", "review_scores", "review_feed", "search_responses",
    "photo_rows", "lang_samples", "en_lexicon", "metrics_prior",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(data_dir, name))
