"""The corpus operators applied to the whole tables of a data folder.

Every function takes (spark, data_dir) and returns a DataFrame. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import byte_bpe, html_text, packing, token_files
from stayscope.llm.encoding import read_definition
from stayscope.llm.line_dedup import drop_common_lines
from stayscope.llm.neighbours import nearest_neighbours
from stayscope.llm.quality_model import fit_quality_model, held_out, score_quality
from stayscope.llm.quality_rules import judge_quality
from stayscope.llm.secret_scan import BASE_RULES, find_secrets, listed_spans
from stayscope.llm.simhash import simhash_groups
from stayscope.llm.whitening import whiten_embeddings
from stayscope.session import fresh_folder
from stayscope.sources.tables import load_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(load_table(spark, data_dir, "documents"))


def line_dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to common lines, and a digest of what stays."""
    cleaned = drop_common_lines(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode the ids, digest both."""
    definition = byte_bpe.definition_from_ranks(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    encoded = byte_bpe.encode_texts(load_table(spark, data_dir, "documents"), definition)
    return byte_bpe.decode_ids(encoded, definition).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return judge_quality(load_table(spark, data_dir, "documents"), lang_col="lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.token_pieces(load_table(spark, data_dir, "documents"),
                                  read_definition(tokenizer_file("word_bpe_49k.json")))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", "offset")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    path = fresh_folder(spark, "token-files") + "/tokens"
    token_files.write_token_files(load_table(spark, data_dir, "documents"),
                                  read_definition(tokenizer_file("word_bpe_49k.json")), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(load_table(spark, data_dir, "embeddings"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the rule ensemble."""
    docs = load_table(spark, data_dir, "documents")
    scores = score_quality(docs, fit_quality_model(docs, load_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(load_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each basic kind every document holds, and where all secrets lie."""
    found = find_secrets(load_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]

    def of_kinds(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed_spans(of_kinds(*kinds)).cast("binary"), 256).alias("base_sha256"),
        listed_spans(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's value on each whitened component, one row per component."""
    white = whiten_embeddings(load_table(spark, data_dir, "embeddings"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return white.select("vec_id", "n", "deviation", "identity_error", values).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value.whitened"),
        F.col("value.explained"), "identity_error")
