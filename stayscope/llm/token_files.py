"""Token files: Parquet with one row per document, in ascending order of document id.

Ids are a list column with a dictionary (a vocabulary fits in one dictionary page); document
ids, starts and lengths are delta encoded. Row groups and pages have fixed sizes and pages
are indexed, so a reader can fetch the tokens of some documents, or the metadata of all,
without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.llm.encoding import ID_TYPE, encoder, text_slices
from stayscope.session import ship_package

FILE_SCHEMA = "doc_id long, file_part int, file_start long, n_tokens long, ids array<int>"
#: Row groups of 32 MB and pages of 256 kB; page indexes are always written.
WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.writer.version": "v2",  # deltas for integers that have no dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "compression": "zstd",
}


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode_all, part, start = encoder(definition).encode_all, TaskContext.get().partitionId(), 0
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        for chunk in text_slices(batch):
            ids = [np.frombuffer(t + end, ID_TYPE) for t in encode_all(chunk.column("text"))]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(start + ends[:-1]), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.concatenate(ids).view(np.int32)))],
                names=["doc_id", "file_part", "file_start", "n_tokens", "ids"])
            start += int(ends[-1])


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text and ``end_id`` to new files below ``path``.

    Files hold ranges of ids in ascending order, null ids first. A null or empty text is the end
    id alone; rows that repeat an id follow each other in no fixed order. Other columns of
    ``docs`` are ignored. ``path`` must not exist yet.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(partial(_encode, definition=definition, end_id=end_id), FILE_SCHEMA).write.options(
        **WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from token files; ``start`` counts all ids before the row.

    Each file knows starts within itself; the totals of the files, one row each, give the rest.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = rows.groupBy("file_part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("file_part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    return rows.join(F.broadcast(firsts), "file_part").select(  # a row for each file
        "doc_id", (F.col("first") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        flat, ends = ids.values.to_numpy(zero_copy_only=False).astype(ID_TYPE), ids.offsets.to_numpy()
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows read from token files."""
    ship_package(tokens.sparkSession)
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
