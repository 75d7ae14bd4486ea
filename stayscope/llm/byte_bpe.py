"""Byte-level BPE: texts to token ids with offsets, and ids back to bytes and text.

The vocabulary comes as ranks of byte strings. The ``tokenizers`` library works on characters,
so each of the 256 bytes stands for one printable character; decoding turns the characters
back. A character of the text can be split over several tokens, and only the bytes of all of
them make it whole again, so decoding joins bytes first and reads UTF-8 last.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.encoding import ID_TYPE, byte_characters, encoder
from stayscope.session import ship_package

#: What is split off a text before its bytes are merged.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Rows turned over at once, which bounds the memory of a Python worker.
ROWS_AT_ONCE = 256
#: Words a worker remembers the ids of; encoding and decoding workers run side by side.
REMEMBERED_WORDS = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def definition_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A ``tokenizers`` definition that merges in the order of the ranks.

    Any two neighbours whose joined bytes have a rank may merge, lowest rank first, so every
    way to cut a token into two known ones is listed as a merge of its rank.
    """
    chars = byte_characters()
    name = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [[name[token[:i]], name[token[i:]]]
              for token, _ in sorted(ranks.items(), key=lambda item: item[1])
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    split = {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Isolated", "invert": False}
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [],
        "normalizer": None, "post_processor": None, "decoder": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, level]},
        "model": {"type": "BPE", "dropout": None, "unk_token": None,
                  "continuing_subword_prefix": None, "end_of_word_suffix": None,
                  "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {name[token]: rank for token, rank in ranks.items()},
                  "merges": merges}})


class ByteTable:
    """The bytes of every token id, by the reversed byte-to-character table."""

    def __init__(self, definition: str):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocab = json.loads(definition)["model"]["vocab"]
        self.tokens = [b""] * (max(vocab.values(), default=-1) + 1)
        for token, number in vocab.items():
            self.tokens[number] = bytes(byte_of[c] for c in token)
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int32)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, ID_TYPE).tolist()))

    def starts(self, ids: bytes) -> np.ndarray:
        """Byte offset of each token in its text."""
        ends = np.cumsum(self.lengths[np.frombuffer(ids, ID_TYPE)], dtype=np.int32)
        return np.concatenate([np.zeros(min(1, len(ends)), np.int32), ends[:-1]])


@lru_cache(maxsize=2)
def byte_table(definition: str) -> ByteTable:
    return ByteTable(definition)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.array([], np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)))


def _encode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encode, table = encoder(definition, REMEMBERED_WORDS).encode, byte_table(definition)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            ids = [encode(t.as_py()) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.binary()), _lists([table.starts(i) for i in ids])],
                names=["doc_id", "ids", "offsets"])


def _decode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    table = byte_table(definition)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"),
                 pa.array([table.decode(i.as_py() or b"") for i in part.column("ids")], pa.binary())],
                names=["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, ids, offsets) for every row: its whole text, no special tokens.

    ``ids`` holds little-endian unsigned 32-bit integers back to back; ``offsets`` is the
    byte where each token starts, which can lie inside a character. Null and empty texts have
    no ids. Repeated rows come back repeated, null ids stay null and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_encode, definition=definition), "doc_id long, ids binary, offsets array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the ids of each row stand for.

    Cast ``decoded`` to string for text: bytes of a character split over tokens are whole again
    by then. Null ids decode to no bytes.
    """
    ship_package(encoded.sparkSession)
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, definition=definition), "doc_id long, ids binary, decoded binary")
