"""Fast, exact text encoding with the ``tokenizers`` library inside Spark tasks.

A tokenizer definition says how a text is normalised, split into pre-tokens and turned into
bytes; its BPE model then merges each pre-token by itself. Pre-tokens never reach from a
non-space character over a following space, so texts may be cut there. The parts, mostly
single words, repeat a lot: of many texts at once, each distinct part is looked up once, and
each Python worker remembers the ids of those it has seen lately and calls the model for new
pre-tokens only. What it remembers is bounded in bytes, however many or long the words are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Parts and pre-tokens a worker remembers in dicts (about 200 bytes each) before it starts afresh.
REMEMBERED = 100_000
#: Longer ones hardly repeat and are not remembered there.
LONGEST_REMEMBERED = 200
#: Bytes of the parts of many texts, with their ids, that a worker remembers in Arrow arrays.
REMEMBERED_BYTES = 12 << 20
#: Of these, the bytes that say where a part and its ids end.
OFFSETS = 8
#: Bytes of text encoded at once, which bounds the memory of a Python worker.
TEXT_AT_ONCE = 4 << 20
ID_TYPE = np.dtype("<u4")

#: Below this character, letters are normalised one by one and a run of them is one pre-token.
_NOT_SIMPLE = "\u0130"
_SPACE_BEFORE_SPACE = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: A letter and the mark that ends its word; most definitions put them into two pre-tokens.
_END_OF_WORD = r"([A-Za-z])([.,;:!?] )"


def byte_characters() -> list[str]:
    """The character for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _Memory(dict):
    """A mapping that works out missing entries and forgets all of them when it is full.

    Entries with long keys are worked out each time.
    """

    def __init__(self, work_out, limit: int):
        super().__init__()
        self._work_out, self._limit = work_out, limit

    def __missing__(self, key: str) -> bytes:
        value = self._work_out(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self._limit:
                self.clear()
            self[key] = value
        return value


def _listed(parts: pa.Array) -> list[str]:
    """Strings without spaces as a list; for many short ones much faster than ``to_pylist``."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts)
    return pc.binary_join(whole, " ")[0].as_py().split(" ") if len(parts) else []


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // ID_TYPE.itemsize
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), ID_TYPE)))


class _RecentParts:
    """Ids of distinct parts; those used last are remembered, up to a number of bytes.

    Arrow arrays take a fraction of the memory of a dict of Python objects.
    """

    def __init__(self, work_out, limit: int):
        self._work_out, self._limit = work_out, limit
        self._parts, self._ids = pa.array([], pa.string()), _id_lists([])

    def look_up(self, parts: pa.Array) -> pa.ListArray:
        """The ids of each of the ``parts``, which are distinct and hold no spaces."""
        at = pc.index_in(parts, self._parts).fill_null(-1).to_numpy()
        is_new = at < 0
        new = parts.filter(pa.array(is_new))
        new_ids = _id_lists([self._work_out(p) for p in _listed(new)])
        at = np.where(is_new, len(self._parts) + np.cumsum(is_new) - 1, at)
        unused = np.ones(len(self._parts) + len(new), bool)
        unused[at] = False
        order = np.concatenate([at, np.flatnonzero(unused)])  # last used first
        known, ids = pa.concat_arrays([self._parts, new]), pa.concat_arrays([self._ids, new_ids])
        sizes = pc.add(pc.binary_length(known), pc.multiply(pc.list_value_length(ids), ID_TYPE.itemsize))
        ends = np.cumsum(sizes.to_numpy()[order] + OFFSETS, dtype=np.int64)
        kept = pa.array(order[:np.searchsorted(ends, self._limit, "right")])
        self._parts, self._ids = known.take(kept), ids.take(kept)
        return ids.take(pa.array(at))


class TextEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids, without special tokens.

    The definition's pre-tokenizer must be a split by a regular expression followed by the
    byte-to-character mapping; a split that drops what it does not match drops spaces.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        split, level = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        if (split["type"], level["type"], level["use_regex"]) != ("Split", "ByteLevel", False):
            raise ValueError("the pre-tokenizer must be a split and a byte mapping")
        tokenizer = Tokenizer.from_str(definition)
        self._model, self._normalizer = tokenizer.model, tokenizer.normalizer
        self._drops_space = split["behavior"] == "Removed"
        white = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self._pre_tokens = regex.compile(white).findall
        self._characters = dict(enumerate(byte_characters()))
        self._lowers = bool(self._normalizer) and all(
            self._normalizer.normalize_str(c) == c.lower() for c in map(chr, range(ord(_NOT_SIMPLE)))
            if c.isalpha()) and self._pre_tokens("aZ\xe0") == ["aZ\xe0"]
        self._parts_words = self._drops_space and self._lowers and self._pre_tokens(
            "aB\nc. d, e; f: g! h? ") == ["aB", *"c.d,e;f:g!h?"]
        self._tokens = _Memory(self._merge, remembered)
        self._parts = _Memory(self._encode_part, remembered)
        self._spaced = _Memory(lambda part: self._encode_part(" " + part), remembered)
        self._recent = _RecentParts(self._encode_part, REMEMBERED_BYTES)

    def _merge(self, pre_token: str) -> bytes:
        if not (pre_token.isascii() and pre_token.isalpha()):  # letters stand for themselves
            pre_token = pre_token.encode().decode("latin-1").translate(self._characters)
        ids = [t.id for t in self._model.tokenize(pre_token)]
        return pack(f"<{len(ids)}I", *ids)

    def _encode_part(self, part: str) -> bytes:
        if self._lowers and part.isalpha() and max(part) < _NOT_SIMPLE:
            return self._tokens[part.lower()]
        if self._normalizer:
            part = self._normalizer.normalize_str(part)
        return b"".join([self._tokens[t] for t in self._pre_tokens(part)])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self._drops_space and _SPACE_BEFORE_SPACE.search(text):
            return b"".join([self._parts[p] for p in _BEFORE_SPACE.split(text)])
        first, *rest = text.split(" ")
        known = self._parts if self._drops_space else self._spaced
        if len(rest) < 2:
            return self._parts[first] + b"".join([known[p] for p in rest])
        return self._parts[first] + b"".join(itemgetter(*rest)(known))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """``encode`` of every text; faster, since each distinct part of all texts is looked up once."""
        if not self._parts_words:
            return [self.encode(t) for t in texts.to_pylist()]
        lines = pc.replace_substring(texts.fill_null("").cast(pa.string()), "\n", " ")
        parts = pc.split_pattern(pc.replace_substring_regex(lines, _END_OF_WORD, r"\1 \2"), " ")
        coded = parts.flatten().dictionary_encode()
        of_parts = self._recent.look_up(coded.dictionary).take(coded.indices)
        flat, ends = of_parts.values.to_numpy(), of_parts.offsets.to_numpy()[parts.offsets.to_numpy()]
        return [flat[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about TEXT_AT_ONCE bytes in its column ``text``, or one longer text.

    What a slice needed for a while is given back before the next, as Arrow would keep it.
    """
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_AT_ONCE, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=False):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def encoder(definition: str, remembered: int = REMEMBERED) -> TextEncoder:
    """One encoder per Python worker and tokenizer definition (the text of its JSON file)."""
    return TextEncoder(definition, remembered)


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, read where the job starts and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
