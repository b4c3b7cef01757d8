"""Encodes and decodes whole texts with a byte-level BPE vocabulary, cut at forced boundaries.

A pair of bytes that occurs inside no vocabulary token is never merged, so a text may be cut between
them and each fragment encoded alone. A fragment that occurs many times in a batch is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.words import text_bytes, text_slices
from ledgerlark.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# Distinct fragments whose ids a Python worker remembers.
CACHED_FRAGMENTS = 300_000

_SPACES = [0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for their own byte; the other bytes follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def cut_texts(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All fragments of the texts between `offsets`, and where each text's fragments begin."""
    base, stop = int(offsets[0]), int(offsets[-1])
    run, bounds = data[base:stop], offsets - base
    edge = np.zeros(len(run) + 1, dtype=bool)
    if len(run):
        edge[1:-1] = cuts.ravel().take((run[:-1].astype(np.uint16) << 8) | run[1:])
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    parts = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                  [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(run)])
    return parts, np.searchsorted(edges, bounds)


@dataclass
class Codec:
    """A tokenizer, the bytes of each token id, and the byte pairs between which texts may be cut."""

    tokenizer: object
    token_bytes: pa.Array
    token_decimals: pa.Array
    cuts: np.ndarray
    cache: dict[bytes, list[int]] = field(default_factory=dict)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts, one after another, and where each text's ids begin."""
        parts, texts = cut_texts(data, offsets, self.cuts)
        coded = parts.dictionary_encode()
        ids = pa.array(self._fragment_ids(coded.dictionary.to_pylist()), pa.large_list(pa.int32())).take(coded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[texts]

    def _fragment_ids(self, fragments: list[bytes]) -> list[list[int]]:
        """Ids of each distinct fragment, from the worker's cache or from the tokenizer."""
        if len(self.cache) > CACHED_FRAGMENTS:
            self.cache.clear()
        new = [fragment for fragment in fragments if fragment not in self.cache]
        encoded = self.tokenizer.encode_batch_fast([f.decode("utf-8") for f in new], add_special_tokens=False)
        self.cache.update(zip(new, (one.ids for one in encoded), strict=True))
        return [self.cache[fragment] for fragment in fragments]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that the ids stand for; bytes that form no character become U+FFFD."""
        return join_values(self.token_bytes, ids).decode("utf-8", "replace").encode("utf-8")

    def decimals(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by commas."""
        return join_values(self.token_decimals, ids)[1:]


def join_values(table: pa.Array, ids: np.ndarray) -> bytes:
    """The table's entries for the ids, one after another."""
    if not len(ids):
        return b""
    taken = table.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)
    return data[int(bounds[taken.offset]):int(bounds[taken.offset + len(taken)])].to_pybytes()


def cut_table(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes, whether a text may be cut between them.

    The pair must lie inside no token. It must also leave the splitting into words alone: the first
    byte is an ASCII character other than white space, since a run of white space splits by
    what follows it, and the second byte begins a character. No cut stands before an apostrophe,
    which begins a contraction only where no punctuation precedes it.
    """
    cuts = np.zeros((256, 256), dtype=bool)
    cuts[:0x80, :0x80] = True
    cuts[:0x80, 0xC2:0xF5] = True
    cuts[_SPACES, :] = False
    cuts[:, ord("'")] = False
    joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    ends = np.cumsum([len(token) for token in tokens])
    inside = np.ones(len(joined), dtype=bool)
    inside[ends[ends > 0] - 1] = False
    at = np.flatnonzero(inside[:-1])
    cuts[joined[at], joined[at + 1]] = False
    return cuts


@lru_cache(maxsize=2)
def load_codec(definition: str) -> Codec:
    """A codec from the text of a tokenizer file, built once per Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(definition)
    alphabet = byte_alphabet()
    by_id = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    # Special strings are matched in the text itself, so no cut may fall inside one.
    by_id |= {added["id"]: added["content"].encode("utf-8") for added in spec["added_tokens"]}
    tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    decimals = [b",%d" % i for i in range(len(tokens))]
    return Codec(tokenizer, pa.array(tokens, pa.large_binary()), pa.array(decimals, pa.large_binary()), cut_table(tokens))


def read_definition(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The text of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, definition: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids and decoded text of every row: the id column, ids (array), decoded (string).

    Ids equal those of the tokenizers library over the whole text without added special
    tokens; special strings inside a text become their own ids. A null text is encoded as empty.
    """
    return _per_text(documents, definition, id_column, text_column, "ids array<int>, decoded string",
                     [pa.list_(pa.int32()), pa.string()], lambda ids, _, decoded: (ids, decoded.decode("utf-8")))


def digest_round_trips(documents: DataFrame, definition: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Encode and decode every text and keep only digests.

    The id column, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256.
    """
    def digests(ids: np.ndarray, decimals: bytes, decoded: bytes) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(decimals).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _per_text(documents, definition, id_column, text_column,
                     "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                     [pa.int64(), pa.string(), pa.string()], digests)


def _per_text(documents: DataFrame, definition: str, id_column: str, text_column: str, columns: str,
              types: list[pa.DataType], result) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    names = [column.split()[0] for column in columns.split(", ")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(shared.value)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for low, high in text_slices(offsets):
                ids, first = codec.encode(data, offsets[low:high + 1])
                rows = [result(own := ids[start:stop], codec.decimals(own), codec.decode(own))
                        for start, stop in zip(first[:-1], first[1:], strict=True)]
                values = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), *values], [id_column, *names])

    id_type = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(convert, f"`{id_column}` {id_type}, {columns}")


def run_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    return digest_round_trips(read_table(spark, root, "documents"), read_definition())
