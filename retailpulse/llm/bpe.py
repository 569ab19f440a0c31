"""Byte-level BPE encoding and decoding as a tree reduction.

Encoded text forms a monoid. A text is halved until its parts are short, the parts are encoded, and
neighbours are joined up the tree. Around a seam, a window grows on both sides until it ends at
places where no match of the split pattern can cross; only the window is encoded again, as all
tokens outside it are the same in the joined text. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm import tables

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts of up to so many characters are encoded, and so many ids decoded, in one piece.
LEAF = 4096

#: White space after anything else. A match can hold a space before other characters, never after
#: them, so one always ends here, whatever stands further left or right.
SEAM = re.compile(r"(?<=\S)(?=[ \t\n\r])")


class Encoded(NamedTuple):
    text: str
    ids: np.ndarray


@functools.lru_cache(maxsize=2)
def encoding(rank_file: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding of a rank file, and the bytes of each id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


class Codec:
    def __init__(self, rank_file: str, leaf: int = LEAF):
        self.encoding, self.tokens = encoding(rank_file)
        self.leaf = leaf

    def plain(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text).ids

    def _encode(self, text: str) -> Encoded:
        if len(text) <= self.leaf:
            return Encoded(text, self.plain(text))
        half = len(text) // 2
        return self.join(self._encode(text[:half]), self._encode(text[half:]))

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of both texts in a row."""
        start, reach = 0, 32
        while reach < len(left.text):
            seams = [m.start() for m in SEAM.finditer(left.text, len(left.text) - reach)]
            if seams:
                start = seams[-1]
                break
            reach *= 2
        end, reach = len(right.text), 32
        while reach < len(right.text):
            if found := SEAM.search(right.text, 1, reach):
                end = found.start()
                break
            reach *= 2
        before = len(left.ids) - self.count(reversed(left.ids), left.text[start:])
        after = self.count(iter(right.ids), right.text[:end])
        window = self.plain(left.text[start:] + right.text[:end])
        return Encoded(left.text + right.text, np.concatenate([left.ids[:before], window, right.ids[after:]]))

    def count(self, ids: Iterator[int], text: str) -> int:
        """How many of the ids make up the text's bytes."""
        size, n = len(text.encode()), 0
        while size > 0:
            size -= len(self.tokens[next(ids)])
            n += 1
        return n

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


class Numbering(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[str]) -> list[int]:
        return list(map(self.__getitem__, words))


def int_lists(lists: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, lists)])
    values = np.concatenate(lists) if lists else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32, copy=False)))


def int_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of an Arrow column as a view."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


Batches = Iterator[pa.RecordBatch]


def encoded(parts: Batches, rank_file: str, leaf: int) -> Batches:
    """``doc_id, ids`` of batches ``doc_id, text``."""
    codec = Codec(rank_file, leaf)
    for part in parts:
        for at in range(0, part.num_rows, 1000):
            some = part.slice(at, 1000)
            ids = int_lists([codec.encode(text.as_py()) for text in some.column(1)])
            yield pa.RecordBatch.from_arrays([some.column(0), ids], ["doc_id", "ids"])


def decoded(parts: Batches, rank_file: str, leaf: int) -> Batches:
    """``doc_id, ids, decoded`` of batches ``doc_id, ids``."""
    codec = Codec(rank_file, leaf)
    for part in parts:
        for at in range(0, part.num_rows, 1000):
            some = part.slice(at, 1000)
            texts = pa.array([codec.decode(ids) for ids in int_arrays(some.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), texts], ["doc_id", "ids", "decoded"])


IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))
DECODED = T.StructField("decoded", T.BinaryType())


def encode(docs: DataFrame, rank_file: str, leaf: int = LEAF) -> DataFrame:
    """``doc_id, ids`` of each row of ``docs(doc_id, text)``; a null or empty text has no ids.

    Each match of the split pattern is encoded by itself; names of special tokens are plain text.
    Other columns are not read. Repeated rows stay repeated.
    """
    texts = docs.select("doc_id", tables.whole_text().alias("text"))
    return texts.mapInArrow(lambda parts: encoded(parts, rank_file, leaf), T.StructType([texts.schema["doc_id"], IDS]))


def decode(ids: DataFrame, rank_file: str, leaf: int = LEAF) -> DataFrame:
    """``doc_id, ids`` with ``decoded``, the bytes that the ids stand for; null ids count as none."""
    lists = ids.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return lists.mapInArrow(lambda parts: decoded(parts, rank_file, leaf), T.StructType([*lists.schema, DECODED]))


def round_trip(docs: DataFrame, rank_file: str, leaf: int = LEAF) -> DataFrame:
    """``decode`` of ``encode``, in one Python worker for each task instead of two."""
    texts = docs.select("doc_id", tables.whole_text().alias("text"))
    return texts.mapInArrow(lambda parts: decoded(encoded(parts, rank_file, leaf), rank_file, leaf), T.StructType([texts.schema["doc_id"], IDS, DECODED]))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
