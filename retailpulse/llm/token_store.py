"""Token ids as Parquet list columns that training jobs can read in part.

Documents lie in ascending doc_id order, in files and in row groups. Ids are dictionary coded (delta
coded where a dictionary grows too large) in small pages with page indexes, so a reader can fetch the
metadata columns alone or the ids of a range of documents.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailpulse.llm import tables
from retailpulse.llm.bpe import int_arrays

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}

#: Words, and words without their punctuation, whose ids a worker keeps at hand; beyond it starts anew with either.
WORDS_KEPT, STEMS_KEPT = 800_000, 400_000


#: The tokenizer's words. U+001C to U+001F are white space to Python but not to the tokenizer, which has ids for them.
WORD = re.compile(r"[\S\x1c-\x1f]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: An ASCII letter or digit, then ASCII punctuation to the end but no apostrophe or underscore: two tokens' border.
#: Other letters may come apart into a letter and a mark, which the tokenizer splits elsewhere.
PUNCTUATED = re.compile(r"(.*[0-9A-Za-z])([!-&(-/:-@\[-^`{-~]+)")


class WordEncoder:
    """Encodes texts word by word.

    The tokenizer drops white space and never looks across it, so a text's ids are those of its
    words in a row, and each word is tokenized once. Neither does it look from a word's last letter
    to the punctuation behind it, so most words are met without theirs.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known, self.stems = {}, {}

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        """Little-endian 32-bit ids of each text, with ``end`` behind them."""
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        if len(self.stems) > STEMS_KEPT:
            self.stems = {}
        found = [WORD.findall(text) if any(map(text.__contains__, SEPARATORS)) else text.split() for text in texts]
        unknown = list(set().union(*found).difference(self.known))
        parts = [self.parts(word) for word in unknown]
        new = list({part for both in parts for part in both if part not in self.stems})
        # A word of letters alone is one match of the split pattern, and its last id ends a word. So
        # these are encoded as one text and told apart by such ids, which takes half the time.
        plain, other = [part for part in new if part.isalpha()], [part for part in new if not part.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(plain), add_special_tokens=False).ids, "<u4")
        ends = ((np.nonzero(self.final[ids])[0] + 1) * 4).tolist() if plain else []
        if len(ends) != len(plain):
            plain, other, ends = [], new, []
        joined = ids.tobytes()
        self.stems.update(zip(plain, map(joined.__getitem__, map(slice, [0, *ends], ends))))
        for part, coded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.stems[part] = np.array(coded.ids, "<u4").tobytes()
        self.known.update(zip(unknown, (b"".join(map(self.stems.__getitem__, both)) for both in parts)))
        return [b"".join(map(self.known.__getitem__, words)) + end for words in found]

    @staticmethod
    def parts(word: str) -> tuple[str, ...]:
        if word.isalpha():
            return (word.lower() if word.isascii() else word,)
        if "<|" in word:  # the name of a special token
            return (word,)
        if word.isascii():
            word = word.lower()
        return found.groups() if (found := PUNCTUATED.fullmatch(word)) else (word,)


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Writes the ids of ``docs(doc_id, text)``, each document's followed by ``end_id``, to a new folder.

    Columns: ``doc_id, part, start_in_part, n_tokens, ids``. Parts are numbered in doc_id order (null
    first); rows with the same doc_id follow each other in an order set by their text. A null or
    empty text has the end id alone.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, start = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes(), 0
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                some = part.slice(at, 1000)
                coded = encoder.encode(some.column("text").to_pylist(), end)
                sizes = np.array([len(ids) // 4 for ids in coded], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(start + ends[:-1]), pa.array(sizes), ids],
                                                 ["doc_id", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    texts = docs.select("doc_id", tables.whole_text().alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(batches, f"doc_id {kind}, start_in_part long, n_tokens long, ids array<int>")
     .select("doc_id", F.spark_partition_id().alias("part"), "start_in_part", "n_tokens", "ids")
     .write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with ``start``, the number of ids before each document.

    Only the parts' totals, one row per written part, are summed up in one place and broadcast.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
             .select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))


def checksums(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of stored rows, the latter two from the ids themselves."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lists = [np.ascontiguousarray(ids, "<i4") for ids in int_arrays(part.column("ids"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("start"), pa.array([len(x) for x in lists], pa.int64()),
                 pa.array([zlib.crc32(x) for x in lists], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "start", "ids").mapInArrow(batches, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
