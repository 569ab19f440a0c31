"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's likelihood is
the sum over all ways to cut it into pieces, which a forward pass gets without listing them; a text's
is the product over its words.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.llm import tables
from retailpulse.llm.bpe import Numbering

#: Words are runs of letters; longer ones are scored in blocks of so many characters.
BLOCK = re.compile(r"[^\W\d_]{1,32}")
#: Likelihood of a character that starts no piece.
UNKNOWN = 1e-7
#: Longest piece that is used, with its word mark.
LONGEST = 12
#: Words whose scores a task keeps at hand; beyond it starts anew.
MEMORY = 400_000
#: Log likelihood per character by which texts of a language differ at least; texts of a few words scatter so far.
SPREAD = 0.7
BASE = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from: crc32 of the decimal doc_id leaves 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


@functools.lru_cache(maxsize=1)
def pieces(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def learn(docs: DataFrame, model_file: str, per_language: int = 1000) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs(doc_id, text, lang)`` and the log probability of each piece in each.

    Learns from labelled documents that aren't held out: all of them, or about ``per_language`` of a
    language, picked by a hash of the text. What reaches the driver is one count per piece and
    language. Without a labelled document there is no language.
    """
    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pieces(model_file)
        counts: dict[str, np.ndarray] = {}
        for part in parts:
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                total = counts.setdefault(lang, np.zeros(model.vocab_size(), np.int64))
                total += np.bincount(model.encode(text.lower(), num_threads=1), minlength=len(total))
        for lang, total in counts.items():
            seen = np.nonzero(total)[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                                             ["lang", "piece", "n"])

    usable = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, 0))
    span = 1 << 20
    share = functools.reduce(lambda rest, lang: F.when(F.col("lang") == lang, F.lit(int(span * per_language / sizes[lang]))).otherwise(rest),
                             sizes, F.lit(0))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(span)) < share)
    counts = sample.mapInArrow(counted, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    langs = sorted(sizes)
    totals = np.full((pieces(model_file).vocab_size(), len(langs)), 0.05)
    for r in counts.collect():
        totals[r["piece"], langs.index(r["lang"])] += r["n"]
    return langs, np.log(totals / totals.sum(axis=0))


class Scorer:
    """Log likelihood of texts under each language."""

    def __init__(self, model_file: str, log_probability: np.ndarray):
        model = pieces(model_file)
        texts = [model.id_to_piece(i) for i in range(model.vocab_size())]
        usable = [i for i, text in enumerate(texts) if len(text) <= LONGEST and not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        hashes = np.array([self.hash_of(texts[i]) for i in usable], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.probability = np.exp(log_probability[np.array(usable)[order]])
        marks = np.zeros(1 << 20, bool)
        marks[self.hashes >> np.uint64(44)] = True
        self.marks = marks  # which leading bits a piece's hash can have
        self.known = Numbering()
        self.scores = np.zeros((0, log_probability.shape[1] + 1))

    @staticmethod
    def hash_of(text: str) -> int:
        h = 0
        for c in text:
            h = (h * int(BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return h

    def forward(self, words: list[str]) -> np.ndarray:
        """Log likelihood of each word, its mark in front, under each language."""
        marked = ["▁" + word for word in words]
        sizes = np.array([len(word) for word in marked])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        width = int(sizes[0])
        codes = np.zeros((len(marked), width), np.uint64)
        codes[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(marked[i] for i in order).encode("utf-32-le"), "<u4") + np.uint64(1)
        alpha = np.zeros((width + 1, len(marked), self.probability.shape[1]))
        alpha[0] = 1
        result = np.zeros((len(marked), self.probability.shape[1]))
        for start in range(width):
            live = int(np.searchsorted(-sizes, -start, side="left"))  # words that reach past this position
            alpha[start + 1, :live] += alpha[start, :live] * UNKNOWN
            h = np.zeros(live, np.uint64)
            for end in range(start + 1, min(width, start + LONGEST) + 1):
                live = int(np.searchsorted(-sizes, -end, side="right"))
                h = h[:live] * BASE + codes[:live, end - 1]
                hit = np.nonzero(self.marks[h >> np.uint64(44)])[0]
                at = np.minimum(np.searchsorted(self.hashes, h[hit]), len(self.hashes) - 1)
                same = self.hashes[at] == h[hit]
                hit, at = hit[same], at[same]
                alpha[end, hit] += alpha[start, hit] * self.probability[at]
        result[order] = np.log(alpha[sizes, np.arange(len(marked))])
        return result

    def score(self, texts: list[str]) -> np.ndarray:
        """A row for each text: its log likelihood under each language, then its number of characters in words with their marks."""
        if len(self.known) > MEMORY:
            self.known, self.scores = Numbering(), self.scores[:0]
        numbered = [self.known.of(BLOCK.findall(text.lower())) for text in texts]
        new = sorted(list(self.known)[len(self.scores):], key=len)
        if new:
            fresh = np.concatenate([self.forward(new[i:i + 20_000]) for i in range(0, len(new), 20_000)])
            fresh = np.column_stack([fresh, [len(word) + 1 for word in new]])
            scores = np.zeros((len(self.known), fresh.shape[1]))
            scores[:len(self.scores)] = self.scores
            scores[self.known.of(new)] = fresh
            self.scores = scores
        return np.array([self.scores[words].sum(axis=0) for words in numbered])


def identify(docs: DataFrame, langs: list[str], log_probability: np.ndarray, model_file: str, key: str = "doc_id") -> DataFrame:
    """``key, lang_pred, score, fit`` of each row of ``docs(key, text)``.

    ``score`` is the language's share of the likelihood, all languages being as likely before. It says
    nothing of whether the text is in any of them; ``fit`` does, the text's log likelihood per character.
    A text that is null or has no letter gets ``und`` and 0, as do all if no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_probability)  # vocabulary size times languages

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model_file, model.value) if langs else None
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                some = part.slice(at, 1000)
                texts = [text or "" for text in some.column(1).to_pylist()]
                named, sure, fit = ["und"] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
                worded = [i for i, text in enumerate(texts) if langs and any(map(str.isalpha, text))]
                if worded:
                    found = scorer.score([texts[i] for i in worded])
                    scores, sizes = found[:, :-1], found[:, -1]
                    best = scores.argmax(axis=1)
                    sure[worded] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                    fit[worded] = scores.max(axis=1) / np.maximum(sizes, 1)
                    for i, b in zip(worded, best):
                        named[i] = langs[b]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(named), pa.array(sure), pa.array(fit)], [key, "lang_pred", "score", "fit"])

    rows = docs.select(key, F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(batches, rows.select(key).schema.add("lang_pred", "string").add("score", "double").add("fit", "double"))


@tables.carrying_columns
def drop_unknown_language(docs: DataFrame, model_file: str, least: float = 0.5) -> DataFrame:
    """``docs`` without rows in none of the learned languages.

    These have no letters, a score below ``least``, or a fit that the language's own documents don't have:
    twice as far below their median as the lowest thousandth of them.
    """
    langs, log_probability = learn(docs, model_file)
    keyed = tables.with_row_key(docs)
    labelled = keyed.select(F.struct("row_key", "lang").alias("row"), "text")
    found = tables.stored(identify(labelled, langs, log_probability, model_file, key="row")
                          .select("row.row_key", "row.lang", "lang_pred", "score", "fit"), "languages")
    median, low = F.percentile_approx("fit", 0.5, 10000), F.percentile_approx("fit", 0.001, 10000)
    limits = (found.where(F.col("lang") == F.col("lang_pred")).groupBy("lang_pred")
              .agg((median - F.greatest(2 * (median - low), F.lit(SPREAD))).alias("limit")))
    known = (F.col("lang_pred") != "und") & (F.col("score") >= least) & (F.col("fit") >= F.col("limit"))
    unknown = found.join(F.broadcast(limits), "lang_pred", "left").where(~F.coalesce(known, F.lit(False)))
    return tables.without_rows(keyed, unknown)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
