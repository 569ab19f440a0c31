"""How text filters overlap: what each removes alone, after others, and in every order of them.

Each document is measured once and gets the letters of the filters that it fails. Few combinations of
letters occur, so all orders are worked out from their counts.

The last filter fails repeats of an earlier text. They are found in tries: texts are range-partitioned by
prefixes, each as long as it has to be for no partition to become too large, and every partition puts its
texts whole into a compressed trie that holds the smallest id at the end of each. Every task first does so
with the texts it reads, so a text that many documents share is sent once by each of them.
"""

from __future__ import annotations

import itertools
import os.path
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.llm import tables

#: Filters by letter: the condition under which a text fails.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "has_symbols",
}
REPEATED = "E"
LETTERS = "".join(FILTERS) + REPEATED

#: Characters of texts that a partition of tries should hold, and at which a task passes its first trie on.
TRIE_CHARS = 1 << 25
#: Characters of the shortest prefixes; longer ones grow by this factor.
PREFIX, GROWTH = 8, 4


class Trie:
    """Compressed trie of whole texts with the smallest id at the end of each."""

    def __init__(self) -> None:
        #: Children by first character: the characters that lead to a node, and the node. A node is its children and its text's id.
        self.root: list = [{}, None]
        self.n_chars = 0

    def insert(self, text: str, entry: tuple) -> None:
        """Adds a text whose ``entry`` begins with its id."""
        node, at = self.root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                node[0][text[at]] = (text[at:], [{}, entry])
                self.n_chars += len(text) - at
                return
            label, child = edge
            if not text.startswith(label, at):
                shared = len(os.path.commonprefix((label, text[at:at + len(label)])))
                middle = [{label[shared]: (label[shared:], child)}, None]
                node[0][text[at]] = (label[:shared], middle)
                label, child = label[:shared], middle
            node, at = child, at + len(label)
        node[1] = entry if node[1] is None else min(node[1], entry)

    def texts(self) -> Iterator[tuple[str, tuple]]:
        """Each text with its entry."""
        open_ = [("", self.root)]
        while open_:
            text, (children, entry) = open_.pop()
            if entry is not None:
                yield text, entry
            open_ += [(text + label, child) for label, child in children.values()]


def first_of_each(texts: DataFrame, largest: int | None = None) -> DataFrame:
    """One row of each text in a partition of ``text, doc_id, digest, prefix``, with its smallest doc_id.

    Above ``largest`` characters a trie is passed on and a new one begun, so a text may come again.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(trie: Trie) -> Iterator[pa.RecordBatch]:
            found = trie.texts()
            while some := list(itertools.islice(found, 1000)):
                columns = zip(*((text, *entry) for text, entry in some))
                yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, schema.types)], schema=schema)

        trie, schema = Trie(), None
        for part in parts:
            schema = part.schema
            text, *entry = (part.column(c).to_pylist() for c in schema.names)
            for row in zip(text, zip(*entry)):
                trie.insert(*row)
            if largest is not None and trie.n_chars > largest:
                yield from rows(trie)
                trie = Trie()
        yield from rows(trie)

    return texts.mapInArrow(batches, texts.schema)


def with_prefixes(texts: DataFrame, largest: int) -> DataFrame:
    """Adds ``prefix``, the shortest of the prefixes of a text that no more than ``largest`` characters of texts share.

    Prefixes grow until that holds or only one text has them. There is at most one too common prefix for every
    ``largest`` characters of the table, which bounds what is broadcast.
    """
    rows, size = texts.withColumn("prefix", F.substring("text", 1, PREFIX)), PREFIX
    while True:
        common = (rows.where(F.length("prefix") == size).groupBy("prefix")
                  .agg(F.sum(F.length("text")).alias("n"), F.min("digest").alias("least"), F.max("digest").alias("most"))
                  .where((F.col("n") > largest) & (F.col("least") < F.col("most"))).select("prefix", F.lit(True).alias("common")))
        common = tables.stored(common, "common-prefixes")
        if common.isEmpty():
            return rows
        size *= GROWTH
        rows = (rows.join(F.broadcast(common), "prefix", "left")
                .withColumn("prefix", F.when(F.col("common"), F.substring("text", 1, size)).otherwise(F.col("prefix"))).drop("common"))


def first_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` of each different text in ``docs(doc_id, text, digest)``: its smallest doc_id and its hash."""
    texts = docs.where("doc_id IS NOT NULL").select("text", "doc_id", "digest")
    n_chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_chars // TRIE_CHARS + 1)
    placed = with_prefixes(texts, n_chars // (2 * n_parts))
    return first_of_each(first_of_each(placed, TRIE_CHARS).repartitionByRange(n_parts, "prefix")).select("doc_id", "digest")


def failures(docs: DataFrame) -> DataFrame:
    """``part, doc_id, fails`` for each row of ``docs(doc_id, text, source)``; ``fails`` has the letters of the filters that it fails."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), tables.whole_text().alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    words = tables.words(F.col("text"))
    measured = (texts.select("doc_id", "part", "digest", "text", words.alias("words"))
                .select("doc_id", "part", "digest", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct_words"),
                        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"), F.length("text").alias("n_chars"),
                        F.col("text").rlike("[#$%&*|]").alias("has_symbols")))
    letters = F.concat(*(F.when(F.expr(condition), F.lit(letter)).otherwise(F.lit("")) for letter, condition in FILTERS.items()))
    first = first_texts(texts).withColumn("first", F.lit(True))
    repeated = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), F.lit(REPEATED)).otherwise(F.lit(""))
    return (measured.select("doc_id", "part", "digest", letters.alias("fails")).join(first, ["doc_id", "digest"], "left")
            .select("doc_id", "part", F.concat("fails", repeated).alias("fails")))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does in each order of the filters, for each source of ``docs(doc_id, text, source)``.

    There is a row for each ``part`` (a source; a null one counts as empty), ``filter_order`` (letters, applied
    from left to right) and ``step``, with these numbers of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, removed before), ``unique_fails`` (fail its filter only), ``good_lost`` and
    ``toxic_lost`` (removed by it, with quality or toxic 1 in ``labels(doc_id, quality, toxic)``) and ``shapley``
    (removed by its filter in all orders together). A null text is empty. Of equal texts all fail but those with the
    smallest doc_id; rows without a doc_id are neither repeats nor repeated. Rows with the same doc_id count by
    themselves, and share the highest of their labels. An empty table has no rows.
    """
    labels = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    failed = (failures(docs).join(labels, "doc_id", "left").groupBy("part", "fails")
              .agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")))
    orders = F.lit(["".join(order) for order in itertools.permutations(LETTERS)])
    steps = (failed.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("fails_it", F.expr("contains(fails, filter)"))
             .withColumn("gone", F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")))
    removed = F.col("fails_it") & ~F.col("gone")

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    counted = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~F.col("fails_it") & ~F.col("gone")).alias("kept"), total(removed).alias("removed"),
        total(F.col("fails_it") & F.col("gone")).alias("redundant"), total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(removed, "n_good").alias("good_lost"), total(removed, "n_toxic").alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
