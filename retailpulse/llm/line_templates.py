"""Line dedup by a log-template tree.

Lines are parsed down a tree of fixed depth: first by their number of words, then by their two leading
words, a word with a digit being a variable field. The rest of a line is generalised at the leaf: of its
three parts, any one may vary while the other two are constant, which gives a line three templates to
belong to. Templates that recur across documents are boilerplate. The first document that has one keeps
its lines, all later ones lose theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.llm import tables

LEADING = 2


def templates(words: Column) -> Column:
    """Hashes of a line's templates: the line with its fields, and with either part generalised.

    Parts are generalised in lines of eight words or more, so that six constant words remain.
    """
    size, lead = F.size(words), F.slice(words, 1, LEADING)
    third = F.floor((size - LEADING) / 3).cast("int")
    first, second = F.slice(words, LEADING + 1, third), F.slice(words, third + LEADING + 1, third)
    last = F.slice(words, 2 * third + LEADING + 1, F.greatest(size, F.lit(1)))
    whole = F.xxhash64(size, words)
    open_ = [F.xxhash64(size, lead, F.lit(part), *kept) for part, kept in enumerate([(second, last), (first, last), (first, second)])]
    return F.when(size >= LEADING + 6, F.array(whole, *open_)).otherwise(F.array(whole))


def repeated_lines(docs: DataFrame, least_words: int = 3, least_docs: int = 2, least_docs_open: int = 8) -> DataFrame:
    """``row_key, line`` (from 0) of each line to drop from ``docs(row_key, doc_id, text)``.

    A line's own template recurs if ``least_docs`` documents have it, a generalised one if
    ``least_docs_open`` do. Lines of fewer than ``least_words`` words stay. Documents are ordered by
    doc_id, null last, then by row key. Repetition inside one document doesn't count.
    """
    fielded = F.regexp_replace("text", r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*", "<*>")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    lines = (docs.select(place.alias("place"), F.posexplode(F.split(fielded, "\n")).alias("line", "text"))
             .select("place", "line", tables.words(F.col("text")).alias("words")).where(F.size("words") >= least_words)
             .select("place", "line", F.posexplode(templates(F.col("words"))).alias("open", "template")))
    lines = tables.stored(lines, "line-templates")
    # A template is counted once a document, first where its lines lie, then over all documents.
    recurring = (lines.select("template", "open", "place").distinct().groupBy("template")
                 .agg(F.count("*").alias("n_docs"), F.min("place").alias("first"), F.max("open").alias("open"))
                 .where(F.col("n_docs") >= F.when(F.col("open") > 0, least_docs_open).otherwise(least_docs)).select("template", "first"))
    return (lines.join(recurring, "template").where(F.col("place") > F.col("first"))
            .select(F.col("place.row_key").alias("row_key"), "line").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped, dropped`` of each row of ``docs(doc_id, text)``.

    ``text`` has the lines that stay, ``dropped`` the numbers (from 0) of the others. A null text
    counts as empty, which is one empty line.
    """
    keyed = tables.with_row_key(docs.select("doc_id", tables.whole_text().alias("text")))
    dropped = repeated_lines(keyed).groupBy("row_key").agg(F.sort_array(F.collect_list("line")).alias("dropped"))
    lines = F.split("text", "\n")
    after = F.concat(F.array(F.lit(-1)), "dropped")
    runs = F.flatten(F.transform(after, lambda at, i: F.slice(
        lines, at + 2, F.coalesce(F.get(after, i + 1), F.size(lines)) - at - 1)))
    return (keyed.join(dropped, "row_key", "left")
            .select("doc_id", "text", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
            .select("doc_id", F.when(F.size("dropped") == 0, F.col("text")).otherwise(F.array_join(runs, "\n")).alias("text"),
                    F.size(lines).cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"), "dropped"))
