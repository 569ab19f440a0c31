"""The corpus pipeline over a small table, against what its stages must keep."""

import os
import tempfile
from collections import Counter

import corpus_pipeline
from tests.llm.rows import PASSAGE


def test_pipeline_keeps_one_of_each_text(spark):
    # Made-up documents: copies, near copies, and texts without letters, with extra columns whose names clash with inner ones.
    english = [f"{PASSAGE} chapter {i} tells of {' '.join(f'w{i}x{k}' for k in range(60))}" for i in range(8)]
    near = english[0] + " at last"
    texts = [*english, english[1], english[1].replace(" ", "  "), near, "123 456 789", "", None]
    rows = [(i, t, "en", "web", None if t is None else len(t), "k", 1) for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key string, times int")
    table.coalesce(1).write.parquet(os.path.join(folder, "documents.parquet"))
    found = corpus_pipeline.run(spark, folder).collect()
    kept = Counter(r.doc_id for r in found)
    # One of {0, 10}, one of {1, 8, 9} and all other texts; the mix takes each up to twice.
    assert len(kept) == 8 and len(kept.keys() & {0, 10}) == 1 and len(kept.keys() & {1, 8, 9}) == 1 and {2, 3, 4, 5, 6, 7} <= kept.keys()
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in found) and max(kept.values()) <= 2
