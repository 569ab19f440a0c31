"""Exact duplicates, source mixing and quality rules against plain Python."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from retailpulse.llm import exact_dedup, mixing, quality_rules, queries, tables
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, PASSAGE, SHAPE, documents

BLANK = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def folder(name):
    return os.path.join(data_root(), name)


def table(spark, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder(name)}/documents.parquet").collect()]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_exact_duplicates_match_plain_grouping(spark, name):
    groups = defaultdict(list)
    for r in table(spark, name):
        groups[BLANK.sub("", r["text"] or "")].append((-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0))
    expected = Counter()
    for text, members in groups.items():
        members.sort()
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, m in enumerate(members):
            expected[(None if m[1] else m[2], None if members[0][1] else members[0][2], len(members), i == 0, digest)] += 1
    assert Counter(map(tuple, queries.exact_duplicates(spark, folder(name)).collect())) == expected


def test_one_row_of_each_text_stays_with_all_its_columns(spark):
    docs = documents(spark, ODD_TEXTS)
    docs = docs.union(docs)  # every row twice
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 8, 9, 10, 11, 12]
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def water_level(sizes, weights, total, epochs):
    """Shares the total by weight again and again until no source is above its clamp."""
    target, open_ = {}, set(sizes)
    while open_:
        rest = total - sum(target.values())
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] >= epochs * sizes[s]}
        if not over:
            return target | share
        target |= {s: epochs * sizes[s] for s in over}
        open_ -= over
    return target


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_mix_meets_the_targets(spark, name):
    sizes, largest = Counter(), Counter()
    for r in table(spark, name):
        n = len(WORD.findall(r["text"] or ""))
        sizes[r["source"]] += n
        largest[r["source"]] = max(largest[r["source"]], n)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}
    target = water_level(sizes, weights, 1.5 * sum(sizes.values()), 2)
    docs = spark.read.parquet(f"{folder(name)}/documents.parquet")
    rows = queries.source_mix(spark, folder(name)).collect()
    source = {(r.doc_id): r.source for r in docs.collect()}
    taken = Counter()
    for r in rows:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and math.isclose(r.target, target[s], rel_tol=1e-9) and r.taken <= 2 * r.size
        taken[s] += r.taken
    assert len(rows) == docs.count()
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, queries.source_mix(spark, folder(name)).collect()))


def test_repeated_documents_keep_their_columns(spark):
    docs = documents(spark, ODD_TEXTS, sources=["a", "b", None, "a"] * 3)
    mixed = mixing.repeat_documents(docs, [3.0, 1.0])
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2
    assert mixing.repeat_documents(docs.limit(0), [1.0]).count() == 0
    assert mixing.repeat_documents(documents(spark, [None, ""]), [1.0]).count() == 2


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n, repeated = len(words), len(covered)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
            n < 50 or 100 * repeated > 50 * n)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_quality_measurements(spark, name):
    expected = Counter((r["doc_id"], *measured(r["text"])) for r in table(spark, name))
    rows = queries.quality_ledger(spark, folder(name)).collect()
    assert Counter(tuple(r)[:7] for r in rows) == expected
    assert not any(r.kept and r.base_failed for r in rows)


def test_quality_rules_on_odd_texts(spark):
    docs = documents(spark, [*ODD_TEXTS, "w1 w2 w3 w1 w2 w3 w1 w2", "a a a a", "x y z\n\nx y z\n \nq"])
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in enumerate([r.text for r in docs.orderBy("doc_id").collect()], 1):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text)[:5]
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def test_ablation_counts_what_each_rule_decides(spark):
    entries = quality_rules.ledger(documents(spark, [*ODD_TEXTS, "# " * 80, PASSAGE.upper()])).cache()
    bits = [r.failed for r in entries.collect()]
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(entries).collect()}
    for k, rule in enumerate(quality_rules.RULES):
        expected = (sum(bool(b & 1 << k) for b in bits), sum(b == 1 << k for b in bits))
        assert found.get(rule, (0, 0)) == expected


def test_rows_that_stay_are_not_shuffled_with_their_texts(spark):
    docs = tables.with_row_key(documents(spark, [f"text {i}" for i in range(200)]))
    dropped = docs.where("doc_id % 50 = 7")
    left = tables.without_rows(docs, dropped)
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i in range(1, 201) if i % 50 != 7]
    assert "text" in left.columns and "row_key" not in left.columns
    assert tables.without_rows(docs, dropped.limit(0)).count() == 200
    assert tables.without_rows(docs, docs).count() == 0
