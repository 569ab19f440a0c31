"""Licence scans, clustering and the filter audit against plain Python."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from retailpulse.llm import centroid_clusters, filter_audit, licence_scan, queries
from retailpulse.llm.licence_wordings import TEMPLATES
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, PASSAGE, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENCE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def folder(name):
    return os.path.join(data_root(), name)


def rows_of(spark, name, table):
    return [r.asDict() for r in spark.read.parquet(f"{folder(name)}/{table}.parquet").collect()]


def phrase_places(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = LICENCE_WORD.findall(text)
    return len(words), [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i:i + len(phrase)]) == phrase]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_licence_phrases_match_a_search_at_every_word(spark, name):
    expected = Counter()
    for r in rows_of(spark, name, "documents"):
        n_words, places = phrase_places(r["text"])
        at = [i for i, _ in places]
        expected[(r["doc_id"], n_words, len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))] += 1
    rows = queries.licence_notices(spark, folder(name)).collect()
    assert Counter(tuple(r)[:6] for r in rows) == expected
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_automaton_finds_every_wording_and_no_other():
    draw = random.Random(5)
    for _ in range(200):
        def wording(n):
            return " ".join(draw.choice("ab") for _ in range(n))

        phrases = {wording(draw.randint(1, 4)): "p" for _ in range(4)}
        templates = {str(k): (wording(draw.randint(1, 9)),) for k in range(4)}
        words = wording(60).encode().split()
        spans = licence_scan.Wordings(templates, phrases).scan(words)
        found = Counter((s.first, s.last) for s in spans if s.phrase)
        assert found == Counter((i, i + len(p) - 1) for p in (p.encode().split() for p in phrases) for i in range(len(words)) if words[i:i + len(p)] == p)
        text = b" ".join(words)
        for label, (template,) in templates.items():
            whole = [s for s in spans if s.label == label and s.share == 1]
            assert bool(whole) or template.encode() not in text


def test_interrupted_notices_are_found(spark):
    mit = TEMPLATES["mit"][1]
    commented = "".join(f"// {line.strip()} //\n" for line in mit.split("\n"))
    texts = [commented, mit.replace("software", "program"), mit[:200], "x " * 500 + mit + " y" * 500, "MIT, the university", *ODD_TEXTS]
    found = {r.doc_id: r for r in licence_scan.scan(documents(spark, texts)).collect()}
    labels = {i: {span.label for span in r.spans} for i, r in found.items()}
    assert [labels[i] for i in range(1, 6)] == [{"mit"}, {"mit"}, set(), {"mit"}, set()]
    assert found[4].spans[0].first == 500 and not any(labels[i] for i in range(6, 6 + len(ODD_TEXTS)))
    assert licence_scan.scan(documents(spark, []).limit(0)).count() == 0


def clustered(vectors, n_clusters=16, rounds=3):
    """Every round compares every vector with every centroid."""
    kept = [(i, np.floor(np.array(v, np.float64) * 64).astype(np.int64)) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), tuple(v)) for i, v in kept if i is not None)[:n_clusters]
    centroids = [np.array(v) for _, v in first]

    def assigned():
        squares = [[int(((v - c) ** 2).sum()) for c in centroids] for _, v in kept]
        return [(s.index(min(s)), min(s)) for s in squares]

    for _ in range(rounds):
        members = defaultdict(list)
        for (c, _), (_, v) in zip(assigned(), kept):
            members[c].append(v)
        centroids = [sum(members[c]) // len(members[c]) if c in members else old for c, old in enumerate(centroids)]
    final, inertia = assigned(), Counter()
    for c, d in final:
        inertia[c] += d
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return Counter((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for (i, _), (c, d) in zip(kept, final))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_clusters_match_plain_rounds(spark, name):
    expected = clustered([(r["vec_id"], r["embedding"]) for r in rows_of(spark, name, "embeddings")])
    assert Counter(map(tuple, queries.vector_clusters(spark, folder(name)).collect())) == expected


def test_clusters_of_odd_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, (draw.integers(0, 3, 64) / 64).tolist()) for i in range(300)]  # many ties
    vectors += vectors[:50] + [(i, vectors[7][1]) for i in range(300, 360)]  # repeated rows and equal vectors
    vectors += [(None, vectors[3][1]), (400, None), (401, []), (402, [1.0] * 63), (403, [1.0] * 63 + [None]), (404, [float("nan")] * 64),
                (405, [float("-inf")] + [0.0] * 63), (406, [-2.5] * 64), (407, [1000.0] * 64)]
    table = spark.createDataFrame(vectors, "id long, embedding array<double>").repartition(5)
    assert Counter(map(tuple, centroid_clusters.cluster(table).collect())) == clustered(vectors)
    few = table.where("id IN (406, 407)")
    assert sorted(r.distance for r in centroid_clusters.cluster(few).collect()) == [0, 0]
    assert centroid_clusters.cluster(table.limit(0)).count() == 0
    assert centroid_clusters.cluster(spark.createDataFrame([(1, [1e300] * 64), (2, [0.0] * 64)], table.schema)).count() == 2


def failed(texts):
    """Letters of the filters that each of ``doc_id, text`` fails."""
    smallest = {}
    for i, text in texts:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    found = []
    for i, text in texts:
        text = text or ""
        words = WORD.findall(text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and smallest[text] < i}
        found.append({letter for letter, fails in tests.items() if fails})
    return found


def audited(docs, labels):
    """Applies every order of the filters to every document."""
    good, toxic = ({r["doc_id"] for r in labels if r[c] == 1} for c in ("quality", "toxic"))
    rows, shapley = defaultdict(Counter), Counter()
    combinations = Counter((r["source"] or "", frozenset(f), r["doc_id"] in good, r["doc_id"] in toxic)
                           for r, f in zip(docs, failed([(r["doc_id"], r["text"]) for r in docs])))
    for order in map("".join, itertools.permutations("ABCDE")):
        for (part, fails, is_good, is_toxic), n in combinations.items():
            gone = False
            for step, letter in enumerate(order, 1):
                row = rows[part, order, step]
                row["redundant"] += n * (gone and letter in fails)
                row["unique_fails"] += n * (fails == {letter})
                if letter in fails and not gone:
                    gone = True
                    row["removed"] += n
                    row["good_lost"] += n * is_good
                    row["toxic_lost"] += n * is_toxic
                    shapley[part, letter] += n
                row["kept"] += n * (not gone)
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {key: (*(row[c] for c in columns), shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_filter_audit_matches_applying_every_order(spark, name):
    expected = audited(rows_of(spark, name, "documents"), rows_of(spark, name, "labels"))
    rows = queries.filter_interactions(spark, folder(name)).collect()
    assert len(rows) == len(expected) and {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected


def test_filter_audit_of_odd_texts(spark):
    long = [PASSAGE * 40 + end for end in ("", "a", "b", "a")]  # share more than the first prefixes
    docs = documents(spark, [*ODD_TEXTS, *long, None, "A # A"], sources=["a", None, "", "b"] * 5)
    docs = docs.union(docs).union(docs.selectExpr("NULL", "text", "lang", "source", "n_chars", "kept", "size"))
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (7, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(docs, labels).collect()
    plain = [{"doc_id": 1, "quality": 1, "toxic": 1}, {"doc_id": 7, "quality": 1, "toxic": None}]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == audited([r.asDict() for r in docs.collect()], plain)
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_trie_keeps_the_smallest_entry_of_every_text():
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab") for _ in range(draw.randint(0, 6))) for _ in range(500)]
    trie = filter_audit.Trie()
    for i, text in enumerate(draw.sample(texts, len(texts))):
        trie.insert(text, (i % 97, text))
    found = dict(trie.texts())
    assert set(found) == set(texts) and all(text == entry[1] for text, entry in found.items())
