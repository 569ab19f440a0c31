"""Page text, repeated passages, line templates and near duplicates against plain Python."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from retailpulse.llm import html_extraction, line_templates, near_duplicates, queries, repeated_passages
from tests.llm.rows import ODD_TEXTS, PASSAGE, documents
from tests.llm.test_native_operators import folder, table


def without_repeats(texts, length):
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if starts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("length", [40, 100])
def test_repeated_strings_are_removed(spark, length):
    texts = [t[:3000] if t else t for t in ODD_TEXTS] + ["x" + PASSAGE[30:200] + "y" + PASSAGE[100:260], "é" * 90]
    docs = documents(spark, texts)
    expected = Counter((i, *row) for i, row in enumerate(without_repeats([(t or "").encode() for t in texts], length), 1))
    rows = repeated_passages.remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == expected
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_line_templates(spark):
    shared = "Posted by the team of writers on day {} at noon"
    docs = documents(spark, [f"Text number one of all.\n{shared.format(i)}\nOwn line w{i} w{i}x w{i}y" for i in range(3)] + [None, "", PASSAGE])
    rows = {r.doc_id: r for r in line_templates.drop_repeated_lines(docs).collect()}
    assert rows[1].dropped == [] and rows[1].text.count("\n") == 2
    assert rows[2].dropped[:2] == [0, 1] and (rows[4].text, rows[5].text, rows[6].text) == ("", "", PASSAGE)
    assert line_templates.drop_repeated_lines(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    a, weights = rng.integers(0, 1 << 62, 400).astype(np.uint64), rng.uniform(0.2, 3, 400)
    other = np.concatenate([a[:320], rng.integers(0, 1 << 62, 80).astype(np.uint64)])
    found = near_duplicates.signatures(np.concatenate([a, other]), np.tile(weights, 2), np.repeat([0, 1], 400), 3, k=2048)
    common = weights[:320].sum()
    assert abs((found[0] == found[1]).mean() - common / (2 * weights.sum() - common)) < 0.04 and not found[2].any()


def test_near_duplicates(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[:150] + ["new"] + words[151:]), " ".join(reversed(words)), *ODD_TEXTS, None]
    rows = {r.doc_id: r for r in near_duplicates.duplicate_classes(documents(spark, texts)).collect()}
    assert rows[2].class_id == 1 and not rows[2].kept and rows[3].class_id == 3
    assert len({rows[i].class_id for i in (4, 5, 6, len(texts))}) == 1 and rows[9].class_id == 8
    assert near_duplicates.duplicate_classes(documents(spark, texts).limit(0)).count() == 0


def test_large_groups_lose_no_link(spark):
    # Made-up copies of one text. Most differ in three words and are alike only through the few that differ in one.
    rng = np.random.default_rng(7)
    texts = []
    for i in range(600):
        words = [f"w{k}" for k in range(200)]
        for at in rng.choice(200, 1 if i % 50 == 0 else 3, replace=False):
            words[at] = f"new{i}x{at}"
        texts.append(words)
    sets = [{tuple(t[k:k + 5]) for k in range(196)} for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if label[i] != label[j] and common >= 0.8 * (len(a) + len(sets[j]) - common):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = near_duplicates.duplicate_classes(documents(spark, map(" ".join, texts))).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: x + 1 for i, x in enumerate(label, 1)}


def test_main_text_leaves_the_template_out(spark):
    # Made-up pages of one host; its slogan and its legal line have no telling names.
    page = ('<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><div><p>Slogan</p></div><nav>Menu</nav>'
            '<div class="text"><h1>Title {0}</h1><p>One &amp; <b>two</b>\n {0}<p>Three<div class="comments">Reader</div></div>'
            '<div class="x"><span>Legal line</span></div><form>Mail</form></body></html>')
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(5)] + [(5, None, None), (6, "b", ""), (7, "c", "<p>cut off &lt; <b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_extraction.extract(pages).collect()}
    assert texts == {i: f"Title {i}\nOne & two {i}\nThree" for i in range(5)} | {5: "", 6: "", 7: "cut off <"}
    assert html_extraction.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><p>{}</p></div>', '<article class="post no-comments"><p>{}</p></article>',
    '<div style="overflow:hidden"><p>{}</p></div>', '<form><nav>Menu</nav><p>{}</p></form>',
    '<div class="widget"><main>{}</main></div><div>Some more text, which is longer than the article of this page is</div>'])
def test_elements_that_hold_the_article_stay(page):
    text = "The ferry waited until the evening bell"
    assert html_extraction.main_text(page.format(text)).split("\n")[0] == text
    header = '<header class="entry-header"><h1>Title</h1></header>'
    aside = '<p hidden>No</p><p style="color:red; visibility:hidden">No</p><p style="display:none">No</p><div class="box ad">No</div>'
    assert html_extraction.main_text(f"{header}<p>{text}</p>{aside}") == f"Title\n{text}"


ARTICLE = "<article><h1>Rivers</h1><p>The river rose in the night and fell again by noon.</p></article>"
TEXT = "Rivers\nThe river rose in the night and fell again by noon."


@pytest.mark.parametrize("page, text", [
    ("<header>My Site</header>" + ARTICLE, TEXT),
    ('<div class="site-header">My Site</div>' + ARTICLE + '<div class="site-footer">Imprint</div>', TEXT),
    ('<div class="cookie-banner">We use cookies</div>' + ARTICLE, TEXT),
    (ARTICLE + '<div class="comments-area"><p>' + "Well said, I think so too. " * 20 + "</p></div>", TEXT),
    ('<div class="content">' + ARTICLE + '</div><div class="comments">' + "Well said, I think so too. " * 20 + "</div>", TEXT),
    (ARTICLE.replace("<h1>Rivers</h1>", '<header class="header"><h1>Rivers</h1></header>'), TEXT),
    ('<div class="content has-sidebar no-comments">' + ARTICLE + "</div>", TEXT),
    ("<div>" * 5000 + "deep <b>down</b><p>below</p>" + "</div>" * 5000, "deep down\nbelow"),
])
def test_parts_around_the_article_are_left_out(page, text):
    assert html_extraction.main_text(page) == text


def test_passages_of_the_sample_tables(spark):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in table(spark, "odd")]
    expected = Counter((i, len(t), n, spans, hashlib.sha256(kept).hexdigest())
                       for (i, t), (n, spans, kept) in zip(texts, without_repeats([t for _, t in texts], 400)))
    assert Counter(map(tuple, queries.documents_without_repeats(spark, folder("odd")).collect())) == expected
