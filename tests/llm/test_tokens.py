"""Token ids, token files and language identification against the tokenizers' own output."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailpulse.llm import bpe, language_id, queries, token_store
from tests.llm.rows import ODD_TEXTS, documents
from tests.llm.test_native_operators import folder, table


@pytest.mark.parametrize("leaf", [1, 2, 5, 64])
def test_tree_encoding_equals_encoding_in_one_piece(leaf):
    codec = bpe.Codec(bpe.default_rank_file(), leaf)
    texts = [t or "" for t in ODD_TEXTS] + ["don't  stop\n\n\n  now\t\tok 12 345x", "abc" * 50, " " * 40 + "x", "x \u0085y  \x1c\x1d z"]
    for text in texts:
        text = text[:3000]
        ids = codec.encode(text)
        assert ids.tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_round_trip_digests(spark, name):
    plain = bpe.encoding(bpe.default_rank_file())[0]
    expected = Counter()
    for r in table(spark, name):
        ids = plain.encode_ordinary(r["text"] or "")
        expected[(r["doc_id"], len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                  hashlib.sha256((r["text"] or "").encode()).hexdigest())] += 1
    assert Counter(map(tuple, queries.byte_bpe_round_trip(spark, folder(name)).collect())) == expected


def crc(tokenizer, text):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    return len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_token_files_hold_whole_documents_in_order(spark, name):
    tokenizer = Tokenizer.from_file(token_store.default_tokenizer_file())
    rows = sorted(queries.stored_token_ids(spark, folder(name)).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(
        (r["doc_id"], *crc(tokenizer, r["text"])) for r in table(spark, name))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))


def test_token_files_of_odd_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(token_store.default_tokenizer_file())
    texts = [*ODD_TEXTS, "<|endoftext|>x <|startoftext|>",
             "alpha\x1cbeta", "\x1d one \x1e\x1f two.\x1c \x1c", "a\x85b\u2028c\u3000d\xa0e\x1f\x0b\x1fF",  # made-up control characters
             "ΑΣ ΑΣ. É́ x"]
    docs = documents(spark, texts)
    token_store.write_tokens(docs, token_store.default_tokenizer_file(), f"{tmp_path}/some")
    rows = {r.doc_id: r for r in token_store.checksums(token_store.read_tokens(spark, f"{tmp_path}/some")).collect()}
    assert [(rows[i].n_tokens, rows[i].ids_crc32) for i in range(1, len(texts) + 1)] == [crc(tokenizer, t) for t in texts]
    token_store.write_tokens(docs.limit(0), token_store.default_tokenizer_file(), f"{tmp_path}/none")
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_word_ids_equal_the_tokenizer_on_random_texts():
    draw = random.Random(7)
    # Made-up fragments: letters that decompose, marks, separators, punctuation and names of special tokens.
    pieces = ["TATİLİ.", "İ.", "é.", "Å)", "が", "か\u3099.", "\u0301", "한", "中", "ß", "ﬁ", "½", "Ⅷ", "a", "b", "Z", "9", ".", ",", "!", "'s", "_", " ", " ", "\n",
              "\x00", "\x1c", "\x1f", "\x7f", "\x85", "\u200b", "<|", "|>", "<|endoftext|>"]
    texts = ["".join(draw.choice(pieces) if draw.random() < 0.9 else chr(draw.randrange(1, 0x3000)) for _ in range(draw.randrange(25))) for _ in range(5000)]
    file = token_store.default_tokenizer_file()
    whole = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in token_store.WordEncoder(file).encode(texts, b"")] == [ids.ids for ids in whole]


def test_languages_of_held_out_documents(spark):
    lang = {r["doc_id"]: r["lang"] for r in table(spark, "sf0.01")}
    rows = [r for r in queries.document_languages(spark, folder("sf0.01")).collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == lang[r.doc_id] for r in rows) > 0.97 * len(rows) > 0


def test_forward_pass_sums_all_segmentations():
    model = language_id.default_model_file()
    size = language_id.pieces(model).vocab_size()
    log_probability = np.log(np.random.default_rng(5).dirichlet(np.ones(size), 2).T)
    known = {language_id.pieces(model).id_to_piece(i): np.exp(log_probability[i]) for i in range(size)
             if not (language_id.pieces(model).is_byte(i) or language_id.pieces(model).is_control(i) or language_id.pieces(model).is_unknown(i))}

    def total(text):
        if not text:
            return np.ones(2)
        found = sum((known[text[:n]] * total(text[n:]) for n in range(1, min(len(text), language_id.LONGEST) + 1) if text[:n] in known), np.zeros(2))
        return found + language_id.UNKNOWN * total(text[1:])

    words = ["a", "there", "Übung", "中x", "being"]
    assert np.allclose(language_id.Scorer(model, log_probability).forward(words), [np.log(total("▁" + w)) for w in words])


def test_languages_of_odd_texts(spark):
    model = language_id.default_model_file()
    docs = documents(spark, [*ODD_TEXTS, "12 34 !!", "über die grüne brücke " * 9] * 3, langs={13: "de", 27: "de", 41: None})
    langs, log_probability = language_id.learn(docs, model)
    rows = {r.doc_id: r for r in language_id.identify(docs, langs, log_probability, model).collect()}
    assert langs == ["de", "en"] and [rows[i].lang_pred for i in (1, 2, 3, 13, 14, 42, 5)] == ["und"] * 4 + ["de", "de", "en"]
    assert language_id.learn(docs.limit(0), model)[0] == []
    assert {r.lang_pred for r in language_id.identify(docs, [], np.zeros((0, 0)), model).collect()} == {"und"}
    kept = language_id.drop_unknown_language(docs, model)
    assert kept.columns == docs.columns and not {1, 2, 3, 13} & {r.doc_id for r in kept.collect()}


def test_texts_in_unlearned_languages_are_dropped(spark):
    # Made-up sentences in languages that no document of the table is labelled with.
    foreign = ["Wczoraj wieczorem poszliśmy na długi spacer wzdłuż rzeki. Potem wróciliśmy do domu i zjedliśmy kolację.",
               "Eilen illalla kävelimme pitkään joen rannalla. Sitten palasimme kotiin ja söimme lämpimän illallisen.",
               "Вчера вечером мы долго гуляли вдоль реки. Потом мы вернулись домой и съели тёплый ужин.",
               "昨天晚上我们沿着河边散步了很久。然后我们回到家里吃了一顿热饭。", "xqzv kjwpt bnmgh qwrtz plkjh vcxzb"]
    docs = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(foreign)], docs.schema)
    kept = {r.doc_id for r in language_id.drop_unknown_language(docs.union(added), language_id.default_model_file()).collect()}
    named = {r.doc_id for r in docs.collect() if r.lang and any(map(str.isalpha, r.text or ""))}
    assert not {i for i in kept if i is not None and i < 0} and len(named - kept) <= 0.002 * len(named)
