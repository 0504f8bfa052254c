"""Language identification, language-model scores and personal data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import language_id, language_model, personal_data
from crashlens.llm.byte_grams import Lookup, byte_grams
from crashlens.llm.common import table


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language_id.document_languages(spark, folder).join(table(spark, folder, "documents"), "doc_id")
    held_out = found.where("held_out and lang is not null")
    assert held_out.where("lang = lang_pred").count() > 0.97 * held_out.count()


def test_texts_without_letters_have_no_language(docs):
    found = language_id.predict_language(docs, "text", language_id.training_model(docs))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert {i for i, (lang, _) in found.items() if lang == "und"} == {202, 203, 204, 205}
    assert all(0 <= score <= 1 for _, score in found.values())


def test_nothing_learnt_nothing_predicted(docs, no_docs):
    model = language_id.training_model(no_docs)
    assert {r["lang_pred"] for r in language_id.predict_language(docs, "text", model).collect()} == {"und"}


@pytest.mark.parametrize(("text", "known"), [("½", False), ("²", False), ("Ⅷ ①", False), ("42 _", False), (None, False), ("7 ß", True), ("語", True)])
def test_only_letters_have_a_language(text, known):
    model = language_id.LanguageModel({"en": ["the one and only"], "de": ["das eine und andere"]})
    ((lang, _),) = model.predict([text], Lookup(model.grams))
    assert (lang != "und") == known


def test_languages_are_learnt_from_whole_texts(spark):
    # Made-up languages that differ only late in long texts.
    rows = [(i, "same start " * 2000 + word * 2000, word[:2]) for i, word in enumerate(["bado keli ", "zumi rofa "] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, "text", "lang", F.xxhash64("doc_id"))
    found = model.predict(["bado keli", "zumi rofa"], Lookup(model.grams))
    assert [lang for lang, _ in found] == ["ba", "zu"]


def test_unigram_scores_and_counts(docs, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [""] for i, (t, *_) in texts.items()}
    counts = Counter(w for i, own in words.items() if i % 3 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, "doc_id", "text", F.col("doc_id") % 3 != 0).collect():
        own = words[r["key"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["score"] < 0


def test_byte_model_is_a_distribution_and_rare_keys_are_joined(spark, docs, monkeypatch):
    grams, _ = byte_grams([b"abracadabra", b"abrac"], language_model.DEPTH)
    keys, n = np.unique(grams, return_counts=True)
    for context in (int(keys[3]) >> 8, 0x7A7A7A7A):
        every = [((context << 8) | byte, 0) for byte in range(256) if (context << 8) | byte not in keys]
        rows = [(int(k), int(c)) for k, c in zip(keys, n, strict=True)] + every
        values = language_model.gram_values(spark.createDataFrame(rows, "key long, n long")).collect()
        assert sum(10 ** r["value"] for r in values if r["key"] >> 8 == context) == pytest.approx(1)
    learns = F.col("doc_id") % 3 != 0
    whole = {r["key"]: r["score"] for r in language_model.score_texts(docs, "doc_id", "text", learns).collect()}
    monkeypatch.setattr(language_model, "COMMON_KEYS", 60)
    for r in language_model.score_texts(docs, "doc_id", "text", learns).collect():
        assert r["score"] == pytest.approx(whole[r["key"]])


def test_lookup_finds_exactly_the_listed_keys():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 50_000).astype(np.uint64))
    found = Lookup(keys[::2]).find(keys)
    assert (keys[::2][found[::2]] == keys[::2]).all() and (found[1::2] == -1).all()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, span):
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_certain_spans_equal_plain_patterns():
    chance = random.Random(6)  # made-up strings of the signs that the patterns use
    for _ in range(20_000):
        text = "".join(chance.choices("a1@.+- (9é0_5", k=chance.randint(0, 30)))
        plain = [(m.start(), m.end(), k) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])]
        assert personal_data.certain_spans(text) == sorted(plain, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


def test_loose_forms_are_added_and_plain_text_is_left_alone(spark, data_root):
    # Made-up personal data.
    rows = [(1, "call (426) 555-4264 now"), (2, "no data in 17 words of 2024"), (3, None), (4, "a.b@c.de " * 3000)]
    judge = personal_data.train_judge(table(spark, f"{data_root}/sf0.01", "documents"), "text")
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "text", judge)
    found = {r["doc_id"]: r["personal_data"] for r in found.collect()}
    assert [(s["kind"], s["start"], s["end"], s["certain"]) for s in found[1]] == [("phone", 5, 19, False)]
    assert found[2] == found[3] == [] and len(found[4]) == 3000


def test_rare_personal_data_is_learnt_from_wherever_it_stands(spark):
    # Made-up personal data: one number late in one of 3000 texts.
    late = F.concat(F.repeat(F.lit("some words "), 3000), F.lit("call +1 (426) 555-4264 now"))
    clean = F.concat(F.lit("item "), F.col("id"), F.lit(" of 17 on page 2024"))
    docs = spark.range(3000).withColumn("text", F.when(F.col("id") == 1234, late).otherwise(clean))
    judge = personal_data.train_judge(docs, "text")
    assert judge.added("call (426) 555-4265 now", []) == [(5, 19, "phone")]
    assert judge.added("item 5 of 17 on page 2024", []) == []


def test_every_text_and_span_is_learnt_from(spark, monkeypatch):
    # Made-up personal data: 70 addresses in each text.
    docs = spark.range(5000).select(F.repeat(F.lit("a.b@c.de or item 17, "), 70).alias("text"))
    learnt = []
    monkeypatch.setattr(personal_data, "SpanJudge", lambda known, counts=None: learnt.extend(zip(known, counts or [1] * len(known), strict=True)))
    personal_data.train_judge(docs, "text")
    assert sum(n for (kind, _), n in learnt if kind == "email") == 5000 * 70
    assert len(learnt) < 20


@pytest.mark.parametrize(("before", "group"), [
    ("telephone: ", 1), ("e-mail ", 2), ("api_key = ", 3), ("hotel ", None), ("a@mail3.example.com or ", None), ("at phone.example.com ", None),
])
def test_cues_are_whole_words_outside_addresses(before, group):
    found = personal_data._CUES.search(before)
    assert (found and found.lastindex) == group


def test_loose_forms_of_every_kind_are_added():
    # Made-up personal data.
    known = "mail a.b7@mail3.example.com or +1 (426) 555-4264 about 4111111111111111 at 97.51.17.173"
    plain = "item 17 of 2024, version 4.0. and 9807915762804491 with 04dbebab91ab85687d33"
    judge = personal_data.SpanJudge(20 * (personal_data.examples(known) + personal_data.examples(plain)))
    for kind, span in {
        ("phone", "020 7946 0958"), ("phone", "06 12 34 56 78"), ("phone", "(426) 555-4264"), ("card", "4111.1111.1111.1111"),
        ("email", "name at host dot org"), ("email", "name (at) host.org"), ("ip", "2001:db8::8a2e:370:7334"),
    }:
        assert judge.added(f"see {span}, please", []) == [(4, 4 + len(span), kind)]
    for text in ("on 2024-01-15 we met at noon", "from 1990 - 1995", "1 2 3 4 5 6 7 8 9", "meet at example.com at 12:30:45"):
        assert judge.added(text, []) == []
