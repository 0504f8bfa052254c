"""Shards, mixes, packed sequences, archives and nearest vectors."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm import mixing, nearest, packing, sharding, warc
from crashlens.llm.common import new_folder


def test_new_shard_takes_rows_only_into_itself(spark, docs, no_docs):
    placed = sharding.assign_shards(docs, "doc_id", [1.0, 2.0, 1.0]).withColumn(
        "grown", sharding.rendezvous_shard(F.col("doc_id"), [1.0, 2.0, 1.0, 1.0])).collect()
    assert {r["grown"] for r in placed if r["grown"] != r["shard"]} == {3}
    for shard in range(3):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(no_docs, "doc_id", [1.0]).count() == 0


def test_shard_shares_follow_the_weights(spark):
    counts = spark.range(20_000).groupBy(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0, 0.0]).alias("s")).count().collect()
    assert {r["s"]: r["count"] for r in counts} == {0: pytest.approx(5000, rel=0.05), 1: pytest.approx(15_000, rel=0.05)}


def test_shares_stop_at_the_cap_and_pass_the_rest_on():
    shares = mixing.capped_shares({"a": 10, "b": 100, "c": 90, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 200, 3)
    assert shares == pytest.approx({"a": 30, "b": 340 / 3, "c": 170 / 3, "d": 0})


def test_sources_come_near_their_targets(spark):
    chance = random.Random(1)
    rows = [(i, chance.choice(["a", "a", "b", "c", None]), chance.randint(0, 400)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, source string, words long")
    mixed = mixing.mix_sources(docs, "source", "words", "id").collect()
    assert sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(5), "source", "words", "id").collect())
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["copies"] * r["words"] for r in own) == pytest.approx(own[0]["target"], abs=400)
        assert max(r["copies"] for r in own) <= 3


def test_tokens_equal_those_of_the_tokenizer():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own, chance = packing.Tokenizer(packing.read_vocabulary()), random.Random(3)
    for _ in range(5000):
        text = "".join(chance.choices("ab cd  \n\t\x0b\x1c\x85 　'sé1٣.,!日​ ", k=chance.randint(0, 12)))
        assert np.frombuffer(own.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_pieces_cover_documents_and_sequences(spark, docs, texts, no_docs):
    vocabulary = packing.read_vocabulary()
    pieces = packing.pack_pieces(packing.token_pieces(docs, "doc_id", "text", vocabulary, with_ids=True)).collect()
    tokenizer, by_doc, by_sequence = packing.Tokenizer(vocabulary), {}, {}
    for r in pieces:
        by_doc.setdefault(r["key"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
    for i, (text, *_) in texts.items():
        ids = [x for r in sorted(by_doc[i], key=lambda r: r["start"]) for x in r["ids"]]
        assert ids == [*np.frombuffer(tokenizer.ids(text or ""), "<u4"), packing.END_ID]
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_docs).count() == 0


def test_plan_packs_every_piece():
    counts = {1: 40, 7: 13, 33: 20, 64: 9, 65: 5, 128: 2}
    plan = packing.plan_patterns(counts, 128)
    assert all(sum(s * n for s, n in pattern.items()) <= 128 for _, pattern in plan)
    assert {s: sum(uses * pattern.get(s, 0) for uses, pattern in plan) for s in counts} == counts
    assert sum(uses for uses, _ in plan) <= -(-sum(s * n for s, n in counts.items()) // 128) + 2


def test_archives_return_every_payload_and_are_the_same_again(spark):
    long = "<p>é</p>" * 500  # made-up pages
    rows = [(i, f"http://x.example/{i}?a=b c", f"<p>{i}</p>" * i) for i in range(60)]
    rows += [(70, None, long), (71, "http://x.example/\r\nX: 1", long), (72, "u", long), (73, "u", None), (74, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    digests = []
    for parts in (2, 5):
        out = new_folder(spark, "archives")
        manifest = warc.write_archives(pages.repartition(parts), out, "page_id", "url", "html", shard_bytes=20_000, roll_bytes=1500)
        found = {int(r["key"]): r for r in warc.read_archives(manifest, out, with_payload=True).collect()}
        digests.append(sorted(tuple(r) for r in manifest.collect()))
        for i, _, html in rows:
            payload = (html or "").encode()
            revisit = i in (70, 71)
            assert found[i]["record_type"] == ("revisit" if revisit else "response")
            assert found[i]["refers_to"] == ("72" if revisit else None)
            assert bytes(found[i]["payload"]) == (b"" if revisit else payload)
            assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert digests[0] == digests[1] and len(digests[0]) > 3


def test_nearest_vectors_against_brute_force(spark):
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(900, 12)) * chance.uniform(0.5, 2, (900, 1))
    vectors[100:400] = vectors[100]  # one vector holds a third of all rows
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [1.0] * 11 + [None])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0"), "vec_id", "embedding", k=10).collect()
    answers = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        answers.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for i in range(0, 900, 20):
        scores = (vectors * vectors[i]).sum(1)
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(900), -scores))[:10]) & set(answers[i]))
    assert set(answers) == set(range(0, 900, 20)) and hits >= 0.95 * 450
