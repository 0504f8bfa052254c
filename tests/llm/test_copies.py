"""Exact copies and groups of similar texts, against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from crashlens.llm import exact_dedup, jaccard_join
from crashlens.llm.common import new_folder, settle


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_one_document_of_each_text_stays(spark, docs, texts):
    groups = defaultdict(list)
    for i, (text, *_) in texts.items():
        groups[_plain(text)].append((-len(text or ""), i))
    index = exact_dedup.open_index(spark, new_folder(spark, "digests"))
    for row in exact_dedup.judged_documents(docs, index).collect():
        group = groups[_plain(texts[row["key"]][0])]
        assert (row["keep_id"], row["group_size"]) == (min(group)[1], len(group))
        assert row["kept"] == (row["key"] == min(group)[1])
        assert bytes(row["digest"]) == hashlib.sha256(_plain(texts[row["key"]][0]).encode()).digest()


def test_later_batches_lose_to_earlier_ones(spark, docs, texts):
    index = exact_dedup.open_index(spark, new_folder(spark, "digests"))
    first = exact_dedup.without_copies(docs.where("doc_id != 7"), index)
    assert first.columns == docs.columns
    assert first.where("doc_id = 206").count() == 1
    again = exact_dedup.without_copies(docs, index)  # as after a run that failed: the same ones stay
    assert {r["doc_id"] for r in again.collect()} == {r["doc_id"] for r in first.collect()}


def test_repeated_rows_and_null_keys_leave_one(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "ab"), (None, None), (2, "")]
    index = exact_dedup.open_index(spark, new_folder(spark, "digests"))
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string"), index).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2]


def _sets(texts, width):
    for i, (text, *_) in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[j: j + width]) for j in range(len(words) - width + 1)}
        yield i, runs or ({tuple(words)} if words else set())


def test_groups_equal_those_of_all_pairs(docs, texts):
    for width, percent in ((4, 85), (5, 80)):
        sets = dict(_sets(texts, width))
        group = {i: i for i in sets}
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = {k: new if g == old else g for k, g in group.items()}
        found = jaccard_join.similar_groups(docs, "doc_id", "text", width, percent).collect()
        assert {r["key"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_empty_table_has_no_groups(no_docs):
    assert jaccard_join.similar_groups(no_docs, "doc_id", "text").count() == 0


def test_index_stays_in_place(spark, docs):
    index = exact_dedup.open_index(spark, new_folder(spark, "digests"))
    exact_dedup.judged_documents(docs, index).count()
    names = ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ("200", "-1"), strict=True):
            spark.conf.set(name, value)
        groups = settle(docs.select(F.unhex(exact_dedup.text_digest("text")).alias("digest")).groupBy("digest").count())
        for how in ("left_anti", "inner"):
            plan = exact_dedup.beside_index(groups, index, how)._jdf.queryExecution().executedPlan().toString().splitlines()
            scan = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
            above, depth = [], len(plan[scan])
            for line in reversed(plan[: scan + 1]):  # from the scan up to the join
                indent = re.search(r"[A-Z]", line).start()
                if indent < depth:
                    above.append(line)
                    depth = indent
                if "SortMergeJoin" in line:
                    break
            assert "SortMergeJoin" in above[-1] and not any("Exchange" in line for line in above)
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)
