"""How the words of each source differ from those of the other sources of its language.

A task folds whole documents into hash stripes: for each term, in how many
documents it is and how often each source uses it. Full stripes are spilled, and
equal terms are merged by key. A merged stripe holds one number for each source,
so a few thousand stripes at a time give their share of every divergence.

Shares are whole numbers of thousand-millionths, and all arithmetic is exact for
languages of up to 2.8e14 words. Every pair of sources of a language is compared,
so the result grows with the square of their number.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.common import settle, table

#: A task spills its stripes once they hold so many numbers.
SPILL_COUNTS = 1_500_000
#: Merged stripes are evaluated in blocks of about so many terms.
BLOCK_TERMS = 2048
#: Terms are runs of ASCII letters, in lower case, and of all other characters above ASCII.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_SCHEMA = "lang string, source string, term string, docs long, n long"


def _spilled(stripes: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (docs, counts) in stripes.items():
        size = len(counts)
        yield pa.record_batch({
            "lang": pa.array([lang] * size, pa.string()),
            "source": pa.array([source] * size, pa.string()),
            "term": pa.array(list(counts), pa.binary()).view(pa.string()),
            "docs": np.fromiter(map(docs.__getitem__, counts), np.int64, size),
            "n": np.fromiter(counts.values(), np.int64, size),
        })


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences by language, source and term; a row without term counts a source's documents."""
    stripes, seen = defaultdict(lambda: (Counter(), Counter())), Counter()
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True):
            seen[lang, source] += 1
            terms = text.as_py().translate(_TERM_BYTES).split()
            if terms:
                docs, counts = stripes[lang, source]
                counts.update(terms)
                docs.update(set(terms))
        if sum(len(counts) for _, counts in stripes.values()) > SPILL_COUNTS:
            yield from _spilled(stripes)
            stripes.clear()
    yield from _spilled(stripes)
    yield pa.record_batch({
        "lang": pa.array([lang for lang, _ in seen], pa.string()), "source": pa.array([source for _, source in seen], pa.string()),
        "term": pa.nulls(len(seen), pa.string()), "docs": np.fromiter(seen.values(), np.int64, len(seen)),
        "n": np.zeros(len(seen), np.int64),
    })


def term_stripes(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang, term, counts`` with an array of ``source, n`` for each term that enough documents of a language hold.

    A row with a null term lists all sources of a language.
    """
    given = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    pieces = given.mapInArrow(_fold, _SCHEMA).repartition("lang", "term")
    merged = pieces.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    stripes = merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return stripes.where(F.col("term").isNull() | (F.col("docs") >= least_documents)).drop("docs")


def _shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / (total + terms))``, in two steps that do not overflow."""
    whole = total + terms
    first, rest = np.divmod((counts + 1) * 31_250, whole)
    return 1 + first * 32_000 + rest * 32_000 // whole


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Language, sources, terms, counts by source and term, totals and number of all terms, block by block."""
    for batch in batches:
        for row in range(batch.num_rows):
            lang, groups, stripes, terms = (batch.column(c)[row] for c in ("lang", "groups", "stripes", "terms"))
            names, totals = groups.values.field("source"), groups.values.field("total").to_numpy()
            if not stripes.is_valid:
                yield lang.as_py(), names, pa.array([], pa.string()), np.zeros((len(names), 0), np.int64), totals, 0
                continue
            words, cells = stripes.values.field("term"), stripes.values.field("counts")
            counts = np.zeros((len(names), len(words)), np.int64)
            flat = cells.flatten()
            source = pc.index_in(flat.field("source"), value_set=names).to_numpy()
            counts[source, np.repeat(np.arange(len(words)), cells.value_lengths().to_numpy())] = flat.field("n").to_numpy()
            yield lang.as_py(), names, words, counts, totals, terms.as_py()


def _result(lang: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.array([lang] * len(value), pa.string()), "source": source, "item": item, "value": value})


def _between_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, names, _, counts, totals, terms in _blocks(batches):
        p = _shares(counts, totals[:, None], terms)
        every = np.arange(len(names))
        for own in every:
            others = every[every != own]
            value = _divergence(p[own], p[others]).sum(1)
            yield _result(lang, names.take(pa.array(np.full(len(others), own))), names.take(pa.array(others)), value)


def _from_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, names, words, counts, totals, terms in _blocks(batches):
        p = _shares(counts, totals[:, None], terms)
        q = _shares(counts.sum(0), totals.sum(), terms)
        source, term = np.nonzero((counts > 0) & (p > q))
        yield _result(lang, names.take(pa.array(source)), words.take(pa.array(term)), _divergence(p[source, term], q[term]))


def audit_sources(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergences of every source of every language: ``lang, source, part, item, value, rank``.

    ``docs`` has the columns text, lang and source; null counts as empty, and
    other columns do not matter. A language's terms are those in at least
    ``least_documents`` of its documents. A source's share of a term is
    ``p = 1 + floor(10**9 * (count + 1) / (words + terms))``.

    - Part ``pair`` compares the source with each other one of its language: the sum
      of ``floor((p - q)**2 / q)`` over all terms, 0 if there are none.
    - Part ``term`` lists up to ``top_terms`` terms that the source uses more than
      its language does, with their divergence from the language.

    Ranks start at 1 with the largest value; ties go by item. Repeated rows count
    each time. An empty table gives no rows.
    """
    stripes = settle(term_stripes(docs, least_documents))
    kept = stripes.where("term is not null")
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stripes.where("term is null").select("lang", F.explode("counts.source").alias("source")).join(totals, ["lang", "source"], "left")
    groups = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups"))
    blocks = max(1, -(-kept.count() // BLOCK_TERMS))
    dealt = kept.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    dealt = dealt.agg(F.collect_list(F.struct("term", "counts")).alias("stripes"))
    ready = groups.join(kept.groupBy("lang").agg(F.count("term").alias("terms")), "lang", "left").join(dealt, "lang", "left")

    schema, group = "lang string, source string, item string, value long", ["lang", "source"]
    pairs = ready.mapInArrow(_between_sources, schema).groupBy(*group, "item").agg(F.sum("value").alias("value"))
    terms = ready.mapInArrow(_from_language, schema)
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item"))
    pairs = pairs.select("*", rank.alias("rank"), F.lit("pair").alias("part"))
    terms = terms.select("*", rank.alias("rank")).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ in their words; see :func:`audit_sources`."""
    return audit_sources(table(spark, folder, "documents"))
