"""Pack tokenised documents into sequences of one length by column generation.

Documents longer than a sequence are cut; their full pieces fill sequences of
their own. The pieces left are a cutting-stock problem: how often to use each
pattern of lengths that fits a sequence, so that the fewest sequences hold all.
Only the histogram of lengths matters for that, so the driver solves a linear
program over it: a knapsack over the current prices of the lengths finds the
pattern most worth adding, until none is. Whole uses of each pattern are then
dealt to the pieces by their rank among those of their length. What rounding
leaves over is packed largest first.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.common import hashed_blocks, running_total, settle, table

SEQUENCE_TOKENS = 1024
#: Lengths are planned in steps of so many tokens.
STEP = 8
#: A pattern must be worth so much more than a sequence; the plan is as near to the best one.
GAIN = 1e-3
#: The id behind every document.
END_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: No token spans a space before something that is not white space.
_BEFORE_WORD = re.compile(r" (?=\S)")
_CACHED_WORDS = 400_000
FEW_ROWS = 500


class Tokenizer:
    """Token ids of texts as little-endian 32-bit numbers; words met before are not split again."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        first, *words = _BEFORE_WORD.split(text)
        known = self.words
        try:
            return self._encode(first) + b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > _CACHED_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self._encode(" " + w)
            return self._encode(first) + b"".join([known[w] for w in words])


def token_pieces(docs: DataFrame, key: str, text: str, vocabulary: bytes, with_ids: bool = False) -> DataFrame:
    """The tokens of each text and the end id, cut into pieces of a sequence's length and a rest.

    Returns ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked for, the ``ids``. A
    null text counts as empty: it has the end id only. ``key`` is a whole number.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)
    fields = [(name, pa.int64()) for name in ("key", "start", "length", "ids_crc32", "doc_tokens")]
    form = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(sent.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, FEW_ROWS):  # only so many texts are held as Python strings
                part, rows = batch.slice(first, FEW_ROWS), []
                for row_key, row_text in zip(part.column("key").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = tokenizer.ids(row_text or "") + end
                    for start in range(0, len(ids), 4 * SEQUENCE_TOKENS):
                        piece = ids[start: start + 4 * SEQUENCE_TOKENS]
                        row = (row_key, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                        rows.append(row + (np.frombuffer(piece, "<u4").astype(np.int32),) if with_ids else row)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), form, strict=True)], schema=form)

    schema = "key long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(cut, schema)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of sizes that fits ``room`` and is worth most: an unbounded knapsack."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        worth[space] = worth[space - 1]
        fits = np.searchsorted(sizes, space, "right")
        if fits:
            values = worth[space - sizes[:fits]] + prices[:fits]
            best = int(values.argmax())
            if values[best] > worth[space] + 1e-12:
                worth[space], last[space] = values[best], best
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return worth[room], pattern


def plan_patterns(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """``(uses, pattern)`` such that all pieces are packed; a pattern is how many of each size it takes.

    ``counts`` has the number of pieces of each size from 1 to ``room``.
    """
    counts = {size: n for size, n in sorted(counts.items()) if n > 0}
    if not counts:
        return []
    sizes, need = np.array(list(counts)), np.array(list(counts.values()), float)
    need *= 1 + 1e-3 * np.random.default_rng(1).random(len(need))  # no ties, over which the program could turn in circles
    basis = np.diag((room // sizes).astype(float))
    inverse, uses = np.diag(1 / np.diag(basis)), need / np.diag(basis)
    for step in range(30 * len(sizes)):
        value, pattern = _best_pattern(sizes, inverse.sum(0), room)
        if value <= 1 + GAIN:
            break
        change = inverse @ pattern
        limits = np.where(change > 1e-6, uses / np.where(change > 1e-6, change, 1), np.inf)
        out = int(limits.argmin())
        basis[:, out] = pattern
        uses = np.maximum(uses - limits[out] * change, 0)
        uses[out] = limits[out]
        if step % 50 == 49:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
    plan, left = [], dict(counts)
    for i in range(len(sizes)):
        pattern = {int(s): int(n) for s, n in zip(sizes, basis[:, i], strict=True) if n > 0}
        whole = min([int(uses[i] + 1e-2), *(left[s] // n for s, n in pattern.items())])
        if whole:
            plan.append((whole, pattern))
            for s, n in pattern.items():
                left[s] -= whole * n
    while rest := sorted((s for s, n in left.items() if n), reverse=True):
        space, pattern = room, {}
        for s in rest:
            if n := min(left[s], space // s):
                pattern[s], space = n, space - n * s
        whole = min(left[s] // n for s, n in pattern.items())
        plan.append((whole, pattern))
        for s, n in pattern.items():
            left[s] -= whole * n
    return plan


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the tokens before the piece in its sequence, to :func:`token_pieces`.

    The driver sees how many pieces there are of each length. ``pieces`` is read twice.
    """
    room = SEQUENCE_TOKENS // STEP
    sized = pieces.withColumn("size", F.ceil(F.col("length") / STEP).cast("int"))
    counts = {r["size"]: r["count"] for r in sized.groupBy("size").count().collect()}
    first, dealt, taken = 0, {}, dict.fromkeys(counts, 0)
    for uses, pattern in plan_patterns(counts, room):
        for size, n in pattern.items():
            dealt.setdefault(size, []).append((taken[size], n, first))
            taken[size] += uses * n
        first += uses
    deals = {size: np.array(rows) for size, rows in dealt.items()}

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        result = pd.Series(0, index=size.index)
        for own, ranks in rank.groupby(size):
            start, n, sequence = deals[own][np.searchsorted(deals[own][:, 0], ranks, "right") - 1].T
            result[ranks.index] = sequence + (ranks - start) // n
        return result

    order = [F.col(c) for c in ("length", "key", "start", "ids_crc32")]
    ranked = running_total(sized, ["size"], order, F.lit(1), "rank", hashed_blocks(F.col("key"), sum(counts.values())))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.withColumn("sequence_id", sequence_of("size", "rank"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .drop("size", "rank")
    )


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, or in that named by the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    pieces = settle(token_pieces(docs, "doc_id", "text", read_vocabulary()))
    return pack_pieces(pieces).withColumnRenamed("key", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"))
