"""Score texts with a context-tree-weighted byte model and a unigram word model.

Context-tree weighting codes each byte as eight binary decisions. Each decision
has a Krichevsky-Trofimov estimate for each context of 0 to 4 bytes before it,
and these are mixed by how well each depth has coded the training texts so far.
Over a finished collection the estimates need only counts, so the tree is built
from a table of byte 5-grams, in parts that share their last two context bytes.
Below a context that training never met, its longest known ending decides.

Values of common words and 5-grams go to every task in a list of bounded size;
the rare rest is looked up by a join, so neither vocabulary has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.byte_grams import Lookup, byte_grams, chunks, tally
from crashlens.llm.common import settle, table
from crashlens.llm.language_id import held_out
from crashlens.llm.shingles import word_hashes

DEPTH = 4
WORD, GRAM, TEXT, COUNTS = 0, 1, 2, 3
#: The word that ends every text.
END = np.uint64(1)
#: At most so many words, and so many 5-grams, go to every task.
COMMON_KEYS = 1 << 20
#: A task adds up so many distinct keys before it hands them on.
HELD_KEYS = 1 << 22
PART_GRAMS = 100_000
_U = np.uint64


def _words_with_end(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts and an end for each, with the number of the text of each."""
    owners, words = word_hashes(texts)
    return np.append(words, np.full(len(texts), END)), np.append(owners, np.arange(len(texts)))


def _lowered(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[int, tuple] = {}

    def rows(kind: int) -> pd.DataFrame:
        keys, amounts = held.pop(kind)
        return pd.DataFrame({"kind": kind, "key": keys.view(np.int64), "n": amounts[:, 0], "seen": amounts[:, 1]})

    for batch in batches:
        for learns, texts in batch.groupby("learns")["text"]:
            texts = _lowered(texts)
            for part in chunks(texts):
                for kind, found in ((WORD, _words_with_end(texts[part])[0]), (GRAM, byte_grams(texts[part], DEPTH)[0])):
                    keys, n = tally(found)
                    amounts = np.stack([n * bool(learns), n], 1)
                    if kind in held:
                        keys, amounts = tally(np.append(held[kind][0], keys), np.concatenate((held[kind][1], amounts)))
                    held[kind] = keys, amounts
                    if len(keys) > HELD_KEYS:
                        yield rows(kind)
    for kind in list(held):
        yield rows(kind)


def count_keys(texts: DataFrame) -> DataFrame:
    """``kind, key, n, seen``: how often each word and 5-gram occurs in texts that teach, and in all.

    ``texts`` has columns ``text`` and ``learns``.
    """
    counted = texts.mapInPandas(_count, "kind int, key long, n long, seen long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series seven steps up."""
    low = np.ones_like(x)
    for i in range(7):
        low = low * (x + i)
    z = x + 7
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series - np.log(low)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of a run of decisions, whatever their order."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Nodes:
    """The decisions at one depth: key (context and bits so far), counts, and the mix of this and deeper contexts."""

    def __init__(self, keys: np.ndarray, amounts: np.ndarray, deepest: bool):
        self.keys, self.zeros, self.ones = keys, amounts[:, 0], amounts[:, 1]
        own = _estimate(self.zeros, self.ones)
        self.mixed = own if deepest else np.logaddexp(own, amounts[:, 2]) - np.log(2)
        #: The share of this depth's own estimate in the mix.
        self.own = np.ones(len(keys)) if deepest else np.exp(own - np.log(2) - self.mixed)

    def above(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and amounts of the nodes at ``depth``, one less than these."""
        return tally(self.keys & _U((1 << 8 * (depth + 1)) - 1), np.stack([self.zeros, self.ones, self.mixed], 1))


def _decisions(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of a byte's eight bits: the keys of its nodes at full depth, and the bits."""
    byte = grams & _U(255)
    for i in range(8):
        yield (grams & ~_U(255)) | _U(1 << i) | (byte >> _U(8 - i)), (byte >> _U(7 - i)) & _U(1)


def _deep_nodes(grams: np.ndarray, n: np.ndarray) -> list[Nodes]:
    """The nodes from full depth up to depth 2 for 5-grams that occur ``n`` times."""
    grams, n = grams[n > 0], n[n > 0].astype(float)
    keys, bits = (np.concatenate(x) for x in zip(*_decisions(grams), strict=True))
    n = np.tile(n, 8)
    levels = [Nodes(*tally(keys, np.stack([n * (bits == 0), n * (bits == 1)], 1)), deepest=True)]
    for depth in range(DEPTH - 1, 1, -1):
        levels.append(Nodes(*levels[-1].above(depth), deepest=False))
    return levels


def _log10_probabilities(grams: np.ndarray, levels: list[Nodes]) -> np.ndarray:
    """Logarithm of the chance of each gram's last byte; ``levels`` run from depth 0 to full depth."""
    total = np.zeros(len(grams))
    for keys, bits in _decisions(grams):
        chance, left, last = np.zeros(len(grams)), np.ones(len(grams)), np.full(len(grams), 0.5)
        for depth, nodes in enumerate(levels):
            if not len(nodes.keys):
                continue
            own = keys & _U((1 << 8 * (depth + 1)) - 1)
            at = np.minimum(np.searchsorted(nodes.keys, own), len(nodes.keys) - 1)
            known = nodes.keys[at] == own
            count = np.where(bits == 1, nodes.ones[at], nodes.zeros[at])
            last = np.where(known, (count + 0.5) / (nodes.zeros[at] + nodes.ones[at] + 1), last)
            share = np.where(known, nodes.own[at], 1.0)
            chance += left * share * last
            left *= 1 - share
        total += np.log10(chance + left * last)
    return total


def gram_values(grams: DataFrame) -> DataFrame:
    """``key, value``: log10 of the chance of the last byte of each 5-gram of a ``key, n`` table after the others.

    The driver holds the nodes of depths 0 and 1, which are 65,280 at most.
    """
    parts = max(1, grams.count() // PART_GRAMS)
    ending = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    grouped = grams.select("key", "n", F.pmod(F.xxhash64(ending), F.lit(parts)).alias("part")).groupBy("part")

    def upper(part: pd.DataFrame) -> pd.DataFrame:
        keys, amounts = _deep_nodes(part["key"].to_numpy().view(_U), part["n"].to_numpy())[-1].above(1)
        return pd.DataFrame({"key": keys.view(np.int64), "zeros": amounts[:, 0], "ones": amounts[:, 1], "mixed": amounts[:, 2]})

    top = grouped.applyInPandas(upper, "key long, zeros double, ones double, mixed double")
    top = top.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "mixed")]).orderBy("key").toArrow().to_pandas()
    second = Nodes(top["key"].to_numpy().astype(_U), top[["zeros", "ones", "mixed"]].to_numpy(), deepest=False)
    first = Nodes(*second.above(0), deepest=False)

    def values(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["key"].to_numpy().view(_U)
        levels = [first, second, *reversed(_deep_nodes(keys, part["n"].to_numpy()))]
        return pd.DataFrame({"key": part["key"], "value": _log10_probabilities(keys, levels)})

    return grouped.applyInPandas(values, "key long, value double")


def _common(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The most frequent rows of a table with ``seen``, ``COMMON_KEYS`` at most, and the others."""
    level = F.floor(F.log2("seen") * 8)
    least, room = 1 << 10, COMMON_KEYS
    for found, n in sorted(values.groupBy(level.alias("level")).count().collect(), reverse=True):
        if n > room:
            break
        least, room = found, room - n
    return values.where(level >= least), values.where(level < least)


def score_texts(docs: DataFrame, key: str, text: str, learns: Column) -> DataFrame:
    """Score every whole text with models learnt from the rows where ``learns`` holds.

    Returns a row for each row of ``docs``: ``key``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``. Words are what lies between
    ASCII white space, A-Z lowered, and one end for each text. ``base_score`` is
    the unigram model's log10 probability of the words, ``score`` the byte
    model's of the lowered text and its end. A null text counts as empty. With
    nothing to learn from, every byte and word is as likely as any other.
    """
    spark = docs.sparkSession
    source = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"),
        F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"),
    )
    counts = settle(count_keys(source.select("text", "learns")))
    words, grams = counts.where(F.col("kind") == WORD), counts.where(F.col("kind") == GRAM)
    tokens, kinds = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = tokens + 0.1 * (kinds + 1)
    word_values = words.select("key", F.log10((F.col("n") + 0.1) / F.lit(scale)).alias("value"), (F.col("n") > 0).alias("known"), "seen")
    seen = settle(gram_values(grams.select("key", "n")).join(grams.select("key", "seen"), "key"))
    common_words, rare_words = _common(word_values)
    common_grams, rare_grams = _common(seen)
    sent = []
    for rows in (common_words.select("key", "value", "known"), common_grams.select("key", "value")):
        rows = rows.toArrow()
        sent.append((rows["key"].to_numpy().view(_U), *[rows[c].to_numpy().astype(float) for c in rows.column_names[1:]]))
    lists = spark.sparkContext.broadcast(sent)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (word_keys, word_value, word_known), (gram_keys, gram_value) = lists.value
        word_list, gram_list = Lookup(word_keys), Lookup(gram_keys)
        word_value, word_known, gram_value = (np.append(v, 0.0) for v in (word_value, word_known, gram_value))
        for batch in batches:
            texts = _lowered(batch["text"])
            for part in chunks(texts):
                rows, n = batch["row"].to_numpy()[part], part.stop - part.start
                found, owners = _words_with_end(texts[part])
                at = word_list.find(found)
                base = np.bincount(owners, word_value[at], n)
                known = np.bincount(owners, word_known[at], n)
                yield pd.DataFrame({"row": rows, "kind": COUNTS, "key": rows, "a": np.bincount(owners, minlength=n), "b": known})
                yield pd.DataFrame({"row": rows[owners[at < 0]], "kind": WORD, "key": found[at < 0].view(np.int64), "a": 0.0, "b": 0.0})
                found, starts = byte_grams(texts[part], DEPTH)
                at = gram_list.find(found)
                total = np.add.reduceat(gram_value[at], starts)
                yield pd.DataFrame({"row": rows, "kind": TEXT, "key": batch["key"].array[part], "a": base, "b": total})
                rare = np.flatnonzero(at < 0)
                owners = np.searchsorted(starts, rare, "right") - 1
                yield pd.DataFrame({"row": rows[owners], "kind": GRAM, "key": found[rare].view(np.int64), "a": 0.0, "b": 0.0})

    parts = source.select("row", "key", "text").mapInPandas(score, "row long, kind int, key long, a double, b double")
    rest = rare_words.select(F.lit(WORD).alias("kind"), "key", "value", "known").unionByName(
        rare_grams.select(F.lit(GRAM).alias("kind"), "key", "value", F.lit(False).alias("known"))
    )

    def total(kind: int, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(value))), F.lit(0.0))

    return parts.join(rest, ["kind", "key"], "left").groupBy("row").agg(
        F.max(F.when(F.col("kind") == TEXT, F.col("key"))).alias("key"),
        total(COUNTS, "a").cast("long").alias("n_tokens"),
        (total(COUNTS, "b") + F.coalesce(F.sum(F.col("known").cast("int")), F.lit(0))).cast("long").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (total(TEXT, "a") + total(WORD, "value")).alias("base_score"),
        (total(TEXT, "b") + total(GRAM, "value")).alias("score"),
    ).drop("row")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by models learnt from nine tenths of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, "doc_id", "text", ~held_out("doc_id", 10))
    return scored.withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
