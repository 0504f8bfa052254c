"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts up to four bytes long holds which
bytes followed them, and how often, in a sample of labelled texts. A byte is
coded in the longest context known; if it never followed that context, an
escape is coded and the next shorter one tried, down to all bytes being alike.
The counts are frozen after the sample. The language whose tree gives the whole
text the shortest code is the one predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.byte_grams import Lookup, byte_grams, chunks, tally
from crashlens.llm.common import among_first, table

DEPTH = 4
#: The sample: so many texts of each language at most, and so many characters of each.
SAMPLE_TEXTS = 400
SAMPLE_CHARACTERS = 8_000
#: A longer text gives so many parts of equal length.
SAMPLE_PARTS = 20
UNKNOWN = "und"
#: Digits, signs and white space tell no language; all count as a space.
_PLAIN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_U = np.uint64


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _bytes_of(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass").translate(_PLAIN)


class ContextTree:
    """The frozen statistics of one language."""

    def __init__(self, texts: list[bytes]):
        grams, counts = tally(byte_grams(texts, DEPTH)[0]) if texts else (np.empty(0, _U), np.empty(0, np.int64))
        self.levels = []
        for depth in range(DEPTH, -1, -1):
            keys, n = tally(grams & _U((1 << 8 * (depth + 1)) - 1), counts)
            contexts, kinds = tally(keys >> _U(8))
            total = np.add.reduceat(n, np.cumsum(kinds) - kinds) if len(n) else n
            # After n bytes of q kinds, a kind seen c times has probability c / (n + q) and the escape q / (n + q).
            coded = np.log(n / np.repeat(total + kinds, kinds))
            self.levels.append((depth, keys, coded, contexts, np.log(kinds / (total + kinds))))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of each gram's last byte's probability after the others."""
        result = np.zeros(len(grams))
        left = np.arange(len(grams))
        for depth, keys, coded, contexts, escapes in self.levels:
            if not len(keys):
                continue
            own = grams[left] & _U((1 << 8 * (depth + 1)) - 1)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            known = keys[at] == own
            result[left[known]] += coded[at[known]]
            left, own = left[~known], own[~known] >> _U(8)
            at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
            result[left] += np.where(contexts[at] == own, escapes[at], 0.0)
        result[left] -= np.log(256)
        return result


class LanguageModel:
    """One context tree for each language, asked together."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = {k: [_bytes_of(t) for t in samples[k]] for k in self.languages}
        self.trees = [ContextTree(texts[k]) for k in self.languages]
        known = [tree.levels[0][1] for tree in self.trees]
        self.grams = tally(np.concatenate(known))[0] if known else np.empty(0, _U)
        self.scores = self._score(self.grams)

    def _score(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([t.log_probabilities(grams) for t in self.trees], 1).astype(np.float32) if self.trees else np.empty((0, 0))

    def predict(self, texts: list[str | None], lookup: Lookup) -> Iterator[tuple[str, float]]:
        """The language of each text and its share of the likelihood; ``lookup`` is one of ``self.grams``."""
        plain = [_bytes_of(t or "") for t in texts]
        for part in chunks(plain):
            grams, starts = byte_grams(plain[part], DEPTH)
            at = lookup.find(grams)
            scores = self.scores[at]
            new, back = np.unique(grams[at < 0], return_inverse=True)
            scores[at < 0] = self._score(new)[back]
            totals = np.add.reduceat(scores.astype(np.float64), starts)
            shares = np.exp(totals - totals.max(1, keepdims=True))
            shares /= shares.sum(1, keepdims=True)
            for text, share in zip(texts[part], shares, strict=True):
                if _has_letter(text):
                    best = int(share.argmax())
                    yield self.languages[best], float(share[best])
                else:
                    yield UNKNOWN, 0.0


def _excerpt(text: str, place: str) -> Column:
    """The whole of a short text; of a longer one, parts from hashed places all over it."""
    size, length = SAMPLE_CHARACTERS // SAMPLE_PARTS, F.length(text)
    room = F.floor(length / SAMPLE_PARTS)

    def part(i: Column) -> Column:
        start = i * room + F.pmod(F.xxhash64(F.col(place), i), room - size + 1) + 1
        return F.substring(F.col(text), start.cast("int"), F.lit(size))

    parts = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PARTS - 1)), part)
    return F.when(length <= SAMPLE_CHARACTERS, F.col(text)).otherwise(F.array_join(parts, " "))


def train(docs: DataFrame, text: str, language: str, order: Column) -> LanguageModel:
    """Learn from the first texts of each language in ``order``, a 64-bit hash.

    Rows without text or language teach nothing. Only about twice as many texts
    as the sample holds leave their tasks. The number of languages must be small
    enough for the driver to hold a tree for each.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).alias("language"), order.alias("place"), F.col(text).alias("text")
    )
    sizes = labelled.groupBy("language").agg((2 * SAMPLE_TEXTS / F.count(F.lit(1))).alias("share"))
    near = labelled.join(F.broadcast(sizes), "language").where(among_first(F.col("place"), F.col("share")))
    near = near.select("language", "place", _excerpt("text", "place").alias("text"))
    line = Window.partitionBy("language").orderBy("place", "text")
    rows = near.withColumn("place", F.row_number().over(line)).where(F.col("place") <= SAMPLE_TEXTS).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["language"], r["place"])):
        samples.setdefault(row["language"], []).append(row["text"])
    return LanguageModel(samples)


def predict_language(docs: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of these names.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learnt no language. Whole texts are read.
    """
    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lookup = Lookup(sent.value.grams)
        for batch in batches:
            yield pd.DataFrame(sent.value.predict(batch.tolist(), lookup), columns=["lang_pred", "score"])

    guessed = docs.withColumn("_guess", predict(F.col(text)))
    return guessed.withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")


def has_letters(text: str) -> Column:
    """Whether a text has a letter of any script; a null one has none."""

    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([_has_letter(t) for t in texts], dtype=bool)

    return search(F.col(text))


def held_out(key: str, folds: int) -> Column:
    """Whether a document belongs to the fold that models do not learn from."""
    return F.crc32(F.col(key).cast("string")) % folds == 0


def training_model(docs: DataFrame) -> LanguageModel:
    """A model learnt from the labelled documents outside the held-out fifth."""
    return train(docs.where(~held_out("doc_id", 5)), "text", "lang", F.xxhash64("doc_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    docs = table(spark, folder, "documents")
    guessed = predict_language(docs.select("doc_id", "text"), "text", training_model(docs))
    return guessed.select("doc_id", held_out("doc_id", 5).alias("held_out"), "lang_pred", "score")
