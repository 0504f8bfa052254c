"""Find personal data in whole texts with candidate spans and boosted trees.

Strict patterns with checks (number ranges, check digits) give the certain
spans. Looser patterns propose many more, which may overlap: any separated run of
7 to 19 digits, addresses spelt with "at" and "dot", and IPv6 addresses.
Boosted trees judge these by their format and the words before them. The trees
learn from all texts. The certain spans are the examples and other runs of digits
and signs the counter-examples; the threshold is the one at which held-out
counter-examples hardly ever pass. Features are small whole numbers, so spans of
all texts come down to a short table of how often each set of features occurs.
"""

from __future__ import annotations

import bisect
import ipaddress
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import table

KINDS = ("email", "ip", "card", "phone")
#: Digits and letters are counted up to here; no telephone or card number has more.
MOST_SIGNS = 20
TREES, LEVELS, RATE = 40, 3, 0.3
#: Share of held-out counter-examples that may pass.
FALSE_ALARMS = 0.001

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT = re.compile(r"(?i:[(\[{]\s?at\s?[)\]}]| at )")
_DOT = re.compile(r"(?i: ?[(\[{]\s?dot\s?[)\]}] ?| dot )")
_SPELT_DOMAIN = re.compile(r"(?i) ?[a-z0-9-]{1,63}(?:(?: ?[(\[{]\s?dot\s?[)\]}] ?| dot |\.)[a-z0-9-]{1,63}){1,4}")
_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
_IPV6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?:(?<=:)[0-9]{1,3}(?:\.[0-9]{1,3}){3})?(?![\w:])")
#: Groups of digits with up to three signs between them.
_RUN = re.compile(r"(?<![\w.+-])\(?[0-9]++(?:[\x20().\-/]{1,3}[0-9]++)++(?!\w)")
_GROUP = re.compile(r"\(?[0-9]+")
#: Dates and ranges of years are no numbers to call.
_DATE = re.compile(r"(?:1[0-9]|20)[0-9]{2}(?:([./-])[0-9]{1,2}\1[0-9]{1,2}|[ -]{1,3}(?:1[0-9]|20)[0-9]{2})|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:1[0-9]|20)[0-9]{2}")
_OTHER = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+(?: [0-9]\S*+){0,3}")
#: Whole words only, and none that is part of an address.
_CUES = re.compile(
    r"(?i)(?<![^\W_])(?<![.@])(?:((?:tele)?phone|tel|call|mobile|fax|contact)|(e?mail|write to|reach)"
    r"|(token|key|password|id|sha|hash|version|page|item)(?=\W*$))(?![^\W_]|\.\w)"
)


def _check_digit(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of everything that the strict patterns find and the checks pass, in order."""
    spans = []
    last, at = 0, text.find("@")
    while at >= 0:
        name = text[last:at]
        local = len(name) - len(name.rstrip(_LOCAL))
        last = at + 1
        if local and (domain := _DOMAIN.match(text, at + 1)):
            spans.append((at - local, domain.end(), "email"))
            last = domain.end()
        at = text.find("@", last)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _check_digit(digits):
            spans.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), m.end(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


class _Cover:
    """The parts of a text that some spans cover, as parts that do not overlap."""

    def __init__(self, spans: list[tuple[int, int, str]]):
        self.starts, self.ends = [], []
        for start, end, _ in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        at = bisect.bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end

    def add(self, start: int, end: int) -> None:
        """Cover a span that touches none so far."""
        at = bisect.bisect_right(self.ends, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def _number_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Every row of whole groups with 7 to 15 digits as a telephone number, with 12 to 19 and a check digit as a card.

    Lists of single digits are neither.
    """
    for run in _RUN.finditer(text):
        groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            digits = ""
            for j in range(i, len(groups)):
                digits += text[slice(*groups[j])].lstrip("(")
                if len(digits) > 19:
                    break
                if j == i or len(digits) < 2 * (j - i) + 1:
                    continue
                if 7 <= len(digits) <= 15 and not _DATE.fullmatch(text, start, groups[j][1]):
                    yield start, groups[j][1], "phone"
                if 12 <= len(digits) and _check_digit(digits):
                    yield start, groups[j][1], "card"


def _spelt_addresses(text: str) -> Iterator[tuple[int, int, str]]:
    """Addresses with "at" for the sign; one without brackets needs a spelt "dot" too, unlike "meet at example.com"."""
    for at in _AT.finditer(text):
        name = text[max(0, at.start() - 65): at.start()]
        name = name.removesuffix(" ") if at[0] != " at " else name
        local = len(name) - len(name.rstrip(_LOCAL))
        domain = _SPELT_DOMAIN.match(text, at.end())
        if local and domain and (at[0].lower() != " at " or _DOT.search(domain[0])):
            gap = text[at.start() - 1] == " " and at[0].lower() != " at "
            yield at.start() - gap - local, domain.end(), "email"


def _ipv6(text: str) -> ipaddress.IPv6Address | None:
    try:
        return ipaddress.IPv6Address(text)
    except ValueError:
        return None


def _ipv6_spans(text: str) -> Iterator[tuple[int, int, str]]:
    for colons in _COLONS.finditer(text):
        before = text[max(0, colons.start() - 4): colons.start()]
        found = _IPV6.match(text, colons.start() - len(before) + len(before.rstrip("0123456789abcdefABCDEF")))
        if found and len(found[0]) > 6 and _ipv6(found[0]):
            yield found.start(), found.end(), "ip"


def loose_spans(text: str) -> list[tuple[int, int, str]]:
    """What the looser patterns propose; spans may overlap."""
    return [*_spelt_addresses(text), *_ipv6_spans(text), *_number_spans(text)]


def _usual_form(span: str, kind: str) -> str:
    """A span as the strict patterns would have it: signs instead of words, and an IPv6 address's last four bytes."""
    if kind == "email":
        return _DOT.sub(".", _AT.sub("@", span)).replace(" ", "")
    if kind == "ip" and (address := _ipv6(span)):
        return ".".join(map(str, address.packed[-4:]))
    return re.sub("[^0-9]", "", span) if kind == "card" else span.lstrip("+")


def features(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format of a span, without a leading plus sign, and what stands around it.

    All signs between groups of digits count alike, since countries and writers differ in them.
    """
    span = _usual_form(text[start:end], kind)
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    cue = _CUES.search(text[max(0, start - 24): start])
    return [
        min(MOST_SIGNS, len(digits)), min(MOST_SIGNS, sum(c.isalpha() for c in span)),
        min(2, len(groups)), min(MOST_SIGNS, max(map(len, groups), default=0)),
        float("@" in span), float(span.count(".") == 3 and len(groups) == 4), float(12 <= len(digits) <= 19 and _check_digit(digits)),
        (1, 1, -1)[cue.lastindex - 1] if cue else 0, float(text[max(0, start - 1): start].isalnum()), float(text[end: end + 1].isalnum()),
    ]


class BoostedTrees:
    """Gradient boosting with logistic loss; all nodes of a tree's level ask the same question.

    Row i stands for ``counts[i]`` equal ones. Those of either label have the
    same weight together, however few they are.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray, counts: np.ndarray):
        self.trees, total = [], np.zeros(len(rows))
        known, other = max(1, counts[labels == 1].sum()), max(1, counts[labels == 0].sum())
        weight = counts * np.where(labels == 1, 0.5 / known, 0.5 / other) * counts.sum()
        cuts = [np.unique(column)[:-1] for column in rows.T]
        questions = [(f, c) for f, own in enumerate(cuts) for c in own]
        answers = [rows[:, f] > c for f, c in questions]
        for _ in range(TREES if len(rows) else 0):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = weight * (labels - chance), weight * chance * (1 - chance)
            leaf, asked = np.zeros(len(rows), np.int64), []
            for _ in range(LEVELS):
                def gain(answer, leaf=leaf, slope=slope, bend=bend):
                    part = 2 * leaf + answer
                    return (np.bincount(part, slope) ** 2 / (np.bincount(part, bend) + 1)).sum()

                best = max(range(len(questions)), key=lambda i: gain(answers[i]))
                asked.append(questions[best])
                leaf = 2 * leaf + answers[best]
            size = 1 << LEVELS
            values = RATE * np.bincount(leaf, slope, size) / (np.bincount(leaf, bend, size) + 1)
            self.trees.append((asked, values))
            total += values[leaf]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total = np.zeros(len(rows))
        for asked, values in self.trees:
            leaf = np.zeros(len(rows), np.int64)
            for feature, cut in asked:
                leaf = 2 * leaf + (rows[:, feature] > cut)
            total += values[leaf]
        return total


def examples(text: str) -> list[tuple[str, list[float]]]:
    """Kind, empty for counter-examples, and features of all certain spans and all other runs with digits."""
    certain = certain_spans(text)
    taken = _Cover(certain + loose_spans(text))
    others = [(*m.span(), "") for m in _OTHER.finditer(text) if not taken.touches(*m.span())]
    return [(s[2], features(text, *s)) for s in certain + others]


class SpanJudge:
    """Decides which loose spans are personal data, with trees and a threshold for each kind."""

    def __init__(self, known: list[tuple[str, list[float]]], counts: list[int] | None = None):
        """Learn from kinds and features as :func:`examples` gives them, each found ``counts`` times (once by default)."""
        kinds, rows = np.array([kind for kind, _ in known]), np.array([row for _, row in known], float)
        counts = np.ones(len(known), np.int64) if counts is None else np.array(counts, np.int64)
        others, found = rows[kinds == ""], counts[kinds == ""]
        #: Every fourth counter-example is held out for the threshold.
        ends = np.cumsum(found)
        test = ends // 4 - (ends - found) // 4
        #: A kind without examples, or any kind without counter-examples, is not added.
        self.trees: dict[str, tuple[BoostedTrees, float]] = {}
        for kind in KINDS:
            own = kinds == kind
            if own.any() and len(others):
                learnt = found > test
                labels = np.repeat([1.0, 0.0], [own.sum(), learnt.sum()])
                trees = BoostedTrees(
                    np.concatenate([rows[own], others[learnt]]), labels, np.concatenate([counts[own], (found - test)[learnt]])
                )
                wrong = trees.score(others[test > 0])
                least = np.quantile(wrong, 1 - FALSE_ALARMS, weights=test[test > 0], method="inverted_cdf") if len(wrong) else 0
                self.trees[kind] = trees, max(0.0, float(least))

    def added(self, text: str, certain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        """Loose spans that pass, the longest where they overlap, and that no certain span touches."""
        taken = _Cover(certain)
        spans = [s for s in loose_spans(text) if s[2] in self.trees and not taken.touches(*s[:2])]
        passed = []
        for kind, (trees, threshold) in self.trees.items():
            if own := [s for s in spans if s[2] == kind]:
                scores = trees.score(np.array([features(text, *s) for s in own], float))
                passed += [(s[0] - s[1], -score, s) for s, score in zip(own, scores, strict=True) if score > threshold]
        kept = []
        for _, _, span in sorted(passed):
            if not taken.touches(*span[:2]):
                kept.append(span)
                taken.add(*span[:2])
        return kept


def train_judge(docs: DataFrame, text: str) -> SpanJudge:
    """Learn from every span of every text; only how often each set of features occurs leaves the tasks."""

    def count_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter((kind, *row) for own in batch["text"] for kind, row in examples(own))
            yield pd.DataFrame({
                "kind": [kind for kind, *_ in counts], "features": [row for _, *row in counts], "n": list(counts.values()),
            })

    given = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    found = given.mapInPandas(count_examples, "kind string, features array<double>, n long")
    rows = sorted(found.groupBy("kind", "features").agg(F.sum("n")).collect())
    return SpanJudge([(kind, own) for kind, own, _ in rows], [n for *_, n in rows])


def find_personal_data(docs: DataFrame, text: str, judge: SpanJudge) -> DataFrame:
    """Add ``personal_data``, replacing a column of that name: the spans found in the whole text, in order.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind`` and
    ``certain``, whether the strict patterns found it. A null text has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(judge)

    @F.pandas_udf("array<struct<start: int, end: int, kind: string, certain: boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for own in batch:
                certain = certain_spans(own or "")
                spans = [(*s, True) for s in certain] + [(*s, False) for s in sent.value.added(own or "", certain)]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                found.append([dict(zip(("start", "end", "kind", "certain"), s, strict=True)) for s in spans])
            yield pd.Series(found)

    return docs.drop("personal_data").withColumn("personal_data", find(F.col(text)))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document.

    Returns doc_id, the number of certain spans of each kind, base_sha256 (a
    digest of the certain spans) and spans (all of them, as kind:start:end).
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, "text", train_judge(docs, "text"))
    found = found.select("doc_id", "personal_data", F.filter("personal_data", lambda s: s["certain"]).alias("certain"))
    counts = [_count("certain", k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("certain")), 256).alias("base_sha256"), _written(F.col("personal_data")).alias("spans"))
