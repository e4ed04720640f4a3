"""Toxicity scores from a weighted lexicon matched by Aho-Corasick on folded text.

The lexicon is learned from labelled documents: whole words and word
beginnings that toxic documents hold far more often than others. Matching
folds case, look-alike letters and digits that stand for letters, so simple
disguises do not help. Hits inside an exception phrase do not count, and the
weight found is normalised by the length of the document.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import map_arrow, map_batches, saved, texts_of

#: Letters of other scripts that look like Latin ones, and the digits written for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ԛ": "q", "ԝ": "w", "һ": "h", "ӏ": "l",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ø": "o", "μ": "u", "ɑ": "a", "ɡ": "g", "ʟ": "l", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
}

#: Harmless phrases that contain words often used as insults.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "pond scum", "sore loser", "stupid simple")

BEGINNING_LETTERS = (4, 5, 6, 7)


def _folding() -> dict[int, str | None]:
    """Translation table for decomposed lower-case text: look-alikes to Latin letters, other marks to spaces.

    Accents and characters without width disappear.
    """
    table = {ord(k): v for k, v in LOOK_ALIKES.items()}
    for code in range(0x250):
        char = chr(code)
        if code not in table and not char.isalnum():
            table[code] = " "
    table |= {code: " " for code in range(0x2000, 0x2070)}
    return table | {code: None for code in (0xAD, 0x200B, 0x200C, 0x200D, 0x2044, 0x2060, 0xFEFF, *range(0x300, 0x370))}


_FOLDING = _folding()


def _plain(text: str) -> str:
    """``text`` with accents, styled and full-width letters, case and look-alikes folded."""
    return unicodedata.normalize("NFKD", text).lower().translate(_FOLDING)


#: The same for each Latin-1 byte, which nearly all Western text fits; a fraction keeps its first digit only.
_LATIN = "".join(_plain(chr(c))[:1] or " " for c in range(256)).encode("latin-1")


def folded(text: str) -> str:
    """Folded words of ``text``, each with a space before and after it."""
    try:
        text = text.encode("latin-1").translate(_LATIN, b"\xad").decode("latin-1")
    except UnicodeEncodeError:
        text = _plain(text)
    return f" {' '.join(text.split())} "


@dataclass(frozen=True)
class Lexicon:
    """Patterns on folded text with their weights, exception phrases and the fitted score curve.

    A pattern starts with a space; one that also ends with a space is a whole
    word or phrase, any other one is the beginning of a word.
    """

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 3.0
    offset: float = -3.0
    _matcher: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_matcher": []}

    def matcher(self) -> ahocorasick.Automaton:
        """The automaton, built once in each process."""
        if not self._matcher:
            automaton = ahocorasick.Automaton()
            for pattern, weight in self.weights.items():
                automaton.add_word(pattern, (len(pattern), weight))
            for phrase in self.exceptions:
                automaton.add_word(folded(phrase), (len(folded(phrase)), 0.0))
            automaton.add_word("\0", (1, 0.0))  # an automaton needs one entry
            automaton.make_automaton()
            self._matcher.append(automaton)
        return self._matcher[0]

    def density(self, text: str) -> tuple[float, int, int]:
        """Weight found per hundred words (damped for short texts), hits, and words."""
        text = folded(text)
        words = text.count(" ") - 1 if len(text) > 2 else 0
        found: dict[int, float] = {}
        excepted = []
        for end, (length, weight) in self.matcher().iter(text):
            start = end - length + 1
            if weight:
                found[start] = max(weight, found.get(start, 0.0))
            else:
                excepted.append((start, end))
        if excepted:
            found = _outside(found, excepted)
        return 100 * sum(found.values()) / (words + 20), len(found), words

    def score(self, density: float) -> float:
        """Probability of the toxic label at a density."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(density) + self.offset))))


def _outside(found: dict[int, float], excepted: list[tuple[int, int]]) -> dict[int, float]:
    """The hits that start in no excepted stretch of text, in one pass over both in text order."""
    excepted.sort()
    kept, reach, k = {}, 0, 0
    for start in sorted(found):
        while k < len(excepted) and excepted[k][0] <= start:
            reach = max(reach, excepted[k][1])
            k += 1
        if start >= reach:
            kept[start] = found[start]
    return kept


def _patterns(text: str) -> dict[str, int]:
    """Patterns of a text, each with a checksum of the word before it where it first stands."""
    words = folded(text).split()
    first = dict(zip(reversed(words), reversed(["", *words[:-1]])))
    found = {}
    for word, before in first.items():
        if 3 <= len(word) <= 40 and not word.isdigit():
            context = crc32(before.encode())
            found[f" {word} "] = context
            for n in BEGINNING_LETTERS:
                if len(word) > n:
                    found[f" {word[:n]}"] = context
    return found


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean documents, and the first contexts in toxic ones, for each pattern that one task reads."""

    def emit() -> pa.RecordBatch:
        keys = list(clean.keys() | toxic.keys())
        contexts = pa.array([list(toxic.get(k, ())) for k in keys], pa.list_(pa.int64()))
        return pa.RecordBatch.from_pydict({"pattern": keys, "clean": [clean[k] for k in keys], "toxic": contexts})

    clean, toxic = Counter(), defaultdict(set)
    for batch in batches:
        for text, label in zip(texts_of(batch["text"]), batch["label"].to_pylist()):
            found = _patterns(text.decode())
            if label > 0:
                for pattern, context in found.items():
                    toxic[pattern].add(context)
            else:
                clean.update(found.keys())
            if len(clean) + len(toxic) > 400_000:
                yield emit()
                clean, toxic = Counter(), defaultdict(set)
    yield emit()


def learn_lexicon(
    labelled: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, max_entries: int = 5000, min_contexts: int = 3
) -> Lexicon:
    """Learn patterns and the score curve from ``text`` and ``label`` (1 toxic, 0 not).

    What counts for an entry is not how many toxic documents hold it but after
    how many different words it stands in them, so that a group of near copies
    adds no chance words. It needs ``min_contexts`` of them, or one for every
    two hundred toxic documents, and twenty times the frequency it has in other
    documents; at most ``max_entries`` are kept, the heaviest first. Without
    toxic examples the lexicon is empty and every text scores low.
    """
    texts = saved(labelled.dropna().groupBy("text").agg(F.max("label").alias("label")), "toxicity-sample")
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sum(n for k, n in sizes.items() if k > 0), sizes.get(0, 0)
    ratio = ((F.col("toxic") + 0.1) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    entries = (
        map_arrow(texts, _count_patterns, "pattern string, clean long, toxic array<long>")
        .groupBy("pattern")
        .agg(F.sum("clean").alias("clean"), F.size(F.array_distinct(F.flatten(F.collect_list("toxic")))).alias("toxic"))
        .where(F.col("toxic") >= max(min_contexts, toxic // 200))
        .select("pattern", "toxic", ratio.alias("ratio"))
        .where("ratio >= 20")
        .orderBy(F.desc(F.col("ratio")), "pattern")
        .limit(max_entries)
        .collect()
    )
    lexicon = Lexicon({r.pattern: math.log(r.ratio) for r in entries}, tuple(exceptions))
    points = score_toxicity(texts.withColumn("doc_id", F.col("label").cast("long")), lexicon)
    slope, offset = _fit_curve(points.select("doc_id", "density").toPandas().to_numpy(float))
    return Lexicon(lexicon.weights, lexicon.exceptions, slope, offset)


def _fit_curve(points: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Logistic curve of the label over the logarithm of the density, by Newton steps on balanced classes."""
    label, x = points[:, 0] > 0, np.log1p(points[:, 1])
    if label.all() or not label.any():
        return Lexicon.slope, Lexicon.offset
    design = np.column_stack([x, np.ones(len(x))])
    weight = np.where(label, 0.5 / label.mean(), 0.5 / (1 - label.mean())) / len(x)
    theta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (weight * (p - label)) + penalty * theta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        theta -= np.linalg.solve(curvature, gradient)
    return float(theta[0]), float(theta[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score, density, hits, words`` for every row of ``docs`` over its whole text.

    ``score`` lies in 0 to 1. Null and empty texts have no words and take the
    score of a text without hits. Other columns are ignored; repeated rows
    come back repeated.
    """

    def of_batch(batch: pa.RecordBatch) -> dict[str, object]:
        found = [lexicon.density(t.decode()) for t in texts_of(batch["text"])]
        return {
            "doc_id": batch["doc_id"],
            "score": [lexicon.score(d) for d, _, _ in found],
            "density": [d for d, _, _ in found],
            "hits": [h for _, h, _ in found],
            "words": [w for _, _, w in found],
        }

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(columns, "text", of_batch, "doc_id long, score double, density double, hits long, words long")
