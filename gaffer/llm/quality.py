"""Text quality by positive-unlabelled learning.

Trusted good documents and a sample of ordinary web text, good and bad mixed,
are enough: the classifier minimises the non-negative unbiased risk, which
takes the expected part of the good documents out of the unlabelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import chunks, map_arrow, map_batches, texts_of

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?")
#: White space to a space, ASCII marks to a full stop, anything else to a letter.
_SHAPE = bytes(32 if c < 33 else 46 if c < 128 and not chr(c).isalnum() else 97 for c in range(256))

FEATURES = (
    "upper-case bytes",
    "digits",
    "unusual marks",
    "words without a letter or digit",
    "words equal to the one before",
    "repeated words",
    "repeated lines",
    "long words",
    "length",
)


def features(text: bytes) -> list[float]:
    """Shares of ``FEATURES`` in a text, as square roots so that a junk passage in a long text still shows."""
    words = text.split()
    size, count = max(1, len(text)), max(1, len(words))
    kept = [len(text.translate(None, drop)) for drop in (_UPPER, _DIGITS, _MARKS)]
    shape = text.translate(_SHAPE)
    lone = sum(map(shape.count, (b" . ", b" .. ", b" ... ")))
    lines = [line for line in text.split(b"\n") if line]
    shares = (
        *((len(text) - n) / size for n in kept),
        lone / count,
        sum(map(eq, words, words[1:])) / count,
        max(0.0, 1 - len(set(words)) / (count**0.8 + 1)),
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, size / count / 40),
    )
    return [*(x**0.5 for x in shares), np.log1p(len(words)) / 10]


@dataclass(frozen=True)
class QualityModel:
    """A small network on standardised features: one hidden layer of rectified units."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self._forward((rows - self.mean) / self.scale)[0], -30, 30)))

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.column_stack([x, np.ones(len(x))])
        units = np.maximum(x @ self.hidden, 0)
        return np.column_stack([units, np.ones(len(x))]) @ self.out, units, x


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500) -> QualityModel:
    """Minimise the non-negative unbiased risk over feature rows.

    ``prior`` is the share of good documents in ``unlabelled``. The risk of
    taking a good document for a bad one, weighted by the prior, is subtracted
    from that of the unlabelled rows; when the rest turns negative, the step
    goes the other way, so the model can't gain by overfitting.
    """
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    rng = np.random.default_rng(7)
    units = 16
    hidden = rng.normal(0, 0.4, (both.shape[1] + 1, units))
    model = QualityModel(mean, scale, hidden, rng.normal(0, 0.2, units + 1))
    parameters = [model.hidden, model.out]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    good, mixed = (positive - mean) / scale, (unlabelled - mean) / scale

    def gradients(slope: np.ndarray, units: np.ndarray, with_one: np.ndarray) -> list[np.ndarray]:
        """Gradients of the parameters from the slope of the loss at each row."""
        back = np.outer(slope, model.out[:-1]) * (units > 0)
        return [with_one.T @ back, np.append(units.T @ slope, slope.sum())]

    for step in range(1, steps + 1):
        of_good, *good_units = model._forward(good)
        of_mixed, *mixed_units = model._forward(mixed)
        chance_good, chance_mixed = (1 / (1 + np.exp(-np.clip(v, -30, 30))) for v in (of_good, of_mixed))
        # Logistic losses of taking rows for bad ones; their slope is the chance of good.
        rest = -np.log(1 - chance_mixed + 1e-12).mean() + prior * np.log(1 - chance_good + 1e-12).mean()
        if rest >= 0:  # the slopes of both losses of the good rows add up to -1
            on_good, on_mixed = np.full(len(good), -prior / len(good)), chance_mixed / len(mixed)
        else:
            on_good, on_mixed = prior * chance_good / len(good), -chance_mixed / len(mixed)
        total = [g + m for g, m in zip(gradients(on_good, *good_units), gradients(on_mixed, *mixed_units))]
        for p, g, (first, second) in zip(parameters, total, moments):
            g = g + 1e-4 * p
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            p -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """Share of good documents among ``unlabelled`` feature rows, from trusted good ones alone.

    A classifier fitted on every other row orders the remaining ones. Above any
    score, unlabelled rows number at least the prior times the share of good
    ones found there, and just that where no bad ones reach. The score with the
    lowest bound on this ratio, sampling error included, gives the estimate.
    """
    model = fit_quality(positive[::2], unlabelled[::2], 0.5)
    good, mixed = (np.sort(model.scores(rows[1::2] if len(rows) > 1 else rows)) for rows in (positive, unlabelled))
    cuts = np.unique(good)
    of_good = 1 - np.searchsorted(good, cuts) / len(good)
    of_mixed = 1 - np.searchsorted(mixed, cuts) / len(mixed)
    error = sum(np.sqrt(np.log(4 / doubt) / 2 / len(rows)) for rows in (good, mixed))
    best = np.argmin((of_mixed + error) / of_good)
    return float(np.clip(of_mixed[best] / of_good[best], 0.01, 0.99))


def _feature_rows(texts: DataFrame) -> np.ndarray:
    """Features of a bounded sample of texts, on the driver."""

    def of_batch(batch: pa.RecordBatch) -> dict[str, object]:
        return {"row": [features(t) for t in texts_of(batch["text"])]}

    rows = map_batches(texts.select("text"), "text", of_batch, "row array<double>").toPandas()["row"]
    return np.array(rows.tolist(), float).reshape(-1, len(FEATURES))


def learn_quality(labelled: DataFrame, unlabelled: DataFrame) -> QualityModel | None:
    """Fit the classifier from bounded samples.

    ``labelled`` has ``text`` and ``label`` (1 good), ``unlabelled`` has
    ``text``. Only good rows are used as labelled ones, so no bad ones are
    needed: the class prior is estimated from both samples. Without good rows
    or texts there is nothing to learn and the result is None.
    """
    good = _feature_rows(labelled.where("label > 0"))
    mixed = _feature_rows(unlabelled.where("text is not null"))
    if not len(good) or not len(mixed):
        return None
    return fit_quality(good, mixed, estimate_prior(good, mixed))


def _scores(texts: list[bytes], model: QualityModel | None) -> np.ndarray:
    filled = np.array([bool(t.strip()) for t in texts], float)
    return filled if model is None else filled * model.scores(np.array([features(t) for t in texts], float))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` over its whole text; higher is better.

    Null and empty texts are bad: they score 0. Without a model all others
    score 1, so nothing is rejected on no evidence. Other columns are ignored;
    repeated rows come back repeated.
    """

    def of_batch(batch: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": batch["doc_id"], "score": _scores(texts_of(batch["text"]), model)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), "text", of_batch, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel | None, decision: float = 0.7) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``decision``, with all their columns.

    Scores follow ``score_quality``; rows are judged where they lie, so none
    is shuffled and repeated rows or null ids do no harm.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch, "text"):
                yield some.filter(pa.array(_scores(texts_of(some["text"]), model) >= decision))

    return map_arrow(docs, keep, docs.schema)
