"""Language proportions of each document by expectation-maximisation.

Every word has a likelihood under each language from the language's byte
trigrams. A document is a mixture: the proportions that explain its words best
are estimated by expectation-maximisation, and the set of languages is the one
whose likelihood, less a penalty for each language, is largest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import chunks, map_arrow, map_batches, texts_of

#: Trigrams are hashed into this many slots.
SLOTS = 1 << 16
UNDETERMINED = "und"
_LETTERS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def _slots(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of folded text that starts and ends with spaces, and the first one of each word."""
    b = np.frombuffer(text, np.uint8)
    wide = b.astype(np.uint32)
    code = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    starts = np.flatnonzero((b[:-2] == 32) & (b[1:-1] != 32))
    return (code * np.uint32(2654435761)) >> np.uint32(16), starts


def _folded(text: bytes) -> bytes:
    return b" " + b" ".join(text.translate(_LETTERS_ONLY).split()) + b"  "


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of every trigram slot under each language."""

    names: tuple[str, ...]
    table: np.ndarray  # slots x languages
    penalty: float = 2.0

    def proportions(self, texts: list[bytes], rounds: int = 5) -> np.ndarray:
        """Estimated share of each language in each text; rows without words are all zero."""
        result = np.zeros((len(texts), len(self.names)))
        folded = [_folded(t) for t in texts]
        filled = np.array([len(t) > 3 for t in folded], bool)
        if not filled.any():
            return result
        joined = b"".join(t for t, ok in zip(folded, filled) if ok)
        slots, starts = _slots(joined)
        sizes = np.array([len(t) for t, ok in zip(folded, filled) if ok])
        letters = np.frombuffer(joined, np.uint8)
        likely = self.table[slots]
        likely[(letters[:-2] == 32) & (letters[1:-1] == 32)] = 0  # these reach from one text into the next
        likely = np.add.reduceat(likely, starts, axis=0)
        best = likely.max(axis=1, keepdims=True)
        likely = np.exp(np.maximum(likely - best, -60.0))
        firsts = np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes)[:-1])))
        counts = np.diff(np.append(firsts, len(starts)))
        result[filled] = self._mixtures(likely, firsts, counts, rounds)
        return result

    def _mixtures(self, likely: np.ndarray, firsts: np.ndarray, counts: np.ndarray, rounds: int) -> np.ndarray:
        languages = likely.shape[1]
        shares = np.full((len(firsts), languages), 1 / languages, likely.dtype)

        def step(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """New shares, and the log-likelihood of the old ones."""
            joint = likely * np.repeat(shares, counts, axis=0)
            total = joint.sum(axis=1) + 1e-30
            fit = np.add.reduceat(np.log(total), firsts)
            return np.add.reduceat(joint / total[:, None], firsts, axis=0) / counts[:, None], fit

        for _ in range(rounds):
            shares, _ = step(shares)
        order = np.argsort(-shares, axis=1, kind="stable")
        rank = np.argsort(order, axis=1, kind="stable")
        chosen, best = None, None
        for size in range(1, languages + 1):
            kept = np.where(rank < size, np.maximum(shares, 1e-6), 0)
            kept /= kept.sum(axis=1, keepdims=True)
            refined, fit = step(kept)
            value = fit - self.penalty * size * np.log(counts + 1)
            if best is None:
                chosen, best = refined, value
            else:
                chosen = np.where((value > best)[:, None], refined, chosen)
                best = np.maximum(value, best)
        return chosen


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram slots per language, added up over what one task reads."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, name in zip(texts_of(batch["text"]), batch["label"].to_pylist()):
            slots, _ = _slots(_folded(text))
            held = counts.setdefault(name, np.zeros(SLOTS, np.int64))
            held += np.bincount(slots, minlength=SLOTS)
    for name, held in counts.items():
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"label": [name] * len(used), "slot": used, "n": held[used]})


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn trigram likelihoods from ``text`` and ``label``, the name of its language.

    Rows with a null text or label are left out; None when nothing is left.
    What reaches the driver is at most one row for each language and slot.
    """
    rows = (
        map_arrow(labelled.dropna(), _count_trigrams, "label string, slot long, n long")
        .groupBy("label", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if rows.empty:
        return None
    names = tuple(sorted(rows["label"].unique()))
    counts = np.full((SLOTS, len(names)), 0.05)
    column = {name: at for at, name in enumerate(names)}
    counts[rows["slot"].to_numpy(), rows["label"].map(column).to_numpy()] += rows["n"].to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, shares`` for every row of ``docs`` over its whole text.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``shares`` maps each language of the chosen set to its share. A
    null text or one without a letter, and any text without a model, is
    ``und`` with score 0. Other columns are ignored; repeated rows come back
    repeated.
    """

    def of_batch(batch: pa.RecordBatch) -> dict[str, object]:
        texts = texts_of(batch["text"])
        known = np.array([model is not None and _has_letter(t) for t in texts], bool)
        if model is None:
            names, scores, shares = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        else:
            found = model.proportions(texts)
            top = found.argmax(axis=1)
            names = [model.names[k] if ok else UNDETERMINED for k, ok in zip(top, known)]
            scores = np.where(known, np.clip(found.max(axis=1), 0, 1), 0.0)
            shares = [
                [(model.names[k], float(row[k])) for k in np.flatnonzero(row > 0.001)] if ok else []
                for row, ok in zip(found, known)
            ]
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": names,
            "score": scores,
            "shares": pa.array(shares, pa.map_(pa.string(), pa.float64())),
        }

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, lang_pred string, score double, shares map<string,double>"
    return map_batches(columns, "text", of_batch, schema)


def keep_identified(docs: DataFrame, model: LanguageModel | None, min_share: float = 0.5) -> DataFrame:
    """Rows of ``docs`` in which one known language has at least ``min_share``, with all their columns.

    Texts that are null or hold no letter are dropped. Rows are judged where
    they lie, so none is shuffled. Without a model only those are dropped.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch, "text"):
                texts = texts_of(some["text"])
                kept = np.array([_has_letter(t) for t in texts], bool)
                if model is not None:
                    kept &= model.proportions(texts).max(axis=1) >= min_share
                yield some.filter(pa.array(kept))

    return map_arrow(docs, keep, docs.schema)
