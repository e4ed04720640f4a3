"""Find and remove benchmark passages in training documents.

The benchmark's word windows are broadcast as a set of hashes, in blocks of
bounded size. Each document is scanned once per block: its own windows are
hashed, those found in the set are compared word for word, and the words they
cover are hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import chunks, map_arrow, texts_of

WINDOW_WORDS = 10
#: Characters of benchmark text that one broadcast covers.
BLOCK_CHARS = 20_000_000
#: Lower-case ASCII letters, digits and bytes of other characters stay; the rest separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hashes(windows: np.ndarray) -> np.ndarray:
    """Hash of each row of word numbers."""
    total = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        total = (total ^ (total >> np.uint64(29))) * _BASE + column
    return total


class Passages:
    """Windows of a block of benchmark items, by number of words and hash."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.found: dict[int, dict[int, dict[tuple, set]]] = {}
        for name, text in items:
            words = text.encode().translate(_WORD_BYTES).split()
            size = min(window, len(words))
            if not size:
                continue
            numbers = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64)
            windows = np.lib.stride_tricks.sliding_window_view(numbers, size)
            held = self.found.setdefault(size, {})
            for window_words, value in zip(windows.tolist(), _hashes(windows).tolist()):
                held.setdefault(value, {}).setdefault(tuple(window_words), set()).add(name)
        self.sorted = {size: np.sort(np.array(list(v), np.uint64)) for size, v in self.found.items()}

    def occurrences(self, texts: list[bytes]) -> tuple[np.ndarray, list[tuple[int, int, set]]]:
        """Word counts of folded texts, and (first word, words, items) of each verified window over all of them.

        Words that the benchmark lacks are number 0; a window can't hold one,
        nor cross from one text into the next.
        """
        split = [t.split() for t in texts]
        counts = np.array([len(words) for words in split], np.int64)
        number = self.numbers.get
        words = np.fromiter((number(w, 0) for some in split for w in some), np.uint64, int(counts.sum()))
        unknown = np.concatenate(([0], np.cumsum(words == 0)))
        ends = np.repeat(np.cumsum(counts), counts)
        hits = []
        for size, known in self.sorted.items():
            # Only runs of words that the benchmark has are worth hashing.
            starts = np.flatnonzero(unknown[size:] == unknown[: max(0, len(unknown) - size)])
            starts = starts[starts + size <= ends[starts]]
            runs = words[starts[:, None] + np.arange(size)]
            total = _hashes(runs)
            place = np.minimum(np.searchsorted(known, total), len(known) - 1)
            for row in np.flatnonzero(known[place] == total).tolist():
                items = self.found[size][int(total[row])].get(tuple(runs[row].tolist()))
                if items is not None:
                    hits.append((int(starts[row]), size, items))
        return counts, hits


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a folded text, and the byte after it."""
    inside = np.frombuffer(b" " + text + b" ", np.uint8) > 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _blocks(benchmark: DataFrame, window: int) -> list:
    """Broadcast passages of the whole benchmark, each block within the size bound."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").dropna(subset=["text"])
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = 1 + size // BLOCK_CHARS
    block = F.pmod(F.xxhash64("text"), F.lit(count))
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast(Passages([tuple(r) for r in items.where(block == k).distinct().collect()], window))
        for k in range(count)
    ]


_FOUND = "n_words long, spans array<struct<start:long,stop:long>>, n_hit long, items array<string>"


def _scan(rows: DataFrame, passages, finish: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None) -> DataFrame:
    """Add the hits of one block to those already held in ``rows``; ``finish`` then works on each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch, "text"):
                found = _with_hits(some, passages.value)
                yield finish(found) if finish else found

    return map_arrow(rows, run, rows.schema)


def _with_hits(batch: pa.RecordBatch, passages: Passages) -> pa.RecordBatch:
    texts = [t.translate(_WORD_BYTES) for t in texts_of(batch["text"])]
    counts, hits = passages.occurrences(texts)
    firsts = np.cumsum(counts) - counts
    by_row = defaultdict(list)
    for at, size, items in hits:
        row = int(np.searchsorted(firsts, at, side="right")) - 1
        by_row[row].append((at - firsts[row], size, items))
    spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
    covered = pc.fill_null(batch["n_hit"], 0).to_numpy(zero_copy_only=False).copy()
    for row, found in by_row.items():
        starts, ends = word_places(texts[row])
        inside = np.zeros(counts[row], bool)
        for span in spans[row] or ():
            inside[(starts >= span["start"]) & (ends <= span["stop"])] = True
        names = set(items[row] or ())
        for at, size, some in found:
            inside[at : at + size] = True
            names |= some
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        spans[row] = [
            {"start": int(starts[a]), "stop": int(ends[b - 1])} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())
        ]
        items[row] = sorted(n for n in names if n is not None)
        covered[row] = inside.sum()
    columns = {name: batch[name] for name in batch.schema.names}
    columns["n_words"] = pa.array(counts)
    columns["spans"] = pa.array(
        [x or [] for x in spans], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    )
    columns["n_hit"] = pa.array(covered, pa.int64())
    columns["items"] = pa.array([x or [] for x in items], pa.list_(pa.string()))
    return pa.RecordBatch.from_pydict(columns)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    keep: Column | None = None,
    finish: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """``row, text, n_words, spans, n_hit, items`` per row of ``docs``.

    ``row`` is ``keep``, the id by default. Words are runs of letters, digits
    and non-ASCII characters with A-Z in lower case. ``spans`` are the byte
    ranges of the hit words, ``items`` the sorted ids of the benchmark items
    found. An item of fewer than ``window`` words counts as one window; null
    texts have no words; an item without an id marks words but is not named.
    ``finish`` may change or drop the rows of each Arrow batch once all their
    hits are known, in the same Python pass.
    """
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split(" ", 1) for c in _FOUND.split(", "))]
    rows = docs.select((F.col("doc_id") if keep is None else keep).alias("row"), "text", *empty)
    *others, last = _blocks(benchmark, window)
    for passages in others:
        rows = _scan(rows, passages)
    return _scan(rows, last, finish)


def _without(text: str | None, spans: list) -> str | None:
    """Cut byte ranges out of a text."""
    if not spans:
        return text
    data, parts, at = text.encode(), [], 0
    for span in spans:
        parts.append(data[at : span["start"]])
        at = span["stop"]
    return b"".join([*parts, data[at:]]).decode()


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, drop_share: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark passages: hit words are cut out of ``text``, all other rows stay as they are.

    A document with at least ``drop_share`` of its words hit is dropped
    whole. All columns are kept; ``n_chars``, if there is one, follows the
    new text.
    """

    def cut(found: pa.RecordBatch) -> pa.RecordBatch:
        hit, words = (found[c].to_numpy(zero_copy_only=False) for c in ("n_hit", "n_words"))
        found = found.filter(pa.array((hit == 0) | (hit < drop_share * words)))
        texts = [_without(t, s) for t, s in zip(found["text"].to_pylist(), found["spans"].to_pylist())]
        return found.set_column(found.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    # The text travels once, beside the other columns.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = find_passages(docs, benchmark, window, others, cut)
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_hit") == 0, F.col("row.n_chars")).otherwise(F.length("text"))
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
