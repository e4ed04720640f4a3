"""Pack tokenised documents into fixed-length training sequences: concatenate and cut.

A first pass tokenises every document once and keeps a running token count in
each task. The totals of the tasks give every document its place in one global
token stream, and a second pass cuts that stream every ``length`` tokens. No
token is padding but in the last sequence, and no task waits for another.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaffer.llm.common import chunks, map_arrow, saved, texts_of

END_OF_DOCUMENT = 1
#: Words whose ids a process collects before it drops those it has not met since the last time.
REMEMBERED_WORDS = 300_000
_SENTENCE_MARK = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")
#: Bytes of ASCII and of the letters that UTF-8 writes with a leading C3; the rest needs a closer look.
_COMMON = bytes([*range(128), *range(0x80, 0xC0), 0xC3])
_RARE_SIGNS = (b"\xc3\x97", b"\xc3\xb7")
#: Letters and digits to "a", sentence marks to a full stop, white space to a space, other marks to "x".
_SHAPE = bytes(
    32 if c in b" \t\n\v\f\r" else 46 if c in b".," else 97 if c > 127 or chr(c).isalnum() else 120 for c in range(256)
)


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte that has none of its own."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in plain)}


def _split_marks(text: bytes) -> bytes:
    """Put a space before single sentence marks that end a word, which the vocabulary never joins to it.

    Words then repeat far more often, and their ids need not be looked up anew.
    """
    shape = text.translate(_SHAPE)
    if b".." in shape or b"x." in shape or text.translate(None, _COMMON) or any(s in text for s in _RARE_SIGNS):
        return _SENTENCE_MARK.sub(rb" \1", text)
    return text.replace(b". ", b" . ").replace(b", ", b" , ").replace(b".\n", b" .\n")


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian unsigned 32-bit integers.

    The vocabulary drops white space and never joins tokens across it, so a
    text's ids are its words' ids, and each distinct word is tokenised once.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(word)
        if packed is None:
            ids = self._ids(word.decode())
            packed = pack_ids(f"<{len(ids)}I", *ids)
        self[word] = packed
        return packed

    def _ids(self, word: str) -> list[int]:
        text = word
        if word.isalpha() and max(word) < "ɐ":  # one run of Latin letters is one unit of the vocabulary
            word = unicodedata.normalize("NFC", word).lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.letters) if word.isalpha() else ""
            if word:
                return [token.id for token in self.model.tokenize(word)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        if b"<|" not in text:  # lower case could turn other text into a special token
            text = _split_marks(text.lower())
        return b"".join(map(self.__getitem__, text.split()))


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(definition: str) -> WordIds:
    """The process's word table for a tokenizer definition."""
    if definition not in _WORD_IDS:
        _WORD_IDS[definition] = WordIds(definition)
    return _WORD_IDS[definition]


def tokenise(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``part, doc_id, before, n, ids`` per row of ``docs``.

    ``ids`` ends with the end-of-document id; ``before`` counts the tokens of
    earlier rows in the same ``part`` (task). ``tokenizer`` is the path of a
    tokenizer file that the driver can read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        encode = word_ids(definition.value).encode
        for batch in batches:
            for some in chunks(batch, "text"):
                ids = [encode(t) + end for t in texts_of(some["text"])]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                stops = before + np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": np.full(len(ids), part, np.int32),
                        "doc_id": some["doc_id"],
                        "before": stops - sizes,
                        "n": sizes,
                        "ids": pa.array(ids, pa.binary()),
                    }
                )
                before = int(stops[-1])

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return map_arrow(columns, run, "part int, doc_id long, before long, n long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens; only the last sequence may be shorter.

    Returns per piece ``doc_id``, ``start`` (its document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence). Every document
    ends with one end-of-document id, so a null or empty text is one token. A
    repeated row is packed again; an empty table gives no pieces; other
    columns are ignored.
    """
    tokens = saved(tokenise(docs, tokenizer), "packing")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the first pass, whatever the size of the documents.
    offsets = (
        tokens.groupBy("part")
        .agg(F.sum("n").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    )
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("at"), "n", "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch, "ids"):
                yield _pieces(some, length)

    return map_arrow(
        placed,
        cut,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def _pieces(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cut each row's tokens where its place in the stream is a multiple of ``length``."""
    at, n = (batch[c].to_numpy(zero_copy_only=False) for c in ("at", "n"))
    first, last = at // length, (at + n - 1) // length
    counts = last - first + 1
    row = np.repeat(np.arange(len(at)), counts)
    sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.maximum(sequence * length, at[row])
    start = begin - at[row]
    size = np.minimum((sequence + 1) * length, (at + n)[row]) - begin
    ids = [memoryview(x) for x in batch["ids"].to_pylist()]
    cuts = zip(row.tolist(), (start * 4).tolist(), ((start + size) * 4).tolist())
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": batch["doc_id"].take(pa.array(row)),
            "start": start,
            "length": size,
            "ids": pa.array([bytes(ids[r][a:b]) for r, a, b in cuts], pa.binary()),
            "doc_tokens": n[row],
            "sequence_id": sequence,
            "offset": begin - sequence * length,
        }
    )
