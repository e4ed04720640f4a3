"""Write tokenised documents as flat binary files, and read any of them back.

A file holds the ids of its documents one after another, as 16-bit numbers if
the vocabulary fits into them and else as 32-bit ones. The ends of the
documents and their ``doc_id`` follow as Elias-Fano codes, which take a few
bits for each document, and a short trailer with their place. A training job
can map the ids into memory and find document ``k`` without an offset table.

A range shuffle brings the texts into the order of their ids; each range is
tokenised and written by one task, so that no token is stored twice.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaffer.llm.common import chunks, file_system, map_arrow, saved, texts_of
from gaffer.llm.elias_fano import EliasFano
from gaffer.llm.packing import WordIds

END_OF_DOCUMENT = 2
#: A file is closed once it holds this many tokens.
FILE_TOKENS = 1 << 28
#: Text bytes of one task, unless the session's shuffle partitions are too few for that, and at most.
TASK_BYTES, MOST_TASK_BYTES = 16 << 20, 1 << 30
#: Tokens of a file that one task reads, and those that it holds at once unless one document has more.
SPLIT_TOKENS, READ_TOKENS = 1 << 24, 1 << 20
INDEX = "path string, part int, number int, documents long, tokens long"
_TRAILER = struct.Struct("<QQqBB")
#: Letters and digits to "a", full stops and commas to ".", white space to a space, other marks to "x".
_SHAPE = bytes(32 if c < 33 else 46 if c in b".," else 97 if c > 127 or chr(c).isalnum() else 120 for c in range(256))
#: Bytes of ASCII and of the letters that UTF-8 writes with a leading C3.
_COMMON = bytes([*range(128), *range(0x80, 0xC0), 0xC3])
_WORD_END = re.compile(rb"(?:(?<=[!-~])|(?<=\xc3[\x80-\xbf])) ")


class PieceIds(WordIds):
    """Token ids of texts under a byte-level vocabulary, whose tokens may begin with a space.

    Such a vocabulary never joins a letter to the space or the single sentence
    mark after it, so a text can be cut there and each distinct piece is
    tokenised once.
    """

    def _ids(self, word: str) -> list[int]:
        bare = word.removeprefix(" ")
        if bare.isalpha() and max(bare) < "ɐ":  # one run of Latin letters is one unit of the vocabulary
            letters = word.encode().decode("latin-1").translate(self.letters)
            return [token.id for token in self.model.tokenize(letters)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text, as little-endian unsigned 32-bit integers."""
        if b"\0" in text or b"<|" in text:
            ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        shape = text.translate(_SHAPE)
        plain = not (text.translate(None, _COMMON) or b"\xc3\x97" in text or b"\xc3\xb7" in text)
        if plain and not any(s in shape for s in (b"  ", b"..", b"x.", b" .")):
            text = text.replace(b". ", b"\0. ").replace(b", ", b"\0, ").replace(b".\n", b"\0.\n")
            text = text.replace(b"\n", b"\0\n\0").replace(b" ", b"\0 ")
        else:
            text = _WORD_END.sub(b"\0 ", text)
        return b"".join([self[piece] for piece in text.split(b"\0") if piece])


_PIECE_IDS: dict[str, PieceIds] = {}


def piece_ids(definition: str) -> PieceIds:
    """The process's table of pieces for a tokenizer definition."""
    if definition not in _PIECE_IDS:
        _PIECE_IDS[definition] = PieceIds(definition)
    return _PIECE_IDS[definition]


class _Writer:
    """One open file: ids go out at once, document ends and ids are kept until it is closed."""

    def __init__(self, folder: str, id_type: str):
        self.system, root = file_system(folder)
        self.system.create_dir(root, recursive=True)
        self.name, self.id_type = f"tokens-{uuid.uuid4().hex}.bin", id_type
        self.out = self.system.open_output_stream(f"{root}/{self.name}", compression=None)
        self.tokens, self.sizes, self.doc_ids, self.nulls = 0, [], [], 0

    def add(self, doc_ids: pa.Array, ids: list[np.ndarray]) -> None:
        self.out.write(np.concatenate(ids).astype(self.id_type).tobytes())
        sizes = np.array([len(x) for x in ids], np.int64)
        self.tokens += int(sizes.sum())
        self.sizes.append(sizes)
        self.nulls += doc_ids.null_count
        self.doc_ids.append(doc_ids.drop_null().to_numpy(zero_copy_only=False))

    def close(self) -> dict[str, object]:
        """Write the codes and the trailer; returns the file's entry in the index."""
        ends = np.cumsum(np.concatenate(self.sizes))
        doc_ids = np.concatenate(self.doc_ids)
        least = int(doc_ids[0]) if len(doc_ids) else 0
        above = doc_ids.astype(np.uint64) - np.uint64(least % 2**64)
        codes = EliasFano.encode(ends).to_bytes() + EliasFano.encode(above).to_bytes()
        width = np.dtype(self.id_type).itemsize
        self.out.write(codes + _TRAILER.pack(len(codes), self.nulls, least, width, 1))
        self.out.close()
        return {"path": self.name, "documents": len(ends), "tokens": self.tokens}


def write_tokens(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write the ids of every row of ``docs`` (``doc_id, text``) to ``folder``; returns the index of its files.

    Documents are in ascending order of ``doc_id``, those without one first;
    rows with equal ids are all written. A null or empty text is one end
    id. An empty table gives no files. Other columns are ignored.
    ``tokenizer`` is the path of a byte-level vocabulary that the driver can
    read, and every executor must reach ``folder``. The index names only files
    of tasks that finished, so a task that runs twice does no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    id_type = "<u2" if piece_ids(definition).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    most = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // MOST_TASK_BYTES + 1)
    # Rows with equal ids are told apart by their texts, so that one range never has to hold all of them.
    order = ["doc_id", F.xxhash64("text")]
    ranges = texts.repartitionByRange(min(most, total // TASK_BYTES + 1), *order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, file = TaskContext.get().partitionId(), 0, None
        encode = piece_ids(shared.value).encode
        for batch in batches:
            for some in chunks(batch, "text"):
                file = file or _Writer(folder, id_type)
                file.add(some["doc_id"], [np.frombuffer(encode(t) + end, "<u4") for t in texts_of(some["text"])])
                if file.tokens >= FILE_TOKENS:
                    yield _entry(file, part, number)
                    number, file = number + 1, None
        if file:
            yield _entry(file, part, number)

    map_arrow(ranges, write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _entry(file: _Writer, part: int, number: int) -> pa.RecordBatch:
    types = {"path": pa.string(), "part": pa.int32(), "number": pa.int32(), "documents": pa.int64(), "tokens": pa.int64()}
    return pa.RecordBatch.from_pylist([{**file.close(), "part": part, "number": number}], pa.schema(types))


class TokenFile:
    """One file opened for reading; finds documents by number or by place without reading other ids."""

    def __init__(self, folder: str, name: str):
        system, root = file_system(folder)
        self.file = system.open_input_file(f"{root}/{name}")
        size = self.file.size()
        codes, self.nulls, self.least, self.width, _ = _TRAILER.unpack(self.file.read_at(_TRAILER.size, size - _TRAILER.size))
        self.ends, rest = EliasFano.from_bytes(self.file.read_at(codes, size - _TRAILER.size - codes))
        self.above, _ = EliasFano.from_bytes(rest)

    def first_from(self, place: int) -> int:
        """Number of the first document that starts at token ``place`` or later."""
        return 0 if place <= 0 else min(self.ends.below(place) + 1, self.ends.size)

    def doc_ids(self, first: int, stop: int) -> list[int | None]:
        known = self.above.select(max(first - self.nulls, 0), max(stop - self.nulls, 0))
        return [None] * (stop - first - len(known)) + [self.least + k for k in known.tolist()]

    def documents(self, first: int, stop: int) -> Iterator[pa.RecordBatch]:
        """``doc_id, start, ids`` of documents ``first`` to ``stop`` (left out), ``READ_TOKENS`` or one at a time."""
        while first < stop:
            begin = int(self.ends.select(first - 1, first)[0]) if first else 0
            after = max(first + 1, min(stop, self.ends.below(begin + READ_TOKENS + 1), first + READ_TOKENS // 16))
            ends = self.ends.select(first, after)
            data = self.file.read_at(int(ends[-1] - begin) * self.width, begin * self.width)
            ids = np.frombuffer(data, f"<u{self.width}").astype("<u4")
            places = np.concatenate(([begin], ends))
            offsets = pa.array((places - begin) * 4, pa.int64())
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(self.doc_ids(first, after), pa.int64()), "start": places[:-1], "ids": packed.cast(pa.binary())}
            )
            first = after


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files of ``index``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` are little-endian unsigned 32-bit integers. Large files are read
    by several tasks, each of which takes the documents that start in its part.
    """
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, whatever the size of the documents.
    files = index.select("path", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    parts = files.select("path", "base", F.explode(F.expr(f"sequence(0, tokens - 1, {SPLIT_TOKENS})")).alias("begin"))
    parts = saved(parts, "tokens")
    spread = parts.repartition(max(1, parts.count()), "path", "begin")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                file = TokenFile(folder, part["path"])
                first, stop = (file.first_from(part["begin"] + k) for k in (0, SPLIT_TOKENS))
                for some in file.documents(first, stop):
                    start = pa.array(some["start"].to_numpy() + part["base"])
                    yield pa.RecordBatch.from_pydict({"doc_id": some["doc_id"], "start": start, "ids": some["ids"]})

    return map_arrow(spread, read, "doc_id long, start long, ids binary")
