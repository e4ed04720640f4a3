"""Helpers shared by the text operators: Arrow batches, label folds, intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaffer.session import new_run_folder

#: Bytes that Spark hands to a Python task at once, unless the session sets another limit.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Text bytes handled at once inside a task; a longer single text is still handled whole.
CHUNK_BYTES = 1 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The copy outlives any executor, so later stages neither recompute the
    plan above it nor depend on the machines that ran it.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most about ``max_rows`` labelled documents.

    Ids are thinned by hash, alike on every run, before the texts are looked
    up, so the side that is broadcast holds about ``max_rows`` narrow rows at
    any size. A document labelled twice counts once, with its largest label;
    rows with a null id, text or label are left out.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    kept = thinned(known, "doc_id", max_rows)
    return docs.select("doc_id", "text").dropna().join(F.broadcast(kept), "doc_id").select("text", "label")


def thinned(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df`` chosen by a hash of ``key``; all of them when there are fewer."""
    total = df.count()
    if total <= max_rows:
        return df
    return df.where(F.xxhash64(F.lit("sample"), F.col(key)) < hash_limit(max_rows, total))


def hash_limit(wanted: int, total: int) -> int:
    """The 64-bit hash value below which about ``wanted`` of a larger number of hashes lie, however large it is."""
    return (wanted << 64) // total - (1 << 63)


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, empty for null."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold at most ``limit`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_arrow(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``df.mapInArrow`` with batches bounded in bytes, since ten thousand long texts can exceed a task's memory.

    The limit is a setting of the session; one that the session already has is kept.
    """
    settings = df.sparkSession.conf
    if settings.get(_BATCH_SETTING, None) is None:
        settings.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def map_batches(
    df: DataFrame, text: str, function: Callable[[pa.RecordBatch], dict[str, object]], schema: str
) -> DataFrame:
    """Run ``function`` over bounded Arrow slices of ``df``; it returns the columns named in ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                yield pa.RecordBatch.from_pydict(function(part))

    return map_arrow(df, run, schema)
