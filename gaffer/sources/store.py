"""A versioned table store on plain Parquet with an atomic switch between versions.

Layout under one root folder::

    <root>/<table>/version=<label>/        one Parquet dataset per table version or appended part
    <root>/_manifests/seq=<n>/             one small JSON dataset per commit

A commit writes every table version first and then one manifest listing the
version of every table (or, for an append-only table, its parts). The manifest
is written under a name that readers ignore and renamed into place, so a commit
is there whole or not at all, and a second writer of the same number fails. Readers take the manifest with the greatest ``seq``,
so they see all tables of one commit or of the previous one, never a mix; a
run that fails before its manifest leaves the previous versions in force.
Version labels are chosen by the caller from the input, so a replayed run
rewrites the same label. Writes go through Spark's commit protocol, so the
store works on any file system Spark can write to.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LABEL = re.compile(r"^[A-Za-z0-9_.-]+$")
_COMMIT = re.compile(r"/_manifests/seq=(\d+)/")
_MANIFEST = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)
_MANIFEST_READ = T.StructType([*_MANIFEST.fields, T.StructField("seq", T.LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class TableStore:
    """Versioned tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # reading -----------------------------------------------------------------
    def newest(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the newest commit and its tables' parts; 0 and no tables before the first.

        Folder names tell which commit is newest, so only its own manifest is
        read, however many came before.
        """
        path = f"{self.root}/_manifests"
        if not _exists(self.spark, path):
            return 0, {}
        manifests = self.spark.read.schema(_MANIFEST_READ).json(path)
        seq = max((int(n) for file in manifests.inputFiles() for n in _COMMIT.findall(file)), default=0)
        parts: dict[str, list[str]] = {}
        for r in manifests.where(F.col("seq") == seq).select("table_name", "path").orderBy("path").collect():
            parts.setdefault(r.table_name, []).append(r.path)
        return seq, parts

    def manifest(self) -> dict[str, list[str]]:
        """Table name to the paths of its parts in the newest commit (empty before any).

        A replaced table has one part, its version in force; an append-only
        table has one part per append. The manifest is bounded by the number
        of tables and appends, so collecting it is fine.
        """
        return self.newest()[1]

    def read(self, name: str) -> DataFrame | None:
        """The table in force (all its parts), or None when the store does not hold it."""
        parts = self.manifest().get(name)
        if not parts:
            return None
        # Folders below a part may be partitions, which Spark finds from the folder that all parts share.
        table = parts[0].rsplit("/version=", 1)[0]
        return self.spark.read.option("basePath", table).parquet(*parts).drop("version")

    # writing -----------------------------------------------------------------
    def write_version(self, df: DataFrame, name: str, label: str, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as version ``label`` of ``name``, in folders by ``partition_by``, and return its path.

        A complete version of the same label is reused as it is (the label
        names its input, so its content is the same); a partial one left by
        a failed run is never reused, and a fresh attempt folder is taken.
        """
        if not _LABEL.match(label):
            raise ValueError(f"bad version label {label!r}")
        attempt = 0
        while True:
            suffix = "" if attempt == 0 else f"-{attempt}"
            path = f"{self.root}/{name}/version={label}{suffix}"
            if _exists(self.spark, f"{path}/_SUCCESS"):
                return path
            if not _exists(self.spark, path):
                df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
                return path
            attempt += 1

    def commit(self, paths: dict[str, str], appended: dict[str, str] | None = None) -> int:
        """Switch readers to a new state in one step and return its sequence number.

        ``paths`` replace whole tables; ``appended`` adds one part to an
        append-only table (a part already listed is not added twice, so a
        replayed append is harmless). Other tables keep their parts.
        """
        held_seq, current = self.newest()
        for name, path in paths.items():
            current[name] = [path]
        for name, path in (appended or {}).items():
            held = current.setdefault(name, [])
            if path not in held:
                held.append(path)
        seq = held_seq + 1
        rows = [(n, p.rsplit("version=", 1)[-1], p) for n, ps in sorted(current.items()) for p in ps]
        manifest = self.spark.createDataFrame(rows, _MANIFEST)
        staged = f"{self.root}/_manifests/_staged-{uuid.uuid4().hex}"
        manifest.coalesce(1).write.json(staged)
        self._put_in_place(staged, f"{self.root}/_manifests/seq={seq}")
        return seq

    def _put_in_place(self, staged: str, path: str) -> None:
        """Rename a finished folder; fails if ``path`` exists."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.NONE
        files = hadoop.FileContext.getFileContext(self.spark._jsc.hadoopConfiguration())
        files.rename(hadoop.Path(staged), hadoop.Path(path), options)

    def append(self, df: DataFrame, name: str, label: str, partition_by: Sequence[str] = ()) -> str:
        """Add ``df`` as part ``label`` of the append-only table ``name`` and commit it."""
        path = self.write_version(df, name, label, partition_by)
        self.commit({}, appended={name: path})
        return path

    def write_versions(self, tables: dict[str, DataFrame], label: str) -> dict[str, str]:
        """Write every table as version ``label`` without committing; returns the paths.

        The writes are independent Spark jobs, so they are submitted together
        and the scheduler runs their stages side by side.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self.write_version, df, name, label) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def write_tables(self, tables: dict[str, DataFrame], label: str) -> dict[str, str]:
        """Write all ``tables`` as version ``label``, then switch readers to them together."""
        paths = self.write_versions(tables, label)
        self.commit(paths)
        return paths
