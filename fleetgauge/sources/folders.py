"""Folder operations and atomic writes on any Hadoop-compatible file system."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_COMMIT_NUMBER_DIGITS = 10
_LATEST = "_index/latest"
_LABELS = "_index/labels"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
    )


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet paths, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. An existing table is never overwritten."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, [path], df.schema)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, the same way Spark accesses its data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths relative to this folder, sorted by name."""
        statuses = self._files.globStatus(self._hadoop_path(self / pattern))
        if not statuses:
            return []
        # Concatenate the paths in the JVM, since a Py4J round trip costs far more than listing an entry.
        apache = self._jvm.org.apache
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        base_path = (
            statuses[0].getPath().toString().rsplit("/", pattern.count("/") + 1)[0]
        )
        return f",{listing[1:-1]}".split(f",{base_path}/")[1:]

    def size(self, name: str) -> int:
        return sum(
            status.getLen()
            for status in self._files.listStatus(self._hadoop_path(self / name))
        )

    def stamp_in_order(self, pattern: str) -> None:
        """Set increasing modification times in file name order, since file streams read the oldest files first."""
        names = self.glob(pattern)
        for mtime_ms, name in enumerate(
            names, start=int(1000 * time.time()) - len(names)
        ):
            self._files.setTimes(self._hadoop_path(self / name), mtime_ms, -1)

    def make(self, name: str) -> None:
        self._files.mkdirs(self._hadoop_path(self / name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._hadoop_path(self / name), self._hadoop_path(self / new_name)
        ):
            raise OSError(f"could not rename {self / name} to {new_name}")


@dataclass(frozen=True, order=True)
class Commit:
    """A committed write. The label identifies the writer so that replays can be detected."""

    number: int
    label: str

    @property
    def name(self) -> str:
        return f"commit-{self.number:0{_COMMIT_NUMBER_DIGITS}d}-{self.label}"

    @classmethod
    def named(cls, name: str) -> Commit:
        _, number, label = name.split("-", 2)
        return cls(int(number), label)


class CommitLog(Folder):
    """A folder of sequentially numbered commits, each published atomically as a subfolder.

    Each write goes to a hidden staging folder and is committed with a single rename. Like Spark's
    streaming checkpoints, this requires atomic renames and a single writer at a time.

    Just before the rename, empty markers index the commit and its label. They are only hints and are
    validated before use, but they avoid listing a folder that grows with every write.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.spark = spark
        self._published: set[str] = set()

    def commits(self) -> list[Commit]:
        return [Commit.named(name) for name in self.glob("commit-*")]

    def latest(self) -> Commit | None:
        for marker in self.glob(f"{_LATEST}/*"):
            if self.has(name := marker.rpartition("/")[2]):
                return Commit.named(name)
        return max(self.commits(), default=None)

    def next_commit(self, label: str) -> Commit:
        latest = self.latest()
        return Commit(latest.number + 1 if latest else 0, label)

    def with_label(self, label: str) -> Commit | None:
        names = (
            self.glob(f"commit-{'?' * _COMMIT_NUMBER_DIGITS}-{label}")
            if self.has(f"{_LABELS}/{label}")
            else []
        )
        return Commit.named(names[-1]) if names else None

    @contextmanager
    def publishing(self, commit: Commit) -> Iterator[Folder]:
        """Yield a staging folder and publish it as ``commit`` if the block succeeds."""
        with self.drafting(commit.name) as staging:
            yield staging
            if self.next_commit(commit.label) != commit:
                raise FileExistsError(f"another writer has changed {self.path}")
            self._announce(commit)
        self._published.add(commit.name)

    @contextmanager
    def drafting(self, name: str) -> Iterator[Folder]:
        """Yield a staging folder and rename it to ``name`` on success, without registering a numbered commit."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        self.make(staging_name)
        try:
            yield Folder(self.spark, self / staging_name)
        except Exception:
            self._files.delete(self._hadoop_path(self / staging_name), True)
            raise
        self.rename(staging_name, name)

    def _announce(self, commit: Commit) -> None:
        self.make(f"{_LABELS}/{commit.label}")
        marker = f"{_LATEST}/{commit.name}"
        existing_markers = self.glob(f"{_LATEST}/*")
        if not existing_markers:
            self.make(marker)
        elif existing_markers[0] != marker:
            self.rename(existing_markers[0], marker)

    def remove_if_own(self, entry: str) -> None:
        """Delete ``COMMIT/NAME`` only if this instance published that commit."""
        commit_name, _ = entry.split("/")
        if commit_name in self._published:
            self._files.delete(self._hadoop_path(self / entry), True)
