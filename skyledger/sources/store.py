"""A versioned store of the five registry tables on any Hadoop-compatible file system.

Layout under a store root::

    <root>/_log/<number>.json                 the commit log: one small entry per event
    <root>/v-<batch>-<token>/<table>.parquet  tables written for one batch
    <root>/v-<batch>-<token>/payload_rejects.parquet
    <root>/history-<token>/<table>            every row of a load with the batches it was there for
    <root>/records-<token>                    keys of the feed records that a load applied
    <root>/late-<token>                       records that came after their batch was committed

The log is a sequence of numbered entries. A writer first appends an entry that makes it the
store's writer, then one entry per version. An entry appears complete or not at all, and each
number can be taken once. A writer that finds its next number taken has been replaced and can
commit no more. So there is one writer at a time, a crashed writer blocks nobody, and one that was
only slow cannot commit over its successor.

Readers see a version once its entry is there. A rejected batch commits an entry that points at
the previous tables. Partly written folders of a failed attempt are never read and never reused: a
retry writes a new folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

LOG = "_log"


class WriterReplaced(RuntimeError):
    """Another writer has taken over the store; this one must not commit."""


@dataclass(frozen=True)
class Version:
    """A committed version: the batch it applied (none for the initial tables) and its tables.

    ``fetched`` counts the records of the batch per feed, ``rows`` the rows of each table;
    ``records`` names the table with the keys of the records that the batch was made of, ``history``
    the folder that tells which rows the batch touched.
    ``corrections`` says what has been put right after the fact (``skyledger.plans.corrections``).
    """
    batch: int | None
    status: str
    tables_dir: str
    high_water: int
    payloads_accepted: int | None = None
    payloads_rejected: int | None = None
    fetched: dict[str, int] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    records: str | None = None
    corrections: dict = field(default_factory=dict)
    history: str | None = None


class StoreFiles:
    """Small-file operations (log entries, markers, listings) through Hadoop's file API."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(self.root)
        self.fs = path.getFileSystem(conf)
        self._context = self._hadoop.FileContext.getFileContext(self.fs.makeQualified(path).toUri(), conf)
        self._no_options = spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)

    def _path(self, p: str):
        return self.fs.makeQualified(self._hadoop.Path(p))

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._path(p)))

    def publish(self, p: str, text: str) -> bool:
        """Make a file appear with its whole text; False if there is one of that name already."""
        target = self._path(p)
        draft = self._hadoop.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
        out = self.fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        try:
            self._context.rename(draft, target, self._no_options)
        except Exception:
            self.fs.delete(draft, False)
            if self.fs.exists(target):
                return False
            raise
        return True

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self._path(p))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def names(self, p: str) -> list[str]:
        """Names of the published files of a folder, sorted; none if the folder is absent."""
        if not self.exists(p):
            return []
        found = [str(s.getPath().getName()) for s in self.fs.listStatus(self._path(p))]
        return sorted(n for n in found if not n.startswith("."))

    def holds_files(self, p: str) -> bool:
        """Whether a folder has any file with content, at any depth; False if it is absent."""
        if not self.exists(p):
            return False
        found = self.fs.listFiles(self._path(p), True)
        while found.hasNext():
            status = found.next()
            if status.getLen() > 0 and not str(status.getPath().getName()).startswith((".", "_")):
                return True
        return False

    def remove_own_folder(self, p: str) -> None:
        """Delete a scratch folder that the caller created earlier in the same run."""
        self.fs.delete(self._path(p), True)


class StoreWriter:
    """The one writer of a store, from the moment it is made until the next one is made."""

    def __init__(self, files: StoreFiles):
        self.files = files
        names = files.names(f"{files.root}/{LOG}")
        self._next = int(names[-1].split(".")[0]) + 1 if names else 0
        self._append({"kind": "writer"})

    def _append(self, entry: dict) -> None:
        if not self.files.publish(f"{self.files.root}/{LOG}/{self._next:012d}.json", json.dumps(entry)):
            raise WriterReplaced(f"another writer has taken over {self.files.root}")
        self._next += 1

    def commit(self, version: Version) -> None:
        self._append({"kind": "version", **asdict(version)})

    def commit_late(self, path: str, records: dict[int, int]) -> None:
        """Records that came after their batch was committed: where they are, how many a batch."""
        self._append({"kind": "late", "path": path, "records": {str(b): n for b, n in records.items()}})


def new_version_dir(root: str, batch: int) -> str:
    return f"{root.rstrip('/')}/v-{batch:09d}-{uuid.uuid4().hex[:12]}"


def _newest_first(files: StoreFiles) -> Iterator[dict]:
    for name in reversed(files.names(f"{files.root}/{LOG}")):
        yield json.loads(files.read_text(f"{files.root}/{LOG}/{name}"))


def _version(entry: dict) -> Version:
    return Version(**{k: v for k, v in entry.items() if k != "kind"})


def committed_versions(files: StoreFiles) -> list[Version]:
    """All committed versions, oldest first."""
    return [_version(e) for e in _newest_first(files) if e["kind"] == "version"][::-1]


def late_entries(files: StoreFiles) -> list[tuple[str, dict[int, int]]]:
    """Where late records were written, with their number per batch."""
    return [(e["path"], {int(b): n for b, n in e["records"].items()})
            for e in _newest_first(files) if e["kind"] == "late"]


def latest_version(files: StoreFiles) -> Version | None:
    return next((_version(e) for e in _newest_first(files) if e["kind"] == "version"), None)


def latest_tables(spark: SparkSession, root: str, initial_tables_dir: str | None = None) -> str:
    """The tables folder of the newest committed version (or the initial tables if none)."""
    version = latest_version(StoreFiles(spark, root))
    if version:
        return version.tables_dir
    if initial_tables_dir is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return initial_tables_dir
