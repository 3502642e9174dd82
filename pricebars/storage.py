"""Versioned table storage with atomic replacement.

A table is a folder holding one sub-folder per committed version::

    <root>/<name>/v00000001/   part files + _SUCCESS
    <root>/<name>/v00000002/
    <root>/<name>/_tmp-<uuid>/ a write in progress, or one that failed

A write goes to a fresh ``_tmp-`` folder first and is committed by renaming
that folder to the next version number.  A folder rename is a single
metadata operation on HDFS and on local file systems, so a reader either sees
the previous version or the new one, never a half-written table; a failed
write leaves the previous version readable.  The current version is the
highest committed number.  Old versions stay in place for readers that started
earlier, until ``Table.expire`` removes those that this process wrote.

All file-system calls go through Hadoop's ``FileSystem`` of the session, so
the same code works on a local folder or a cluster file system.

The default root is a ``pricebars`` folder inside the session's
``spark.checkpoint.dir``: the shared folder a cluster names for lineage cuts
and job state.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

VERSION = re.compile(r"v(\d{8})")

#: Version folders that this process committed and has not removed.
_committed: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when it is unset.

    Taken from the ``spark.checkpoint.dir`` setting, else from the folder
    given to ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def warehouse(spark: SparkSession) -> str:
    """Folder under which the pipeline's tables are kept."""
    return f"{checkpoint_root(spark)}/pricebars"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def write_pending(df: DataFrame, folder: str) -> str:
    """Write ``df`` to a fresh ``_tmp-`` folder in ``folder``; when that fails,
    remove what was written."""
    tmp = f"{folder}/_tmp-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(tmp)
    except Exception:
        remove(df.sparkSession, tmp)
        raise
    return tmp


def _move(spark: SparkSession, pending: str, target: str) -> bool:
    """Rename ``pending`` to ``target``; False when ``target`` exists.

    Some file systems move a folder into an existing target and call that a
    success.  This happens when another writer creates the target between the
    check and the rename; the folder is then taken out again.
    """
    fs, src = _path(spark, pending)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        return False
    moved = fs.rename(src, dst)
    inside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst, src.getName())
    if moved and fs.exists(inside):
        fs.rename(inside, src)
        return False
    if not moved and not fs.exists(dst):
        raise OSError(f"cannot rename {pending} to {target}")
    return moved


def commit_folder(spark: SparkSession, pending: str, target: str) -> bool:
    """Rename a finished folder or file to ``target`` unless ``target`` exists.

    Returns False, and removes ``pending`` (a folder the caller just wrote),
    when another attempt committed ``target`` first.
    """
    if _move(spark, pending, target):
        return True
    remove(spark, pending)
    return False


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file once; an existing marker is left as it is."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        return
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker; None when there is none."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


class Table:
    """A versioned Parquet table at ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"

    @classmethod
    def of(cls, spark: SparkSession, name: str, root: str | None = None) -> "Table":
        return cls(spark, root or warehouse(spark), name)

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        out = []
        for n in list_names(self.spark, self.path):
            m = VERSION.fullmatch(n)
            if m and exists(self.spark, f"{self.path}/{n}/_SUCCESS"):
                out.append(int(m.group(1)))
        return out

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def current_path(self) -> str | None:
        v = self.current_version()
        return None if v is None else self.version_path(v)

    def read(self, version: int | None = None) -> DataFrame:
        """The current (or a given) version; an error when none exists."""
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        return self.spark.read.parquet(self.version_path(v))

    def read_or(self, empty: DataFrame) -> DataFrame:
        """The current version, or ``empty`` when the table has none yet."""
        return empty if self.current_version() is None else self.read()

    def replace(self, df: DataFrame, sort_within: list[str] | None = None, accept: Callable[[], None] | None = None) -> int:
        """Write ``df`` as the next version and switch to it atomically.

        Returns the committed version number.  ``accept`` is called between
        the write and the switch.  When it or the write fails, the folder of
        this attempt is removed and the previous version stays current.
        """
        pending = write_pending(df.sortWithinPartitions(*sort_within) if sort_within else df, self.path)
        try:
            if accept is not None:
                accept()
        except Exception:
            remove(self.spark, pending)
            raise
        version = (self.current_version() or 0) + 1
        while not _move(self.spark, pending, self.version_path(version)):
            version += 1
        _committed.add(self.version_path(version))
        return version

    def latest_at_most(self, version: int) -> int | None:
        """The highest committed version not above ``version``."""
        older = [v for v in self.versions() if v <= version]
        return older[-1] if older else None

    def replace_at(self, df: DataFrame, version: int, sort_within: list[str] | None = None) -> bool:
        """Commit ``df`` as exactly ``version``, once.

        Streams number versions after their micro-batches, so a batch that is
        run again after a restart finds its version committed and changes
        nothing: the call returns False and leaves that version as it is.
        """
        if self.latest_at_most(version) == version:
            return False
        pending = write_pending(df.sortWithinPartitions(*sort_within) if sort_within else df, self.path)
        done = commit_folder(self.spark, pending, self.version_path(version))
        if done:
            _committed.add(self.version_path(version))
        return done

    def expire(self, keep: int = 1) -> list[int]:
        """Remove all but the newest ``keep`` versions; returns the removed numbers.

        Only versions that this process committed are removed, oldest first,
        so older ones of earlier runs stay.  A version stops being readable
        before its files go.  After a stop halfway the current version is
        untouched and another call removes the rest.
        """
        if keep < 1:
            raise ValueError("the current version cannot be removed")
        kept, removed = self.versions()[-keep:], []
        for version in range(kept[0] if kept else 0):
            path = self.version_path(version)
            if path in _committed:
                fs, folder = _path(self.spark, path)
                fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), False)
                fs.delete(folder, True)
                _committed.discard(path)
                removed.append(version)
        return removed

    def replace_and_read(self, df: DataFrame, sort_within: list[str] | None = None, accept: Callable[[], None] | None = None) -> DataFrame:
        """``replace`` then read back exactly the version just committed."""
        return self.read(self.replace(df, sort_within, accept))
