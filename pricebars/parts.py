"""Tables that change in part.

Rows are kept in parts, such as one for each month, and a manifest names the
folders that make up each part of a version::

    <root>/<name>/w-<uuid>/part=2025-03/   what one commit wrote for one part
    <root>/<name>/m00000012.json           {"2025-03": ["w-<uuid>/part=2025-03"], ...}

A commit writes only the parts it changes.  The new manifest takes all others
over from the version before, so their files stay as they are, and it becomes
visible by one rename: a reader sees all of a commit or nothing.  A part can be
replaced, or extended by another folder without touching what it holds.

Manifests list parts, not rows or files, so they stay small enough for the
driver: a few hundred entries for decades of months.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricebars import storage

MANIFEST = re.compile(r"m(\d{8})\.json")
PART = "part"

#: Manifests and part folders that this process wrote and has not removed.  With the
#: folders go their columns, which Spark would otherwise start a job to look up.
_written: dict[str, StructType | None] = {}


class ConflictError(RuntimeError):
    """Another writer committed a version in the meantime."""


def month(date: Column) -> Column:
    """The part of a date: its month as yyyy-MM."""
    # Cut from the date's text: a formatted date costs many times as much for each row.
    return F.substring_index(date.cast("date").cast("string"), "-", 2)


def distinct_parts(rows: DataFrame, part: Column) -> list[str]:
    """The parts that ``rows`` fall into, of which there are few."""
    return sorted(r[0] for r in rows.select(part.alias(PART)).distinct().collect())


class PartedTable:
    """A versioned table at ``<root>/<name>``; ``part`` gives the part of a row."""

    def __init__(self, spark: SparkSession, root: str, name: str, part: Callable[[], Column]):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.part = part

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        found = map(MANIFEST.fullmatch, storage.list_names(self.spark, self.path))
        return sorted(int(m.group(1)) for m in found if m)

    def latest_at_most(self, version: int) -> int | None:
        older = [v for v in self.versions() if v <= version]
        return older[-1] if older else None

    def current_version(self) -> int | None:
        return self.versions()[-1] if self.versions() else None

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/m{version:08d}.json"

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """The folders of each part, below the table's own; empty without a version."""
        version = self.current_version() if version is None else version
        return {} if version is None else json.loads(storage.read_marker(self.spark, self._manifest_path(version)))

    def read(self, version: int | None = None, parts: Callable[[str], bool] = lambda part: True) -> DataFrame | None:
        """The rows of all parts that ``parts`` accepts, in the current or a given
        version; None when these hold no rows."""
        paths = [f"{self.path}/{folder}" for part, folders in self.folders(version).items() if parts(part) for folder in folders]
        if not paths:
            return None
        columns = next(filter(None, map(_written.get, paths)), None)
        return (self.spark.read.schema(columns) if columns else self.spark.read).parquet(*paths)

    def read_before(self, version: int, parts: Callable[[str], bool] = lambda part: True) -> DataFrame | None:
        """``read`` of the newest version below ``version``."""
        before = self.latest_at_most(version - 1)
        return None if before is None else self.read(before, parts)

    def commit(self, rows: DataFrame | None, replace: Iterable[str] = (), version: int | None = None, sort_within: Iterable[str] = ()) -> bool:
        """Write ``rows`` and make them part of a new version.

        The parts in ``replace`` then hold only their rows from ``rows``; every
        other part keeps what it had and gains its own.  Streams number
        versions after their micro-batches: with ``version`` given, the call
        returns False and changes nothing if that version is there.  Without
        it, a version committed by another writer in the meantime is an error.
        """
        before = self.current_version() if version is None else self.latest_at_most(version)
        if version is not None and before == version:
            return False
        target = (before or 0) + 1 if version is None else version
        made = self.folders(before) if before is not None else {}
        for part in replace:
            made.pop(part, None)
        folder = f"w-{uuid.uuid4().hex}"
        written = self._write(rows, folder, tuple(sort_within)) if rows is not None else []
        for part in written:
            made.setdefault(part, []).append(f"{folder}/{PART}={part}")
        pending = f"{self.path}/_tmp-{uuid.uuid4().hex}"
        storage.write_marker(self.spark, pending, json.dumps(made, sort_keys=True))
        if storage.commit_folder(self.spark, pending, self._manifest_path(target)):
            _written[self._manifest_path(target)] = None
            _written.update((f"{self.path}/{folder}/{PART}={part}", rows.schema) for part in written)
            return True
        storage.remove(self.spark, f"{self.path}/{folder}")
        if version is None:
            raise ConflictError(f"version {target} of {self.path} was committed by another writer")
        return False

    def _write(self, rows: DataFrame, folder: str, sort_within: tuple[str, ...]) -> list[str]:
        """Write ``rows`` by part and return the parts; remove what is there if that fails."""
        path = f"{self.path}/{folder}"
        # Gathers each part in as few tasks as its size needs.
        dealt = rows.withColumn(PART, self.part()).hint("rebalance", F.col(PART))
        try:
            dealt.sortWithinPartitions(PART, *sort_within).write.partitionBy(PART).parquet(path)
        except Exception:
            storage.remove(self.spark, path)
            raise
        return [n.removeprefix(f"{PART}=") for n in storage.list_names(self.spark, path) if n.startswith(f"{PART}=")]

    def expire(self, keep: int = 1) -> list[int]:
        """Remove all but the newest ``keep`` versions and the folders that only
        they named; returns their numbers.  Only what this process wrote goes."""
        if keep < 1:
            raise ValueError("the current version cannot be removed")
        versions = self.versions()
        old = [v for v in versions[:-keep] if self._manifest_path(v) in _written]
        named = {v: {f for folders in self.folders(v).values() for f in folders} for v in versions} if old else {}
        for version in old:
            storage.remove(self.spark, self._manifest_path(version))
            _written.pop(self._manifest_path(version), None)
            for folder in named.pop(version).difference(*named.values()):
                if (path := f"{self.path}/{folder}") in _written:
                    storage.remove(self.spark, path)
                    _written.pop(path, None)
        return old
