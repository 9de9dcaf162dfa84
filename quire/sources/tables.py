"""Stored tables in versions: a change becomes visible as a whole or not at all.

Layout of a table::

    <path>/data/run=<id>/[<partition column>=<value>/]part-*.parquet
    <path>/versions/<number>.json

Every write goes to a new data folder, which nothing reads yet. Then a small file names
the data that make up the next version, and takes its place by one rename. So a job stopped
at any point leaves the table as it was, and readers of an older version aren't disturbed.
A version can carry notes, such as the nights that it holds, which are thereby always in
step with the data.

Nothing is removed here. ``superseded`` lists data folders that the current version no
longer needs, for the storage's own retention rules. Writers of one table take turns; if two
meet, the later one fails and can be repeated.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class ConcurrentChange(RuntimeError):
    """Another run changed the table since this one read it."""


class Folder:
    """Small files and folder names in any storage that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._new_path = path, spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}" if name else self.path)

    def names(self) -> list[str]:
        if not self._files.exists(self._at("")):
            return []
        return sorted(status.getPath().getName() for status in self._files.listStatus(self._at("")))

    def read(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, content: str) -> bool:
        """Create a file with all its content at once; false if there is one already."""
        draft = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._at(draft), False)
        stream.write(content.encode())
        stream.close()
        return not self._files.exists(self._at(name)) and self._files.rename(self._at(draft), self._at(name))


@dataclass(frozen=True)
class Version:
    """What a table consists of: per data folder, the partition folders that count, or None for all."""

    number: int = 0
    live: dict[str, list[str] | None] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A table at a path; ``max_records`` limits the rows of a file."""

    path: str
    ddl: str
    partition: str | None = None
    max_records: int = 5_000_000

    # ------------------------------------------------------------ reading

    def current(self, spark: SparkSession) -> Version:
        versions = Folder(spark, f"{self.path}/versions")
        names = [name for name in versions.names() if name.endswith(".json")]
        if not names:
            return Version()
        return Version(int(names[-1].removesuffix(".json")), **json.loads(versions.read(names[-1])))

    def read(self, spark: SparkSession, values: Iterable[object] | None = None, version: Version | None = None) -> DataFrame:
        """The table's rows, or those of some partition values; a table not written yet is empty."""
        live = (version or self.current(spark)).live
        if values is not None:
            wanted = {f"{self.partition}={value}" for value in values}
            live = {run: sorted(wanted & set(self._parts(spark, run, parts))) for run, parts in live.items()}
        return self._scan(spark, live)

    def _scan(self, spark: SparkSession, live: dict[str, list[str] | None]) -> DataFrame:
        folders = []
        for run, parts in live.items():
            folders += [self._data(run)] if parts is None else [f"{self._data(run)}/{part}" for part in parts]
        if not folders:
            return spark.createDataFrame([], self.ddl)
        rows = spark.read.schema(self.ddl).option("basePath", f"{self.path}/data").parquet(*folders)
        return rows.select(StructType.fromDDL(self.ddl).names)

    def _data(self, run: str) -> str:
        return f"{self.path}/data/run={run}"

    def _parts(self, spark: SparkSession, run: str, parts: list[str] | None) -> list[str]:
        return [name for name in Folder(spark, self._data(run)).names() if "=" in name] if parts is None else parts

    def sources(self, spark: SparkSession) -> dict[str, list[str]]:
        """For each partition value, the data folders that hold rows of it."""
        found: dict[str, list[str]] = {}
        for run, parts in self.current(spark).live.items():
            for part in self._parts(spark, run, parts):
                found.setdefault(part.split("=", 1)[1], []).append(run)
        return found

    def superseded(self, spark: SparkSession) -> list[str]:
        """Data folders, or partitions in them, that aren't part of the current version."""
        live, unused = self.current(spark).live, []
        for name in Folder(spark, f"{self.path}/data").names():
            run = name.removeprefix("run=")
            if run not in live:
                unused.append(self._data(run))
            elif live[run] is not None:
                unused += [f"{self._data(run)}/{part}" for part in self._parts(spark, run, None) if part not in live[run]]
        return unused

    # ------------------------------------------------------------ writing

    # ``since`` is the version that the rows or notes derive from; if the table has changed
    # after it, nothing is written over and ``ConcurrentChange`` is raised.

    def append(self, rows: DataFrame, since: Version | None = None, **notes: object) -> None:
        """Add rows; given notes are added to those that the table has."""
        self._change(rows, lambda version, _: version.live, since, notes)

    def replace(self, rows: DataFrame, since: Version | None = None, **notes: object) -> None:
        """Make ``rows`` the whole table, without its former notes; they may derive from it."""
        self._change(rows, lambda *_: {}, since, notes)

    def replace_parts(
        self,
        rows: DataFrame,
        values: Iterable[object] = (),
        since: Version | None = None,
        check: Callable[[DataFrame], None] | None = None,
        **notes: object,
    ) -> None:
        """Replace the partitions that occur in ``rows``, and those of ``values``, which may thereby vanish.

        ``check`` is given the written rows before they count, and raises if they are wrong.
        """
        spark = rows.sparkSession
        named = {f"{self.partition}={value}" for value in values}

        def others(version: Version, run: str) -> dict[str, list[str] | None]:
            gone, kept = named | set(self._parts(spark, run, None)), {}
            for old, parts in version.live.items():
                before = self._parts(spark, old, parts)
                after = [part for part in before if part not in gone]
                if after:
                    kept[old] = parts if len(after) == len(before) else after
            return kept

        self._change(rows, others, since, notes, check)

    def _change(
        self,
        rows: DataFrame,
        keep: Callable[[Version, str], dict[str, list[str] | None]],
        since: Version | None,
        notes: dict,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        spark, run = rows.sparkSession, f"r{uuid.uuid4().hex}"
        before = since or self.current(spark)
        writer = rows.write.option("maxRecordsPerFile", self.max_records)
        (writer.partitionBy(self.partition) if self.partition else writer).parquet(self._data(run))
        if check:
            check(self._scan(spark, {run: None}))
        kept = keep(before, run)
        after = {"live": kept | {run: None}, "notes": (before.notes if kept else {}) | notes}
        if not Folder(spark, f"{self.path}/versions").add(f"{before.number + 1:012}.json", json.dumps(after)):
            raise ConcurrentChange(f"{self.path} was changed by another run")
