"""Stored tables that change as a whole and keep their earlier states.

Data files are written once and never changed. A version of the table is a small
file that names, for each part of the table, the folders that hold its rows. A
write first stores its rows in a folder of their own and then adds the file of
the next version. So readers see all of a change or nothing of it, wherever the
writer stopped, and whoever has begun to read a version finds its files in place
while newer ones are written.

The versions need a file system that renames files atomically and not over one
that exists, as streaming checkpoints do. Nothing is ever deleted here: data
folders that no version in use names can go whenever their owner decides.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Names the part of the table that a row belongs to, in rows that are written.
PART = "_part"
#: The part of tables that aren't divided.
WHOLE = 0


@dataclass(frozen=True)
class Version:
    """A state of a table: its folders by part, its columns, and notes of its writers."""

    number: int = 0
    parts: dict[int, list[str]] = field(default_factory=dict)
    schema: str = ""
    notes: dict[str, object] = field(default_factory=dict)

    def since(self, earlier: Version) -> Version:
        """The folders of this version that ``earlier`` hasn't."""
        new = {part: [folder for folder in folders if folder not in earlier.parts.get(part, ())] for part, folders in self.parts.items()}
        return replace(self, parts={part: folders for part, folders in new.items() if folders})


class Files:
    """The few file operations that versions need, on any file system that Spark knows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.jvm = spark, spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.folder = folder
        self.system = self.path().getFileSystem(self.conf)

    def path(self, name: str = ""):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def names(self, folder: str = "") -> list[str]:
        """What a folder holds; nothing if it isn't there."""
        path = self.path(folder)
        return [status.getPath().getName() for status in self.system.listStatus(path)] if self.system.exists(path) else []

    def text(self, name: str) -> str:
        stream = self.system.open(self.path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def add(self, name: str, text: str) -> bool:
        """Write a new file in one step; false if there is one of that name."""
        if self.system.exists(self.path(name)):
            return False
        unfinished = self.path(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self.system.create(unfinished)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        rename = getattr(self.jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE  # fails where the new name exists
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.system.getUri(), self.conf)
        try:
            context.rename(unfinished, self.path(name), options)
        except Py4JJavaError:
            if self.system.exists(self.path(name)):
                return False
            raise
        return True


def noted_once(spark: SparkSession, folder: str, name: str, value: Callable[[], object]) -> object:
    """What was noted under ``name`` before, or else ``value()``, noted now."""
    files = Files(spark, folder)
    if name not in files.names():
        files.add(name, json.dumps(value()))
    return json.loads(files.text(name))


class VersionedTable:
    """A stored table at ``path``, read and written by versions.

    Rows to be written may have a column ``_part`` with whole numbers, never
    null, that divides the table; changes then replace only the parts they touch.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType | None = None):
        """``columns`` are those of the empty table that is read before anything was written."""
        self.spark, self.path, self.columns = spark, path.rstrip("/"), columns
        self.files = Files(spark, self.path)

    def latest(self) -> Version:
        """The newest version; one without parts if nothing was written yet."""
        numbers = [int(name[:-5]) for name in self.files.names("versions") if re.fullmatch(r"\d+\.json", name)]
        return self.version(max(numbers)) if numbers else Version()

    def version(self, number: int) -> Version:
        found = json.loads(self.files.text(f"versions/{number}.json"))
        return Version(number, {int(part): folders for part, folders in found["parts"].items()}, found["schema"], found["notes"])

    def exists(self) -> bool:
        return self.latest().number > 0

    def read(self, version: Version | None = None, parts: Iterable[int] | None = None, with_part: bool = False) -> DataFrame:
        """The rows of a version (the newest, if none is given), or of some of its parts."""
        version = version or self.latest()
        if not version.number:
            if self.columns is None:
                raise FileNotFoundError(f"no table was written to {self.path}")
            return self.spark.createDataFrame([], self.columns)
        wanted = version.parts.keys() if parts is None else version.parts.keys() & set(parts)
        folders = [f"{self.path}/data/{folder}" for part in sorted(wanted) for folder in version.parts[part]]
        schema = StructType.fromJson(json.loads(version.schema))
        rows = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        if not with_part:
            return rows
        part = F.regexp_extract("_metadata.file_path", rf"{PART}=(-?\d+)/[^/]*$", 1) if folders else F.lit(None)
        return rows.withColumn(PART, part.cast("long"))

    def change(
        self, build: Callable[[Version], tuple[DataFrame, Iterable[int] | None] | None], notes: dict[str, object] | None = None,
        gathered: bool = False,
    ) -> Version:
        """Write one change and return the version that has it.

        ``build`` gets the version to start from and returns the rows to add and
        the parts that they replace (None: all), or None to change nothing. If
        another writer adds a version meanwhile, the change is built again on
        that one, so no change is lost. ``gathered`` is for ``store``.
        """
        while True:
            base = self.latest()
            built = build(base)
            if built is None:
                return base
            rows, replaced = built
            kept = {} if replaced is None else {part: folders for part, folders in base.parts.items() if part not in set(replaced)}
            parts = {part: list(folders) for part, folders in kept.items()}
            for part, folder in self.store(rows, gathered):
                parts.setdefault(part, []).append(folder)
            schema = StructType([column for column in rows.schema if column.name != PART])
            version = Version(base.number + 1, parts, schema.json(), {**base.notes, **(notes or {})})
            if self.publish(version):
                return version

    def store(self, rows: DataFrame, gathered: bool = False) -> Iterable[tuple[int, str]]:
        """Write rows to a new folder; returns each part with its folder there.

        Rows are gathered by part first, unless they are ``gathered`` already: a
        small part becomes one file, and a large one several.
        """
        if PART not in rows.columns:
            rows = rows.withColumn(PART, F.lit(WHOLE))
        elif not gathered:
            rows = rows.hint("rebalance", PART)
        name = uuid.uuid4().hex
        rows.write.partitionBy(PART).parquet(f"{self.path}/data/{name}")
        return [(int(folder.split("=")[1]), f"{name}/{folder}") for folder in self.files.names(f"data/{name}") if folder.startswith(f"{PART}=")]

    def publish(self, version: Version) -> bool:
        """Make a version the newest; false if there is one of its number."""
        return self.files.add(f"versions/{version.number}.json", json.dumps({"parts": version.parts, "schema": version.schema, "notes": version.notes}))

    def replace(self, rows: DataFrame, notes: dict[str, object] | None = None) -> Version:
        """Put ``rows``, which may be read from this table, in place of all others."""
        return self.change(lambda _: (rows, None), notes)

    def append(self, rows: DataFrame, notes: dict[str, object] | None = None) -> Version:
        return self.change(lambda _: (rows, ()), notes)

    def compact(self) -> Version:
        """Rewrite parts that lie in several folders, as many writes leave them, into few large files."""

        def scattered(base: Version) -> tuple[DataFrame, Iterable[int]] | None:
            parts = [part for part, folders in base.parts.items() if len(folders) > 1]
            return (self.read(base, parts, with_part=True), parts) if parts else None

        return self.change(scattered)

    def restore(self, number: int, notes: dict[str, object] | None = None) -> Version:
        """Return to an earlier version by adding it again as the newest, with its notes."""
        earlier = self.version(number)
        while True:
            version = replace(earlier, number=self.latest().number + 1, notes={**earlier.notes, **(notes or {})})
            if self.publish(version):
                return version

    def data_files(self, version: Version | None = None) -> int:
        """How many files hold the rows of a version."""
        folders = [folder for held in (version or self.latest()).parts.values() for folder in held]
        return sum(name.endswith(".parquet") for folder in folders for name in self.files.names(f"data/{folder}"))


def merge_rows(table: VersionedTable, rows: DataFrame, keys: list[str], notes: dict[str, object] | None = None) -> Version:
    """Put ``rows`` in place of all stored rows with the same keys; null equals null.

    ``rows`` have a column ``_part`` that depends on their keys alone and are
    read several times. Only the parts that they touch are read and written.
    """
    # One number for each part that the rows touch, as its folder's name.
    parts = [row[0] for row in rows.select(PART).distinct().collect()]

    def merged(base: Version) -> tuple[DataFrame, Iterable[int]] | None:
        if not parts:
            return None
        if not base.number:
            return rows, parts
        new = rows.select(*(F.col(key).alias(f"_new_{key}") for key in keys)).distinct()
        same = [F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys]
        return table.read(base, parts, with_part=True).join(new, same, "left_anti").unionByName(rows), parts

    return table.change(merged, notes)
