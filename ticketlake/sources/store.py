"""A store: a folder of tables that jobs change and later jobs read.

Its log has one small file per version, which names the folders that make up
each table.  To publish is to add the next file, which only one writer can do:
whoever worked from the same version and comes second is refused, and readers
see all tables of a version or none.  Folders are never changed once written.

On a file system that can't refuse to rename onto an existing file, as some object stores,
only one writer may publish at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_log"
#: Parts of a table whose rows are replaced by key; one change rewrites only the parts it falls in.
BUCKETS = 64
_BUCKET = "_bucket"


class Conflict(RuntimeError):
    """Another writer has published since the tables were read."""


@dataclass(frozen=True)
class Version:
    """The folders of each table, and how far each continuous job has come."""

    number: int = 0
    tables: Mapping[str, list[str]] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def latest(self) -> Version:
        """The newest version; number 0, without tables, if nothing was published."""
        files, log = self._files(), self._path(f"{self.path}/{LOG}")
        if not files.exists(log):
            return Version()
        names = [f.getPath().getName() for f in files.listStatus(log)]
        number = max((int(n.removesuffix(".json")) for n in names if n[:1].isdigit()), default=0)
        if not number:
            return Version()
        text = self.spark.read.text(f"{log}/{number:012d}.json", wholetext=True).first()[0]
        return Version(number, **json.loads(text))

    def read(self, version: Version, table: str, schema: StructType | str) -> DataFrame:
        folders = [f for f in version.tables.get(table, []) if f]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def publish(self, base: Version, tables: Mapping[str, list[str]], progress: Mapping[str, int] | None = None) -> Version:
        """Make ``tables`` current in place of those of ``base``; other tables stay.

        Raises :class:`Conflict` if ``base`` is no longer the latest version.
        """
        new = Version(base.number + 1, {**base.tables, **tables}, {**base.progress, **(progress or {})})
        files = self._files()
        draft = self._path(f"{self.path}/{LOG}/draft-{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(json.dumps({"tables": new.tables, "progress": new.progress}).encode())
        out.close()
        jvm = self.spark._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        place = self._path(f"{self.path}/{LOG}/{new.number:012d}.json")
        keep = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(files.makeQualified(draft), files.makeQualified(place), keep)
        except Py4JJavaError as error:
            files.delete(draft, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                raise Conflict(f"version {new.number} was published by another writer") from None
            raise
        return new

    def replaced(self, base: Version, table: str, rows: DataFrame, key: str, folder: str) -> list[str]:
        """The folders of ``table`` after ``rows`` took the place of those with the same ``key``.

        Only the parts that the rows fall in are written again, to the new ``folder``.
        ``rows`` must give the same rows each time they are read.
        """
        part = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
        old = base.tables.get(table, [])
        in_parts = len(old) == BUCKETS
        touched = {r[0] for r in rows.select(part).distinct().collect()} if in_parts else set(range(BUCKETS))
        if not touched:
            return old
        current = Version(tables={table: [f for i, f in enumerate(old) if not in_parts or i in touched]})
        kept = self.read(current, table, rows.schema).join(rows.select(key), key, "left_anti").select(*rows.columns)
        merged = kept.unionByName(rows).withColumn(_BUCKET, part).repartition(_BUCKET)
        merged.write.partitionBy(_BUCKET).parquet(folder)
        written = {f.getPath().getName() for f in self._files().listStatus(self._path(folder))}
        new = list(old) if in_parts else [""] * BUCKETS
        for i in touched:
            new[i] = f"{folder}/{_BUCKET}={i}" if f"{_BUCKET}={i}" in written else ""
        return new
