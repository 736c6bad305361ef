"""Typed reads of the ticket tables and the two command logs.

Tables are read with their declared schemas (no inference), one Parquet
dataset per table under a common directory: ``<dir>/<name>.parquet``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ticketlake.sources import schemas
from ticketlake.sources.store import Store, Version


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_reader(spark: SparkSession, name: str, path: str):
    """A file-stream reader of table ``name`` with its declared schema.

    A stream watches a folder; when ``path`` is a single local file, the
    reader watches its folder and admits only files of that name.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)), os.path.dirname(path)
    return reader, path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _once(log: DataFrame, together: tuple[str, ...]) -> DataFrame:
    """One row per id.  Copies are alike in every column, so also in those that hold rows together."""
    return (log.repartition(*together) if together else log).dropDuplicates(["id", *together])


@dataclass(frozen=True)
class Tables:
    """The five tables of the ticket store, plus optional command logs.

    ``comments`` and ``status_history`` are append-only logs whose exports can
    carry exact repeated copies of a row (same id, same values); use
    :meth:`comments_once` and :meth:`history_once` where a row must count once.
    """

    users: DataFrame
    tickets: DataFrame
    comments: DataFrame
    status_history: DataFrame
    ratings: DataFrame
    commands: DataFrame | None = None
    user_commands: DataFrame | None = None

    def comments_once(self, *together: str) -> DataFrame:
        """Each comment once.

        Rows that agree in the columns ``together`` come to lie in one partition,
        so that a job that groups or joins by them moves the texts only once.
        """
        return _once(self.comments, together)

    def history_once(self, *together: str) -> DataFrame:
        """Each row of the change log once; ``together`` as in :meth:`comments_once`."""
        return _once(self.status_history, together)

    def with_(self, **changes: DataFrame) -> Tables:
        return replace(self, **changes)

    def require_commands(self) -> DataFrame:
        if self.commands is None:
            raise ValueError("this job needs the ticket command log")
        return self.commands

    def require_user_commands(self) -> DataFrame:
        if self.user_commands is None:
            raise ValueError("this job needs the account command log")
        return self.user_commands


def load_tables(spark: SparkSession, tables_dir: str, with_commands: bool = True) -> Tables:
    """Lazily read every table under ``tables_dir`` with its declared schema.

    Where jobs have published changes, these are the latest tables.
    """
    store = Store(spark, tables_dir)
    latest = store.latest()
    if latest.number:
        return stored_tables(store, latest)

    def rd(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    return Tables(
        **{name: rd(name) for name in schemas.CORE_TABLES},
        commands=rd("commands") if with_commands else None,
        user_commands=rd("user_commands") if with_commands else None,
    )


def stored_tables(store: Store, version: Version) -> Tables:
    """The tables of one version of a store, which has no logs of requests."""
    return Tables(**{name: store.read(version, name, schemas.TABLE_SCHEMAS[name]) for name in schemas.CORE_TABLES})


def create_store(spark: SparkSession, store_dir: str, tables_dir: str) -> Store:
    """A new store that starts with the tables under ``tables_dir``, where they lie."""
    store = Store(spark, store_dir)
    store.publish(Version(), {name: [table_path(tables_dir, name)] for name in schemas.CORE_TABLES})
    return store
