"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sources.storage import new_run_dir


#: Lists that are being filled with the folders that :func:`materialized` writes.
_listening: list[list[str]] = []


@contextmanager
def working_tables(folders: list[str]) -> Iterator[None]:
    """Add the folders that :func:`materialized` writes within the block to ``folders``."""
    _listening.append(folders)
    try:
        yield
    finally:
        _listening.pop()


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the written rows, so a lost executor costs a
    reread and every consumer sees the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    for folders in _listening:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_working_tables(spark: SparkSession, folders: list[str]) -> None:
    """Delete the folders that :func:`working_tables` listed, and empty the list.

    Only for callers that have stored every result that depends on them.
    """
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def packed(docs: DataFrame) -> DataFrame:
    """One struct column ``row`` of all columns, so that working columns can't clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def unpacked(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """The columns of ``row`` followed by ``new``; a new column replaces one of its name."""
    old = [c for c in df.schema["row"].dataType.names if c not in new]
    return df.select(*[F.col("row")[c].alias(c) for c in old], *[v.alias(k) for k, v in new.items()])


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
