"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept, written and read
again, and so begins by deleting the working tables of the stage before it.
Tables of anything else that the session has run stay.  All but the last
return the columns of ``documents``.

Documents without text pass the first three stages like others: their score
is the classifier's constant, and null and empty texts are exact copies of
each other.  The mix is one of words, so documents without a word end there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.exact import mark_exact_duplicates
from ticketlake.llm.frames import delete_working_tables, working_tables
from ticketlake.llm.mixing import mix_sources
from ticketlake.llm.nearcopies import mark_near_duplicates
from ticketlake.llm.pieces import encode_pieces, read_model
from ticketlake.llm.quality import learn_quality, score_quality
from ticketlake.sources.storage import new_run_dir

#: Documents whose quality score is below this go.
LEAST_QUALITY = 0.3

#: Working tables of the last stage.
_working: list[str] = []


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that compress like text labelled bad."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    delete_working_tables(spark, _working)
    model = learn_quality(docs, labels, F.lit(True))
    return score_quality(docs, model).filter(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    delete_working_tables(spark, _working)
    with working_tables(_working):
        return mark_exact_duplicates(docs).filter("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    delete_working_tables(spark, _working)
    with working_tables(_working):
        return mark_near_duplicates(docs).filter("kept").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their shares of the words."""
    delete_working_tables(spark, _working)
    with working_tables(_working):
        mixed = mix_sources(docs).filter(F.col("taken") > 0)
    times = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return mixed.withColumn("_time", F.explode(times)).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    delete_working_tables(spark, _working)
    return encode_pieces(docs.select("doc_id", "source", "text"), read_model()).select(
        "doc_id", "source", "token_ids", "restored"
    )


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_by_source),
    ("encode", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
