"""Streaming command intake: append each ticket command once.

Command files arrive in a folder; each micro-batch keeps the first delivery
of every cmd_id it sees and appends only the cmd_ids not yet in the command
table (an anti join on cmd_id against what is written).  The append is
written to the batch's own folder and replaced if the batch is retried, and
the anti join skips folders of the same batch, so a restart after a stop
neither loses nor repeats a command.  How often each command arrived, and when
first, is kept per batch as well and put together on reading: a copy that comes
in later may have been received earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.timefmt import seconds_between
from ticketlake.operators.intake import INTAKE_COLUMNS, first_deliveries
from ticketlake.sources.tables import stream_reader

_TABLE_SCHEMA = (
    "cmd_id long, ts timestamp_ntz, first_received_at timestamp_ntz, deliveries long, delay_seconds long, "
    "actor_id long, action string, ticket_id long, channel string, title string, description string, "
    "category string, priority string, status string, assignee_id long, content string, is_internal string, "
    "score string, note string, batch long"
)


_DELIVERY_SCHEMA = "cmd_id long, deliveries long, first_received_at timestamp_ntz, batch long"


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches so far; none before the first batch made the folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_command_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The command table written by the intake stream (empty if none yet).

    ``deliveries`` counts those of all batches, and the earliest one gives the delay.
    """
    commands = _read_batches(spark, f"{table_dir}/batches", _TABLE_SCHEMA)
    counts = _read_batches(spark, f"{table_dir}/deliveries", _DELIVERY_SCHEMA).groupBy("cmd_id").agg(
        F.sum("deliveries").alias("deliveries"), F.min("first_received_at").alias("first_received_at")
    )
    found = commands.drop("deliveries", "first_received_at").join(counts, "cmd_id")
    return found.withColumn("delay_seconds", seconds_between("ts", "first_received_at")).select(*INTAKE_COLUMNS)


def start_command_intake(
    spark: SparkSession,
    commands_path: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the intake stream from command files under ``commands_path``."""
    reader, folder = stream_reader(spark, "commands", commands_path)
    src = reader.parquet(folder)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        firsts = first_deliveries(batch)
        firsts.select("cmd_id", "deliveries", "first_received_at").write.mode("overwrite").parquet(f"{table_dir}/deliveries/batch={batch_id}")
        known = _read_batches(spark, f"{table_dir}/batches", _TABLE_SCHEMA).filter(F.col("batch") != batch_id).select("cmd_id")
        fresh = firsts.join(known, "cmd_id", "left_anti").select(*INTAKE_COLUMNS)
        fresh.write.mode("overwrite").parquet(f"{table_dir}/batches/batch={batch_id}")

    writer = src.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
