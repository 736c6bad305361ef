"""Ticket commands applied as they arrive.

Every micro-batch goes through the batch job, from the latest tables of a store,
and its results are published there together with the number of the
micro-batch.  If the stream stops after that and runs the micro-batch again, it
finds the number and does nothing.  Which commands were seen is kept in the
stream's own state, so a command delivered again days later counts once.  A
late command meets its ticket as it is when the command arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketlake.plans.batches import process_command_batch
from ticketlake.sources.storage import checkpoint_dir, new_run_dir
from ticketlake.sources.store import Store
from ticketlake.sources.tables import stored_tables, stream_reader
from ticketlake.sources.versioned import publish_version

JOB = "ticket commands"
_OUTCOMES = "command_outcomes"
OUTCOME_SCHEMA = (
    "cmd_id long, ticket_id long, action string, outcome string, status string, priority string, assigned_to long, "
    "updated_at timestamp_ntz, rated boolean, step int, old_status string, old_priority string, old_assigned_to long"
)


def start_command_stream(
    spark: SparkSession,
    commands_path: str,
    store: Store,
    checkpoint: str,
    available_now: bool = True,
    files_at_a_time: int | None = None,
) -> StreamingQuery:
    """Start applying the command files under ``commands_path`` to the tables of ``store``.

    ``available_now`` works off what is there and stops; otherwise the stream
    goes on.  The checkpoint and the store belong together.
    """
    reader, folder = stream_reader(spark, "commands", commands_path)
    if files_at_a_time:
        reader = reader.option("maxFilesPerTrigger", files_at_a_time)
    commands = reader.parquet(folder).dropDuplicates(["cmd_id"])

    checkpoint_dir(spark)

    def apply(batch: DataFrame, number: int) -> None:
        # Reading the whole micro-batch is what makes the stream remember its commands.
        batch = batch.checkpoint()
        base = store.latest()
        if base.progress.get(JOB, -1) >= number:
            return
        folder = new_run_dir(spark, "stream_apply_commands")
        process_command_batch(spark, stored_tables(store, base).with_(commands=batch), folder)
        outcomes = [*base.tables.get(_OUTCOMES, []), f"{folder}/outcomes.parquet"]
        publish_version(store, base, folder, {JOB: number}, {_OUTCOMES: outcomes})

    writer = commands.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_outcomes(store: Store) -> DataFrame:
    """The answer to every command so far."""
    return store.read(store.latest(), _OUTCOMES, OUTCOME_SCHEMA)
