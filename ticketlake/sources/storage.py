"""Where jobs keep checkpoints and write their output tables.

On a cluster the shared folder comes from ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a fresh private folder, so a
test or a laptop run works without configuration; a cluster session without
the setting is refused rather than writing to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ticketlake.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlake-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Base folder for tables written by batch jobs.

    ``spark.ticketlake.output.dir`` when set, otherwise a folder inside the
    checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ticketlake-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
