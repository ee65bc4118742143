"""Scratch space shared by all executors."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without the setting is given a temporary folder. On a cluster that folder would differ from
    machine to machine, so the missing setting is an error.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallydeck-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"


def materialized(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back to truncate its lineage and survive executor loss.

    Unlike ``checkpoint``, this gives the planner accurate size statistics. In a loop, size estimates would otherwise
    multiply with every join.
    """
    spark = frame.sparkSession
    path = new_scratch_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
