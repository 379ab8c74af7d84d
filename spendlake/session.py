"""Where jobs keep the files they write, and how they cut lineage.

Jobs never use a machine-local folder on a cluster. Staged and intermediate
data goes under the shared folder the cluster names in ``spark.checkpoint.dir``;
only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting one only for local sessions."""
    current = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for staged data"
        )
    folder = tempfile.mkdtemp(prefix="spendlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/spendlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (never a local one)."""
    spark = spark or df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value.

    Pandas UDFs defined in this package then run on executors where the
    package is not installed; code is serialised with each task, not imported.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
