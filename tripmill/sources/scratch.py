"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmill.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Unique per process, so an existing folder with this name must belong to this run.
_RUN_FOLDER_NAME = f"tripmill-{uuid.uuid4().hex}"
_creation_lock = threading.Lock()


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the cluster's shared checkpoint folder, valid for this run."""
    run_folder = Folder(spark, _shared_root(spark)) / _RUN_FOLDER_NAME
    with _creation_lock:
        if not run_folder.exists():
            run_folder.create_temporary()
    return run_folder / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss. It also gives Spark the actual
    size of the result, so a join broadcasts it only if it is under the broadcast threshold.
    """
    folder = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmill-"))
    return sc.getCheckpointDir()
