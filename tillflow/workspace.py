"""Shared storage for intermediate job results.

Results are written under `spark.checkpoint.dir`, which all executors can access, so they survive
executor loss.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared directory, falling back to a temp one only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_run_path(spark: SparkSession, job_name: str) -> str:
    """Generate a unique path for a job run under the shared directory."""
    return f"{get_shared_folder(spark)}/tillflow/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Truncate the lineage of a large DataFrame by writing it to the shared directory as Parquet.

    Unlike a checkpoint, the output is compressed and supports column pruning. Spark cleans up the
    upstream shuffle files as soon as the write completes.
    """
    spark = df.sparkSession
    path = generate_run_path(spark, name)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
