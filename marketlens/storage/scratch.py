"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.storage import files


class ManagedFolder:
    """A new, uniquely named folder. It is the only kind of path this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = files.hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def until_exit(self) -> str:
        """Mark the folder for deletion on application exit and return its path."""
        self._system.deleteOnExit(self._location)
        return self.path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = ManagedFolder(
            spark, tempfile.gettempdir(), "marketlens"
        ).until_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the checkpoint directory, to be deleted when the application exits."""
    return ManagedFolder(spark, get_checkpoint_dir(spark), prefix).until_exit()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it when a plan reads it several times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
