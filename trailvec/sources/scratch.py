"""Scratch tables in the cluster's shared checkpoint folder.

A scratch table truncates lineage, survives executor loss and gives the optimizer accurate size
statistics. Each scratch folder gets a unique random name, and only folders created here are ever
deleted: when their scope exits, or on application exit if there is no active scope.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trailvec.sources.files import get_fs_and_path

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in `spark.checkpoint.dir`. Only a local session may lack it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trailvec-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a new, empty folder under the checkpoint root."""
    folder = f"{get_checkpoint_root(spark)}/trailvec-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (scope := _scratch_scope.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block or decorated job when it exits."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession), partition_by)


class IterationCheckpointer:
    """Checkpoints an iterative computation to scratch tables, keeping only the latest."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` and delete the previous checkpoint."""
        folder = create_scratch_folder(df.sparkSession)
        checkpointed_df = _write_and_reload(df, folder)
        if self._folder:
            fs, hadoop_path = get_fs_and_path(df.sparkSession, self._folder)
            fs.delete(hadoop_path, True)
        self._folder = folder
        return checkpointed_df


def _write_and_reload(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(folder, mode="append", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)
