"""A Parquet table with idempotent commits whose cost scales with the size of the change."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.sources import files

FAN_IN = 8

_CHANGE_MARKER = "_change"


class DeltaTable:
    """A merge-on-read table that stores commits as segments and combines them with `merge`.

    Compaction is tiered: every eighth commit is merged with the previous seven, every 64th with
    the previous 63, and so on. This keeps write amplification logarithmic and limits the number of
    segments per read. Each commit writes an inactive segment followed by a commit marker, so an
    interrupted write leaves the table unchanged. Only one job may use a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table. `key_filter` runs before the merge and must keep or drop whole keys."""
        version, _ = self._latest()
        return self._merge(key_filter(self._load(self._segments(version))))

    def last_change(self) -> str:
        """Return the name of the latest commit, or an empty string if there is none."""
        return self._latest()[1]

    def add(self, name: str, compute_delta: Callable[[], DataFrame | None]) -> None:
        """Commit the rows returned by `compute_delta`, unless `name` is already committed.

        If it returns None, nothing is committed and `name` can be reused once its input arrives.
        """
        version, last_name = self._latest()
        if version:
            files.write_note(self._spark, f"{self._path}/done/{last_name}")
        if files.exists(
            self._spark, f"{self._path}/done/{files.validate_folder_name(name)}"
        ):
            return
        if (df := compute_delta()) is None:
            return
        segments = self._segments(version + 1)
        if to_compact := [
            path for path in self._segments(version) if path not in segments
        ]:
            df = self._merge(self._load(to_compact).unionByName(df))
        files.replace_table(df, segments[0])
        files.write_note(
            self._spark, f"{segments[0]}/{_CHANGE_MARKER}-{version + 1}-{name}"
        )

    def _segments(self, version: int) -> list[str]:
        """Return the segment folders holding the first `version` commits, newest first."""
        folders, level = [], 0
        while version:
            version, n_segments = divmod(version, FAN_IN)
            folders += [
                f"{self._path}/rows/{level}_{slot}" for slot in range(n_segments, 0, -1)
            ]
            level += 1
        return folders

    def _latest(self) -> tuple[int, str]:
        """Return the current version (the number of commits) and the latest commit's name."""
        data_path = f"{self._path}/rows"
        markers = (
            name.split("-", 2)
            for segment in files.list_names(self._spark, data_path)
            for name in files.list_names(
                self._spark, f"{data_path}/{segment}", f"{_CHANGE_MARKER}-*"
            )
        )
        return max(
            ((int(version), name) for _, version, name in markers), default=(0, "")
        )

    def _load(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)


def make_sum_merge(*measures: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums `measures`, grouping by all other columns.

    Groups whose first measure sums to 0 are dropped, so a negative row retracts a stored one.
    """

    def merge(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in measures)
        return (
            df.groupBy(*df.drop(*measures).columns)
            .agg(*sums)
            .filter(f"{measures[0]} != 0")
        )

    return merge
