"""A partitioned Parquet table that applies each change exactly once."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.sources import files

# The partition values to overwrite, and their replacement rows.
Change = tuple[Iterable, DataFrame]


class MergedTable:
    """A plain Parquet table under `<path>/rows`, updated by rewriting only affected partitions.

    Each change is fully staged, copied into the table, then marked as committed. A failure before
    staging completes leaves the table unchanged; after a later failure, the change is rolled
    forward on the next access. Only one job may use a table at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_col: str
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._partition = partition_col
        self._rows = f"{path}/rows"
        self._staged = f"{path}/staged"
        self._note = f"{self._staged}/_change.json"
        self._done = f"{path}/done"

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first write."""
        self._finish_staged_change()
        return files.read_if_present(self._spark, self._rows, self._schema)

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in `df`. Cardinality is low (days or batches)."""
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def changes(self) -> list[str]:
        """Return the sorted names of the committed changes."""
        self._finish_staged_change()
        return files.list_names(self._spark, self._done)

    def change(
        self, name: str, compute_change: Callable[[DataFrame], Change | None]
    ) -> None:
        """Apply the change computed from the current table, unless `name` is already committed.

        If `compute_change` returns None, `name` can be reused once its input arrives.
        """
        current_df = self.read()
        if files.exists(
            self._spark, f"{self._done}/{files.validate_folder_name(name)}"
        ):
            return
        if (change := compute_change(current_df)) is None:
            return
        partitions, replacement_df = change
        files.replace_table(replacement_df.select(*current_df.columns), self._staged)
        manifest = {"name": name, "partitions": sorted(map(str, partitions))}
        files.write_note(self._spark, self._note, json.dumps(manifest))
        self._finish_staged_change()

    def upsert(
        self,
        name: str,
        updates: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in `updates` with `merge(existing rows, updates)`."""

        def compute_change(current_df: DataFrame) -> Change | None:
            if not (affected := self.partitions_of(updates)):
                return None
            return affected, merge(
                current_df.filter(F.col(self._partition).isin(affected)), updates
            )

        self.change(name, compute_change)

    def add_partitions(self, df: DataFrame) -> None:
        """Write partitions that are not derived from the table. The write is idempotent."""
        self._finish_staged_change()
        files.replace_partitions(df, self._rows, [self._partition])

    def _finish_staged_change(self) -> None:
        if not files.exists(self._spark, self._note):
            return
        try:
            manifest = json.loads(files.read_text_file(self._spark, self._note))
        except json.JSONDecodeError:
            # The run was interrupted while writing the manifest, before it modified the table.
            return
        marker = f"{self._done}/{manifest['name']}"
        if not files.exists(self._spark, marker):
            partitions = [[value] for value in manifest["partitions"]]
            staged_df = self._spark.read.schema(self._schema).parquet(self._staged)
            files.replace_partitions(
                staged_df, self._rows, [self._partition], partitions
            )
            files.write_note(self._spark, marker)
