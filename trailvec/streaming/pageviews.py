"""Article view tables updated incrementally from the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.operators import pageviews
from trailvec.operators.skew import join_dimension
from trailvec.rules import CLIENT_COLUMNS, LOG_DAY_COLUMNS
from trailvec.sources.files import read_if_present, replace_partitions
from trailvec.sources.merged_table import Change, MergedTable
from trailvec.sources.tables import CLIENT_SCHEMA, SCHEMAS
from trailvec.streaming.job import StreamJob

VIEW_COLUMNS = (*LOG_DAY_COLUMNS, *CLIENT_COLUMNS, "ts", "lang", "title", "id")
_VIEW_SCHEMA = f"{SCHEMAS['article_views']}, batch bigint"


class CanonicalViews(StreamJob):
    """Appends human views with item IDs to a table partitioned by log day."""

    source_table = "request_log"
    fixed_tables = ("redirects", "sitelinks")

    def __init__(
        self, spark: SparkSession, path: str, redirects: DataFrame, sitelinks: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self._dimensions = redirects, sitelinks

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return pageviews.filter_human_pageviews(stream_df).drop("uri_query")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        views = pageviews.build_canonical_pageviews(batch_df, *self._dimensions)
        with_batch_id = views.withColumn("batch", F.lit(batch_id))
        replace_partitions(
            with_batch_id, f"{self.path}/views", [*LOG_DAY_COLUMNS, "batch"]
        )

    def read(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.path}/views", _VIEW_SCHEMA).select(
            *VIEW_COLUMNS
        )


class ReaderViews(StreamJob):
    """Maintains reader views, retracting a client's views once it is identified as an editor.

    `read` filters out a new editor's earlier views immediately. They are purged from storage at
    the end of the run, in a single pass for all editors found during that run.
    """

    source_table = "request_log"
    fixed_tables = ("redirects", "sitelinks")

    def __init__(
        self, spark: SparkSession, path: str, redirects: DataFrame, sitelinks: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self._dimensions = redirects, sitelinks
        self._views = MergedTable(spark, f"{path}/views", _VIEW_SCHEMA, "batch")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(pageviews.is_human_view() | pageviews.is_edit())

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_col = F.lit(batch_id).alias("batch")
        known_editors = self.editors().filter(F.col("batch") < batch_id)
        batch_editors = (
            pageviews.find_editor_clients(batch_df).select(*CLIENT_COLUMNS).dropna()
        )
        new_editors = batch_editors.join(
            known_editors, list(CLIENT_COLUMNS), "left_anti"
        )
        replace_partitions(
            new_editors.select("*", batch_col), f"{self.path}/editors", ["batch"]
        )
        views = pageviews.build_canonical_pageviews(batch_df, *self._dimensions)
        reader_views = pageviews.exclude_editors(
            views, self.editors(), sample_from=batch_df
        )
        self._views.add_partitions(reader_views.select("*", batch_col))

    def finish_run(self) -> None:
        editors = self._editors_to_withdraw()

        def purge_editor_views(current_df: DataFrame) -> Change:
            editor_views = join_dimension(
                current_df, editors, CLIENT_COLUMNS, "left_semi"
            )
            batch_ids = self._views.partitions_of(editor_views)
            affected_df = current_df.filter(F.col("batch").isin(batch_ids))
            return batch_ids, pageviews.exclude_editors(affected_df, editors)

        if latest_batch_id := editors.select(F.max("batch")).first()[0]:
            self._views.change(str(latest_batch_id), purge_editor_views)

    def editors(self) -> DataFrame:
        """Return the known editors, each with the `batch` of its first edit."""
        return read_if_present(
            self.spark, f"{self.path}/editors", f"{CLIENT_SCHEMA}, batch bigint"
        )

    def read(self) -> DataFrame:
        views = self._views.read().select(*VIEW_COLUMNS)
        editors = self._editors_to_withdraw()
        return views if editors.isEmpty() else pageviews.exclude_editors(views, editors)

    def _editors_to_withdraw(self) -> DataFrame:
        """Return the editors that may still have stored views. Those from batch 0 never had any."""
        last_purged_batch_id = max(map(int, self._views.changes()), default=0)
        return self.editors().filter(F.col("batch") > last_purged_batch_id)
