"""Jobs that write histories and corpora independently of a release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.operators import histories, sessions
from trailvec.rules import ReaderRules, SessionRules
from trailvec.sources.files import replace_table
from trailvec.sources.scratch import materialize
from trailvec.sources.text import replace_text


def store_history_records(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse history lines, overwrite `<output_dir>/records`, and return the accepted records.

    The table is partitioned by `status`, which is `accepted` or the rejection reason. Rejected
    records keep their raw text.
    """
    records = histories.parse_records(lines).withColumns(
        {
            "record": F.expr("if(reason IS NULL, NULL, record)"),
            "status": F.expr("coalesce(reason, 'accepted')"),
        }
    )
    stored = replace_table(records.drop("reason"), f"{output_dir}/records", ["status"])
    return stored.filter("status = 'accepted'").drop("record", "status")


def store_language_corpora(
    views: DataFrame,
    output_dir: str,
    reader_rules: ReaderRules = ReaderRules(),
    session_rules: SessionRules = SessionRules(),
) -> DataFrame:
    """Overwrite `<output_dir>/corpora` with a gzip title corpus per language; return the sessions."""
    client_histories = histories.build_client_histories(views, reader_rules)
    corpora = materialize(sessions.language_corpora(client_histories, session_rules))
    replace_text(
        corpora.select("lang", "line"),
        f"{output_dir}/corpora",
        ["lang"],
        compression="gzip",
    )
    return corpora
