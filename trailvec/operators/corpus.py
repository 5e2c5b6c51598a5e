"""Token and co-occurrence statistics for session corpora.

A corpus has one session per row: `lang` identifies the corpus, `line_no` identifies the row and
`line` holds its tokens. A DataFrame can hold several corpora, which are treated independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.text import tokenize_line
from trailvec.operators.ranking import number_rows, top_n_per_group
from trailvec.operators.sitelinks import article_items
from trailvec.operators.skew import join_dimension, materialize_for_size_estimate
from trailvec.rules import NUM_NEIGHBOURS, TrainingSettings
from trailvec.sources.scratch import materialize

TOKENS_PER_CHUNK = 64


def occurrences(corpus: DataFrame) -> DataFrame:
    """Explode each line into one row per `token`, with its zero-based `offset` in the line."""
    tokens = F.posexplode(tokenize_line("line")).alias("offset", "token")
    return corpus.select("lang", "line_no", tokens)


def extract_bigrams(corpus: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent tokens in a line, as `from_token` and `to_token`."""
    next_token_expr = "posexplode(slice(tokens, 2, size(tokens))) AS (offset, to_token)"
    return (
        corpus.withColumn("tokens", tokenize_line("line"))
        .selectExpr("*", next_token_expr)
        .selectExpr("lang", "line_no", "tokens[offset] AS from_token", "to_token")
    )


def count_tokens(corpus: DataFrame, min_count: int = 1) -> DataFrame:
    """Return the count `n` of each token that occurs at least `min_count` times."""
    counts = occurrences(corpus).groupBy("lang", "token").agg(F.expr("count(*) AS n"))
    return counts.filter(F.col("n") >= min_count)


def build_vocabulary(
    corpus: DataFrame, min_count: int = TrainingSettings.min_count
) -> DataFrame:
    """Return tokens that meet `min_count`, with their count `n` and one-based frequency `rank`."""
    return rank_tokens(count_tokens(corpus, min_count))


def rank_tokens(counts: DataFrame) -> DataFrame:
    """Add a one-based `rank` within each language, ordered by descending token count."""
    return number_rows(counts, ["lang"], [F.desc("n"), "token"], "rank")


def with_group_share(
    df: DataFrame, keys: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add each row's share of the total `weight` of its group."""
    totals = materialize_for_size_estimate(
        df.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    )
    with_totals = join_dimension(df, totals, keys)
    return with_totals.select(*df.columns, (weight / F.col("_total")).alias(output_col))


def build_sentences(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Convert each line to an ordered `tokens` array, dropping out-of-vocabulary tokens."""
    vocab_tokens = vocabulary.select("lang", "token")
    return (
        join_dimension(
            occurrences(corpus), vocab_tokens, ["lang", "token"], "left_semi"
        )
        .groupBy("lang", "line_no")
        .agg(F.expr("sort_array(collect_list(struct(offset, token))).token AS tokens"))
    )


def compute_vocabulary_coverage(
    corpus: DataFrame, min_counts: Sequence[int] = (1, 5, 10, 50, 100, 500)
) -> DataFrame:
    """Count the tokens, occurrences and trainable lines retained at each minimum count.

    A line is trainable if at least two of its token occurrences are retained, so the
    second-highest corpus frequency in each line is enough to evaluate every threshold.
    """
    counts = materialize_for_size_estimate(count_tokens(corpus))
    line_thresholds = (
        join_dimension(occurrences(corpus), counts, ["lang", "token"])
        .groupBy("lang", "line_no")
        .agg(F.expr("get(sort_array(collect_list(n), false), 1) AS second_n"))
        .drop("line_no")
    )
    coverage_exprs = ", ".join(
        f"struct({min_count} AS min_count, count_if(n >= {min_count}) AS n_tokens, "
        f"sum(if(n >= {min_count}, n, 0)) AS n_occurrences, "
        f"count_if(second_n >= {min_count}) AS n_trainable_lines)"
        for min_count in min_counts
    )
    return (
        counts.unionByName(line_thresholds, allowMissingColumns=True)
        .unionByName(corpus.select("lang").distinct(), allowMissingColumns=True)
        .groupBy("lang")
        .agg(F.expr(f"array({coverage_exprs}) AS results"))
        .selectExpr("lang", "inline(results)")
    )


def rewrite_as_items(corpus: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Map a corpus of titles to item ids, dropping lines with fewer than two mapped tokens."""
    items = article_items(sitelinks).withColumnRenamed("title", "token")
    ordered_ids_expr = (
        "sort_array(collect_list(struct(offset, id)) FILTER (WHERE id IS NOT NULL)).id"
    )
    return (
        join_dimension(
            occurrences(corpus),
            materialize_for_size_estimate(items),
            ["lang", "token"],
            "left",
        )
        .groupBy("line_no")
        .agg(
            F.expr(f"array_join({ordered_ids_expr}, ' ') AS line"),
            F.expr("int(count(id)) AS n_tokens"),
            F.expr("int(count_if(id IS NULL)) AS n_unmapped"),
        )
        .filter("n_tokens >= 2")
    )


def count_transitions(corpus: DataFrame) -> DataFrame:
    """Count `from_token` to `to_token` transitions as `n_steps`, excluding self-transitions."""
    transitions = extract_bigrams(corpus).filter("from_token != to_token")
    return transitions.groupBy("lang", "from_token", "to_token").agg(
        F.expr("count(*) AS n_steps")
    )


def compute_transition_probabilities(corpus: DataFrame) -> DataFrame:
    """Return each transition with its `probability`, conditional on `from_token`."""
    transitions = materialize(count_transitions(corpus))
    return with_group_share(
        transitions, ["lang", "from_token"], F.col("n_steps"), "probability"
    )


def find_cooccurring_tokens(corpus: DataFrame, n: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return each token's top `n` co-occurring tokens by shared line count, with their lift.

    Expects a single corpus. Lines with identical token sets are aggregated first, so each set is
    expanded into pairs only once. Map-side aggregation means only distinct pairs are shuffled.
    """
    tokens = F.sort_array(F.array_distinct(tokenize_line("line")))
    baskets = materialize(
        corpus.groupBy(tokens.alias("tokens")).agg(F.expr("count(*) AS n"))
    )
    n_lines = baskets.filter("size(tokens) > 0").selectExpr("double(sum(n))").scalar()
    basket_tokens = baskets.selectExpr("n", "explode(tokens) AS token")
    pair_counts = _count_cooccurrences(baskets)
    top_pairs = top_n_per_group(
        pair_counts, ["token"], [F.desc("n_shared"), "neighbour"], n
    )
    line_counts = basket_tokens.groupBy("token").agg(F.expr("sum(n) AS token_lines"))
    pair_stats = join_dimension(
        top_pairs.join(line_counts, "token"),
        line_counts.toDF("neighbour", "neighbour_lines"),
        ["neighbour"],
        sample_from=basket_tokens.selectExpr("token AS neighbour"),
    )
    lift = F.col("n_shared") * n_lines / F.expr("double(token_lines) * neighbour_lines")
    return pair_stats.select(
        "token", "position", "neighbour", "n_shared", lift.alias("lift")
    )


def _count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Sum the basket weight `n` into `n_shared` for each co-occurring (`token`, `neighbour`).

    Each token is paired with the tokens before it. Large baskets are first split into chunks,
    each carrying all preceding tokens, and repartitioned to spread the work across the cluster.
    """
    chunk_starts_expr = (
        f"explode(sequence(0, size(tokens) - 1, {TOKENS_PER_CHUNK})) AS start"
    )
    chunks = (
        baskets.filter(f"size(tokens) > {TOKENS_PER_CHUNK}")
        .selectExpr("*", chunk_starts_expr)
        .selectExpr(
            f"slice(tokens, 1, start + {TOKENS_PER_CHUNK}) AS tokens", "n", "start"
        )
        .repartition("tokens")
    )
    small_baskets = baskets.filter(f"size(tokens) <= {TOKENS_PER_CHUNK}").withColumn(
        "start", F.lit(0)
    )
    symmetric_pairs_expr = (
        "stack(2, token, neighbour, neighbour, token) AS (token, neighbour)"
    )
    return (
        small_baskets.unionByName(chunks)
        .selectExpr(
            "*", "posexplode(slice(tokens, start + 1, size(tokens))) AS (offset, token)"
        )
        .selectExpr(
            "n", "token", "explode(slice(tokens, 1, start + offset)) AS neighbour"
        )
        .groupBy("token", "neighbour")
        .agg(F.expr("sum(n) AS n_shared"))
        .selectExpr(symmetric_pairs_expr, "n_shared")
    )
