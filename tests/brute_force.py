"""Single-machine reference implementations for logic that cannot be expressed in SQL."""

import re
from collections import Counter

import numpy as np

from tests.support import run_sql


def l2_normalize_rows(vectors):
    matrix = np.array(list(vectors), dtype=float)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def load_stored_model(data_dir, lang):
    """Return a model's tokens in byte order, along with their vectors as stored."""
    table = run_sql(
        data_dir, f"SELECT * FROM token_vectors WHERE lang = '{lang}' ORDER BY token"
    )
    return table["token"].to_pylist(), np.array(table["vector"].to_pylist())


def top_n_indices(scores, n, threshold=-np.inf, without=None):
    """Return the indices of the top `n` scores above `threshold`; ties go to the lower index."""
    order = np.argsort(-scores.round(9), kind="stable")
    return [idx for idx in order[scores[order] > threshold] if idx != without][:n]


def read_corpus_lines(data_dir, lang):
    """Return the tokens of each corpus line, keyed by line number."""
    table = run_sql(data_dir, f"SELECT * FROM session_lines WHERE lang = '{lang}'")
    return {
        row["line_no"]: re.findall("[^ \t]+", row["line"]) for row in table.to_pylist()
    }


def count_frequent_tokens(lines, min_count=50):
    """Return counts of tokens that occur at least `min_count` times, most frequent first."""
    counts = Counter(token for line in lines for token in line)
    ranked = sorted(counts, key=lambda token: (-counts[token], token.encode()))
    return {token: counts[token] for token in ranked if counts[token] >= min_count}


def coread_agreement(lines, vectors):
    """Return the fraction of tokens whose nearest neighbour is in their top 20 by co-occurrence."""
    token_index = {token: i for i, token in enumerate(vectors)}
    cooccurrence = np.zeros((len(token_index), len(token_index)))
    for line in lines:
        indices = list({token_index[token] for token in line if token in token_index})
        cooccurrence[np.ix_(indices, indices)] += 1
    np.fill_diagonal(cooccurrence, 0)
    unit_vectors = l2_normalize_rows(vectors.values())
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    thresholds = np.maximum(
        1, np.sort(cooccurrence, axis=1)[:, -min(20, len(token_index))]
    )
    return np.mean(
        cooccurrence[np.arange(len(token_index)), similarities.argmax(axis=1)]
        >= thresholds
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
