"""Token counting for byte-level byte-pair encoding (BPE), without materialising the tokens.

A word starts as one symbol per byte, and each merge reduces the count by one. Adjacent pairs are
stored in a min-heap by rank and symbols in a linked list, so an n-byte word takes O(n log n).
"""

import json
import re
import string
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from trailvec.llm.batches import (
    Words,
    map_texts,
    texts_to_bytes,
    texts_from_bytes,
    text_or_empty,
)

# Limits for the per-task token count cache: number of words and characters per word.
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_CHARS = 64

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_TOMBSTONE = -1


class BpeMerges(NamedTuple):
    """BPE merge rules: `ranks[left][right]` is a pair's rank, `results[rank]` its merged symbol.

    Symbol IDs below 256 are bytes. The last symbol is a tombstone that never merges.
    """

    ranks: list[dict[int, int]]
    results: list[int]
    specials: list[str]


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for each row's full `text`.

    `tokenizer_file` is a byte-level BPE in the JSON format of the `tokenizers` library. No BOS or
    EOS token is added, and a special token in the text counts as one token. Null and empty texts
    have counts of 0. Rows are processed independently, so duplicates are preserved. Existing
    `n_bytes` and `n_tokens` columns are overwritten; other columns are unchanged.
    """
    # Broadcast a plain tuple so executors can unpickle it without this package installed.
    broadcast_merges = documents.sparkSession.sparkContext.broadcast(
        tuple(read_merges(tokenizer_file))
    )
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": map_texts(
                lambda: TokenCounter(BpeMerges(*broadcast_merges.value)).count_texts,
                "long",
            ),
        }
    )


def read_merges(tokenizer_file: str) -> BpeMerges:
    """Load merge rules and special tokens. Raise `ValueError` if not a plain byte-level BPE."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        or not all(re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens)
    ):
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level byte-pair encoding"
        )
    # The file stores printable bytes as themselves and maps the rest to code points from 256 up.
    symbol_ids = {char: ord(char) for char in ByteLevel.alphabet() if ord(char) < 256}
    non_printable_bytes = sorted(set(range(256)) - set(symbol_ids.values()))
    symbol_ids |= {chr(256 + i): byte for i, byte in enumerate(non_printable_bytes)}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merged_ids = [
        symbol_ids.setdefault(left + right, len(symbol_ids)) for left, right in pairs
    ]
    ranks: list[dict[int, int]] = [{} for _ in range(len(symbol_ids) + 1)]
    for rank, (left, right) in enumerate(pairs):
        ranks[symbol_ids[left]][symbol_ids[right]] = rank
    return BpeMerges(ranks, merged_ids, [token["content"] for token in added_tokens])


def count_merges(word: bytes, merges: BpeMerges) -> int:
    """Count the BPE merges applied to a word, lowest rank first and leftmost pair on ties."""
    n_bytes = len(word)
    ranks = merges.ranks
    merged_ids = merges.results
    heap = [
        rank * n_bytes + pos
        for pos in range(n_bytes - 1)
        if (rank := ranks[word[pos]].get(word[pos + 1])) is not None
    ]
    heapify(heap)
    symbols = [*word, _TOMBSTONE]
    next_links = list(range(1, n_bytes + 2))
    prev_links = list(range(-1, n_bytes))
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), n_bytes)
        right = next_links[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        n_merges += 1
        symbols[left] = merged_id = merged_ids[rank]
        symbols[right] = _TOMBSTONE
        prev_pos = prev_links[left]
        next_links[left] = next_pos = next_links[right]
        prev_links[next_pos] = left
        if (rank := ranks[symbols[prev_pos]].get(merged_id)) is not None:
            heappush(heap, rank * n_bytes + prev_pos)
        if (rank := ranks[merged_id].get(symbols[next_pos])) is not None:
            heappush(heap, rank * n_bytes + left)
    return n_merges


class TokenCounter:
    """Per-task token counter that caches counts to avoid rerunning BPE on repeated words."""

    def __init__(self, merges: BpeMerges) -> None:
        self._merges = merges
        specials_by_length = sorted(merges.specials, key=len, reverse=True)
        self._specials = re.compile(
            "|".join(map(re.escape, specials_by_length)) or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._known: dict[str, int] = {}
        special_token_bytes = list("".join(merges.specials).encode())
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(s.encode()[0] for s in merges.specials)]
        ] = False
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._is_mark = np.isin(np.arange(256), list(string.punctuation.encode()))
        self._is_mark[special_token_bytes] = False

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        chunks = self._chunks(texts)
        get_cached_count = self._known.get
        counts = [
            get_cached_count(chunk) or self._count_chunk(chunk)
            for chunk in chunks.entries()
        ]
        return pa.array(chunks.totals(np.array(counts, np.int64)))

    def _chunks(self, texts: pa.Array) -> Words:
        """Split texts at guaranteed pre-token boundaries.

        These fall before the last space or newline preceding a word, and between a letter and
        the punctuation that follows it.
        """
        data, offsets = texts_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[space_idx] = self._opens_word[data[space_idx + 1]]
        # A trailing space never starts a word, regardless of the next text's first byte.
        is_boundary[offsets - 1] = False
        before_punct_idx = np.flatnonzero(self._is_mark[data[1:]])
        is_boundary[before_punct_idx + 1] = self._is_letter[data[before_punct_idx]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words.of(
            texts_from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _count_chunk(self, chunk: str) -> int:
        if _SINGLE_WORD_PATTERN.fullmatch(chunk):
            n_tokens = self._count_word(chunk)
        else:
            segments = self._specials.split(chunk)
            n_tokens = len(segments) - 1
            for segment in segments:
                for _, (start, end) in self._splitter.pre_tokenize_str(segment):
                    n_tokens += self._count_word(segment[start:end])
        if len(chunk) <= MAX_CACHED_WORD_CHARS:
            self._known[chunk] = n_tokens
        return n_tokens

    def _count_word(self, word: str) -> int:
        word_bytes = word.encode()
        return len(word_bytes) - count_merges(word_bytes, self._merges)
