"""Tokenization with the `tokenizers` library, using a per-task cache of token ids by word."""

import json
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from trailvec.llm.batches import split_on_whitespace, texts_to_bytes, texts_from_bytes

# Approximate size limit of each task's word-to-token-id cache.
CACHE_BYTES = 12 << 20

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# Preprocessing config of lowercase, word-level tokenizers. With this config, tokens never depend
# on context across whitespace, or on whether a run of letters is followed by punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters, which the preprocessing above transforms character by character.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_IS_LETTER = np.isin(
    np.arange(1 << 16), [int.from_bytes(c.encode(), "big") for c in _LETTERS]
)

# Punctuation, excluding the characters used in special tokens.
_IS_PUNCTUATION = np.isin(
    np.arange(256), list(set(string.punctuation.encode()) - set(b"<>|/_"))
)


class Encoder:
    """Per-task tokenizer. Encodes whole texts when per-word encoding is not supported."""

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known = WordTokenCache(cache_bytes)
        self._by_word = _supports_per_word_encoding(tokenizer)
        if self._by_word:
            normalized = tokenizer.normalizer.normalize_str(" ".join(_LETTERS))
            pre_tokens = (
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )
            self._prepare = dict(
                zip(map(ord, f" {_LETTERS}"), [" ", *pre_tokens], strict=True)
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the `len(texts) + 1` offsets delimiting the texts."""
        if not self._by_word:
            ids = self._text_ids(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = split_on_whitespace(_separate_punctuation(texts))
        ids = self._known.ids_of(words.vocabulary, self._word_ids).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _text_ids(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(t, add_special_tokens=False).ids for t in texts.to_pylist()],
            _TOKEN_IDS_TYPE,
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_latin = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        non_latin = words.filter(pc.invert(is_latin))
        latin = words.filter(is_latin)
        ids = pa.concat_arrays([self._text_ids(non_latin), self._latin_ids(latin)])
        return ids.take(pc.sort_indices(pc.sort_indices(is_latin)))

    def _latin_ids(self, words: pa.Array) -> pa.Array:
        """Encode letter-only words without offset tracking, which dominates the encoding cost."""
        preprocessed = " ".join(words.to_numpy(zero_copy_only=False)).translate(
            self._prepare
        )
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, preprocessed.split()):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(offsets, np.array(ids, np.uint32))


class WordTokenCache:
    """Size-bounded LFU cache of token ids by word, backed by Arrow arrays."""

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.empty(0, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for each of the distinct `words`, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_rare_words()
        # Look up cached words in the input so the hash table is built on the smaller side.
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._uses[hits] += 1
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, encode(misses)])
        return self._ids.take(cache_indices)

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used half, and halve hit counts to adapt to new topics."""
        retained = np.sort(
            np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        )
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses = (self._uses[retained] + 1) // 2


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before punctuation that follows a letter. Token ids are unaffected."""
    data, offsets = texts_to_bytes(texts)
    punct_indices = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    prev_two_bytes = (
        data[punct_indices - 2].astype(np.int32) << 8 | data[punct_indices - 1]
    )
    splits = punct_indices[
        _IS_LETTER[prev_two_bytes] | _IS_LETTER[data[punct_indices - 1]]
    ]
    return texts_from_bytes(
        np.insert(data, splits, ord(" ")), offsets + splits.searchsorted(offsets)
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    # Omit the vocabulary so the config is cheap enough to inspect in every task.
    stub = Tokenizer(BPE())
    stub.normalizer, stub.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
    config = json.loads(stub.to_str())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
    )
