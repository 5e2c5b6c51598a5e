"""Lexicon and regex voters (labelling functions) that provide weak toxicity signals."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailvec.llm.batches import Words

# A term is a lowercase word, or a stem of one of these lengths followed by `*`.
STEM_LENGTHS = range(3, 8)

# Common abusive words.
LEXICONS = {
    "insults": "cretin dimwit dumb fool halfwit idiot* imbecile jerk loser moron* nitwit stupid",
    "contempt": "despicable disgusting filth pathetic scum scumbag trash vermin vile worthless",
    "profanity": "asshole* bastard* bitch* bullshit crap fuck* shit shitty wanker",
    "german": "abschaum arschloch depp drecksau dummkopf scheiße trottel vollidiot",
    "french": "abruti connard crétin imbécile merde ordure salaud",
    "spanish": "cabrón escoria estúpido gilipollas imbécil mierda pendejo",
}

PATTERNS = {
    "name_calling": r"(?i)you(?:'re| are) (?:such an?|nothing but|a (?:total|complete|waste))",
    "dismissal": r"(?i)shut (?:up|your)|get lost|go to hell|drop dead|nobody likes you",
    "threat": r"(?i)(?:i'll|i will|gonna) (?:kill|hurt|destroy) you|kill yourself|hope you die",
    "masked_profanity": r"(?i)f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole",
    "shouting": r"[A-Z]{3,}[ !,]+[A-Z]{3,}[ !,]+[A-Z]{3,}",
    "outburst": r"[!?]{3}",
}

# A mined lexicon is noisier than a curated one, so it votes at several thresholds: minimum counts
# of distinct matching words in a text, and minimum fractions of the text's words that match.
MINED_COUNT_THRESHOLDS = (1, 2, 3, 5)
MINED_TERM_FRACTIONS = (0.002, 0.005, 0.01, 0.02)


class TermMatcher:
    """Finds terms in texts. A word that matches several terms is assigned to the first."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(terms)
        by_prefix_length: dict[int | None, dict[str, int]] = {}
        for term_id, term in enumerate(terms):
            prefix_length = len(term) - 1 if term.endswith("*") else None
            by_prefix_length.setdefault(prefix_length, {}).setdefault(
                term[:prefix_length], term_id
            )
        self._lists = [
            (
                prefix_length,
                pa.array(list(prefixes), pa.large_string()),
                np.array([*prefixes.values(), len(terms)]),
            )
            for prefix_length, prefixes in by_prefix_length.items()
        ]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row id, vocabulary code and term id of each matching word."""
        term_ids = np.full(len(words.vocabulary), len(self.terms))
        for prefix_length, lookup_keys, lookup_ids in self._lists:
            prefixes = (
                pc.utf8_slice_codeunits(words.vocabulary, 0, prefix_length)
                if prefix_length
                else words.vocabulary
            )
            np.minimum(
                term_ids,
                lookup_ids[pc.index_in(prefixes, lookup_keys).fill_null(-1)],
                out=term_ids,
            )
        positions = np.flatnonzero((term_ids < len(self.terms))[words.codes])
        codes = words.codes[positions]
        return (
            np.searchsorted(words.offsets, positions, "right") - 1,
            codes,
            term_ids[codes],
        )

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row id, term id) pairs as two arrays."""
        row_ids, _, term_ids = self.occurrences(words)
        pairs = np.unique(row_ids << 32 | term_ids)
        return pairs >> 32, pairs & 0xFFFFFFFF


class Voters:
    """Labelling functions for the built-in lexicons and patterns, plus a mined lexicon."""

    names = (
        *LEXICONS,
        *PATTERNS,
        *(f"mined_count_{count}" for count in MINED_COUNT_THRESHOLDS),
        *(f"mined_share_{fraction}" for fraction in MINED_TERM_FRACTIONS),
    )

    def __init__(self, mined_terms: Sequence[str] = ()) -> None:
        lexicons = [terms.split() for terms in LEXICONS.values()]
        self.written = TermMatcher([term for terms in lexicons for term in terms])
        self.mined = TermMatcher(mined_terms)
        self._lexicon_of = np.repeat(
            np.arange(len(lexicons)), [len(terms) for terms in lexicons]
        )

    def votes(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a boolean matrix with a row per text and a column per voter, in `names` order."""
        lexicon_votes = np.zeros((len(texts), len(LEXICONS)), bool)
        row_ids, _, term_ids = self.written.occurrences(words)
        lexicon_votes[row_ids, self._lexicon_of[term_ids]] = True
        pattern_votes = (
            pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
        )
        row_ids, codes, _ = self.mined.occurrences(words)
        counts = np.bincount(
            np.unique(row_ids << 32 | codes) >> 32, minlength=len(texts)
        )
        fractions = np.bincount(row_ids, minlength=len(texts)) / np.maximum(
            words.counts(), 1
        )
        mined_votes = (
            counts[:, None] >= MINED_COUNT_THRESHOLDS,
            fractions[:, None] >= MINED_TERM_FRACTIONS,
        )
        return np.column_stack([lexicon_votes, *pattern_votes, *mined_votes])
