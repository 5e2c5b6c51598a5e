"""Constants and thresholds that define a release."""

from dataclasses import dataclass

# The log has no user id, so these columns form a composite client key. Comparisons are null-safe.
CLIENT_COLUMNS = ("client_ip", "user_agent", "x_forwarded_for")

# Partition columns for the date on which a row was logged.
LOG_DAY_COLUMNS = ("year", "month", "day")

# Sort order for views. The columns after `ts` are tie-breakers that keep results deterministic.
VIEW_SORT_COLUMNS = ("ts", "id", "lang", "title")

# The `lang` value of the cross-language corpus or model, whose tokens are item ids, not titles.
ALL_LANGUAGES = "all"

# Item id of the main page.
MAIN_PAGE_ID = "Q5296"

# Languages imported by default.
MAIN_LANGUAGES = tuple(
    "en ja de es ru fr it zh pt pl tr ar nl id sv ko cs fa fi vi".split()
)

# Number of neighbours a search returns, and the cosine similarity thresholds for matches.
NUM_NEIGHBOURS = 10
SIMILARITY_THRESHOLD = 0.5
HIGH_SIMILARITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class ReaderRules:
    """Rules for filtering requests to readers' article views. Markers are literal substrings."""

    site_class: str = "encyclopedia"
    edit_marker: str = "action=edit"
    title_markers: tuple[str, ...] = ("disambig", ":")
    min_readers: int = 50
    min_views: int = 2
    max_views: int = 1000
    client: tuple[str, ...] = CLIENT_COLUMNS


@dataclass(frozen=True)
class SessionRules:
    """Rules for sessionizing a client's history and selecting the sessions to publish."""

    gap_seconds: int = 30 * 60
    min_length: int = 2
    max_length: int = 29
    blocklist: tuple[str, ...] = (MAIN_PAGE_ID,)


@dataclass(frozen=True)
class TrainingSettings:
    """Skip-gram hyperparameters. A `sample` of 0 disables subsampling of frequent tokens."""

    min_count: int = 50
    window: int = 6
    negatives: int = 3
    sample: float = 0.001
    epochs: int = 10
    learning_rate: float = 1.5
    seed: int = 0


# A lower learning rate keeps an incrementally trained model in its original embedding space.
INCREMENTAL_TRAINING_SETTINGS = TrainingSettings(learning_rate=0.25)
