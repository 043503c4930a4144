"""Document quality scoring with two fixed rules and boosted trees over full-text statistics.

The trees use monotonic constraints where a feature's effect is known in advance: more symbols, uppercase letters
or repetition can never raise a document's score, regardless of the labels. Scoring requires no shuffle.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.arrays import run_starts, window_hashes, word_hashes
from aislecast.llm.learning import sample_labelled_documents
from aislecast.llm.monotone_trees import Forest, fit_forest
from aislecast.llm.rows import text_bytes, unwrap_rows, wrap_rows
from aislecast.session import ship_package

_REPEAT_WINDOW = 5

# Byte classes to count, in the order of the last fields of TextCounts. 0x80 to 0xBF are UTF-8 continuation bytes.
_BYTE_CLASSES = [
    bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())),
    b"#*$%&|<>",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b".!?",
]
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.int64,
)


class TextCounts(NamedTuple):
    """Word, line and character counts for a text. Blank lines are excluded."""

    n_words: int
    n_distinct_words: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int
    word_chars: int
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_punctuation: int
    n_stops: int


class Feature(NamedTuple):
    """A count or ratio of counts, with its monotonic constraint: 1 (increasing), -1 (decreasing) or 0 (none)."""

    of: str
    per: str | None
    direction: int


FEATURES = (
    Feature("n_words", None, 0),
    Feature("word_chars", "n_words", 0),
    Feature("n_words", "n_lines", 0),
    Feature("n_stops", "n_words", 0),
    Feature("n_distinct_words", "n_words", 1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_symbols", "n_words", -1),
    Feature("n_capitals", "word_chars", -1),
    Feature("n_digits", "word_chars", -1),
    Feature("n_punctuation", "word_chars", -1),
)


def count_text(text: bytes) -> TextCounts:
    words = text.split()
    hashes = word_hashes(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_distinct = int(run_starts(np.sort(hashes)).sum())
    n_repeated = _count_words_in_repeated_windows(hashes)
    return TextCounts(
        len(words),
        n_distinct,
        n_repeated,
        len(lines),
        len(lines) - len(set(lines)),
        *byte_class_counts.tolist(),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 50_000,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit a model to ``labels.quality`` on at most ``max_labels`` documents; see ``sample_labelled_documents``.

    Only the sample's statistics are collected to the driver. With no labels, the model scores every text 0.5.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<long>")
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.array(map(count_text, texts.to_pylist()), pa.list_(pa.int64()))

    sample = sample_labelled_documents(docs, labels, "quality", max_labels)
    sample = (
        sample.select("doc_id", "label", compute_counts(text_bytes()).alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = _compute_features(_as_matrix(sample["counts"].to_pylist()))
    directions = [feature.direction for feature in FEATURES]
    targets = sample["label"].to_numpy().astype(float)
    return fit_forest(
        features,
        targets,
        directions,
        trees=trees,
        depth=depth,
        learning_rate=learning_rate,
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``TextCounts`` fields, ``base_failed``, the model's ``quality_score`` and the ``kept`` flag.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of its words are in repeated 5-grams. Otherwise it is kept if it scores at least ``min_score``.

    Null and empty texts have no words and therefore fail. Text is never truncated. Each row is scored on its
    text alone, so duplicate rows and null ids need no special handling. Empty input returns no rows. Output
    columns overwrite input columns of the same name.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(
        ", ".join(f"{name} long" for name in TextCounts._fields)
        + ", quality_score double"
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        counts = _as_matrix([count_text(text.as_py()) for text in texts])
        columns = [*counts.T, model.predict(_compute_features(counts))]
        return pa.StructArray.from_arrays(
            columns, [*TextCounts._fields, "quality_score"]
        )

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    flag_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("quality_score") >= min_score),
    }
    scored_df = (
        wrap_rows(docs, found=score_batch(text_bytes()))
        .select("row", "found.*")
        .withColumns(flag_cols)
    )
    return unwrap_rows(
        scored_df, *TextCounts._fields, "base_failed", "quality_score", "kept"
    )


def _count_words_in_repeated_windows(hashes: np.ndarray) -> int:
    windows = window_hashes(hashes, _REPEAT_WINDOW)
    sorted_windows = np.sort(windows)
    duplicates = sorted_windows[~run_starts(sorted_windows)]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, windows), mode="clip") == windows
    )
    return int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW


def _as_matrix(counts: list) -> np.ndarray:
    return np.array(counts, np.int64).reshape(-1, len(TextCounts._fields))


def _compute_features(counts: np.ndarray) -> np.ndarray:
    columns = dict(zip(TextCounts._fields, counts.T, strict=True))
    return np.column_stack(
        [
            columns[numerator] / np.maximum(columns.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )
