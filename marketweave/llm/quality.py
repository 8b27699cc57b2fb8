"""Document quality filtering with two heuristic rules and boosted trees over text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import all_not_null
from marketweave.llm.boosting import Forest, fit_forest
from marketweave.llm.columns import with_struct_fields
from marketweave.llm.sampling import sample_rows
from marketweave.llm.tasks import apply_text_udf, share, make_struct_array
from marketweave.llm.words import RaggedArray, flatten_lists, split_words, utf8_bytes
from marketweave.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITE_SPACE = b" \t\n\v\f\r"
# Byte values counted by each statistic. 0x80 to 0xBF are UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": set(range(256)) - set(_WHITE_SPACE) - set(range(0x80, 0xC0)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": range(ord("A"), ord("Z") + 1),
    "n_digits": range(ord("0"), ord("9") + 1),
    "n_exclamations": b"!",
    "n_stops": b".",
}
_CLASS_MATRIX = np.array(
    [[b in members for members in _BYTE_CLASSES.values()] for b in range(256)]
)

STATISTICS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
)

# Monotonic constraints on the features, each a statistic normalized by word count.
# -1 means that increasing the feature can never raise the score.
FEATURE_DIRECTIONS = {
    "n_symbols": -1,
    "n_repeat_words": -1,
    "n_capitals": -1,
    "n_exclamations": -1,
    "n_digits": -1,
    "n_dup_lines": -1,
    "n_short_words": 0,
    "n_stops": 0,
    "word_chars": 0,
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` of each text, without truncation.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words in any repeated word trigram, including its first occurrence.
    Short words are at most three bytes long.
    """
    data = utf8_bytes(texts)
    words = split_words(texts)
    histograms = [
        np.bincount(t, minlength=256) for t in np.split(data.values, data.offsets[1:-1])
    ]
    return {
        "n_words": words.lengths,
        **dict(zip(_BYTE_CLASSES, (np.stack(histograms) @ _CLASS_MATRIX).T)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "n_short_words": words.total(pc.binary_length(words.values).to_numpy() <= 3),
    }


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_composite_keys(keys: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Combine integer arrays into one collision-free integer key per row."""
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = flatten_lists(pc.split_pattern(texts, "\n"))
    mask = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    _, first_indices = np.unique(
        _build_composite_keys(lines.owners, _dictionary_encode(lines.values)),
        return_index=True,
    )
    mask[first_indices] = False
    return lines.total(mask)


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    ids = _dictionary_encode(words.values)
    text_ids = words.owners
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigrams = _build_composite_keys(
        text_ids[starts], ids[starts], ids[starts + 1], ids[starts + 2]
    )
    order = np.argsort(trigrams)
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    repeated = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(ids), bool)
    covered[repeated] = covered[repeated + 1] = covered[repeated + 2] = True
    return words.total(covered)


def features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix: one row per text, one column per ``FEATURE_DIRECTIONS`` entry."""
    counts = np.stack([statistics[name] for name in FEATURE_DIRECTIONS], axis=1)
    return counts / np.maximum(statistics["n_words"], 1)[:, None]


def _statistics_ddl() -> str:
    return ", ".join(f"{name} long" for name in STATISTICS)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> Forest:
    """Train on a random sample of at most ``max_labels`` labels (``doc_id``, ``quality`` 0 or 1).

    Labels with a null in either column or no matching document are ignored. An id with several
    labels takes the lowest, and an id with several documents counts once.
    """
    labels_by_id = labels.filter(all_not_null("doc_id", "quality")).groupBy("doc_id")
    unique_labels = labels_by_id.agg(
        F.min(F.col("quality").cast("int") > 0).alias("good")
    )
    matched_labels = materialize(
        unique_labels.join(documents.select("doc_id").distinct(), "doc_id"), "labels"
    )
    sampled_labels = sample_rows(matched_labels, "doc_id", max_labels)
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    stats_col = apply_text_udf(
        documents.sparkSession,
        lambda texts: make_struct_array(**compute_text_statistics(texts)),
        _statistics_ddl(),
    )
    by_doc = examples.withColumn("measured", stats_col).groupBy("doc_id", "good")
    training_df = by_doc.agg(F.min("measured").alias("measured")).select(
        "doc_id", "good", "measured.*"
    )
    sample = training_df.toArrow().sort_by("doc_id")
    feature_matrix = features({name: sample[name].to_numpy() for name in STATISTICS})
    return fit_forest(
        feature_matrix,
        sample["good"].to_numpy().astype(float),
        [*FEATURE_DIRECTIONS.values()],
    )


def _quality_prediction(
    documents: DataFrame, model: Forest, min_score: float
) -> Column:
    shared_model = share(documents.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        statistics = compute_text_statistics(texts)
        n_words = statistics["n_words"]
        n_repeats = statistics["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeats > MAX_REPEAT_PERCENT * n_words
        )
        score = shared_model.value.probability(features(statistics))
        passed = ~failed & (score >= min_score)
        return make_struct_array(
            **statistics, base_failed=failed, quality_score=score, kept=passed
        )

    schema = (
        f"{_statistics_ddl()}, base_failed boolean, quality_score double, kept boolean"
    )
    return apply_text_udf(documents.sparkSession, predict_batch, schema)


def score_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``quality_score`` and ``kept`` columns.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEAT_PERCENT`` of its words are repeated. Other texts are kept if
    they score at least ``min_score``; a model fitted on no labels scores all texts 0.5. The result
    depends only on the text, whatever its length, so duplicate rows get the same result.
    """
    return with_struct_fields(
        documents, _quality_prediction(documents, model, min_score)
    )


def filter_by_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows that ``score_quality`` marks as ``kept``, without adding columns."""
    return documents.filter(_quality_prediction(documents, model, min_score)["kept"])
