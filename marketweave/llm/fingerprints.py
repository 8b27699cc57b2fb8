"""Threshold-scaled document sketches (Irber et al., "FracMinHash", 2022).

A sketch holds the sorted shingle ``hashes`` between 0 and its ``threshold``, the upper bound of the
lowest ``1 / scale`` of the hash range, so its size grows with the text. If that would leave too few
hashes for a reliable estimate, the sketch keeps all of them and its threshold is null.

Two sketches are merged and compared at their lower threshold, up to which both are complete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.llm.columns import unique_column_name
from marketweave.llm.shingles import hash_shingles
from marketweave.llm.tasks import apply_text_udf, make_struct_array
from marketweave.llm.words import RaggedArray

_SKETCH_SCHEMA = "threshold long, hashes array<long>"
# A proportion estimated from this many hashes has a standard error of at most 1/8.
_MIN_SKETCH_SIZE = 16


def sketch_texts(texts: pa.Array, scale: int, shingle_size: int) -> pa.StructArray:
    """Compute the sketch of each text, without truncation."""
    shingles = hash_shingles(texts, shingle_size)
    threshold = (1 << 64) // scale - 1
    within_threshold = shingles.values <= threshold
    is_exact = (
        _deduplicate_hashes(shingles, within_threshold).lengths < _MIN_SKETCH_SIZE
    ) | (scale == 1)
    thresholds = np.full(len(texts), threshold, np.uint64).astype(np.int64)
    hashes = _deduplicate_hashes(shingles, within_threshold | is_exact[shingles.owners])
    return make_struct_array(
        threshold=pa.array(thresholds, mask=is_exact), hashes=hashes.as_lists()
    )


def _deduplicate_hashes(shingles: RaggedArray, mask: np.ndarray) -> RaggedArray:
    hashes = shingles.values[mask].astype(np.int64)
    row_ids = shingles.owners[mask]
    order = np.lexsort((hashes, row_ids))
    hashes, row_ids = hashes[order], row_ids[order]
    is_first = (np.diff(hashes, prepend=-1) != 0) | (np.diff(row_ids, prepend=-1) != 0)
    return RaggedArray(
        hashes[is_first],
        np.bincount(row_ids[is_first], minlength=len(shingles.lengths)),
    )


def sketch(
    spark: SparkSession, text_col: str = "text", scale: int = 8, shingle_size: int = 5
) -> Column:
    """Return the sketch of ``text_col``, with hashes stored as signed longs.

    Texts with the same words, ignoring ASCII case, have the same sketch. A sketch is exact if fewer
    than 16 distinct hashes are within the threshold or if ``scale`` is 1, so it is only empty for
    a null text or one with no words. Sketch size is not capped for long texts.
    """
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    return apply_text_udf(
        spark,
        lambda texts: sketch_texts(texts, scale, shingle_size),
        _SKETCH_SCHEMA,
        text_col,
    )


def with_sketch(
    documents: DataFrame, scale: int = 8, shingle_size: int = 5
) -> DataFrame:
    """Add the ``sketch`` of ``text`` to every row, regardless of its other columns."""
    return documents.withColumn(
        "sketch", sketch(documents.sparkSession, "text", scale, shingle_size)
    )


def _min_threshold(first: Column, second: Column) -> Column:
    return F.least(first["threshold"], second["threshold"])


def _has_higher_threshold(first: Column, second: Column) -> Column:
    return ~first["threshold"].eqNullSafe(_min_threshold(first, second))


def _align_sketches(first: Column, second: Column) -> tuple[Column, Column]:
    """Return the hashes of both sketches, downsampled to the lower of their thresholds."""

    def downsample(source: Column, other: Column) -> Column:
        filtered = F.filter(
            source["hashes"], lambda value: value.between(0, other["threshold"])
        )
        return F.when(_has_higher_threshold(source, other), filtered).otherwise(
            source["hashes"]
        )

    return downsample(first, second), downsample(second, first)


def merge(first: Column, second: Column) -> Column:
    """Merge two sketches into a sketch of the union of their shingles."""
    hashes = F.sort_array(F.array_union(*_align_sketches(first, second)))
    return F.struct(
        _min_threshold(first, second).alias("threshold"), hashes.alias("hashes")
    )


def merge_sketches_by_group(df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge ``sketch`` per group, with one row per ``hash`` because the merged size is unbounded.

    Each row includes the group's ``threshold``, the minimum across its sketches.
    """
    keyed = df.select(F.struct(*group_cols).alias("key"), "sketch.*")
    min_thresholds = keyed.groupBy("key").agg(F.min("threshold").alias("threshold"))
    hashes = keyed.select("key", F.explode("hashes").alias("hash")).join(
        min_thresholds, "key"
    )
    within_threshold = F.col("threshold").isNull() | F.col("hash").between(
        0, F.col("threshold")
    )
    return (
        hashes.filter(within_threshold).select("key.*", "threshold", "hash").distinct()
    )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that are also in ``whole``, at any size ratio.

    An empty ``part`` gives 1 if ``whole`` is also empty, else 0. The result is null if ``part`` has
    hashes but none within the threshold of ``whole``; ``with_containment`` uses the text for those.
    """
    part_hashes, whole_hashes = _align_sketches(part, whole)
    ratio = F.try_divide(
        F.size(F.array_intersect(part_hashes, whole_hashes)), F.size(part_hashes)
    )
    ratio_if_empty = (F.size(whole["hashes"]) == 0).cast("double")
    return F.when(F.size(part["hashes"]) == 0, ratio_if_empty).otherwise(ratio)


def with_containment(
    pairs: DataFrame, part: Column, whole: Column, text_col: str, shingle_size: int = 5
) -> DataFrame:
    """Add the ``containment`` of the sketch ``part`` in ``text_col``, whose sketch is ``whole``.

    If ``whole`` has the lower threshold, its text is rehashed in full so that every hash of
    ``part`` is used. The result is never null, and is exact if ``part`` is exact.
    """
    temp_col = unique_column_name(pairs, "whole")
    needs_rehash = _has_higher_threshold(part, whole)
    with_text = pairs.withColumn(temp_col, F.when(needs_rehash, F.col(text_col)))
    rehashed = with_text.withColumn(
        temp_col, sketch(pairs.sparkSession, temp_col, 1, shingle_size)
    )
    ratio = F.when(needs_rehash, containment(part, F.col(temp_col))).otherwise(
        containment(part, whole)
    )
    return rehashed.withColumn("containment", ratio).drop(temp_col)


def resemblance(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two texts' shingles, or 1 if neither text has any words.

    The result is exact if both sketches are exact, and otherwise estimated from at least 16 hashes.
    """
    first_hashes, second_hashes = _align_sketches(first, second)
    total_size = F.size(first_hashes) + F.size(second_hashes)
    intersection_size = F.size(F.array_intersect(first_hashes, second_hashes))
    return F.coalesce(
        F.try_divide(total_size, total_size - intersection_size) - 1, F.lit(1.0)
    )


def sketch_to_json(sketch_col: Column) -> Column:
    """Serialize a sketch to JSON so it can be stored and compared as a string."""
    return F.to_json(sketch_col, {"ignoreNullFields": "false"})


def sketch_from_json(json_col: Column) -> Column:
    """Parse a sketch serialized by ``sketch_to_json``."""
    return F.from_json(json_col, _SKETCH_SCHEMA)
