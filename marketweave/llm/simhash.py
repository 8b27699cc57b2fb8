"""Find near-duplicates with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, with one hash table per segment. Two similar fingerprints must
be nearly identical in at least one segment, so each probes a small Hamming ball around its segments
and verifies candidates by full Hamming distance. Fingerprints are deduplicated before the search.

Large clusters of near-duplicates skew a few buckets. Oversized buckets are recursively re-indexed
on their remaining bits, which bounds the work per lookup without missing any pairs.
"""

from collections.abc import Callable, Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.frames import union_all
from marketweave.llm.columns import unique_column_name
from marketweave.llm.shingles import hash_shingles
from marketweave.llm.tasks import apply_text_udf
from marketweave.operators.components import compute_connected_components
from marketweave.operators.overlap import tiled_join
from marketweave.operators.skew import lookup_join
from marketweave.settings import TILE_ROWS
from marketweave.sources.scratch import materialize

SIMHASH_BITS = 64

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BUCKET_KEYS = ["fixed", "value"]
# Each indexing level multiplies the table count. At distance 2, this limit leaves at most 8 free
# bits, so no bucket stays oversized. At greater distances, any that do fall back to a tiled join.
_MAX_TABLES = 200


def simhash_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each full text as the bitwise majority of its shingle hashes."""
    shingles = hash_shingles(texts, shingle_words)
    row_offsets = shingles.owners * 256
    bit_counts = []
    for byte in shingles.values.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            row_offsets + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        bit_counts.append(histograms @ _BITS_OF_BYTE)
    majority = 2 * np.hstack(bit_counts) > shingles.lengths[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def with_simhash(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the ``simhash`` of ``text``. It is 0 for a text that is null or has no words."""
    simhash = apply_text_udf(
        documents.sparkSession, lambda t: simhash_texts(t, shingle_words), "long"
    )
    return documents.withColumn("simhash", simhash)


def simhash_to_hex(simhash: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(simhash), SIMHASH_BITS // 4, "0"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, n_segments: int = 2
) -> DataFrame:
    """Return all ``simhash`` pairs within Hamming distance ``max_distance`` as ``src`` and ``dst``.

    The input should be materialized and deduplicated. The output may contain duplicate pairs.
    """
    if (
        not 0 <= max_distance < SIMHASH_BITS // 4
        or not 2 <= n_segments <= SIMHASH_BITS // 4
    ):
        raise ValueError("the distance or the number of segments is out of range")
    max_bucket_size = TILE_ROWS.of(fingerprints.sparkSession)
    entries, table_masks = _build_bucket_entries(fingerprints, max_distance, n_segments)
    pairs = []
    while len(table_masks) * (max_distance + 1) <= _MAX_TABLES:
        bucket_sizes = entries.filter(_is_home_bucket()).groupBy(*_BUCKET_KEYS).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > max_bucket_size), "crowded"
        )
        if oversized.isEmpty():
            return union_all(
                [*pairs, _verify_candidate_pairs(entries, max_distance, DataFrame.join)]
            )
        with_sizes = lookup_join(entries, oversized, _BUCKET_KEYS, "left")
        is_small = F.col("count").isNull()
        pairs.append(
            _verify_candidate_pairs(
                with_sizes.filter(is_small), max_distance, DataFrame.join
            )
        )
        entries, table_masks = _split_buckets(
            with_sizes.filter(~is_small), table_masks, max_distance
        )
    return union_all(
        [*pairs, _verify_candidate_pairs(entries, max_distance, tiled_join)]
    )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> SIMHASH_BITS - 1 << SIMHASH_BITS)


def _build_bitmask(bits: Iterable[int]) -> int:
    return _to_signed_int64(sum(1 << bit for bit in bits))


def _is_home_bucket() -> Column:
    """Return true for a fingerprint in its own bucket and false for a probe of another bucket."""
    return F.col("simhash").bitwiseAND(F.col("fixed")) == F.col("value")


def _build_bucket_entries(
    fingerprints: DataFrame, max_distance: int, n_segments: int
) -> tuple[DataFrame, set[int]]:
    """Emit a row per bucket in each Hamming ball, keyed by a ``fixed`` mask and its ``value``."""
    probes = []
    for segment in range(n_segments):
        bits = range(
            segment * SIMHASH_BITS // n_segments,
            (segment + 1) * SIMHASH_BITS // n_segments,
        )
        # Pigeonhole principle: the sum of (radius + 1) over all segments exceeds max_distance, so
        # every matching pair is within the radius of at least one segment.
        for n_flips in range((max_distance - segment) // n_segments + 1):
            probes += [
                (_build_bitmask(bits), _build_bitmask(flipped))
                for flipped in combinations(bits, n_flips)
            ]
    probes_sql = ", ".join(
        f"struct({fixed}L AS fixed, {flip}L AS flip)" for fixed, flip in probes
    )
    exploded = fingerprints.select("simhash", F.inline(F.expr(f"array({probes_sql})")))
    home_value = F.col("simhash").bitwiseAND(F.col("fixed"))
    # Hamming distance is symmetric, so only the larger segment value of a pair needs to probe.
    entries = exploded.withColumn("value", home_value.bitwiseXOR(F.col("flip"))).filter(
        F.col("value") <= home_value
    )
    return entries.drop("flip"), {fixed for fixed, _ in probes}


def _split_buckets(
    entries: DataFrame, table_masks: set[int], max_distance: int
) -> tuple[DataFrame, set[int]]:
    """Split buckets on ``max_distance + 1`` disjoint bit sets; a matching pair must agree on one."""
    submasks, n_splits = {}, max_distance + 1
    for fixed in table_masks:
        free_bits = [bit for bit in range(SIMHASH_BITS) if not fixed >> bit & 1]
        submasks[fixed] = [
            _build_bitmask(free_bits[i::n_splits]) for i in range(n_splits)
        ]
    map_args = (
        f"{fixed}L, array({'L, '.join(map(str, masks))}L)"
        for fixed, masks in submasks.items()
    )
    submask = F.explode(F.expr(f"map({', '.join(map_args)})")[F.col("fixed")])
    refined = entries.withColumn("part", submask).selectExpr(
        "simhash", "fixed | part AS fixed", "value | (simhash & part) AS value"
    )
    refined_masks = {
        fixed | mask for fixed, masks in submasks.items() for mask in masks
    }
    return materialize(refined, "buckets"), refined_masks


def _verify_candidate_pairs(
    entries: DataFrame, max_distance: int, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    probes = entries.select(
        *_BUCKET_KEYS, F.col("simhash").alias("src"), _is_home_bucket().alias("own")
    )
    index = entries.filter(_is_home_bucket()).select(
        *_BUCKET_KEYS, F.col("simhash").alias("dst")
    )
    within_distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    is_canonical = ~F.col("own") | (F.col("src") > F.col("dst"))
    return (
        join_fn(probes, index, _BUCKET_KEYS)
        .filter(is_canonical & within_distance)
        .select("src", "dst")
    )


def _cluster_fingerprints(
    fingerprinted: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Map each distinct ``simhash`` to ``first``, its connected component's minimum ``id_col``."""
    distinct = fingerprinted.groupBy("simhash").agg(F.min(id_col).alias("first"))
    distinct = materialize(distinct, "fingerprints")
    labels = compute_connected_components(
        find_near_duplicate_pairs(distinct, max_distance)
    ).toDF("simhash", "component")
    labelled = materialize(distinct.join(labels, "simhash", "left"), "labelled")
    is_singleton = F.col("component").isNull()
    connected = labelled.filter(~is_singleton)
    representatives = connected.groupBy("component").agg(F.min("first").alias("first"))
    relabelled = lookup_join(connected.drop("first"), representatives, "component")
    return labelled.filter(is_singleton).unionByName(relabelled).drop("component")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in it are null. Texts with no words have fingerprint 0 and are matched like any other.
    """
    fingerprinted = with_simhash(
        documents.select("doc_id", "text"), shingle_words
    ).drop("text")
    materialized = materialize(fingerprinted, "simhashes")
    grouped = lookup_join(
        materialized,
        _cluster_fingerprints(materialized, "doc_id", max_distance),
        "simhash",
    )
    return grouped.select("doc_id", "simhash", F.col("first").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicate_groups`` group.

    The row whose id is the group's ``component_id``, which may be null, is kept. Ties are broken by
    a hash of the row's content.
    """
    *key_cols, tiebreak_col, rank_col = (
        unique_column_name(documents, n) for n in ("id", "content", "rest", "copy")
    )
    id_nulls_last = F.coalesce(
        F.col("doc_id").cast("long"), F.lit(_build_bitmask(range(SIMHASH_BITS - 1)))
    )
    metadata_hash = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    helper_cols = zip(
        [*key_cols, tiebreak_col],
        [id_nulls_last, F.xxhash64("doc_id", "text"), metadata_hash],
    )
    keyed = documents.withColumns(dict(helper_cols))
    members = keyed.select(F.struct(*key_cols).alias("member"), "text")
    groups = _cluster_fingerprints(
        with_simhash(members, shingle_words), "member", max_distance
    )
    # The window and the join share one shuffle, and duplicates are dropped map-side before it.
    window = Window.partitionBy(*key_cols).orderBy(tiebreak_col)
    deduplicated = keyed.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    representatives = deduplicated.join(
        groups.select("first.*").distinct(), key_cols, "left_semi"
    )
    return representatives.drop(*key_cols, tiebreak_col, rank_col)
