"""Pack documents into training sequences, splitting only those longer than one sequence.

The planner only sees a histogram of piece lengths. Its plan assigns a position to the n-th piece of
each length, so pieces only need to be ranked within their length, which is done in parallel.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.llm.columns import long_array, unique_column_name, with_struct_fields
from marketweave.llm.packing_plan import SequenceRun, plan_sequences
from marketweave.llm.tasks import (
    map_batches,
    share,
    ship_library,
    slices,
    make_struct_array,
)
from marketweave.llm.tokens import Vocabulary
from marketweave.llm.words import RaggedArray, spans
from marketweave.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

# To avoid skew, frequent lengths are salted into buckets of about 1 / _CELLS of all pieces each.
_CELLS = 1 << 15
_SMALLEST_CELL = 128


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full text and split it into ``capacity``-token pieces; the last may be shorter.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length`` and
    ``ids`` as little-endian uint32. A null or empty text yields only the end token. Each row is
    split independently, even if its id is null or duplicated. Other columns are dropped.
    """
    shared_vocabulary = share(documents.sparkSession, vocabulary)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[part] for batch in batches for part in slices(batch["text"])
        ):
            ids = shared_vocabulary.value.encode(sub_batch["text"])
            piece_counts = -(-ids.lengths // capacity)
            pieces = RaggedArray(
                spans(np.zeros_like(piece_counts), piece_counts), piece_counts
            )
            starts = pieces.values * capacity
            lengths = np.minimum(ids.lengths[pieces.owners] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(pieces.owners),
                    "piece": pieces.values.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": RaggedArray(ids.values, lengths).as_binary(),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both from 0 with no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length is an
    error. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, and duplicate
    rows each get their own position.
    """
    spark = pieces.sparkSession
    materialized_df = materialize(pieces, "pieces")
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = dict(materialized_df.groupBy(length).count().collect())
    plan = share(spark, _build_placement_table(plan_sequences(histogram, capacity)))
    ship_library(spark)

    def look_up_placements(ranks: pa.Array) -> pa.Array:
        first_ranks = plan.value[0]
        entry_index = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        first_rank, size, per_sequence, first_sequence, first_offset = plan.value[
            :, entry_index
        ]
        sequence, slot = np.divmod(ranks.to_numpy() - first_rank, per_sequence)
        return make_struct_array(
            sequence_id=first_sequence + sequence, offset=first_offset + slot * size
        )

    rank_col = unique_column_name(materialized_df, "rank")
    placement = F.arrow_udf(look_up_placements, "sequence_id long, offset long")(
        rank_col
    )
    return with_struct_fields(
        _rank_by_length(materialized_df, histogram, capacity, rank_col), placement
    ).drop(rank_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _build_placement_table(runs: Sequence[SequenceRun]) -> np.ndarray:
    """Convert the plan to a lookup table with one column per (run, length), ordered by rank.

    The rows are the first rank, piece length, pieces per sequence, first sequence id and first
    offset.
    """
    entries, sequence_id = [], 0
    for run in runs:
        offset = 0
        for length, per_sequence in Counter(run.lengths).items():
            entries.append(
                (length, per_sequence, sequence_id, offset, per_sequence * run.count)
            )
            offset += per_sequence * length
        sequence_id += run.count
    *fields, piece_counts = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    return np.stack([np.cumsum(piece_counts) - piece_counts, *fields])


def _rank_by_length(
    pieces: DataFrame, histogram: dict[int, int], capacity: int, rank_col: str
) -> DataFrame:
    """Rank pieces from 0, shortest first, salting frequent lengths to avoid a single-task sort."""
    bucket_size = max(sum(histogram.values()) // _CELLS, _SMALLEST_CELL)
    buckets_per_length = np.array(
        [histogram.get(length, 0) // bucket_size + 1 for length in range(capacity + 1)]
    )
    first_bucket, num_buckets = (
        F.get(long_array(table.tolist()), F.col("length").cast("int"))
        for table in (
            np.cumsum(buckets_per_length) - buckets_per_length,
            buckets_per_length,
        )
    )
    bucket_col = unique_column_name(pieces, "cell")
    piece_hash = F.xxhash64("doc_id", "piece")
    salted_df = pieces.withColumn(
        bucket_col, (first_bucket + F.pmod(piece_hash, num_buckets)).cast("int")
    )
    row_counts = np.zeros(buckets_per_length.sum(), np.int64)
    for bucket_id, count in salted_df.groupBy(bucket_col).count().collect():
        row_counts[bucket_id] = count
    bucket_offset = F.get(
        long_array((np.cumsum(row_counts) - row_counts).tolist()), bucket_col
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(piece_hash)
    )
    return salted_df.withColumn(rank_col, bucket_offset + rank_in_bucket - 1).drop(
        bucket_col
    )
