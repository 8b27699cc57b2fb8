"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

A folder contains one ``part-N.ids`` file per ``doc_id`` range and a Parquet ``index``. Each file is
a sequence of frames holding whole documents. A frame consists of ``_FRAME_HEADER``, a
zlib-compressed directory (document ids, document lengths, null-id flags, then block sizes; all
64-bit) and the ``range_coder`` blocks. The index has one row per frame, so any task can read any
frame. It is written last, so a folder without an index is incomplete.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.frames import get_shuffle_partitions
from marketweave.llm.files import require_empty_folder, open_file, publish
from marketweave.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from marketweave.llm.tasks import map_batches, share, slices
from marketweave.llm.tokens import Vocabulary
from marketweave.llm.words import RaggedArray
from marketweave.operators.ordering import sum_before, with_running_aggregates
from marketweave.sources.locations import Location
from marketweave.sources.scratch import materialize

# Magic bytes, document count and compressed directory size in bytes.
_FRAME_HEADER = struct.Struct("<4sII")
_FRAME_MAGIC = b"IDS1"
_FRAME_INDEX_SCHEMA = (
    "file string, offset long, n_bytes long, n_documents long, n_tokens long"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    max_block_ids: int = MAX_BLOCK_IDS,
) -> None:
    """Tokenize each ``text`` without truncation and write the token ids to a new folder.

    A null or empty text produces only the end-of-document id. A text with more than
    ``max_block_ids`` tokens spans multiple blocks. Duplicate rows are preserved. Null document ids
    sort first, and ties are broken by text. Other columns are not stored.
    """
    spark = documents.sparkSession
    target = require_empty_folder(spark, folder)
    broadcast_vocab = share(spark, vocabulary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _coalesce_batches(
            _tokenize(batches, broadcast_vocab.value), max_block_ids
        )
        if (first := next(frames, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():08d}.ids"
        offset = 0
        entries = []
        with publish(target, name) as stream:
            for doc_ids, token_ids in chain([first], frames):
                size = stream.write(_encode_frame(doc_ids, token_ids, max_block_ids))
                counts = {
                    "n_documents": len(doc_ids),
                    "n_tokens": len(token_ids.values),
                }
                entries.append(
                    {"file": name, "offset": offset, "n_bytes": size, **counts}
                )
                offset += size
        yield pa.RecordBatch.from_pylist(entries)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    # Materialize first: ordering the frames scans them twice, which would write the files twice.
    frames = materialize(
        map_batches(sorted_texts, write_partition, _FRAME_INDEX_SCHEMA), "frames"
    )
    index = with_running_aggregates(
        frames, ["file", "offset"], start=sum_before(F.col("n_tokens"))
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per frame with its location, size and global token offset (``start``)."""
    return spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. The read fails if a file is corrupt.
    """
    folder_uri = Location(spark, folder).uri()

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{entry['file']}") as file:
                doc_ids, token_ids = _decode_frame(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
            columns = [
                doc_ids,
                entry["start"] + token_ids.offsets[:-1],
                token_ids.lengths,
                token_ids.as_binary(),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    frames = read_index(spark, folder).repartition(get_shuffle_partitions(spark))
    return map_batches(
        frames, read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    for batch in batches:
        for chunk in slices(batch["text"]):
            # Copy the document ids so they do not keep the batch's text buffers in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][chunk]])
            token_ids = vocabulary.encode(batch["text"][chunk])
            # Arrow's pool would retain freed word buffers, which the coder's NumPy arrays cannot reuse.
            pa.default_memory_pool().release_unused()
            yield doc_ids, token_ids


def _coalesce_batches(
    batches: Iterable[tuple[pa.Array, RaggedArray]], max_block_ids: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Concatenate consecutive document batches as long as their tokens fit in one block."""
    buffer, num_tokens = [], 0

    def concat_buffered() -> tuple[pa.Array, RaggedArray]:
        doc_ids, values, lengths = zip(*buffer)
        return pa.concat_arrays(doc_ids), RaggedArray(
            np.concatenate(values), np.concatenate(lengths)
        )

    for doc_ids, token_ids in batches:
        if buffer and num_tokens + len(token_ids.values) > max_block_ids:
            yield concat_buffered()
            buffer, num_tokens = [], 0
        buffer.append((doc_ids, token_ids.values, token_ids.lengths))
        num_tokens += len(token_ids.values)
    if buffer:
        yield concat_buffered()


def _encode_frame(
    doc_ids: pa.Array, token_ids: RaggedArray, max_block_ids: int
) -> bytes:
    chunks = np.array_split(
        token_ids.values, -(-len(token_ids.values) // max_block_ids)
    )
    blocks = [encode_block(chunk) for chunk in chunks]
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    sections = [
        doc_ids.fill_null(0).to_numpy(),
        token_ids.lengths,
        null_mask,
        list(map(len, blocks)),
    ]
    directory = zlib.compress(np.concatenate(sections, dtype="<i8"))
    return b"".join(
        [
            _FRAME_HEADER.pack(_FRAME_MAGIC, len(doc_ids), len(directory)),
            directory,
            *blocks,
        ]
    )


def _decode_frame(frame: bytes) -> tuple[pa.Array, RaggedArray]:
    magic, num_docs, directory_bytes = _FRAME_HEADER.unpack_from(frame)
    if magic != _FRAME_MAGIC:
        raise CorruptBlockError("the index does not point at a frame")
    blocks_offset = _FRAME_HEADER.size + directory_bytes
    directory = np.frombuffer(
        zlib.decompress(frame[_FRAME_HEADER.size : blocks_offset]), "<i8"
    )
    doc_ids, lengths, null_mask = directory[: 3 * num_docs].reshape(3, -1)
    offsets = np.cumsum([blocks_offset, *directory[3 * num_docs :]])
    token_ids = np.concatenate(
        [decode_block(frame[start:end]) for start, end in zip(offsets, offsets[1:])]
    )
    return pa.array(doc_ids, mask=null_mask > 0), RaggedArray(token_ids, lengths)
