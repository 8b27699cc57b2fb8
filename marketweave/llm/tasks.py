"""Utilities for running Arrow code in Spark tasks on a few megabytes of text at a time."""

import io
import pickle
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import marketweave
from marketweave.sources.locations import Location
from marketweave.sources.scratch import get_scratch_root

# An operator's intermediate arrays are tens of times larger than its input text.
SLICE_BYTES = 2 << 20
MAX_MODEL_BYTES = 256 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's executors, including any added later."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(marketweave.__file__).parent
    # If imported from an archive, the library was already distributed with the application.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        target = (
            Location(spark, get_scratch_root(spark)) / f"marketweave-{uuid4().hex}.zip"
        )
        target.publish_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri())
    _contexts_with_library.add(spark.sparkContext)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fitted model or plan, raising if its pickled size exceeds ``MAX_MODEL_BYTES``."""
    size = len(pickle.dumps(model))
    if size > MAX_MODEL_BYTES:
        raise ValueError(f"a model of {size} bytes is too large to hand to every task")
    return spark.sparkContext.broadcast(model)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Divide a batch into slices of about ``SLICE_BYTES`` without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    boundaries = [0, *split_points.tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_col: str = "text",
) -> Column:
    """Apply ``func`` to slices of ``text_col`` as an Arrow UDF, treating nulls as empty strings."""
    ship_library(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].fill_null("")) for chunk in slices(texts)]
        )

    # Marked nondeterministic so the optimizer does not duplicate it in each filter on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        F.col(text_col).cast("string")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
