"""Detect a table's unprocessed files for incremental ingestion."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_files(rows: DataFrame) -> dict[str, int]:
    """Map each source file path of ``rows`` to its size, or return ``{}`` if not file-backed.

    The collected result is no larger than the file listing Spark keeps in memory for any scan.
    """
    try:
        files_df = rows.select("_metadata.file_path", "_metadata.file_size")
    except AnalysisException:
        return {}
    return dict(files_df.distinct().collect())


def find_unprocessed_files(
    rows: DataFrame, processed: Mapping[str, int]
) -> dict[str, int]:
    """Return the ``source_files`` that previous runs have not processed.

    The table must grow only by adding files, since new rows in a rewritten file cannot be
    identified. Raises ``ValueError`` if a processed file has changed size.
    """
    files = source_files(rows)
    if changed_paths := [
        path for path, size in files.items() if processed.get(path, size) != size
    ]:
        raise ValueError(
            f"{changed_paths[0]} has changed since it was read; use a new output folder"
        )
    return {path: size for path, size in files.items() if path not in processed}


def filter_by_source_files(rows: DataFrame, files: Mapping[str, int]) -> DataFrame:
    """Filter ``rows`` to a subset of its ``source_files``, pruning other files from the scan."""
    # No escaping is needed: the paths are URIs, which contain no double quotes or backslashes.
    quoted_paths = ", ".join(f'"{path}"' for path in files)
    return rows.filter(F.expr(f"_metadata.file_path IN ({quoted_paths})"))
