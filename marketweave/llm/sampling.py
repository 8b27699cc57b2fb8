"""Bounded, deterministic sampling of labelled rows for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import lookup
from marketweave.llm.columns import deterministic_uniform

MAX_LABELS = 256


def excerpt(max_chars: int) -> Column:
    """Extract up to ``max_chars`` from the middle of ``text`` to avoid headers and footers."""
    start = F.greatest(F.lit(0), F.floor((F.length("text") - max_chars) / 2)) + 1
    return F.substring("text", start.cast("int"), max_chars)


def sample_rows(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows by a hash of ``key``. Inputs within that limit keep all rows."""
    uniform = deterministic_uniform("training sample", key)
    # Pre-filter so that each task does not send its own top ``size`` rows to the final task.
    return (
        df.filter(uniform * df.count() < 1.2 * size + 20)
        .orderBy(uniform, key)
        .limit(size)
    )


def sample_per_label(
    documents: DataFrame, label: Column, text: Column, per_label: int
) -> dict[str, list[str]]:
    """Return a stratified sample of about ``per_label`` distinct, non-empty texts per label.

    Null labels are ignored, labels are sorted and texts are shuffled. A label with at most
    ``per_label`` rows contributes all of them. The sample never exceeds ``per_label`` times the
    number of labels. More than ``MAX_LABELS`` labels raises ``ValueError``.
    """
    label = label.cast("string")
    labelled = documents.filter(label.isNotNull())
    counts_df = labelled.groupBy(label.alias("label")).count()
    label_counts = dict(counts_df.orderBy("label").take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell at most {MAX_LABELS} labels apart")
    if not label_counts:
        return {}
    # Estimate each row's rank in a random ordering within its label, which avoids a sort.
    rank = deterministic_uniform("training sample", "doc_id") * lookup(
        label, label_counts, 0
    )
    sampled = labelled.filter(rank < per_label).groupBy(
        label.alias("label"), text.alias("text")
    )
    distinct = sampled.agg(F.min(rank).alias("place")).orderBy("place", "label", "text")
    sample: dict[str, list[str]] = {}
    for row in distinct.take(per_label * len(label_counts)):
        if row.text:
            sample.setdefault(row.label, []).append(row.text)
    return dict(sorted(sample.items()))
