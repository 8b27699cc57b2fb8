"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Every stage
except the last returns a subset of its input rows with all columns unchanged. Empty input produces
empty output. See the operators' docstrings for how nulls, ties and duplicate rows are handled.

When run as a script, the arguments are the data directory and a new output directory.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from marketweave.functions.frames import spread
from marketweave.llm import jobs, language, mixing, quality, simhash
from marketweave.session import build_session
from marketweave.sources.scratch import IterationStateTable, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive documents and those the supervised tree model rejects."""
    model = quality.fit_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(spread(docs), model)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language. A null label alone does not drop a row."""
    return language.filter_by_language_score(
        spread(docs), language.fit_language_model(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large domains. Upsampling is disabled because it would reintroduce duplicates."""
    classifier = mixing.fit_domain_classifier(
        docs, jobs.DOMAIN_LABEL, jobs.load_default_vocabulary()
    )
    return mixing.resample_corpus(spread(docs), classifier, mixing.Mixture(max_rate=1))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text becomes one EOS token."""
    return jobs.compute_packing_layout(docs, jobs.load_default_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    state_table = IterationStateTable("corpus")
    for _, stage in STAGES:
        docs = state_table.replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, result_dir = sys.argv[1:]
    with scratch_scope():
        run(build_session("corpus pipeline"), data_dir).write.parquet(result_dir)
