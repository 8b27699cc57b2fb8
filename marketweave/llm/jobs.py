"""Corpus jobs, each applying one operator to a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.frames import spread
from marketweave.llm import (
    language,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    warc,
)
from marketweave.llm.tokens import Vocabulary
from marketweave.sources.scratch import new_scratch_path
from marketweave.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 24
# Label column that defines the mixture domains. Domain membership is predicted from the text.
DOMAIN_LABEL = "lang"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the default tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def round_trip_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, read them back and summarize each one."""
    output_path = output_dir or new_scratch_path(spark, "token-ids")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, output_path, load_default_vocabulary())
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def compute_mixing_rates(
    spark: SparkSession,
    data_dir: str,
    label_col: str = DOMAIN_LABEL,
    mixture: mixing.Mixture = mixing.Mixture(),
) -> DataFrame:
    """Compute sampling rates; the default upsamples small domains and preserves the corpus size.

    Each document's ``posterior`` is ordered by ascending ``label_col`` value.
    """
    documents = read_table(spark, data_dir, "documents")
    classifier = mixing.fit_domain_classifier(
        documents, label_col, load_default_vocabulary()
    )
    classified_df = mixing.with_posteriors(spread(documents), classifier)
    posteriors_df = classified_df.select("doc_id", "source", "n_tokens", "posterior")
    return mixing.plan_mixture(posteriors_df, classifier.domains, mixture)


def round_trip_warc_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read them back and summarize each record."""
    output_path = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_path)
    records = warc.read_archives(spark, output_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    model = language.fit_language_model(documents.filter(~is_held_out))
    predictions = language.identify_language(spread(documents), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards balanced by byte size and return each document's location."""
    output_path = output_dir or new_scratch_path(spark, "shards")
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    )
    sharding.write_shards(sharded_df, output_path)
    return sharding.read_shards(spark, output_path, sharded_df.schema).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document statistics and keep decisions from rules and a supervised tree model."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = quality.score_quality(spread(documents), model)
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def compute_packing_layout(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = packing.split_into_pieces(spread(documents), vocabulary)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into the fewest training sequences the planner can find."""
    return compute_packing_layout(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        spread(read_table(spark, data_dir, "documents"))
    )
    fingerprint = simhash.simhash_to_hex(F.col("simhash")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")
