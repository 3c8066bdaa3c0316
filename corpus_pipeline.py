"""Training corpus pipeline: quality filtering, deduplication, PII replacement, source mixing and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input directory. All but the last preserve their
input columns, including any extra ones. Empty input produces empty output. Texts are never truncated. The first stage
drops null and empty texts; the other stages document how they would handle them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from tripstats.llm import jobs
from tripstats.llm.frames import restore_input_columns, alias_input_columns
from tripstats.llm.mixing import assign_cyclic_weights, mix_sources
from tripstats.llm.quality import keep_good_documents
from tripstats.llm.simhash import drop_near_duplicates
from tripstats.llm.surrogates import replace_personal_data
from tripstats.storage.workspace import Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null texts and texts with no words."""
    return keep_good_documents(
        docs, jobs.train_quality_model(docs, sf_dir), threshold=jobs.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group (nulls last).

    Null texts and texts with no words form a single group.
    """
    return drop_near_duplicates(docs, **jobs.SIMHASH_OPTIONS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts. No rows are dropped.

    Null and empty texts are left unchanged.
    """
    aliased_df = alias_input_columns(
        docs, doc_id="doc_id", text="text", n_chars="n_chars"
    )
    replaced_df = replace_personal_data(aliased_df, jobs.get_surrogate_key(spark))
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return restore_input_columns(replaced_df, docs, text="text", n_chars=n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, approximates its target word share.

    Null and empty texts count as zero words and are sampled like any other row of their source.
    """
    weights = assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, identity=["doc_id", xxhash64("text")], **jobs.MIX_OPTIONS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token IDs and position in a sequence. Upsampled rows are packed twice.

    A null or empty text yields only the EOS token. Long texts are split into multiple pieces.
    """
    return jobs.pack_tokenized_pieces(jobs.tokenize_with_checksums(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_surrogates", hide_personal_data),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to shared storage, so losing an executor only reruns that executor's tasks.
    """
    docs = jobs.read_job_input(spark, sf_dir, "documents")
    with Scratch() as pipeline_scratch:
        for _, stage in STAGES:
            with Scratch() as stage_scratch:
                previous_docs, docs = docs, stage_scratch.keep(
                    stage(spark, docs, sf_dir)
                )
            pipeline_scratch.release(previous_docs)
        return pipeline_scratch.keep(docs)
