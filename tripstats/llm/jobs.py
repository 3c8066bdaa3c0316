"""Jobs that run the corpus operators with production parameters, given a Spark session and an input directory."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    expr,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)

from tripstats.llm.bpe import decode_texts, encode_texts
from tripstats.llm.bpe_vocabulary import read_vocabulary
from tripstats.llm.digests import compute_digests, fit_precedence
from tripstats.llm.embedding_dedup import group_similar_embeddings
from tripstats.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from tripstats.llm.packing import pack_pieces, slice_token_ids
from tripstats.llm.passages import remove_repeated_passages
from tripstats.llm.periodic_runs import collapse_periodic_runs
from tripstats.llm.prefix_trie import build_prefix_trie, with_ending_digests
from tripstats.llm.quality import QualityModel, fit_quality_model, score_quality
from tripstats.llm.sharding import assign_shards, links_within_groups
from tripstats.llm.simhash import simhash_groups
from tripstats.llm.surrogates import replace_personal_data
from tripstats.llm.tables import read_corpus_table
from tripstats.llm.tokens import tokenize_into_chunks
from tripstats.llm.url_filter import ALLOW, BLOCK, extract_alias_links, apply_url_rules
from tripstats.operators.columns import FINGERPRINT_COLUMNS, with_fingerprint
from tripstats.operators.joins import join_lookup
from tripstats.session import limit_arrow_batches
from tripstats.storage.workspace import materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"budget_share": 1.5, "max_repeats": 2}
QUALITY_THRESHOLD = 0.3
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 2}
TOKENIZER_NAME = "word_bpe_49k.json"
BYTE_TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096
PACKING_OPTIONS = {"capacity": SEQUENCE_LENGTH, "max_surplus": 0.0}
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
SURROGATE_KEY_SETTING = "spark.tripstats.surrogate.secret"
# This key is not secret. Use it for trial runs only.
TRIAL_SURROGATE_KEY = "trial"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeats.

    Sources are weighted 3, 1, 2 cyclically and share a budget of 150% of all words. Documents are sampled at most twice.
    """
    docs = read_job_input(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        xxhash64("text").alias("text_hash"),
    )
    doc_sizes = materialize(doc_sizes)
    weights = assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    mix_plan = plan_mix(
        doc_sizes, weights, size="size", identity=["doc_id", "text_hash"], **MIX_OPTIONS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Labels for 20% of ids are held out to measure accuracy."""
    docs = read_job_input(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, data_dir), threshold=QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its component id, and whether to keep it."""
    return group_similar_embeddings(
        read_job_input(spark, data_dir, "embeddings"), threshold, within="label"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the number and kinds of replacements."""
    pseudonymized = replace_personal_data(
        read_job_input(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_replaced", "kinds")


def deduplicated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove long passages that also appear in an earlier document, and report the removed spans."""
    deduplicated = remove_repeated_passages(
        read_job_input(spark, data_dir, "documents"), min_words=min_words
    )
    return deduplicated.select(
        "doc_id", "text", F.size("spans").alias("n_spans"), "removed_bytes", "spans"
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicates where they fit."""
    docs = with_fingerprint(
        read_job_input(spark, data_dir, "documents").select("doc_id", "text"), ["text"]
    )
    size = (zeroifnull(octet_length("text")) + 1).cast("long").alias("size")
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    doc_sizes = materialize(docs.select("doc_id", size, checksum, *FINGERPRINT_COLUMNS))
    assignments = assign_shards(
        doc_sizes.drop(*FINGERPRINT_COLUMNS),
        links_within_groups(doc_sizes, list(FINGERPRINT_COLUMNS)),
        shards,
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the rule matching its own URL or that of a page it aliases."""
    pages = read_job_input(spark, data_dir, "pages")
    rules = spark.range(1, numPartitions=1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    verdicts = apply_url_rules(
        pages, rules.toDF("host", "path", "verdict"), extract_alias_links(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position and token id checksum.

    The token ids themselves are not stored or shuffled. A document is re-tokenized only if packing split one of its
    chunks, since the resulting parts need new checksums.
    """
    docs = read_job_input(spark, data_dir, "documents").select("doc_id", "text")
    chunk_key = struct("doc_id", "start", "length", "ids_crc32").alias("piece")
    chunk_metadata = tokenize_with_checksums(docs, tokenizer_dir).drop("token_ids")
    packed = materialize(
        pack_pieces(chunk_metadata.select("*", chunk_key), **PACKING_OPTIONS)
    )
    intact_chunks = packed.filter("length = piece.length")
    split_chunks = packed.filter("length < piece.length")
    split_docs = join_lookup(
        docs,
        split_chunks.select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
        null_safe=True,
    )
    token_ids = (
        tokenize_with_checksums(split_docs, tokenizer_dir)
        .select(chunk_key, "token_ids")
        .distinct()
    )
    checksum = crc32(
        slice_token_ids("token_ids", expr("start - piece.start"), col("length"))
    )
    split_chunks = split_chunks.join(token_ids.hint("merge"), "piece").withColumn(
        "ids_crc32", checksum
    )
    return intact_chunks.unionByName(split_chunks.drop("token_ids")).drop("piece")


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's similarity digest, so ``digests.likeness`` can compare documents without their text."""
    docs = read_job_input(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        compute_digests(["text"], fit_precedence(docs))[0].alias("fingerprint"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    groups = simhash_groups(
        read_job_input(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix, how many conversations share it, and how much text deduplicating it would save."""
    return with_ending_digests(
        build_prefix_trie(read_job_input(spark, data_dir, "conversations"))
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with hashes of the token ids and the decoded text."""
    vocabulary = read_vocabulary(
        _get_tokenizer_path(BYTE_TOKENIZER_NAME, tokenizer_dir)
    )
    encoded = encode_texts(
        read_job_input(spark, data_dir, "documents").select("doc_id", "text"),
        vocabulary,
    )
    return decode_texts(encoded.drop("text"), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def collapsed_texts(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 24,
    min_repeats: int = 3,
    by_characters: bool = False,
) -> DataFrame:
    """Collapse each run of consecutively repeated text to a single occurrence, and report the run positions."""
    collapsed = collapse_periodic_runs(
        read_job_input(spark, data_dir, "documents"),
        min_words,
        min_repeats,
        by_characters,
    )
    return collapsed.select("doc_id", "text", "runs")


def read_job_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a job's input table. Unlike the operators, this also sets the session's Arrow batch size if it is unset."""
    limit_arrow_batches(spark)
    return read_corpus_table(spark, data_dir, table_name)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the documents whose labels are not held out."""
    return fit_quality_model(
        docs,
        read_job_input(docs.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates, falling back to the insecure trial key with a warning."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    if key == TRIAL_SURROGATE_KEY:
        warnings.warn(
            f"surrogates use a public key; set {SURROGATE_KEY_SETTING} before you publish them",
            stacklevel=2,
        )
    return key


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks with a CRC-32 of their ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    chunks = tokenize_into_chunks(
        docs,
        _get_tokenizer_path(TOKENIZER_NAME, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "token_ids",
    )


def pack_tokenized_pieces(chunks: DataFrame) -> DataFrame:
    """Pack chunks and their token ids into the minimum number of sequences, then recompute their checksums."""
    return pack_pieces(chunks, **PACKING_OPTIONS).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
