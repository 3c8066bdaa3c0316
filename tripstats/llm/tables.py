"""Read corpus tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstats.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns in its files.

    * ``documents``: doc_id, text, lang, source, n_chars
    * ``labels``: doc_id, quality (0 or 1), for a subset of the documents
    * ``embeddings``: vec_id, embedding, label
    * ``pages``: page_id, url, html
    * ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(table_path(data_dir, name))
