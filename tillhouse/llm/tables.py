"""Corpus tables, each stored as a Parquet file or directory named ``<name>.parquet`` in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.inputs import get_input_path

CORPUS_TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting the columns listed in ``CORPUS_TABLES``."""
    return spark.read.parquet(get_input_path(data_dir, table_name)).select(
        *CORPUS_TABLES[table_name]
    )
