"""Corpus tables, each stored in the data directory as a NAME.parquet file or directory.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality (1 good, 0 bad); covers a subset of the documents
embeddings  vec_id, embedding
pages       page_id, url
"""

from pyspark.sql import DataFrame, SparkSession

from spindrift.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its stored schema, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))
