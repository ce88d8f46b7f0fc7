"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents for training.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All stages
except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.llm.bpe import decode_tokens, encode_texts
from spindrift.llm.jaccard import without_near_duplicates
from spindrift.llm.line_dedup import remove_repeated_lines
from spindrift.llm.mixing import mix_sources
from spindrift.llm.quality import score_quality
from spindrift.llm.queries import (
    MAX_REPETITION,
    MIN_QUALITY,
    MIN_RUN_LINES,
    TARGET_ENTROPY,
    load_default_vocabulary,
    fit_default_quality_model,
)
from spindrift.llm.tables import read_corpus_table
from spindrift.session import build_session
from spindrift.storage.scratch import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and empty texts."""
    scored_df = score_quality(
        _pack_operator_inputs(docs, "text"), fit_default_quality_model(docs, sf_dir)
    )
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    n_chars is recomputed for modified documents. All other documents pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        _pack_operator_inputs(docs, "doc_id", "text"), MIN_RUN_LINES
    )
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard threshold 0.8, 5-word shingles)."""
    return without_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones; a document sampled twice appears twice.

    Documents with no words are never sampled.
    """
    packed_df = _pack_operator_inputs(docs, "doc_id", "source", "text")
    return mix_sources(packed_df, TARGET_ENTROPY, MAX_REPETITION).documents.select(
        "row.*"
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token IDs and check the round trip. Null is treated as empty."""
    vocabulary = load_default_vocabulary()
    decoded_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    round_trip = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip")
    return decoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        materialize = workspace.succession()
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))


def _pack_operator_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs, plus the full row as a struct to avoid column collisions."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the tables"
    )
    parser.add_argument(
        "--save", required=True, metavar="PATH", help="a new Parquet table"
    )
    args = parser.parse_args(argv)
    run(build_session("spindrift corpus pipeline"), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
