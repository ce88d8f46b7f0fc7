"""Queries that run each corpus operator on its full stored table with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.llm.bpe import Vocabulary, decode_tokens, encode_texts
from spindrift.llm.common.spans import total_span_length
from spindrift.llm.common.vectors import is_finite
from spindrift.llm.embedding_dedup import near_duplicate_vectors
from spindrift.llm.jaccard import jaccard_components
from spindrift.llm.licenses import LICENSES, TELLTALE_PHRASES, scan_licenses
from spindrift.llm.line_dedup import remove_repeated_lines
from spindrift.llm.mixing import SAMPLE_COLUMNS, mix_sources
from spindrift.llm.quality import QualityModel, fit_quality_model, score_quality
from spindrift.llm.search import top_k_by_inner_product
from spindrift.llm.substrings import remove_repeated_substrings
from spindrift.llm.tables import read_corpus_table
from spindrift.llm.url_filter import UrlRule, apply_url_rules

TARGET_ENTROPY = 0.99
MAX_REPETITION = 2.0
URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)
TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
# Headers and footers can be a single short line, so a longer window would miss some of them.
MIN_RUN_LINES = 1


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from tokenizer_dir, defaulting to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.load(os.path.join(directory, TOKENIZER_FILE))


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_default_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the stored labels, excluding the held-out set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebalance sources within a corpus-sized budget, returning one row per document draw."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    mixture = mix_sources(documents, TARGET_ENTROPY, MAX_REPETITION)
    exponent = F.lit(mixture.exponent).alias("exponent")
    return mixture.documents.select("doc_id", "source", *SAMPLE_COLUMNS, exponent)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"), map(UrlRule.parse, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize to steps of 1/64 and find every 20th vec_id's top 20 neighbors by inner product."""
    # A component that would overflow a long becomes null, which excludes its vector.
    double_embedding = F.col("embedding").cast("array<double>")
    quantized = F.transform(
        double_embedding,
        lambda value: F.when(F.abs(value) < 2.0**56, F.floor(value * 64)),
    )
    vectors = read_corpus_table(spark, sf_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k_by_inner_product(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = encode_texts(read_corpus_table(spark, sf_dir, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, connected component and keep flag."""
    return near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"), min_cosine=0.9
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's held-out flag, quality score and predicted label."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return score_quality(
        documents, fit_default_quality_model(documents, sf_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's indicator phrase (base) matches, licenses and word coverage."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    phrase_labels = [phrase.label for phrase in TELLTALE_PHRASES]
    base_matches = F.filter("matches", lambda match: match["label"].isin(phrase_labels))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scan_licenses(documents, TELLTALE_PHRASES + LICENSES).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.col("coverage").alias("score"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.85 on 4-word shingles."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return jaccard_components(documents, shingle_words=4, similarity=0.85).drop(
        "version"
    )


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines from each document, regardless of line length."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return remove_repeated_lines(documents, MIN_RUN_LINES).select(
        "doc_id",
        "text",
        total_span_length(F.col("removed_lines")).alias("n_removed_lines"),
        F.size("removed_lines").cast("long").alias("n_runs"),
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and an output digest."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    num_removed = total_span_length(F.col("removed_bytes"))
    return remove_repeated_substrings(documents, length=50).select(
        "doc_id",
        (F.length("kept_bytes") + num_removed).alias("n_bytes"),
        num_removed.alias("n_removed"),
        F.size("removed_bytes").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
