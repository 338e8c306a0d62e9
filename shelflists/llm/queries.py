"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.llm import quality_rules
from shelflists.llm.embedding_dedup import SearchConfig, near_duplicate_vectors
from shelflists.llm.extraction import extract_main_text
from shelflists.llm.jaccard import near_duplicate_groups
from shelflists.llm.language import identify_languages, learn_languages
from shelflists.llm.language_model import score_texts
from shelflists.llm.mixing import Mix, mix_sources, round_robin_weights
from shelflists.llm.packing import Packer
from shelflists.llm.quality_model import grade_quality, learn_quality
from shelflists.llm.token_counts import count_tokens
from shelflists.llm.tokenizer import tokenizer_path
from shelflists.llm.workspace import keeps_only_result

# Grades derived from a label's ``quality`` and ``toxic`` flags.
JUNK, TOXIC, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def in_first_fold(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``n_folds`` folds (false for null ids)."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on the labels and flag documents predicted to be clean as ``kept``."""
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    model = learn_quality(docs, labels.select("doc_id", grade.alias("grade")))
    return grade_quality(docs, model, min_grade=CLEAN)


def build_training_mix(docs: DataFrame) -> Mix:
    """Mix sources with a 150% word budget, weights cycling 3, 1, 2, and at most two epochs each."""
    return mix_sources(docs, round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)


@keeps_only_result
def packed(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences, replacing each piece's token ids with a CRC32."""
    pieces_df = Packer(
        tokenizer_path("byte_bpe_50k.json"), end_id=1, capacity=2048
    ).pieces(docs)
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% and holding out 20% for evaluation."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_first_fold(5)
    )
    profiles = learn_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``kept`` flag."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return grade_documents(docs, labels).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, sf_dir, "documents")).taken()


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 4096-token context."""
    docs = read_table(spark, sf_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_path("piece_bpe_32k.model"), limit=4096)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.9 and pick one per connected component."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), SearchConfig(threshold=0.9)
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and results under the base and standard policies."""
    metrics_df = quality_rules.build_metrics_table(
        read_table(spark, sf_dir, "documents")
    )
    return quality_rules.apply_policy(metrics_df, quality_rules.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE.accepts()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
        "reasons",
    )


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the documents."""
    return score_texts(
        read_table(spark, sf_dir, "documents"), in_first_fold(10), order=3
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the layout of all documents packed into training sequences."""
    return packed(read_table(spark, sf_dir, "documents"))


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), width=4, threshold=0.85
    )
