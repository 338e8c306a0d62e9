"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last preserve the input columns and full document text. Empty input produces empty output
at every stage; see the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.llm.jaccard import drop_near_duplicates
from shelflists.llm.language import identify_languages, is_identified, learn_languages
from shelflists.llm.queries import (
    grade_documents,
    build_training_mix,
    packed,
    read_table,
)
from shelflists.llm.words import columns_except
from shelflists.sources.scratch import materialize


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with operator output."""
    return docs.select("doc_id", "text", F.struct(*columns_except(docs)).alias("row"))


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, or that a model trained on the labels flags as junk or toxic."""
    labels = read_table(spark, sf_dir, "labels")
    return (
        grade_documents(_nest_input_columns(docs), labels)
        .filter("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's declared languages."""
    identified = identify_languages(_nest_input_columns(docs), learn_languages(docs))
    return identified.filter(is_identified()).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ID."""
    return build_training_mix(docs).documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated documents, into training sequences."""
    return packed(docs)


STAGES = [
    ("quality_classifier", keep_clean),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
