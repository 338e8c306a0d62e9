"""Audience classification from catalogue records, trained on labels derived from shelf names."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions import marc
from shelflists.functions.availability import is_real_record
from shelflists.functions.shelf_names import KIDS_WORDS, YOUNG_ADULT_WORDS
from shelflists.functions.text import contains_any
from shelflists.operators.holdings import (
    non_placeholder_copies,
    with_record,
    with_shelf,
)
from shelflists.sources.scratch import materialize_with_metrics

AUDIENCES = ("general", "kids", "young_adult")

# Titles whose id is divisible by this are held out of training for model evaluation.
_HOLDOUT_MODULUS = 5

_NUM_HASHED_FEATURES = 2**17
_SMOOTHING = 0.3


def _shelf_audience() -> Column:
    shelf_name = F.col("name")
    return (
        F.when(contains_any(shelf_name, YOUNG_ADULT_WORDS), "young_adult")
        .when(contains_any(shelf_name, KIDS_WORDS), "kids")
        .when(shelf_name.isNotNull(), "general")
    )


def derive_shelf_labels(catalog: Catalog) -> DataFrame:
    """Return a ``label`` for each title whose named shelves all map to the same audience."""
    copies_df = with_shelf(
        catalog, non_placeholder_copies(catalog), audience=_shelf_audience()
    )
    return (
        with_record(catalog, copies_df.filter(F.col("audience").isNotNull()))
        .groupBy("record")
        .agg(F.collect_set("audience").alias("audiences"))
        .filter(F.size("audiences") == 1)
        .select("record", F.col("audiences")[0].alias("label"))
    )


def _fit_predict(titles_df: DataFrame, class_counts: dict[str, int]) -> DataFrame:
    """Fit naive Bayes on the training examples and add ``predicted`` to all titles."""
    classes = [audience for audience in AUDIENCES if class_counts[audience]]
    if len(classes) < 2:
        return titles_df.withColumn("predicted", F.lit((classes or AUDIENCES)[0]))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    titles_df = hashing_tf.transform(titles_df)

    # Give every class the same total weight, or minority classes would rarely be predicted.
    label_index = (F.array_position(F.lit(classes), F.col("label")) - 1).cast("int")
    min_count = min(class_counts[audience] for audience in classes)
    class_weight = F.lit([min_count / class_counts[audience] for audience in classes])[
        label_index
    ]
    training_df = titles_df.filter("is_example").withColumns(
        {"index": label_index, "weight": class_weight}
    )
    model = NaiveBayes(labelCol="index", weightCol="weight", smoothing=_SMOOTHING).fit(
        training_df
    )
    predicted_label = F.lit(classes)[F.col("prediction").cast("int")]
    return model.transform(titles_df).withColumn("predicted", predicted_label)


def classify_audience(catalog: Catalog) -> DataFrame:
    """Return each catalogued title's shelf ``label``, if any, and its ``predicted`` audience.

    The only features are the record's words and audience code. Titles marked ``held_out``
    are excluded from training.
    """
    terms = F.array_append(
        marc.subfield_words(), F.concat(F.lit("code:"), marc.audience_code())
    )
    records_df = catalog["record_entry"].filter(
        is_real_record("id") & F.col("marc").isNotNull()
    )
    titles_df = (
        records_df.select(F.col("id").alias("record"), terms.alias("terms"))
        .join(derive_shelf_labels(catalog), "record", "left")
        .withColumn("held_out", F.col("record") % _HOLDOUT_MODULUS == 0)
        .withColumn("is_example", F.col("label").isNotNull() & ~F.col("held_out"))
    )
    count_exprs = {
        audience: F.count_if(F.col("is_example") & (F.col("label") == audience))
        for audience in AUDIENCES
    }
    titles_df, class_counts = materialize_with_metrics(
        titles_df, "audience-terms", **count_exprs
    )
    return _fit_predict(titles_df, class_counts).select(
        "record", "label", "held_out", "predicted"
    )
