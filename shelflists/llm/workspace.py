"""Operators of many steps that leave only their result behind."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

from pyspark.sql import DataFrame

from shelflists.llm.arrays import release_memory
from shelflists.session import session_settings
from shelflists.sources.scratch import scratch_path, scratch_scope, write_table

P = ParamSpec("P")
Model = TypeVar("Model")
Operator = Callable[Concatenate[DataFrame, P], DataFrame]
Learner = Callable[Concatenate[DataFrame, P], Model]

_SETTINGS = {
    # Every step ends in a table in the shared folder, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks work on about this much at a time, so larger batches would only take up memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def keeps_only_model(learner: Learner[P, Model]) -> Learner[P, Model]:
    """Remove the tables that a learner made on the way, and free the memory that it used."""

    @wraps(learner)
    def run(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> Model:
        with session_settings(rows.sparkSession, _SETTINGS), scratch_scope(
            rows.sparkSession
        ):
            model = learner(rows, *args, **kwargs)
        release_memory()
        return model

    return run


def keeps_only_result(operator: Operator[P]) -> Operator[P]:
    """Run an operator at once, store its result, and remove the tables that it made on the way."""

    @wraps(operator)
    def run(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, operator.__name__.strip("_"))
        with session_settings(spark, _SETTINGS), scratch_scope(spark):
            result = write_table(operator(rows, *args, **kwargs), path)
        release_memory()
        return result

    return run
