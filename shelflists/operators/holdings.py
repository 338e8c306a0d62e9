"""Join copies and loans to their titles: loan -> copy -> call number -> record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.availability import (
    is_eligible_copy,
    is_open,
    is_real_copy,
    is_real_record,
)
from shelflists.operators.joins import broadcast_if, lookup


def catalogued_call_numbers(catalog: Catalog) -> DataFrame:
    """Return ``call_number``, ``record`` and ``owning_lib`` for non-placeholder titles."""
    return (
        catalog["call_number"]
        .filter(is_real_record())
        .withColumnRenamed("id", "call_number")
    )


def non_placeholder_copies(catalog: Catalog) -> DataFrame:
    """Return all copies except the placeholder."""
    return catalog["item_copy"].filter(is_real_copy())


def eligible_copies(catalog: Catalog) -> DataFrame:
    """Return the copies that borrowers can see, place holds on and check out."""
    return catalog["item_copy"].filter(is_eligible_copy())


def _join_copy_lookup(
    catalog: Catalog,
    copies: DataFrame,
    table: DataFrame,
    join_key: str,
    how: str,
    small: bool,
) -> DataFrame:
    """Join copies to a lookup table, using hot keys sampled once from ``item_copy``."""
    return lookup(copies, table, join_key, how, small=small, like=catalog["item_copy"])


def with_record(catalog: Catalog, copies: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``record`` of each row's ``call_number``.

    Rows with a missing or placeholder title are dropped, or get a null record in a left join.
    """
    records = catalogued_call_numbers(catalog).select("call_number", "record")
    return _join_copy_lookup(
        catalog, copies, records, "call_number", how, catalog.is_small("call_number")
    )


def with_shelf(catalog: Catalog, copies: DataFrame, **attributes: Column) -> DataFrame:
    """Add attributes of each row's shelf (``location``), or nulls if the shelf is unknown."""
    shelves = (
        catalog["copy_location"]
        .select("id", *attributes.values())
        .toDF("location", *attributes)
    )
    return _join_copy_lookup(
        catalog, copies, shelves, "location", "left", catalog.is_small("copy_location")
    )


def filter_by_shelf(
    catalog: Catalog, copies: DataFrame, predicate: Column
) -> DataFrame:
    """Keep rows whose shelf satisfies a predicate on ``copy_location``."""
    shelves = (
        catalog["copy_location"].filter(predicate).select(F.col("id").alias("location"))
    )
    small = catalog.is_small("copy_location")
    return _join_copy_lookup(catalog, copies, shelves, "location", "left_semi", small)


def browsable_copies(catalog: Catalog) -> DataFrame:
    """Return the eligible copies on open shelves."""
    return filter_by_shelf(catalog, eligible_copies(catalog), is_open())


def with_copy(
    catalog: Catalog, totals: DataFrame, copies: DataFrame, *columns: str | Column
) -> DataFrame:
    """Join loan totals to ``copies`` on ``target_copy``, adding the given columns.

    Loans must already be aggregated per copy, so the join has no hot keys and needs no salting.
    """
    details = copies.select(F.col("id").alias("target_copy"), *columns)
    return totals.join(
        broadcast_if(catalog.is_small("item_copy"), details), "target_copy"
    )


def loan_totals(
    catalog: Catalog, loans: DataFrame, *group_cols: str | Column, **measures: Column
) -> DataFrame:
    """Aggregate loan counts and ``measures`` by copy and ``group_cols``, and add ``record``.

    Loans with a missing or placeholder copy or title are excluded. Callers roll up the totals.
    """
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    totals = loans.groupBy("target_copy", *group_cols).agg(
        F.count("*").alias("loans"), *agg_exprs
    )
    return with_copy(
        catalog, totals, with_record(catalog, non_placeholder_copies(catalog)), "record"
    )


def copy_records(catalog: Catalog) -> DataFrame:
    """Map each copy (``target_copy``) to its ``record``, excluding placeholders of either kind."""
    copies_with_record = with_record(catalog, non_placeholder_copies(catalog))
    return copies_with_record.select(F.col("id").alias("target_copy"), "record")


def titled_loans(catalog: Catalog, loans: DataFrame) -> DataFrame:
    """Add ``record`` to each loan, dropping loans with a missing or placeholder copy or title."""
    return lookup(
        loans.filter(is_real_copy("target_copy")),
        copy_records(catalog),
        "target_copy",
        small=catalog.is_small("item_copy"),
        like=loans,
    )


def borrowed_titles(catalog: Catalog, loans: DataFrame) -> DataFrame:
    """Return the distinct (``usr``, ``record``) pairs from loans with a non-null borrower."""
    loans_with_borrower = loans.filter(F.col("usr").isNotNull())
    return titled_loans(catalog, loans_with_borrower).select("usr", "record").distinct()


def available_records(catalog: Catalog) -> DataFrame:
    """Return each distinct ``record`` with an eligible copy at any library."""
    eligible_call_numbers = eligible_copies(catalog).select("call_number").distinct()
    holdings = catalogued_call_numbers(catalog).join(
        eligible_call_numbers, "call_number", "left_semi"
    )
    return holdings.select("record").distinct()


def max_call_numbers(call_numbers: DataFrame) -> DataFrame:
    """Return the highest ``call_number`` per ``record``, as a proxy for its latest holding."""
    return call_numbers.groupBy("record").agg(F.max("call_number").alias("call_number"))


def latest_copy_days(copies: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's latest copy creation date as ``day``, or null if no copy has a date."""
    return copies.groupBy(*group_cols).agg(F.to_date(F.max("create_date")).alias("day"))
