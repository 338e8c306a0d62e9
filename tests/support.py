"""Shared test helpers, including comparison of query results with reference SQL."""

import json
import os
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflists.sources.schemas import SCHEMAS

# Maps the Spark types returned by the queries to DuckDB type names.
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in a directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = os.path.join(data_dir, f"{table}.parquet")
        pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.sql(f"CREATE VIEW {table} AS FROM '{pattern}'")
    return connection.sql(sql)


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of rows, optionally selecting only the given columns."""
    return to_multiset(df.select(*columns or df.columns).collect())


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's schema and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.columns
    assert [_SQL_TYPES[dtype] for _, dtype in df.dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    actual_rows = collect_multiset(df)
    expected_rows = to_multiset(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (extra or missing), f"extra {extra[:5]}, missing {missing[:5]}"
    return actual_rows.total()


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_feed_documents(feed_dir):
    """Read an exported feed and return each list's entries, keyed by bucket."""
    documents = [json.loads(file.read_bytes()) for file in feed_dir.iterdir()]
    assert len(documents) == len({document["bucket"] for document in documents})
    return {document["bucket"]: document["entries"] for document in documents}
