"""Helpers for building small test tables and comparing query results."""

import math
import re
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillmart.plans import definitions
from tillmart.sources import schemas

SOURCES = {
    table.name: table
    for table in (
        *schemas.CORE_SOURCES,
        schemas.SUPPLIER_DIRECTORY,
        schemas.CATEGORY_ATTRIBUTES,
        schemas.PRODUCT_IMAGES,
        schemas.CAMPAIGN_PERIODS,
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(28,4)": pa.decimal128(28, 4),
}


def create_arrow_table(ddl, rows):
    """Create an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    columns = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl)
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, ddl, rows):
    return spark.createDataFrame(create_arrow_table(ddl, rows))


def evaluate_expression(spark, expression, ddl, rows):
    """Evaluate a SQL expression on each row and return the results in input order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    # Repartition so that Spark runs the generated code instead of constant-folding the expression.
    indexed_df = create_df(
        spark, f"i int, {ddl}", [(i, *row) for i, row in enumerate(rows)]
    )
    results = indexed_df.repartition(2).selectExpr("i", expression).collect()
    return [value for _, value in sorted(results)]


def sale(
    product_id,
    day,
    units,
    price=2.0,
    loaded="2025-01-01",
    cluster="0",
    is_outlier=False,
):
    sale_date = day and date.fromisoformat(day)
    return (
        product_id,
        sale_date,
        cluster,
        units,
        price,
        is_outlier,
        datetime.fromisoformat(loaded),
    )


def prediction(product_id, day, units, loaded="2024-12-27", cluster="0"):
    forecast_date = day and date.fromisoformat(day)
    return (product_id, forecast_date, cluster, units, datetime.fromisoformat(loaded))


def listing(line_no, product_id, **details):
    return {"line_no": line_no, "product_id": product_id, **details}


def write_sources(folder, **rows_by_table):
    """Write all source tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, table in SOURCES.items():
        pq.write_table(
            create_arrow_table(table.ddl, rows_by_table.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in SOURCES:
        connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(name)
    return connection


def reference_sql_rows(connection, name):
    """Run the reference SQL definition of ``name`` and return its rows as dicts."""
    return (
        connection.sql(definitions.render_standalone_query(name))
        .to_arrow_table()
        .to_pylist()
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert row equality, ignoring order. Floats must match to 11 digits, other values exactly."""

    def sort_key(row):
        return [str(value) for value in row.values() if not isinstance(value, float)]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            column: (value, expected_row[column])
            for column, value in actual_row.items()
            if value != expected_row[column]
            and not _are_close(value, expected_row[column])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(df, connection, name):
    assert_same_rows(collect_rows(df), reference_sql_rows(connection, name))


def _are_close(left, right):
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
