"""Helpers for building SQL expression strings and applying them to DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def literal(value: str | int | float | Decimal | date | None) -> str:
    """Format a Python value as a Spark SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case float():
            return f"{value!r}D"
        case Decimal():
            return f"{value:f}BD"
        case date():
            return f"DATE '{value.isoformat()}'"
    return str(value)


def one_of(column: str, values: Iterable) -> str:
    """Build an ``IN`` predicate for ``column`` from Python ``values``; false if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from (condition, result) pairs; null conditions do not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def named_struct(**fields: object) -> str:
    """Build a struct from named expressions."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from Python values without starting a Python worker."""
    structs = (
        named_struct(**{name: literal(value) for name, value in row.items()})
        for row in rows
    )
    return spark.sql(f"SELECT {inline_structs(structs)}")


def with_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns. Each expression is resolved against the input columns of ``df``."""
    return df.withColumns({name: expr(value) for name, value in columns.items()})


def aggregate_by(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group ``df`` by the key expressions and aggregate. With no keys, return a single row."""
    aggregates = [expr(f"{value} AS {name}") for name, value in measures.items()]
    return df.groupBy(*map(expr, keys)).agg(*aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
