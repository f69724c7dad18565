"""Key uniqueness and referential integrity checks."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillmart.errors import ValidationError
from tillmart.functions.arithmetic import or_zero
from tillmart.functions.sql import (
    create_literal_df,
    with_columns,
    literal,
    aggregate_by,
    union_all,
)

N_EXAMPLES = 10
_WEEK_KEY_COLUMN = "year_week_key"
_WEEK_SUFFIX_PATTERN = r"[0-5][0-9]\z"


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by the key expressions and return each group's row count as ``n_rows``."""
    return aggregate_by(df, keys, n_rows="count(*)")


def compute_key_stats(
    table: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row with ``n_rows``, ``n_keys`` (distinct keys with no nulls) and ``aggregates``.

    The last two digits of a week key are encoded in a bitmask, so each product-year needs one
    group instead of about fifty. Keys without that suffix use a reserved bit. ``aggregates`` must
    be additive across groups.
    """
    group_exprs, bit_position = list(key), "63"
    if _WEEK_KEY_COLUMN in key:
        has_week_suffix = f"{_WEEK_KEY_COLUMN} RLIKE {literal(_WEEK_SUFFIX_PATTERN)}"
        key_prefix = f"if({has_week_suffix}, left({_WEEK_KEY_COLUMN}, length({_WEEK_KEY_COLUMN}) - 2), string({_WEEK_KEY_COLUMN}))"
        group_exprs[group_exprs.index(_WEEK_KEY_COLUMN)] = (
            f"{key_prefix} AS {_WEEK_KEY_COLUMN}"
        )
        bit_position = (
            f"if({has_week_suffix}, int(right({_WEEK_KEY_COLUMN}, 2)), {bit_position})"
        )
    bitmask = f"bit_or(shiftleft(1L, {bit_position}))"
    partial_agg_df = aggregate_by(
        table, group_exprs, n_rows="count(*)", seen=bitmask, **aggregates
    )
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return aggregate_by(
        partial_agg_df,
        [],
        n_rows=or_zero("sum(n_rows)"),
        n_keys=or_zero(f"sum(bit_count(seen)) FILTER (WHERE {key_not_null})"),
        **{name: f"sum({name})" for name in aggregates},
    )


def get_duplicate_examples(counts_df: DataFrame) -> DataFrame:
    """Return the ten most duplicated keys from the output of ``count_rows_per_key``.

    Each row includes ``total_surplus``, the number of excess rows across all keys.
    """
    duplicates_df = counts_df.filter("n_rows > 1")
    top_duplicates_df = duplicates_df.orderBy(desc("n_rows"), *counts_df.columns).limit(
        N_EXAMPLES
    )
    return top_duplicates_df.withColumn(
        "total_surplus", duplicates_df.selectExpr("sum(n_rows - 1)").scalar()
    )


def format_duplicates_message(examples_df: DataFrame, table: str) -> str | None:
    """Format the output of ``get_duplicate_examples`` as a message, or return None if empty."""
    rows = [row.asDict() for row in examples_df.take(N_EXAMPLES)]
    if not rows:
        return None
    total_surplus = rows[0]["total_surplus"]
    formatted_keys = (
        ", ".join(f"{k}={v}" for k, v in row.items() if k != "total_surplus")
        for row in rows
    )
    return f"{table} has {total_surplus} surplus rows on repeated keys, such as: {'; '.join(formatted_keys)}"


def require_no_duplicates(counts_df: DataFrame, table: str) -> None:
    """Raise if the output of ``count_rows_per_key`` shows any duplicate keys.

    The error includes the number of excess rows and up to ten examples.
    """
    if not counts_df.filter("n_rows > 1").isEmpty():
        raise ValidationError(
            format_duplicates_message(get_duplicate_examples(counts_df), table)
        )


def require_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise if ``keys`` do not uniquely identify the rows of ``df``."""
    if (
        _WEEK_KEY_COLUMN in keys
        and compute_key_stats(df, keys).filter("n_rows > n_keys").isEmpty()
    ):
        return
    require_no_duplicates(count_rows_per_key(df, keys), table)


class ForeignKey(NamedTuple):
    """A foreign key to ``target``. ``usage`` holds the referencing row counts as (key, n_rows)."""

    relation: str
    target: str
    usage: DataFrame


def count_orphans(
    foreign_keys: Iterable[ForeignKey], target_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the total rows, null keys, orphan rows and orphan keys for each relation.

    Each target has a single ``key`` column. All relations are checked in one join on
    pre-aggregated keys, so hot keys cannot skew the join.
    """
    foreign_keys = list(foreign_keys)
    references_df = union_all(
        with_columns(usage_df, relation=literal(relation), target=literal(target))
        for relation, target, usage_df in foreign_keys
    )
    counts_df = aggregate_by(
        references_df, ["relation", "target", "key"], n_rows="sum(n_rows)"
    )
    target_keys_df = union_all(
        with_columns(keys_df, target=literal(target), found="true")
        for target, keys_df in target_dfs.items()
    ).distinct()
    all_relations_df = create_literal_df(
        references_df.sparkSession, ({"relation": fk.relation} for fk in foreign_keys)
    )
    is_orphan = "key IS NOT NULL AND found IS NULL"
    return aggregate_by(
        union_all(
            [
                counts_df.join(target_keys_df, ["target", "key"], "left"),
                all_relations_df,
            ]
        ),
        ["relation"],
        n_rows=or_zero("sum(n_rows)"),
        n_null_keys=or_zero("sum(n_rows) FILTER (WHERE key IS NULL)"),
        n_orphan_rows=or_zero(f"sum(n_rows) FILTER (WHERE {is_orphan})"),
        n_orphan_keys=f"count_if({is_orphan})",
    )
