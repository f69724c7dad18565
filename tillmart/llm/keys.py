"""Join key and aggregation helpers that tolerate nulls, duplicate rows and data skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, shiftright, struct, xxhash64

DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Return a key of id and text hash that identifies a document despite null or duplicate ids."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    # Match the type of stored keys so that joins need no cast, which would hide their partitioning.
    return struct(*fields).cast(DOCUMENT_KEY_TYPE).alias("document")


def with_document_key(docs_df: DataFrame) -> DataFrame:
    """Return each document's key, with its columns in the struct ``row`` to avoid name clashes."""
    return docs_df.select(document_key(), struct("*").alias("row"))


def aggregate_per_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``key``, for joining back to data that is skewed on that key.

    Adaptive execution splits a hot key only if both sides of the join are shuffled for it. Deriving
    the key from an aggregate hides from the planner that this side is already partitioned by it.
    """
    columns = (column.alias(name) for name, column in aggregates.items())
    grouped = df.groupBy(col(key).alias("grouping_key"))
    return grouped.agg(first(key).alias(key), *columns).drop("grouping_key")


def with_prefix_sum(
    df: DataFrame, group_col: str, amount: Column, n_slices: Column
) -> DataFrame:
    """Add ``total_before``: the exclusive prefix sum of ``amount`` per group, ordered by ``draw``.

    ``draw`` is a 64-bit hash, so splitting its range into ``n_slices`` spreads a group evenly over
    tasks without sampling, and the result does not depend on that number. The per-slice totals are
    broadcast, so keep ``n_slices`` small. ``df`` is read twice.
    """

    def exclusive_sum(value: Column, order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    df = df.withColumn("slice", shiftright(shiftright("draw", 32) * n_slices, 32))
    totals_df = df.groupBy(group_col, "slice").agg(F.sum(amount).alias("total"))
    offsets_df = totals_df.select(
        group_col,
        "slice",
        exclusive_sum(col("total"), "slice", group_col).alias("earlier"),
    )
    prefix_sum = col("earlier") + exclusive_sum(amount, "draw", group_col, "slice")
    result_df = df.join(broadcast(offsets_df), [group_col, "slice"]).withColumn(
        "total_before", prefix_sum
    )
    return result_df.drop("slice", "earlier")
