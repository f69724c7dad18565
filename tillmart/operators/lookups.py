"""Lookup joins on potentially skewed keys, such as category or supplier."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from tillmart.functions.sql import aggregate_by
from tillmart.operators.ordering import get_parallelism
from tillmart.sources.scratch import checkpoint

_BYTES_PER_FIELD = 8


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, stored: bool = False
) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``join_key``, handling key skew in ``df``.

    ``lookup`` is broadcast if its measured size allows. Otherwise only its rows for the N most
    frequent keys are, where N is the task count, so no other key can exceed a task's share of rows.
    Both inputs may be read more than once; ``df`` is then checkpointed unless ``stored`` is set.
    """
    columns = dict.fromkeys([*df.columns, *lookup.columns])
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), join_key, "left").selectExpr(*columns)
    df = df if stored else checkpoint(df)
    counts_df = aggregate_by(df, [join_key], n_rows="count(*)").orderBy(desc("n_rows"))
    hot_keys_df = broadcast(
        checkpoint(counts_df.limit(get_parallelism(df.sparkSession)).select(join_key))
    )
    hot_lookup_df = broadcast(lookup.join(hot_keys_df, join_key, "left_semi"))
    skewed_df = df.join(hot_keys_df, join_key, "left_semi").join(
        hot_lookup_df, join_key, "left"
    )
    non_skewed_df = df.join(hot_keys_df, join_key, "left_anti").join(
        lookup, join_key, "left"
    )
    return skewed_df.union(non_skewed_df).selectExpr(*columns)


def is_broadcastable(df: DataFrame) -> bool:
    """Eagerly measure ``df`` and return whether it fits the session's broadcast threshold.

    Spark's own estimate for a table aggregated from a large one is about as large as that input.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    row_bytes = (
        f"octet_length(string(struct(*))) + {_BYTES_PER_FIELD * len(df.columns)}"
    )
    return (
        threshold > 0
        and df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= threshold
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
