"""Row numbers, ranks and running totals within groups of any size.

A window processes a whole group in one task, and a ranking of all products has only a handful of
groups. Above a row count threshold the rows are therefore range-partitioned into ordered slices.
Each slice is numbered independently and then offset by the totals of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.sources.scratch import checkpoint

ROWS_PER_WINDOW_SETTING = "spark.tillmart.rowsPerWindow"
_DEFAULT_ROWS_PER_WINDOW = 100_000
# Slices are hash-partitioned across tasks, so several per task keep the load balanced.
_SLICES_PER_TASK = 4


def with_rank_stats(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    amount: str = "0",
    rows_per_window: int = _DEFAULT_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add ranks and totals within each group, sorted ascending by the ``order_by`` expressions.

    ``position`` is the 1-based row number, and ``rank`` is the first position among rows that tie
    on the first order expression. ``running_total`` is the cumulative sum of ``amount`` through
    the current row. ``group_size`` and ``group_total`` cover the whole group.

    ``order_by`` should end in a unique key, which lets even a huge tie be spread over many tasks.
    ``df`` is read more than once, so it should be stored or checkpointed. It is range-partitioned
    above ``rows_per_window`` rows, unless the session config overrides that threshold.
    """
    spark = df.sparkSession
    if df.count() <= int(spark.conf.get(ROWS_PER_WINDOW_SETTING, str(rows_per_window))):
        return _window_rank_stats(df, partition_by, order_by, amount)

    n_slices = _SLICES_PER_TASK * get_parallelism(spark)
    partitioned_df = df.repartitionByRange(
        n_slices, *map(expr, [*partition_by, *order_by])
    )
    sliced_df = with_columns(
        partitioned_df,
        _group=f"struct({', '.join(partition_by)})",
        _slice="spark_partition_id()",
        _lead=order_by[0],
    )
    # Range bounds come from a sample; the checkpoint makes every reader see the same slices.
    slice_stats_df = checkpoint(
        _window_rank_stats(sliced_df, ["_group", "_slice"], order_by, amount)
    )
    offsets_df = _slice_offsets(slice_stats_df)
    global_stats_df = with_columns(
        slice_stats_df.join(broadcast(offsets_df), ["_group", "_slice"], "left"),
        position="position + coalesce(_rows_before, 0)",
        rank="coalesce(if(_lead <=> _first, _tied_rank, NULL), rank + coalesce(_rows_before, 0))",
        running_total="running_total + coalesce(_amount_before, 0)",
        group_size="coalesce(_all_rows, group_size)",
        group_total="coalesce(_all_amount, group_total)",
    )
    return global_stats_df.drop("_lead", *offsets_df.columns)


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ascending ``order_by``, numbered as ``position``.

    Each task keeps only its local top ``k`` before the shuffle. Spark does that automatically for
    a small ``k``; for a large one the groups are salted and limited in an extra pass.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = f"pmod(xxhash64({', '.join(order_by)}), {get_parallelism(spark)})"
        df = _window_top_k(df, [*partition_by, salt], order_by, k)
    return _window_top_k(df, partition_by, order_by, k)


def top_k_overall(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows of ``df`` by ascending ``order_by``, numbered as ``position``."""
    top_k_df = df.orderBy(*map(expr, order_by)).limit(k)
    keyed_row = f"struct(struct({', '.join(order_by)}) AS _key, struct(*) AS _row)"
    collected_df = top_k_df.selectExpr(
        f"sort_array(collect_list({keyed_row})) AS _rows"
    )
    numbered_df = collected_df.selectExpr("posexplode(_rows._row) AS (_index, _row)")
    return numbered_df.selectExpr("_row.*", "_index + 1 AS position")


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _window_top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    return with_columns(df, position=f"row_number() OVER ({window})").filter(
        f"position <= {k}"
    )


def _window_rank_stats(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], amount: str
) -> DataFrame:
    sort_keys = {f"_order_{index}": key for index, key in enumerate(order_by)}
    group_window = f"PARTITION BY {', '.join(partition_by)}"
    ordered_window = f"{group_window} ORDER BY {', '.join(sort_keys)}"
    return with_columns(
        with_columns(df, **sort_keys),
        position=f"bigint(row_number() OVER ({ordered_window}))",
        running_total=f"sum({amount}) OVER ({ordered_window} ROWS UNBOUNDED PRECEDING)",
        rank=f"bigint(rank() OVER ({group_window} ORDER BY _order_0))",
        group_size=f"count(*) OVER ({group_window})",
        group_total=f"sum({amount}) OVER ({group_window})",
    ).drop(*sort_keys)


def _slice_offsets(slice_stats: DataFrame) -> DataFrame:
    """Compute each slice's offsets from the preceding slices, for groups that span several.

    Only a slice's first and last group can span slices, so there are at most two rows per slice.
    """
    slices_df = aggregate_by(
        slice_stats,
        ["_group", "_slice"],
        _rows="max(group_size)",
        _amount="max(group_total)",
        _first="min(_lead)",
        _last="max(_lead)",
        _last_rank="max(rank)",
    )
    ordered_window = "PARTITION BY _group ORDER BY _slice"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    slices_df = with_columns(
        slices_df,
        _rows_before=f"coalesce(sum(_rows) OVER ({preceding_window}), 0)",
        _amount_before=f"sum(_amount) OVER ({preceding_window})",
        _all_rows="sum(_rows) OVER (PARTITION BY _group)",
        _all_amount="sum(_amount) OVER (PARTITION BY _group)",
    ).filter("_rows < _all_rows")
    # A tie that crosses a slice boundary keeps its rank from the slice where it started.
    slices_df = with_columns(
        slices_df,
        _last_rank="min(_rows_before + _last_rank) OVER (PARTITION BY _group, _last)",
    )
    continues_tie = f"lag(_last) OVER ({ordered_window}) <=> _first"
    return with_columns(
        slices_df,
        _tied_rank=f"if({continues_tie}, lag(_last_rank) OVER ({ordered_window}), NULL)",
    )
