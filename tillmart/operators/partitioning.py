"""Co-locate each product's daily or weekly rows in partitions of a bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from tillmart.functions.sql import with_columns, one_of, aggregate_by
from tillmart.operators.ordering import get_parallelism
from tillmart.sources import files

BYTES_PER_TASK_SETTING = "spark.tillmart.fileBytesPerTask"
# Roughly one to two million daily rows in Parquet.
_DEFAULT_BYTES_PER_TASK = 8 * 1024**2
# Beyond this, tracking the partitions costs more than letting them spill.
_MAX_TASKS = 100_000
# A typical week holds about 1/50 of a year's reports.
_SKEWED_WEEK_SHARE = 1 / 16
# Sorting this many reports takes a gigabyte, regardless of their share of the input.
_CROWDED_WEEK_REPORTS = 8_000_000
_REPORTS_PER_TASK = 1_000_000
# Counting products in hash buckets keeps the aggregate small for any catalog size.
_PRODUCT_BUCKETS = 256


def repartition_by_product(df: DataFrame) -> DataFrame:
    """Repartition by product, deriving the partition count from the size of the input files.

    By default Spark sizes tasks by compressed bytes. These rows expand about twentyfold in the
    downstream aggregates and sorts, so Spark's own sizing is used only for small inputs.
    """
    return _partitioned(df, _estimate_task_count(df), "product_id")


def summarize_days(
    reports: DataFrame, key: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Run ``aggregate_by`` for sort-based aggregates, on a ``key`` starting with product and day.

    Spark would sort each input split whole, however large, and sort again after the shuffle, even
    though most days have one report. So a large input is shuffled first, by product and week, and
    sorted once in evenly sized partitions. A week skewed by one product would overload its task,
    so those reports are handled separately and partially aggregated across many tasks.
    """
    product, date_col, *_ = key
    week = f"trunc({date_col}, 'week')"
    n_tasks = 0 if reports.isStreaming else _estimate_task_count(reports)
    if not n_tasks:
        return aggregate_by(reports, key, **agg_exprs)
    is_skewed, n_skewed = _detect_skewed_weeks(reports, product, week)
    non_skewed_df = reports.filter(f"NOT ({is_skewed})")
    partitioned_df = _partitioned(
        with_columns(non_skewed_df, week=week), n_tasks, product, "week"
    )
    # The sort compares full rows only when their leading keys tie, which this key rarely does.
    sort_prefix = (
        f"shiftleft(bigint(hash({product})), 32) ^ unix_date({date_col}) AS place"
    )
    aggregated_df = aggregate_by(
        partitioned_df, [sort_prefix, "week", *key], **agg_exprs
    ).drop("place", "week")
    if not n_skewed:
        return aggregated_df
    skewed_df = _repartition_evenly(reports.filter(is_skewed), n_skewed)
    return aggregated_df.union(aggregate_by(skewed_df, key, **agg_exprs))


def _estimate_task_count(df: DataFrame) -> int:
    bytes_per_task = int(
        df.sparkSession.conf.get(BYTES_PER_TASK_SETTING, str(_DEFAULT_BYTES_PER_TASK))
    )
    return min(files.input_bytes(df) // bytes_per_task, _MAX_TASKS)


def _partitioned(df: DataFrame, n_tasks: int, *columns: str) -> DataFrame:
    spark = df.sparkSession
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*columns)
    # With fewer partitions than the session's, the next join would shuffle the rows again.
    return df.repartition(max(n_tasks, get_parallelism(spark)), *columns)


def _detect_skewed_weeks(
    reports: DataFrame, product: str, week: str
) -> tuple[str, int]:
    """Return a SQL predicate for potentially skewed product weeks, and its matching row count.

    The predicate is never null and is constant for a given product and day. Product ids are read
    only for weeks that are too large for a single task.
    """
    week_id = f"hash({week})"
    bucket_id = f"hash({week}, pmod(hash({product}), {_PRODUCT_BUCKETS}))"
    week_counts = dict(aggregate_by(reports, [week_id], n_rows="count(*)").collect())
    threshold = min(
        int(sum(week_counts.values()) * _SKEWED_WEEK_SHARE), _CROWDED_WEEK_REPORTS
    )
    large_weeks = [
        week_hash for week_hash, n_rows in week_counts.items() if n_rows > threshold
    ]
    if not large_weeks:
        return "false", 0
    bucket_counts_df = aggregate_by(
        reports.filter(one_of(week_id, large_weeks)),
        [f"{week_id} AS week_id", f"{bucket_id} AS lot_id"],
        n_rows="count(*)",
    )
    skewed_buckets = bucket_counts_df.filter(f"n_rows > {threshold}").collect()
    in_week = one_of(week_id, sorted({bucket.week_id for bucket in skewed_buckets}))
    in_bucket = one_of(bucket_id, sorted(bucket.lot_id for bucket in skewed_buckets))
    return f"{in_week} AND {in_bucket}", sum(bucket.n_rows for bucket in skewed_buckets)


def _repartition_evenly(reports: DataFrame, n_reports: int) -> DataFrame:
    """Repartition reports evenly regardless of their keys, unless they fit in a single task."""
    n_tasks = min(n_reports // _REPORTS_PER_TASK, _MAX_TASKS)
    if n_tasks < 2:
        return reports
    # Round-robin would sort each split first. Hashing the partition id spreads exact duplicates.
    return reports.repartition(
        n_tasks, xxhash64(spark_partition_id(), *reports.columns)
    )
