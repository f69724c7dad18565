"""Incremental tables match a full rebuild regardless of batching, arrival order or failures."""

import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.tables import (
    create_arrow_table,
    assert_matches_sql,
    create_df,
    listing,
    prediction,
    sale,
    write_sources,
)
from tillmart import Mart, cli
from tillmart.errors import MissingColumnsError, MissingInputError
from tillmart.labels import BASE
from tillmart.settings import DEFAULTS
from tillmart.sources.schemas import FORECASTS, HISTORY
from tillmart.sources.stored import MergeOnReadTable, SnapshotTable
from tillmart.streaming.actuals import WeeklyActuals, split_by_load_time
from tillmart.streaming.intake import IntakeAuditStream
from tillmart.streaming.scenarios import CombinedForecastStream
from tillmart.streaming.weekly_sales import WeeklySalesStream


@pytest.fixture
def deliver(awkward_folder, tmp_path):
    """Return a writer for random thirds of a source, so corrections often precede the original."""

    def write_part(source_name, part_index):
        table = pq.read_table(Path(awkward_folder, f"{source_name}.parquet"))
        row_indices = np.random.default_rng(5).permutation(len(table))[part_index::3]
        folder = tmp_path / "arriving" / f"{source_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        # A running stream must never see a partial file, so hard-link it once fully written.
        staged_file = tmp_path / f"{source_name}-{part_index}.parquet"
        pq.write_table(table.take(row_indices), staged_file)
        (folder / staged_file.name).hardlink_to(staged_file)
        return str(folder.parent)

    return write_part


@pytest.fixture(scope="module")
def catalog(spark, awkward_folder):
    return Mart.read(spark, awkward_folder).catalog


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (WeeklySalesStream, "stream_weekly_sales"),
        (IntakeAuditStream, "stream_intake_audit"),
    ],
)
def test_history_stream_resumes_after_failure(
    catalog, awkward_db, deliver, tmp_path, kind, definition
):
    class FailBeforeCommitStream(kind):
        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

    stream_args = (str(tmp_path / "table"), catalog, DEFAULTS.period)
    deliver("daily_history", 0)
    source_dir = deliver("daily_history", 1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailBeforeCommitStream(*stream_args).start(
            source_dir, files_per_batch=1
        ).awaitTermination()
    assert not kind(*stream_args).read().isEmpty()

    deliver("daily_history", 2)
    kind(*stream_args).start(source_dir, files_per_batch=1).awaitTermination()
    assert_matches_sql(kind(*stream_args).read(), awkward_db, definition)


def test_scenarios_wait_for_base_forecast(
    catalog, awkward_folder, awkward_db, deliver, tmp_path
):
    for part_index in range(3):
        source_dir = deliver("forecast_optimistic", part_index)
    deliver("forecast_pessimistic", 0)
    shutil.copy(Path(awkward_folder, "product_catalog.parquet"), source_dir)
    command = [
        "stream",
        "scenarios",
        "--sources",
        source_dir,
        "--output",
        str(tmp_path),
    ]
    table = CombinedForecastStream(
        str(tmp_path / "scenarios"), catalog, DEFAULTS.period
    )

    Path(source_dir, "forecast_base.parquet").mkdir()
    assert cli.main(command) == 0
    assert table.read().isEmpty()
    for part_index in range(3):
        deliver("forecast_base", part_index)
    for part_index in (1, 2):
        deliver("forecast_pessimistic", part_index)
    assert cli.main([*command, "--files-per-batch", "2"]) == 0
    assert_matches_sql(table.read(), awkward_db, "combine_scenarios")


def test_stream_raises_on_missing_columns(catalog, tmp_path):
    pq.write_table(
        create_arrow_table("product_id string", [("1",)]),
        tmp_path / "daily_history.parquet",
    )
    with pytest.raises(MissingColumnsError, match="sale_date"):
        WeeklySalesStream(str(tmp_path / "table"), catalog, DEFAULTS.period).start(
            str(tmp_path)
        )


def test_running_stream_ingests_new_files(catalog, awkward_db, deliver, tmp_path):
    table = IntakeAuditStream(str(tmp_path / "table"), catalog, DEFAULTS.period)
    query = table.start(deliver("daily_history", 0), interval="1 second")
    try:
        query.processAllAvailable()
        for part_index in (1, 2):
            deliver("daily_history", part_index)
        # The first call may return based on a file listing taken just before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(table.read(), awkward_db, "stream_intake_audit")


def test_split_by_load_time_assigns_each_row_to_exactly_one_load(spark):
    timestamps = [
        None,
        datetime(2024, 11, 30, 23, 59),
        datetime(2024, 12, 1),
        datetime(2025, 1, 1),
    ]
    df = create_df(spark, "id int, loaded_at timestamp_ntz", enumerate(timestamps))
    loads = split_by_load_time(df, [date(2024, 12, 1), date(2025, 1, 1)])
    assert [sorted(row.id for row in load.collect()) for load in loads] == [
        [0, 1],
        [2],
        [3],
    ]


def test_loads_upsert_daily_corrections_and_reprice_products(
    spark, tmp_path, monkeypatch
):
    catalog_rows = [listing(1, "1", precio_medio=5.0), listing(2, "2")]
    mart = Mart.read(
        spark, write_sources(tmp_path / "sources", product_catalog=catalog_rows)
    )
    table = WeeklyActuals(str(tmp_path / "table"), mart.catalog, mart.period)

    def apply_and_collect(load_id, *rows):
        table.apply_load(create_df(spark, HISTORY.ddl, rows), load_id)
        return sorted(map(tuple, table.read().collect()))

    first_load = [
        sale("1", "2023-03-01", 10.0, 9.0, loaded="2023-03-02"),
        sale("1", "2024-06-03", 4.0, None, loaded="2024-06-04"),
        sale("2", "2024-06-03", 1.0, 7.0, loaded="2024-06-04"),
    ]
    unchanged_row = ("2", "2025_W23", 1, 7, 7, 1)
    assert apply_and_collect(1, *first_load) == [
        ("1", "2024_W09", 10, 5, 50, 1),
        ("1", "2025_W23", 4, 5, 20, 1),
        unchanged_row,
    ]

    second_load = [
        sale("01", "2024-06-03", 3.0, 2.0),
        sale("1", "2024-12-02", 1.0, 4.0),
    ]
    rows_before = sorted(table.read().collect())
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(WeeklyActuals, "_repriced", lambda *_: 1 / 0)
        apply_and_collect(2, *second_load)
    assert sorted(table.read().collect()) == rows_before
    with pytest.raises(MissingInputError, match="Load 2 was interrupted"):
        apply_and_collect(3)

    expected = [
        ("1", "2024_W09", 10, 3, 30, 1),
        ("1", "2025_W23", 3, 3, 9, 2),
        ("1", "2025_W49", 1, 3, 3, 2),
        unchanged_row,
    ]
    assert apply_and_collect(2, *second_load) == expected
    assert apply_and_collect(1, *first_load) == expected
    assert apply_and_collect(3) == expected
    assert apply_and_collect(4, *second_load) == expected


def test_large_load_respects_max_records_per_journal_file(spark, tmp_path):
    mart = Mart.read(
        spark, write_sources(tmp_path / "sources", product_catalog=[listing(1, "1")])
    )
    report_df = create_df(spark, HISTORY.ddl, [sale("1", "2024-06-03", 4.0)])
    table = WeeklyActuals(str(tmp_path / "table"), mart.catalog, mart.period)
    table.apply_load(spark.range(250_000, numPartitions=1).crossJoin(report_df), 1)
    counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("table/reports/*.parquet")
    ]
    assert sum(counts) == 250_000 and max(counts) <= 100_000
    assert list(map(tuple, table.read().collect())) == [("1", "2025_W23", 4, 2, 8, 1)]


PRODUCTS = [str(number) for number in range(200)]
# One day per week for fifty weeks, so each report maps to a distinct row in every table.
DAYS = [str(date(2024, 1, 3) + timedelta(weeks=week)) for week in range(50)]
BACKFILL = [(product, day, 1.0, "2024-12-12") for product in PRODUCTS for day in DAYS]


@pytest.fixture(params=[WeeklySalesStream, CombinedForecastStream, WeeklyActuals])
def small_table(request, spark, spark_setting, tmp_path):
    """Yield a backfilled table and a function that ingests (product, day, units, time) rows."""
    catalog_rows = [listing(int(product), product) for product in PRODUCTS]
    mart = Mart.read(
        spark, write_sources(tmp_path / "sources", product_catalog=catalog_rows)
    )
    table = request.param(str(tmp_path / "table"), mart.catalog, mart.period)
    is_forecast = request.param is CombinedForecastStream
    source, make_row = (FORECASTS[BASE], prediction) if is_forecast else (HISTORY, sale)
    for schema in (HISTORY, *FORECASTS.values()):
        (tmp_path / f"{schema.name}.parquet").mkdir()

    def ingest_batch(batch_id, reports):
        batch = create_arrow_table(
            source.ddl, [make_row(*row, loaded=ts) for *row, ts in reports]
        )
        if request.param is WeeklyActuals:
            table.apply_load(spark.createDataFrame(batch), batch_id)
        else:
            pq.write_table(
                batch, tmp_path / f"{source.name}.parquet" / f"{batch_id}.parquet"
            )
            table.start(str(tmp_path)).awaitTermination()

    with spark_setting("spark.sql.shuffle.partitions", 2):
        ingest_batch(1, BACKFILL)
        yield table, ingest_batch


def total_units(table):
    df = table.read()
    units_col = "base_units" if "base_units" in df.columns else "actual_units"
    return df.groupBy().sum(units_col).first()[0]


def list_table_files(folder, pattern="*.parquet"):
    return set(folder.glob(f"table/**/{pattern}"))


def test_nightly_batch_for_all_products_avoids_full_table_rewrite(
    small_table, tmp_path
):
    table, ingest_batch = small_table
    files_before = list_table_files(tmp_path)
    state_before = list_table_files(tmp_path, "*.changelog")
    late_rows = [(PRODUCTS[7 * n], DAYS[11 * n], 5.0, "2024-12-19") for n in range(4)]
    batch = [
        *((product, "2024-12-18", 2.0, "2024-12-19") for product in PRODUCTS),
        *late_rows,
    ]
    ingest_batch(2, batch)

    assert total_units(table) == len(BACKFILL) + 2 * len(PRODUCTS) + 4 * len(late_rows)
    assert files_before < list_table_files(tmp_path)
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_table_files(tmp_path) - files_before
    )
    assert len(batch) <= rows_written <= 3 * len(batch)
    new_state = list_table_files(tmp_path, "*.changelog") - state_before
    sizes = [
        sum(file.stat().st_size for file in state)
        for state in (new_state, state_before)
    ]
    assert 0 < 10 * sizes[0] < sizes[1]


def test_partial_write_is_not_visible_and_retry_loses_no_data(small_table, monkeypatch):
    table, ingest_batch = small_table

    def write_one_row_and_fail(df, path):
        df.limit(1).write.parquet(path)
        raise RuntimeError("stopped")

    corrections = [
        *BACKFILL,
        *((product, DAYS[0], 5.0, "2024-12-19") for product in PRODUCTS),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr("tillmart.sources.stored.write_table", write_one_row_and_fail)
        ingest_batch(2, corrections)
    assert total_units(table) == len(BACKFILL)
    ingest_batch(2, corrections)
    assert total_units(table) == len(BACKFILL) + 4 * len(PRODUCTS)
    assert table.read().count() == len(BACKFILL)


def test_changes_are_compacted_once_they_exceed_snapshot_size(
    spark, tmp_path, monkeypatch
):
    table = MergeOnReadTable(spark, str(tmp_path), "id long, version int", ["id"])
    expected = {}
    assert table.read().collect() == [] and table.latest_batch() == -1

    def upsert(batch_id, start, end):
        expected.update(dict.fromkeys(range(start, end), batch_id))
        table.append(
            spark.range(start, end, 1, 1).selectExpr("id", f"{batch_id} AS version"),
            batch_id,
        )
        table.compact_if_due()
        assert (
            dict(table.read().collect()) == expected
            and table.latest_batch() == batch_id
        )
        return {Path(file).parent.parent.name for file in table.read().inputFiles()}

    assert upsert(0, 0, 5000) == upsert(1, 3000, 6000) == {"changes"}
    assert table.read(through=0).count() == 5000
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotTable, "commit", lambda *_: 1 / 0)
        upsert(2, 4000, 7000)
    assert dict(table.read().collect()) == expected
    assert upsert(2, 4000, 7000) == upsert(2, 4000, 7000) == {"snapshot"}
    assert upsert(3, 0, 10) == {"snapshot", "changes"}


def test_stream_does_not_modify_session_config(spark, catalog, deliver, tmp_path):
    table = WeeklySalesStream(str(tmp_path / "table"), catalog, DEFAULTS.period)
    query = table.start(deliver("daily_history", 0))
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
