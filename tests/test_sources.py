import random
import time
from datetime import date
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.tables import (
    create_arrow_table,
    create_df,
    listing,
    prediction,
    sale,
    write_sources,
)
from tillmart import Mart, Sources, Workspace, session
from tillmart.concurrency import locked_cached_property, run_concurrently
from tillmart.errors import (
    ConfigurationError,
    MissingColumnsError,
    MissingInputError,
    ValidationError,
)
from tillmart.quality import inputs
from tillmart.sources import scratch
from tillmart.sources.formats import read_table, write_table
from tillmart.sources.raw import read_catalog_csv
from tillmart.sources.stored import SnapshotTable


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Deliberately garbled synthetic text to exercise CSV quoting and escaping.
    rng = random.Random(4)
    tokens = [*'""\\\\,,\'#;\n\r\t \xa0\x00\ufeffañ🥨', "\r\n", "nan", "null", "\\N"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    rows = [(text, i, text[::-1]) for i, text in enumerate([*texts, "long " * 5000])]
    rows += [(None, -1, None), (None, None, None)]
    df = create_df(spark, "first string, number int, last string", rows)
    write_table(df, tmp_path / "out", "csv")
    actual = read_table(spark, tmp_path / "out", "csv", df.schema).collect()
    assert len(actual) == len(rows) and set(map(tuple, actual)) == set(rows)


def test_catalog_csv_columns_are_matched_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "catalog.csv"
    csv_path.write_text(
        "\ufeffNombre,Extra,Product_ID,Cluster,precio_medio,is_outlier\n"
        '" A ""big"",\nbar\\",x,007,nan,1.5,True\n'
        ",x,8,,NaN,\n",
        encoding="utf-8",
    )
    first, second = read_catalog_csv(spark, str(csv_path)).orderBy("line_no").collect()
    assert first.nombre == ' A "big",\nbar\\'
    assert (first.product_id, first.cluster_catalogo) == ("007", "nan")
    assert (first.precio_medio, first.is_outlier, first.uom) == (1.5, True, None)
    assert (second.nombre, second.precio_medio, second.is_outlier) == (None, None, None)


@pytest.mark.parametrize("padded", ["part1", "part2"])
def test_first_catalog_file_takes_precedence_regardless_of_size(
    spark, tmp_path, padded
):
    (tmp_path / "product_catalog.csv").mkdir()
    for part in ("part1", "part2"):
        padding = "".join(
            f"{number},Other\n" for number in range(100, 150) if part == padded
        )
        lines = f"Product_ID,Nombre\n{padding}7,{part} first\n7,{part} second\n"
        (tmp_path / "product_catalog.csv" / f"{part}.csv").write_text(lines)
    mart = Mart.read(spark, str(tmp_path))
    assert mart.catalog.filter("product_id = '7'").first().product_name == "part1 first"
    assert sorted(row.line_no for row in mart.sources.catalog.collect()) == list(
        range(1, 55)
    )


def test_large_daily_csv_is_split_into_multiple_partitions(
    spark, spark_setting, tmp_path
):
    header = "product_id,date,cluster_id,sales_quantity,precio_medio\n"
    (tmp_path / "daily_history.csv").write_text(header + "7,2024-01-01,0,1,2\n" * 1000)
    with spark_setting("spark.sql.files.maxPartitionBytes", 4096):
        history_df = Mart.read(spark, str(tmp_path)).sources.history
        assert history_df.rdd.getNumPartitions() > 1
        assert history_df.filter("sales_quantity = 1").count() == 1000


def test_catalog_csv_preserves_finite_prices_and_nulls_non_finite_prices(
    spark, tmp_path
):
    prices = [0.1 + 0.2, 1e-300, -0.0, nan, inf, -inf, None]
    rows = [(line_no, "1", price) for line_no, price in enumerate(prices)]
    df = create_df(
        spark, "line_no bigint, Product_ID string, precio_medio double", rows
    )
    write_table(df, tmp_path / "delivery", "csv")
    actual = (
        read_catalog_csv(spark, str(tmp_path / "delivery")).orderBy("line_no").collect()
    )
    assert [row.precio_medio for row in actual] == [*prices[:3], None, None, None, None]


def test_catalog_csv_without_product_id_column_raises(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("Nombre\nBar\n")
    with pytest.raises(MissingColumnsError, match="product_id"):
        read_catalog_csv(spark, str(tmp_path / "catalog.csv"))


def test_sources_allow_missing_optional_columns_and_cast_types(spark, tmp_path):
    ddl = "product_id double, date date, cluster_id int, sales_quantity int, precio_medio double"
    history = create_arrow_table(ddl, [(7.0, date(2024, 5, 1), 2, 3, 1.5)])
    pq.write_table(history, tmp_path / "daily_history.parquet")
    (tmp_path / "product_catalog.csv").write_text(
        "Product_ID,Nombre\n007,First\n7,Second\n"
    )
    mart = Mart.read(spark, str(tmp_path))
    assert [row[:2] for row in mart.catalog.collect()] == [("7", "First")]
    assert tuple(mart.history.first()) == ("7", date(2025, 5, 1), 3.0, 1.5, "2", None)


def test_error_lists_all_missing_tables_and_required_columns(spark, tmp_path):
    pq.write_table(
        create_arrow_table("product_id string", []), tmp_path / "daily_history.parquet"
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        inputs.check_required_columns(Sources.in_folder(spark, str(tmp_path)))
    for name in (
        "sale_date",
        "precio_medio",
        "forecast_pessimistic",
        "product_catalog",
    ):
        assert name in str(exc_info.value)
    assert "is_outlier" not in str(exc_info.value)


def test_enforced_checks_raise_on_duplicate_keys(spark, tmp_path):
    history = [
        sale(f"{zeros}{n}", "2024-01-01", 1.0)
        for n in range(1, 13)
        for zeros in ("", "0")
    ]
    forecast = [prediction("1", "2025-01-01", 1.0)] * 3
    folder = write_sources(tmp_path, daily_history=history, forecast_base=forecast)
    sources = Sources.in_folder(spark, folder)
    with pytest.raises(ValidationError, match="14 surplus rows") as exc_info:
        inputs.check_duplicate_keys(sources, enforce=True)
    assert str(exc_info.value).count("product_id=") == 10
    with pytest.raises(ValidationError, match="repeats in forecast_base$"):
        inputs.check_join_cardinality(sources, enforce=True)


def test_enforced_checks_pass_on_valid_sources(spark, tmp_path):
    sources = Sources.in_folder(
        spark, write_sources(tmp_path, product_catalog=[listing(1, "1")])
    )
    assert inputs.check_duplicate_keys(sources, enforce=True).isEmpty()
    assert inputs.check_join_cardinality(sources, enforce=True).count() == 7


def test_failed_stage_leaves_no_readable_output(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    with workspace.stage("first") as writer:
        writer.write_all(("a", spark.range(3), "csv"), ("b", spark.range(4), "parquet"))
    assert [df.count() for df in workspace.read("first/a", "first/b")] == [3, 4]
    with pytest.raises(ValidationError), workspace.stage("first") as writer:
        writer.write("a", spark.range(5))
        raise ValidationError
    with pytest.raises(MissingInputError, match="first/a, first/b"):
        workspace.read("first/a", "first/b")


def test_snapshot_is_visible_only_after_commit(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    table.commit(table.draft(spark.range(1)))
    for expected_count in (1, 2, 4):
        table.draft(spark.range(99))
        assert table.read().count() == expected_count
        table.commit(table.draft(table.read().union(table.read())))
    assert len(list(tmp_path.iterdir())) == 2


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_checkpoint_dir_is_read_from_cluster_config():
    assert (
        scratch.get_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        scratch.get_checkpoint_dir(make_stub_session("local[2]", None))
    ).is_dir()
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session("yarn", None))


def test_shuffle_partitions_scale_with_input_unless_set(
    spark, spark_setting, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    monkeypatch.setattr(session, "_SOURCE_BYTES_PER_PARTITION", 2)
    for name in ("daily_history.parquet", "product_catalog.csv", "unrelated.csv"):
        (tmp_path / name).write_bytes(bytes(1024))
    with spark_setting(conf_key, 3):
        session.tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(conf_key) == "3"
        spark.conf.unset(conf_key)
        session.tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(conf_key) == "1024"


def test_locked_cached_property_is_computed_once_across_threads(spark):
    class SlowComputation:
        @locked_cached_property
        def result(self):
            time.sleep(0.1)
            return object()

    computation = SlowComputation()
    assert len(set(run_concurrently(spark, *[lambda: computation.result] * 4))) == 1


def test_concurrent_jobs_inherit_caller_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "sales")
    assert run_concurrently(spark, *[lambda: context.getLocalProperty("team")] * 2) == [
        "sales",
        "sales",
    ]
    context.setLocalProperty("team", None)
