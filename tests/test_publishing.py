"""Tests for the published star schema and its SQL views."""

import re

import pytest

from tests.tables import assert_matches_sql
from tillmart import Keep, Mart, Workspace
from tillmart.analysis.details import product_detail
from tillmart.errors import ConfigurationError, MissingInputError, ValidationError
from tillmart.functions.sql import with_columns
from tillmart.plans import publishing, views
from tillmart.quality.star import validate_star
from tillmart.settings import DEFAULTS
from tillmart.sources.schemas import Star
from tillmart.sources.scratch import checkpoint


@pytest.fixture(scope="module")
def mart(spark, awkward_folder):
    return Mart.read(spark, awkward_folder, keep=Keep.BOTH)


@pytest.fixture(scope="module")
def star(mart):
    return Star(*map(checkpoint, mart.star))


@pytest.fixture(scope="module")
def warehouse(spark, mart, star, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("published"))
    warehouse = publishing.get_star_warehouse(workspace, "test_star")
    publishing.load_star(star, warehouse, DEFAULTS)
    views.publish_views(warehouse, mart.sources.product_images, DEFAULTS, "test_views")
    return warehouse


@pytest.mark.parametrize("view", views.VIEWS)
def test_view_matches_duckdb(spark, warehouse, awkward_db, view):
    assert_matches_sql(spark.table(f"test_views.{view}"), awkward_db, view)


def test_view_schemas_match_dataframe_schemas(spark, mart, warehouse):
    images_df = mart.sources.product_images
    detail_df = product_detail(mart.product_week_yoy, mart.product_records, images_df)
    for view, expected_df in [
        ("test_views.product_week_yoy_classified", mart.classified_weeks),
        ("test_views.product_detail", detail_df),
        ("test_views.supplier_ranking", mart.supplier_ranking),
        ("test_star.forecast_product", mart.forecast_products),
    ]:
        assert spark.table(view).dtypes == expected_df.dtypes


@pytest.mark.parametrize(
    "view", ["sales_base", "product_week_yoy_classified", "product_detail"]
)
def test_product_filter_is_pushed_down_to_every_fact_scan(
    spark, spark_setting, warehouse, view, capsys
):
    with spark_setting("spark.sql.maxMetadataStringLength", 1000):
        spark.sql(
            f"SELECT * FROM test_views.{view} WHERE product_id = 'RETURNS'"
        ).explain()
    plan = capsys.readouterr().out.splitlines()
    scans = [line for line in plan if "FileScan" in line and "fact_ventas" in line]
    assert scans and all("EqualTo(product_id,RETURNS)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("query", "years"),
    [
        ("forecast_detail", {"2025", "2026"}),
        ("supplier_detail WHERE provider_id = 'PRV_001'", {"2024", "2025"}),
        ("product_detail WHERE year_label = 2025", {"2024", "2025"}),
    ],
)
def test_each_fact_scan_prunes_partitions_to_one_year(
    spark, spark_setting, warehouse, query, years
):
    with spark_setting("spark.sql.adaptive.enabled", False):
        plan = (
            spark.sql(f"SELECT * FROM test_views.{query}")
            ._jdf.queryExecution()
            .executedPlan()
        )
    leaves = (plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size()))
    scans = [leaf for leaf in leaves if "fact_ventas" in leaf.nodeName()]
    scanned_years = []
    for scan in scans:
        partitions = scan.selectedPartitions().filePartitionIterator().mkString(" ")
        (year,) = set(re.findall(r"\b(\d{4})_W\d\d", partitions))
        scanned_years.append(year)
        assert ("PRV_001" in query) == ("PRV_001" in scan.dataFilters().toString())
    assert sorted(scanned_years) == sorted(years)


@pytest.mark.parametrize("view", views.VIEWS)
def test_views_do_not_shuffle_on_supplier_or_calendar_keys(
    spark, spark_setting, warehouse, view, capsys
):
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        spark.table(f"test_views.{view}").explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", capsys.readouterr().out
    )
    # Rows are shuffled by category only after the category's products have been aggregated.
    key_pattern = r"\b(category_)?id#" if view == "category_week_yoy" else "product_id#"
    assert all(re.search(key_pattern, keys) for keys in shuffle_keys)


@pytest.mark.parametrize("view", ["product_week_yoy_classified", "product_detail"])
def test_weekly_yoy_views_shuffle_only_on_product_id(
    spark, spark_setting, warehouse, view, capsys
):
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        spark.table(f"test_views.{view}").explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert set(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)) == {
        "product_id"
    }


def test_interrupted_publish_does_not_mix_table_versions(star, warehouse, monkeypatch):
    tables = star.conformed(DEFAULTS.campaigns).by_name()
    one_row_tables = {name: df.limit(1) for name, df in tables.items()}
    staged = warehouse.stage(one_row_tables)
    original_move = warehouse._move

    def fail_on_fact_move(table_name, path):
        original_move(table_name, path) if "fact" not in table_name else 1 / 0

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "_move", fail_on_fact_move)
        warehouse.publish(staged)
    assert [df.count() for df in warehouse.star()] == [1] * 5
    warehouse.publish(warehouse.stage(tables))


def test_views_reflect_republished_star(spark, star, warehouse, tmp_path):
    def count_view_products():
        return spark.sql(
            "SELECT DISTINCT product_id FROM test_views.product_ranking"
        ).count()

    initial_count = count_view_products()
    one_product_star = star._replace(fact=star.fact.filter("product_id = 'RETURNS'"))
    other_warehouse = publishing.get_star_warehouse(
        Workspace(spark, tmp_path), warehouse.namespace
    )
    publishing.load_star(one_product_star, other_warehouse, DEFAULTS)
    assert count_view_products() == 1
    publishing.load_star(star, warehouse, DEFAULTS)
    assert count_view_products() == initial_count > 1


def test_failed_validation_leaves_published_star_unchanged(star, warehouse):
    invalid_star = star._replace(
        categories=star.categories.limit(1), fact=star.fact.limit(5)
    )
    with pytest.raises(ValidationError, match="dim_producto category_id"):
        publishing.load_star(invalid_star, warehouse, DEFAULTS)
    published_star = warehouse.star()
    assert [df.count() for df in published_star] == [df.count() for df in star]


def test_interrupted_publish_does_not_expose_staged_data(
    spark, star, warehouse, monkeypatch
):
    staged = warehouse.stage({"dim_categoria": star.categories})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "_move", lambda *_: 1 / 0)
        warehouse.publish(staged)
    warehouse.stage({"dim_categoria": star.categories.limit(1)})
    spark.catalog.refreshTable("test_star.dim_categoria")
    assert spark.table("test_star.dim_categoria").count() == star.categories.count()


def test_table_dropped_from_catalog_is_recovered(spark, star, warehouse):
    spark.sql("DROP TABLE test_star.dim_categoria")
    assert warehouse.star().categories.count() == star.categories.count()


def test_views_require_published_star_and_separate_namespace(
    spark, mart, warehouse, tmp_path
):
    images_df = mart.sources.product_images
    with pytest.raises(ConfigurationError):
        views.publish_views(warehouse, images_df, DEFAULTS, warehouse.namespace)
    empty_warehouse = publishing.get_star_warehouse(
        Workspace(spark, tmp_path), "never_published"
    )
    with pytest.raises(MissingInputError, match="fact_ventas"):
        views.publish_views(empty_warehouse, images_df, DEFAULTS)


def test_table_totals_count_fact_keys_without_count_distinct(star, capsys):
    totals_df = publishing.compute_table_totals(
        star._replace(fact=star.fact.union(star.fact))
    )
    totals_df.explain()
    assert "count(distinct" not in capsys.readouterr().out
    fact_totals = totals_df.filter("load_order = 5").first()
    assert fact_totals.n_rows == 2 * fact_totals.n_keys == 2 * star.fact.count()


def test_validation_counts_each_violation_type(star):
    def count_violations(tables):
        report = validate_star(tables, DEFAULTS.period).collect()
        return {(row.table_name, row.check_name): row.n_violations for row in report}

    row_df = star.fact.filter("product_id = 'TWIN-1' AND year_week_key = '2025_W28'")
    invalid_star = star._replace(
        suppliers=star.suppliers.union(
            with_columns(star.suppliers.limit(1), provider_id="string(NULL)")
        ),
        fact=star.fact.union(
            with_columns(row_df, unit_price="0", category_id="string(NULL)")
        )
        .union(with_columns(row_df, year_week_key="'2031_W01'", base_units="1D"))
        .union(with_columns(row_df, product_id="'nobody'", provider_id="'PRV_000'")),
    )
    before = count_violations(star)
    after = count_violations(invalid_star)
    new_violations = {
        check: n - before[check] for check, n in after.items() if n != before[check]
    }
    assert new_violations == {("dim_proveedor", "primary_key"): 1} | {
        check: 1 for check in after if check[0] == "fact_ventas"
    }
    with pytest.raises(ValidationError, match="single_price"):
        validate_star(invalid_star, DEFAULTS.period, enforce=True)
    assert before["fact_ventas", "zero_price"] > 0
    assert validate_star(star, DEFAULTS.period, enforce=True).count() == 15
