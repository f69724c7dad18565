"""End-to-end tests for the nine pipeline stages."""

import json
import shutil
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import selection_model as model
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    listing,
    prediction,
    collect_rows,
    sale,
    reference_sql_rows,
    write_sources,
)
from tillmart import Keep, Mart, MartRun, Sources, Workspace, cli
from tillmart.errors import (
    ConfigurationError,
    MissingColumnsError,
    MissingInputError,
    ValidationError,
)
from tillmart.functions.sql import with_columns
from tillmart.operators import fact
from tillmart.plans import stages
from tillmart.plans.runner import STAGES
from tillmart.quality.summaries import fact_summary
from tillmart.queries.star import dim_calendar
from tillmart.settings import DEFAULTS
from tillmart.streaming.actuals import WeeklyActuals

SMALL_PORTFOLIO = {"selection": {"target_size": 15}}


@pytest.fixture(scope="module")
def built(spark, awkward_folder, tmp_path_factory):
    """Build a mart in three CLI runs, with later runs resuming from persisted outputs."""
    folder = tmp_path_factory.mktemp("mart")
    (folder / "settings.json").write_text(json.dumps(SMALL_PORTFOLIO))
    options = [
        "--sources",
        awkward_folder,
        "--output",
        str(folder),
        "--namespace",
        "built_star",
    ]
    options += ["--settings", str(folder / "settings.json")]
    assert cli.main(["run", "--to", "select_portfolio", *options]) == 0
    assert cli.main(["weekly_fact", *options]) == 0
    assert cli.main(["run", "--from", "weekly_fact", *options]) == 0
    sources = Sources.in_folder(spark, awkward_folder)
    settings = DEFAULTS.updated(SMALL_PORTFOLIO)
    return MartRun(sources, Workspace(spark, folder), settings, "built_star")


def test_published_fact_is_weekly_fact_filtered_to_portfolio(built, awkward_db):
    product_metrics = reference_sql_rows(awkward_db, "product_metrics")
    portfolio = model.select_with_quotas(
        product_metrics, built.settings.selection
    ).kept(15)
    selected = {product["product_id"]: product for product in portfolio}

    def get_surrogate_key(prefix, column, product_id):
        members = sorted({product[column] for product in selected.values()})
        return f"{prefix}_{members.index(selected[product_id][column]) + 1:03}"

    expected = [
        row
        | {"category_id": get_surrogate_key("CAT", "category", row["product_id"])}
        | {"provider_id": get_surrogate_key("PRV", "supplier", row["product_id"])}
        for row in reference_sql_rows(awkward_db, "final_fact")
        if row["product_id"] in selected
    ]
    assert_same_rows(collect_rows(built.published_star().fact), expected)


@pytest.mark.parametrize(
    ("output", "definition"),
    [
        ("prepare_sources/history", "prepare_history"),
        ("prepare_sources/forecast", "combine_scenarios"),
        ("prepare_sources/excluded_ids", "excluded_products"),
        ("select_portfolio/product_metrics", "product_metrics"),
    ],
)
def test_stage_outputs_match_reference_sql(built, awkward_db, output, definition):
    assert_matches_sql(*built.workspace.read(output), awkward_db, definition)


def test_every_stage_writes_summary_and_duplicate_keys_are_reported(built):
    assert all(
        df.count() for df in built.workspace.read(*(f"{s}/summary" for s in STAGES))
    )
    (duplicates_df,) = built.workspace.read("prepare_sources/repeated_keys")
    assert duplicates_df.filter("n_rows > 1 AND total_surplus >= 10").count() == 10


def test_stage_reports_missing_inputs(spark, awkward_folder, tmp_path, capsys):
    assert (
        cli.main(["final_fact", "--sources", awkward_folder, "--output", str(tmp_path)])
        == 1
    )
    assert "weekly_fact/fact, dim_product/products" in capsys.readouterr().err


def test_strict_mode_and_unknown_format_raise_before_writing(spark, built, tmp_path):
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(ValidationError, match="surplus rows"):
        stages.prepare_sources(built.sources, workspace, DEFAULTS, strict=True)
    with pytest.raises(ConfigurationError, match="xlsx"):
        stages.prepare_sources(built.sources, workspace, DEFAULTS, file_format="xlsx")
    assert not list(tmp_path.iterdir())


def test_stages_raise_on_missing_columns(spark, built, tmp_path):
    workspace = Workspace(spark, tmp_path)
    stub_df = spark.range(1)
    for run_stage, column in [
        (
            lambda: stages.select_portfolio(
                stub_df, stub_df, stub_df, workspace, DEFAULTS
            ),
            "units",
        ),
        (
            lambda: stages.weekly_fact(stub_df, stub_df, stub_df, workspace, DEFAULTS),
            "sale_date",
        ),
        (lambda: stages.dim_calendar(stub_df, workspace, DEFAULTS), "week_start"),
        (lambda: stages.dim_product(stub_df, stub_df, workspace), "profile"),
        (
            lambda: stages.dim_supplier(stub_df, stub_df, workspace, DEFAULTS),
            "provider_id",
        ),
        (lambda: stages.dim_category(stub_df, stub_df, workspace), "category_id"),
        (
            lambda: stages.final_fact(stub_df, stub_df, stub_df, stub_df, workspace),
            "unit_price",
        ),
    ]:
        with pytest.raises(MissingColumnsError, match=column):
            run_stage()


def test_weekly_fact_raises_on_duplicate_price_rows(spark, built, tmp_path):
    daily_dfs = built.workspace.read(
        "prepare_sources/history", "prepare_sources/forecast"
    )
    prices_df = create_df(
        spark, "product_id string, catalog_price decimal(18,4)", [("1", Decimal(1))] * 2
    )
    with pytest.raises(ValidationError, match="price list"):
        stages.weekly_fact(*daily_dfs, prices_df, Workspace(spark, tmp_path), DEFAULTS)


def test_dim_product_raises_on_duplicate_products(spark, built, tmp_path):
    (metrics_df,) = built.workspace.read("select_portfolio/product_metrics")
    catalog_df = Mart(built.sources).catalog
    with pytest.raises(ValidationError, match="n_repeated_products"):
        stages.dim_product(
            catalog_df, metrics_df.union(metrics_df), Workspace(spark, tmp_path)
        )


@pytest.mark.parametrize(
    ("damaged", "damage", "message"),
    [
        (0, lambda df: df.union(df), "n_repeated_fact_keys"),
        (
            0,
            lambda df: with_columns(df, unit_price="unit_price + week_number"),
            "than one price",
        ),
        (1, lambda products_df: products_df.limit(3), "n_fact_rows_without_category"),
        (
            3,
            lambda suppliers_df: suppliers_df.union(suppliers_df),
            "supplier dimension",
        ),
    ],
)
def test_final_fact_raises_on_invalid_inputs(
    spark, built, tmp_path, damaged, damage, message
):
    input_dfs = built.workspace.read(
        "weekly_fact/fact",
        "dim_product/products",
        "dim_product/categories",
        "dim_product/suppliers",
    )
    input_dfs[damaged] = damage(input_dfs[damaged])
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(ValidationError, match=message):
        stages.final_fact(*input_dfs, workspace)
    with pytest.raises(MissingInputError):
        workspace.read("final_fact/fact")


def test_sixty_products_sold_daily_cover_full_calendar(spark, tmp_path):
    days = [str(date(2023, 1, 1) + timedelta(days=offset)) for offset in range(1096)]
    ids = [str(number) for number in range(60)]
    folder = write_sources(
        tmp_path,
        daily_history=[
            sale(product, day, 5.0, 3.0) for product in ids for day in days[:731]
        ],
        forecast_base=[
            prediction(product, day, 1.0) for product in ids for day in days[731:]
        ],
        product_catalog=[listing(int(product), product) for product in ids],
    )
    mart = Mart.read(spark, folder, keep=Keep.BOTH)
    summary = fact_summary(mart.fact).first()
    assert mart.history.count() == 60 * 730
    assert (summary.n_rows, summary.n_weeks, summary.n_partial_rows) == (9540, 159, 300)
    assert mart.compared_weeks.count() == 12_720
    partial_week = mart.fact.filter("year_week_key = '2024_W53'").first()
    assert (partial_week.actual_units, partial_week.actual_value) == (10, 30)
    assert (partial_week.actual_units_adjusted, partial_week.actual_value_adjusted) == (
        35,
        105,
    )


def test_cli_lists_and_runs_queries(
    spark, awkward_folder, awkward_db, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    assert "supplier_priority" in capsys.readouterr().out
    options = ["--sources", awkward_folder, "--output", str(tmp_path)]
    assert cli.main(["query", "catalog_universe", *options]) == 0
    output_df = spark.read.parquet(str(tmp_path / "catalog_universe"))
    assert_matches_sql(output_df, awkward_db, "catalog_universe")


def test_product_list_filters_star_schema(spark, built, awkward_folder, tmp_path):
    for stage in STAGES[:2]:
        shutil.copytree(f"{built.workspace.folder}/{stage}", tmp_path / stage)
    (tmp_path / "ids.csv").write_text(
        "Product_ID\n0900001\n900001.0\nRETURNS\nunlisted\n"
    )
    options = ["--sources", awkward_folder, "--output", str(tmp_path)]
    options += ["--products", str(tmp_path / "ids.csv")]
    assert (
        cli.main(["run", "--from", "weekly_fact", "--to", "dim_product", *options]) == 0
    )
    for df in Workspace(spark, tmp_path).read(
        "weekly_fact/fact", "dim_product/products"
    ):
        assert {row.product_id for row in df.collect()} == {"900001", "RETURNS"}


def test_stale_stage_outputs_are_rejected(spark, built, tmp_path):
    shutil.copytree(built.workspace.folder, tmp_path / "mart")
    mart_run = replace(
        built, workspace=Workspace(spark, tmp_path / "mart"), whole_catalog=True
    )
    mart_run.run("dim_product", "dim_supplier")
    with pytest.raises(MissingInputError, match="run dim_category again"):
        mart_run.final_fact()
    mart_run.dim_category()
    with pytest.raises(MissingInputError, match="run final_fact again"):
        mart_run.publish_star()


def test_cli_ingests_catalog_checks_sources_and_applies_load(spark, tmp_path):
    folder = write_sources(
        tmp_path / "raw", daily_history=[sale("7", "2024-06-03", 4.0, None)]
    )
    (tmp_path / "delivery.csv").write_text("Product_ID,precio_medio\n007,2.5\n")
    options = ["--sources", folder, "--output", str(tmp_path)]
    assert (
        cli.main(["ingest_catalog", str(tmp_path / "delivery.csv"), "--output", folder])
        == 0
    )
    assert cli.main(["check_sources", "--enforce", *options]) == 0
    assert (
        cli.main(["apply_load", "1", f"{folder}/daily_history.parquet", *options]) == 0
    )
    assert cli.main(["apply_load", "2", f"{folder}/no_such_load", *options]) == 1
    mart = Mart.read(spark, folder)
    actuals = WeeklyActuals(str(tmp_path / "weekly-actuals"), mart.catalog, mart.period)
    assert actuals.read().first().actual_value == 10


def test_dim_calendar_excludes_weeks_missing_from_fact(
    spark, awkward_folder, monkeypatch
):
    original_fn = fact.weekly_fact
    all_weeks = {
        row.year_week_key for row in dim_calendar(spark, awkward_folder).collect()
    }
    week_filter = "year_week_key != '2025_W10'"
    monkeypatch.setattr(
        fact, "weekly_fact", lambda df: original_fn(df).filter(week_filter)
    )
    remaining_weeks = {
        row.year_week_key for row in dim_calendar(spark, awkward_folder).collect()
    }
    assert all_weeks - remaining_weeks == {"2025_W10"}
