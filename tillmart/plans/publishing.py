"""Stage 9: publish the star schema as warehouse tables."""

from pyspark.sql import DataFrame

from tillmart.functions.arithmetic import MONEY_TOTAL, sum_money
from tillmart.functions.sql import literal, union_all
from tillmart.plans import views
from tillmart.quality.keys import compute_key_stats
from tillmart.quality.star import check_keys, require_checks_passed
from tillmart.settings import Settings
from tillmart.sources import files
from tillmart.sources.schemas import FACT, PRIMARY_KEYS, Star
from tillmart.sources.warehouse import Warehouse
from tillmart.sources.workspace import Workspace

STAR_NAMESPACE = "sales_star"


def get_star_warehouse(
    workspace: Workspace, namespace: str = STAR_NAMESPACE
) -> Warehouse:
    """Return the warehouse for the star schema namespace, with its data files in the workspace."""
    return Warehouse(
        workspace.spark, namespace, files.join(workspace.folder, "warehouse")
    )


def publish_star(
    star: Star,
    workspace: Workspace,
    settings: Settings,
    namespace: str = STAR_NAMESPACE,
) -> DataFrame:
    """Publish the five tables, overwriting existing ones, and return their control totals."""
    warehouse = get_star_warehouse(workspace, namespace)
    with workspace.stage("publish_star") as writer:
        load_star(star, warehouse, settings)
        return writer.write("summary", compute_table_totals(warehouse.star()), "csv")


def load_star(
    star: Star, warehouse: Warehouse, settings: Settings, check: bool = True
) -> None:
    """Stage all five tables, validate their keys if ``check`` is set, then publish them.

    If views have been published, their underlying summary tables are replaced in the same step.
    """
    staged_tables = warehouse.stage(star.conformed(settings.campaigns).by_name())
    staged_star = Star(*(table.rows for table in staged_tables.values()))
    if check:
        require_checks_passed(check_keys(staged_star))
    if any(map(warehouse.has, views.SUMMARY_TABLES)):
        staged_tables |= warehouse.stage(
            views.build_summary_tables(staged_star, settings)
        )
    warehouse.publish(staged_tables)


def compute_table_totals(star: Star) -> DataFrame:
    """Count each table's rows and distinct keys, and sum ``actual_value`` as a control total."""

    def summarize_table(load_order: int, name: str, table: DataFrame) -> DataFrame:
        value = (
            sum_money("actual_value")
            if name == FACT.name
            else f"CAST(NULL AS {MONEY_TOTAL})"
        )
        return compute_key_stats(table, PRIMARY_KEYS[name], value=value).selectExpr(
            f"{literal(name)} AS table_name",
            f"{load_order} AS load_order",
            "n_rows",
            "n_keys",
            f"CAST(value AS {MONEY_TOTAL}) AS actual_value",
        )

    ordered_tables = enumerate(star.by_name().items(), start=1)
    return union_all(
        summarize_table(load_order, *item) for load_order, item in ordered_tables
    )
