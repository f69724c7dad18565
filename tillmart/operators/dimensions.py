"""The product, category and supplier dimensions. All three grow with the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmart import labels
from tillmart.functions.cleaning import clean_text, match_key
from tillmart.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_struct,
    inline_structs,
    aggregate_by,
)
from tillmart.operators.lookups import join_lookup
from tillmart.operators.ordering import with_rank_stats
from tillmart.settings import SupplyTerms
from tillmart.sources.schemas import (
    CATEGORY_DIMENSION,
    PRODUCT_DIMENSION,
    SUPPLIER_DIMENSION,
)
from tillmart.sources.scratch import checkpoint

PRODUCT_LABELS = ("product_name", "brand", "category", "supplier")
PRODUCT_COLUMNS = [
    column for column in PRODUCT_DIMENSION.columns if column != "unit_price"
]

_DIRECTORY_COLUMN_MAP = {
    "tax_id": "cif",
    "country": "pais",
    "region_name": "ccaa",
    "province": "provincia",
    "city": "ciudad",
    "supplier_type": "tipo_proveedor",
}


def fill_missing_labels(
    df: DataFrame, columns: Sequence[str] = PRODUCT_LABELS
) -> DataFrame:
    """Replace nulls with the unknown label so that they group and join like any other value."""
    unknown = literal(labels.UNKNOWN)
    return with_columns(
        df, **{column: f"coalesce({column}, {unknown})" for column in columns}
    )


def product_labels(catalog: DataFrame) -> DataFrame:
    """Return each catalog product's name, brand, category and supplier, with nulls filled."""
    return fill_missing_labels(catalog).selectExpr("product_id", *PRODUCT_LABELS)


def unpivot_dimensions_expr(**dimensions: str) -> str:
    """Build a generator expression that unpivots the given columns to (dimension, member) rows."""
    return inline_structs(
        named_struct(dimension=literal(dimension), member=column)
        for dimension, column in dimensions.items()
    )


def surrogate_keys(catalog: DataFrame) -> DataFrame:
    """Assign gapless ids in name order to categories (``CAT_001``) and suppliers (``PRV_001``).

    Ids shift when the set of names changes, so rebuild the fact table with the dimensions.
    """
    unpivoted_df = fill_missing_labels(catalog).selectExpr(
        unpivot_dimensions_expr(category="category", supplier="supplier")
    )
    members_df = checkpoint(
        aggregate_by(unpivoted_df, ["dimension", "member"], n_products="count(*)")
    )
    prefix = "if(dimension = 'category', 'CAT', 'PRV')"
    return with_rank_stats(members_df, ["dimension"], ["member"]).selectExpr(
        "dimension",
        "member",
        f"format_string('%s_%03d', {prefix}, position) AS member_id",
        "n_products",
    )


def category_keys(keys: DataFrame) -> DataFrame:
    """Select the category surrogate keys as (category_id, category)."""
    categories_df = keys.filter("dimension = 'category'")
    return categories_df.selectExpr("member_id AS category_id", "member AS category")


def supplier_keys(keys: DataFrame) -> DataFrame:
    """Select the supplier surrogate keys as (provider_id, supplier)."""
    suppliers_df = keys.filter("dimension = 'supplier'")
    return suppliers_df.selectExpr("member_id AS provider_id", "member AS supplier")


def keyed_products(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """Add the category and supplier surrogate keys to every catalog product."""
    with_category_df = join_lookup(
        fill_missing_labels(catalog), category_keys(keys), "category"
    )
    return join_lookup(with_category_df, supplier_keys(keys), "supplier")


def dim_product(products: DataFrame, traits: DataFrame) -> DataFrame:
    """Build the product dimension. ``traits`` has cluster and profile for products with history."""
    trait_cols = ["cluster_final", "profile"]
    joined_df = products.join(
        traits.select("product_id", *trait_cols), "product_id", "left"
    )
    return fill_missing_labels(joined_df, ["uom", *trait_cols]).selectExpr(
        *PRODUCT_COLUMNS
    )


def enrich_suppliers(
    suppliers: DataFrame, directory: DataFrame, home_country: str
) -> DataFrame:
    """Join suppliers to the directory on match key and fill missing attributes with defaults.

    The directory is deduplicated by match key, keeping the first row by name, to avoid fan-out.
    """
    deduplicated_df = aggregate_by(
        directory,
        [f"{match_key('provider_name_norm')} AS match_key"],
        entry=f"min(struct(provider_name_norm, {', '.join(_DIRECTORY_COLUMN_MAP.values())}))",
    )
    fallbacks = {
        "country": home_country,
        "province": labels.NOT_AVAILABLE,
        "city": labels.NOT_AVAILABLE,
    }
    keyed_df = suppliers.selectExpr(
        "provider_id", "supplier", f"{match_key('supplier')} AS match_key"
    )
    joined_df = keyed_df.join(deduplicated_df, "match_key", "left").selectExpr(
        *keyed_df.columns,
        "entry IS NOT NULL AS matched",
        *(
            f"{clean_text(f'entry.{source_col}', fallbacks.get(target_col))} AS {target_col}"
            for target_col, source_col in _DIRECTORY_COLUMN_MAP.items()
        ),
    )

    def fill_by_country(column: str, domestic: str, foreign: str) -> str:
        default = f"if(country = {literal(home_country)}, {literal(domestic)}, {literal(foreign)})"
        return f"coalesce({column}, {default})"

    return with_columns(
        joined_df,
        region_name=fill_by_country(
            "region_name", labels.NOT_AVAILABLE, labels.NOT_APPLICABLE
        ),
        supplier_type=case_when(
            [("contains(match_key, 'MEDICAL')", literal(labels.MEDICAL_SPECIALIST))],
            fill_by_country(
                "supplier_type",
                labels.NATIONAL_DISTRIBUTOR,
                labels.INTERNATIONAL_DISTRIBUTOR,
            ),
        ),
    )


def dim_supplier(
    suppliers: DataFrame, supply_terms: Sequence[SupplyTerms]
) -> DataFrame:
    """Add a lead time and minimum order to enriched suppliers, using the terms for their type.

    The values are placeholders, hence ``_sim``, and are picked deterministically from the id.
    """

    def build_terms_expr(terms: SupplyTerms) -> str:
        n_lead_times = terms.max_lead_days - terms.min_lead_days + 1
        min_orders = f"array({', '.join(map(literal, terms.min_orders))})"
        return named_struct(
            lead_time_days_sim=f"{terms.min_lead_days} + id_sum % {n_lead_times}",
            min_order_sim=f"CAST({min_orders}[id_sum % {len(terms.min_orders)}] AS DECIMAL(18, 2))",
        )

    exprs_by_type = {
        terms.supplier_type: build_terms_expr(terms) for terms in supply_terms
    }
    default_expr = exprs_by_type.pop(None, "NULL")
    branches = (
        (f"supplier_type = {literal(name)}", expr)
        for name, expr in exprs_by_type.items()
    )
    id_sum = (
        "aggregate(split(provider_id, ''), 0, (total, letter) -> total + ascii(letter))"
    )
    terms_df = with_columns(
        with_columns(suppliers, id_sum=id_sum), terms=case_when(branches, default_expr)
    )
    return terms_df.select("*", "terms.*").selectExpr(*SUPPLIER_DIMENSION.columns)


def enrich_categories(categories: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add family, format and display order by joining on the exact category name.

    Categories without a display order are flagged ``placed_last`` and numbered in name order
    after the highest matched value.
    """
    joined_df = checkpoint(
        categories.join(
            attributes.withColumnRenamed("categoria", "category"), "category", "left"
        ).selectExpr(
            "category_id",
            "category",
            f"{clean_text('familia_categoria', labels.NO_FAMILY)} AS category_family",
            "orden_categoria AS display_order",
            f"{clean_text('formato_categoria', labels.NO_FORMAT)} AS category_format",
            "orden_categoria IS NULL AS placed_last",
        )
    )
    max_order = joined_df.selectExpr("coalesce(max(display_order), 0)").scalar()
    ranked_df = with_rank_stats(joined_df, ["placed_last"], ["category"])
    return with_columns(
        ranked_df.withColumn("last_order", max_order),
        display_order="coalesce(display_order, int(last_order + position))",
    ).selectExpr(*joined_df.columns)


def dim_category(categories: DataFrame) -> DataFrame:
    """Select the published dimension columns from the enriched categories."""
    return categories.selectExpr(*CATEGORY_DIMENSION.columns)
