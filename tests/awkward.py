"""Synthetic test rows covering the edge cases that the source schemas allow."""

from datetime import date
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tables import SOURCES, create_arrow_table, listing, prediction, sale

_DUPLICATE_PRODUCT_IDS = [f"TWIN-{i}" for i in range(1, 13)]

CATALOG = [
    listing(
        -1,
        "\u2003900001.0\xa0",
        nombre=' Quote "x", \\ \r\nbreak 🥨',
        proveedor="Straße, AG,",
    ),
    listing(
        900_001, "900001", nombre="A later line", precio_medio=9.0, marca="Never seen"
    ),
    listing(900_002, "nan.0", categoria="ñ", proveedor="Desconocido", pack_size="-0"),
    listing(900_003, "12.5", categoria="𝒜", proveedor="biomedical\tsl", pack_size="0"),
    listing(
        900_004, "RETURNS", categoria="ｚ", proveedor="Loss maker", precio_medio=-inf
    ),
    listing(
        900_005, "FAR-FUTURE", categoria="ñ", precio_medio=1.00005, pack_size=" 1e3 "
    ),
    listing(900_006, "SHORT-WEEKS", cluster_catalogo=" None ", pack_size="1,5"),
    listing(900_007, "NETS-TO-ZERO", proveedor="Worth nothing", precio_medio=nan),
    listing(900_008, "LAST-YEAR", precio_medio=-3.0, categoria="Unsold"),
    listing(900_009, "NO-BASE", proveedor="straße  ag "),
    listing(900_010, "1234567890123456789"),
    listing(900_011, "<NA>", nombre="No id"),
    *(
        listing(910_000 + i, product_id, proveedor=f"Twin {i % 3}")
        for i, product_id in enumerate(_DUPLICATE_PRODUCT_IDS)
    ),
]

HISTORY = [
    # Duplicates for one day: the latest load wins, then units, price, cluster and outlier flag.
    sale("900001", "2024-03-01", 99.0, loaded="2024-03-02"),
    sale("+900001", "2024-03-01", None, 50.0),
    sale("0900001", "2024-03-01", 5.00004, 3.0, cluster="\t2"),
    sale("9.00001e5", "2024-03-01", 5.0, 3.0, cluster="2 ", is_outlier=True),
    sale("900001", "2024-03-01", 5.0, 3.0, cluster="10"),
    sale("900001", "2024-03-02", inf, nan, cluster="nan"),
    sale("900001", "2024-02-29", 7.0),
    sale("900001", "2022-12-31", 7.0),
    sale("900001", None, 7.0),
    sale(None, "2024-03-01", 7.0),
    sale(" None", "2024-03-01", 7.0),
    sale("ONLY-ON-LEAP-DAY", "2024-02-29", 1.0),
    sale("nan.0", "2024-06-03", 0.00005, 0.00015),
    sale("nan.0", "2024-06-04", 2.5, 0.0001),
    sale("12.5", "2023-06-04", 3.0, None, cluster=None),
    sale("12.5", "2024-06-04", 3.0, None, cluster=None),
    sale("RETURNS", "2023-05-05", -1.0, 4.0),
    sale("RETURNS", "2024-05-05", -2.5, 1.0001),
    sale("SHORT-WEEKS", "2023-12-31", 0.3333, 0.0005, cluster="3"),
    sale("SHORT-WEEKS", "2024-01-01", 1.0001, 1.2345, loaded="2024-12-15", cluster="1"),
    sale("SHORT-WEEKS", "2024-12-31", 0.1, 1.2346, cluster="2"),
    sale("NETS-TO-ZERO", "2024-02-01", 0.1),
    sale("NETS-TO-ZERO", "2024-03-01", 0.2),
    sale("NETS-TO-ZERO", "2024-04-01", -0.3),
    sale("LAST-YEAR", "2023-04-01", 2.0),
    sale("1234567890123456789.0", "2024-04-01", 2.0),
    *(
        sale(product_id, f"{year}-07-08", 4.0)
        for product_id in _DUPLICATE_PRODUCT_IDS
        for year in (2023, 2024, 2024)
    ),
]

BASE = [
    prediction("900001", "2024-02-28", 1.0),
    prediction("900001", "2024-02-29", 2.0, cluster="1"),
    prediction("900001", "2025-03-01", None),
    prediction("900001", None, 1.0),
    prediction("UNDATED", None, 1.0),
    prediction("FAR-FUTURE", "2039-12-31", 3.0),
    prediction("SHORT-WEEKS", "2025-12-31", 0.0001),
    prediction("NETS-TO-ZERO", "2025-02-01", 50.0),
    prediction("RETURNS", "2025-05-05", -4.0),
    prediction("LAST-YEAR", "2025-04-01", 2.0),
    *(
        prediction(product_id, "2025-07-08", 4.6)
        for product_id in _DUPLICATE_PRODUCT_IDS
    ),
]
OPTIMISTIC = [
    prediction("900001", "2025-03-01", 9.0, loaded="2024-12-01"),
    prediction("900001.0", "2025-03-01", nan),
    prediction("NO-BASE", "2030-03-01", 9.0),
    prediction("NETS-TO-ZERO", "2025-02-01", 49.0),
]

ROWS = {
    "product_catalog": CATALOG,
    "daily_history": HISTORY,
    "forecast_base": BASE,
    "forecast_optimistic": OPTIMISTIC,
    "supplier_directory": [
        ("STRASSE AG,", "ZZ-MADE-UP-1", " Alemania ", "nan", None, "Uno", None),
        ("STRASSE, AG,", "ZZ-MADE-UP-2", "Francia", None, None, "Dos", None),
        ("BIOMEDICAL SL", "", None, None, None, None, "Fabricante nacional"),
        ("DESCONOCIDO", None, "Perú", None, None, None, "Cooperativa"),
    ],
    "category_attributes": [
        ("ñ", " <NA> ", None, "\tPolvo"),
        ("Not listed", "x", 5000, "y"),
    ],
    "product_images": [("900001", "https://example.invalid/1.png", None)],
    "campaign_periods": [
        ("Always", "Test", 99, 2025, date(1900, 1, 1), date(2999, 12, 31)),
        ("Year end", "Test", 0, 2024, date(2024, 12, 31), date(2025, 1, 1)),
        ("Year end", "Test", 0, 2025, date(2024, 12, 31), date(2025, 1, 1)),
        ("Backwards", "Test", 0, 2025, date(2025, 3, 5), date(2025, 3, 4)),
        ("Open", "Test", 0, 2025, None, date(2025, 3, 4)),
    ],
}


def add_edge_case_rows(sample_dir, output_dir):
    """Copy the source tables from ``sample_dir`` to ``output_dir``, appending the rows above."""
    for name, table in SOURCES.items():
        edge_cases = create_arrow_table(table.ddl, ROWS.get(name, []))
        sample = pq.read_table(sample_dir / f"{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
