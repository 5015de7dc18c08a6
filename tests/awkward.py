"""Synthetic input tables built from edge-case values.

Values are sampled from small pools, so ties, duplicates and boundary values are common. The data is
skewed: one hot product accounts for a third of all rows.
"""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscout.sources.tables import LISTING_COLUMNS, SCHEMAS, table_path
from tests.support import timestamp_at, listing

HOT_PRODUCT_ID = "HOT0000001"
_IDS = [None, "", "p1 ", "P1", "é9", "😀", "\uffff", *(f"p{i}" for i in range(70))]
_PRICES = [
    *(
        "₹100",
        "₹90",
        "₹81",
        "₹1,099",
        "₹1,24,500",
        "₹0",
        "-₹700",
        "₹12.505",
        " ₹012.50 ",
        "₹.5",
        "₹99,999,999.99",
    ),
    *(None, "", "$14.50", "₹100-₹200", "₹१००", "₹100,000,000", "free"),
]
_VALUES = {
    "product_name": [
        *(
            None,
            "",
            " ",
            "!!!",
            "Desk lamp",
            "desk  LAMP ",
            'A 12" lamp, oak',
            "two\nlines",
            "back\\slash",
        ),
        *(
            "ÉDITION spéciale",
            "😀" * 90,
            "red oak desk lamp shade",
            "red oak desk lamp",
            "Lamp, desk: oak (red) big",
        ),
    ],
    "category": [
        *(
            None,
            "",
            "|",
            "Home",
            "Home|",
            "Home||Deep",
            "home|Lighting",
            "Home|Lighting",
            " Home|Lighting",
            "All",
        ),
        *(
            "Home|Lighting|Desk|LED|Small|Red",
            "Kids'Corner|Toys",
            "Sound&Vision|TV",
            "100%_wool|a\\b",
            "Uncategorized",
        ),
    ],
    "actual_price": _PRICES,
    "discounted_price": _PRICES,
    "discount_percentage": [
        None,
        "",
        "0%",
        "10%",
        "11%",
        "100%",
        "130%",
        "-5%",
        "12.345%",
        "1000%",
        "half",
    ],
    "rating": [
        None,
        "n/a",
        "4,3",
        "0",
        "3.7",
        "3.7",
        "4",
        "4.3",
        "5.004",
        "5.005",
        "-1",
        "12",
    ],
    "rating_count": [
        None,
        "1.2K",
        "7.5",
        "0",
        "-3",
        "10",
        "10",
        "950",
        "2,000",
        "2147483647",
        "2147483648",
    ],
}
_DESCRIPTIONS = [
    None,
    "",
    "<b>Bright</b> &amp; warm|Made of oak",
    "Loud and clear\r\nsound",
    "word " * 3000,
]
_FILTERS = [
    ("%", "%"),
    ("Home", "P%"),
    ("home", "%"),
    ("_ome%", "%Product"),
    ("Kids'Corner", "%"),
    ("100%_wool", "%"),
    ("%\\", "%"),
    ("", "%"),
    (None, "%"),
    ("%", None),
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_listings = [
        _random_listing(rng)
        | {
            "about_product": rng.choice(_DESCRIPTIONS),
            "img_link": rng.choice([None, "", *map(str, range(200))]),
        }
        for _ in range(220)
    ]
    snapshots = [_random_snapshot(rng, i) for i in range(700)]
    product_ids = [
        product_id
        for product_id in (HOT_PRODUCT_ID, "unknown", *_IDS)
        if product_id is not None
    ]
    return {
        "raw_listings": raw_listings + rng.sample(raw_listings, 30),
        "listing_snapshots": snapshots + rng.sample(snapshots, 60),
        "listing_files": _files(rng),
        "listing_outcomes": [
            {"product_id": key, "churned": rng.choice([0, 1, None, 7])}
            for key in product_ids
        ],
        "product_vectors": [
            {"product_id": key, "embedding": _random_vector(rng)} for key in product_ids
        ],
        "vector_queries": [
            {
                "query_id": query_id,
                "query_text": rng.choice(["oak lamp", "", "zzz"]),
                "embedding": _random_vector(rng),
            }
            for query_id in range(12)
        ],
        "dashboard_views": [
            {
                "view_id": view_id,
                "category_filter": category,
                "flag_filter": flag,
                "search_term": rng.choice(
                    [None, None, "", "LAMP", "édition", "%", "\\"]
                ),
                "page_number": rng.choice([1, 1, 1, 2, 3, 0, None, 2**31 - 1]),
            }
            for view_id, (category, flag) in enumerate(_FILTERS * 4)
        ],
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables with no rows given are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def _random_listing(rng: random.Random) -> dict:
    product_id = HOT_PRODUCT_ID if rng.random() < 1 / 3 else rng.choice(_IDS)
    return {
        "product_id": product_id,
        **{name: rng.choice(values) for name, values in _VALUES.items()},
    }


def _random_snapshot(rng: random.Random, index: int) -> dict:
    hours = rng.randrange(-1, 12 * 7 * 2) * 12 + rng.choice([0, 0, 0.01, 11.99])
    return {
        "snapshot_id": index * 7919 % 1000,
        "scraped_at": timestamp_at(hours=hours) if rng.random() > 0.05 else None,
        "received_at": timestamp_at(
            hours=hours + rng.choice([-1, 0, 1, 1, 1, 48, 48.001, 240])
        ),
        "seller_id": rng.choice([None, 1, 1, 2, 3]),
        "status": rng.choice(
            [None, "active", "active", "active", "Active", "out_of_stock", "delisted"]
        ),
        **_random_listing(rng),
    }


def _random_vector(rng: random.Random) -> list[float | None] | None:
    valid = [rng.gauss(0, 1) for _ in range(32)]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        valid[:31],
        [*valid[:31], None],
        [*valid[:31], float("nan")],
        [1.0] * 32,
    ]
    return valid if rng.random() < 0.6 else rng.choice(edge_cases)


def _files(rng: random.Random) -> list[dict]:
    """Generate clean exports for prod, dirty ones for dev, and one for an unknown environment."""
    files = []
    for file_id, env in enumerate(
        ["prod", "dev", "prod", "dev", "dev", "test", "prod", "dev"]
    ):
        header = rng.sample([*LISTING_COLUMNS, "about_product", "shelf"], 10)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(0 if file_id >= 6 else 25):
            clean = listing(
                rng.choice(_IDS[2:]),
                discounted_price=f"₹{rng.randrange(1000)}",
                rating=None,
            )
            record = (clean if env == "prod" else _random_listing(rng)) | {
                "about_product": rng.choice(_DESCRIPTIONS)
            }
            fields = [record.get(name) for name in header]
            writer.writerow(
                fields
                if env == "prod"
                else rng.choice([fields] * 6 + [[], fields[1:], fields + ["x"]])
            )
        content = rng.choice(["", "\ufeff"]) + buffer.getvalue().rstrip(
            rng.choice(["", "\r\n"])
        )
        files.append(
            {
                "file_id": file_id,
                "env": env,
                "file_name": "same.csv",
                "landed_at": timestamp_at(file_id),
                "content": content,
            }
        )
    return [*files, files[1] | {"file_id": 99}]
