"""A synthetic export that covers every label and boundary case and is small enough to verify by hand."""

import csv
import io
from pathlib import Path

CSV = """\
product_id,product_name,category,actual_price,discounted_price,discount_percentage,rating,rating_count
a1,Earbuds,Audio|Headphones|Wired,"₹2,000",₹800,60%,4.5,"2,000"
a1,Earbuds (old),Audio|Headphones|Wired,"₹2,000",₹900,55%,4.4,950
a2,Clip mic,Audio|Microphones,"₹1,000",₹600,40%,4.6,100
a3,"12"" speaker, oak",Audio|Speakers,"₹5,000","₹4,500",10%,3.2,"1,800"
a4,Aux lead,Audio|Cables,"₹1,000",₹300,70%,3.5,100
a5,Soundbar,Audio|Speakers,"₹4,000","₹3,600",10%,3.7,"1,000"
a6,Radio,Audio,"₹2,000","₹1,960",2%,3.9,"1,000"
h1,Kettle,Home|Kitchen,"₹1,000",₹900,10%,4.0,10
h2,Toaster,Home|Kitchen,"₹1,000",₹500,50%,n/a,
u1,Sample,,₹0,₹0,0%,,
"""

QUEUE_ORDER = ["a1", "a6", "u1", "a2", "a4", "h2", "a3", "a5", "h1"]


def rows(**a2_overrides: str | None) -> list[dict]:
    """Return the export's records with empty fields as None, applying any overrides to product ``a2``."""
    records = [
        {name: value or None for name, value in row.items()}
        for row in csv.DictReader(io.StringIO(CSV))
    ]
    return [
        record | a2_overrides if record["product_id"] == "a2" else record
        for record in records
    ]


def write_example_export(
    folder: Path, name: str = "export_1.csv", **a2_overrides: str | None
) -> str:
    """Write the export as a CSV file in a landing folder and return the folder's path."""
    records = rows(**a2_overrides)
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / name, "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, list(records[0]))
        writer.writeheader()
        writer.writerows(records)
    return str(folder)
