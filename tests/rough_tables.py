"""Inject key skew, nulls, duplicates and edge-case values into sample tables and shuffle rows."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from shelfpulse.sources.schemas import TABLES

NON_NULL_COLUMNS = {
    "row_id",
    "file_id",
    "file_name",
    "dataset",
    "content",
    "exported_at",
    "fetched_at",
    "request_url",
}
# To create a hot key, a third of each table's rows get this column's most frequent value.
SKEWED_COLUMNS = {
    "social_posts": "post_id",
    "product_offers": "product_id",
    "image_matches": "product_id",
    "tax_lookups": "tax_id",
    "registry_pages": "request_url",
}
# All of these values are synthetic test data.
EDGE_CASE_VALUES = {
    "caption": [
        "",
        "null",
        "𠀀baby",
        'Baby\r\n"crib"\\',
        "\x1cpram\x85",
        "\0 cot 𝐀1",
        "ǅ bottle",
    ],
    "hashtags": ["", "#", "##Baby#baby", "#Ⅷ #²", "N/A"],
    "likes": ["1e400", "-0", "1e19", "\xa07", ".5e1"],
    "posted_at": [
        "2023-02-29",
        "2024-05-31T23:59:59.999999-11:30",
        " 1999-12-31 ",
        "2024-1-1",
    ],
    "product_id": ["", " ", "NA", "😀", "￮"],
    "brand": ["", "\xa0", "unknown", "a | b", "(x"],
    "category": ["", "CRIB ", "😀"],
    "price": ["-5", "0", "1e2", "1e999"],
    "url": ["", "\t"],
    "score": [float("nan"), -1.0],
    "tax_id": ["-", "　", "7", "12345678901"],
}


def write_edge_case_tables(source_dir: str, target_dir) -> str:
    """Write an edge-case copy of each raw table in ``source_dir`` and return the output path."""
    rng = random.Random(11)
    for name in TABLES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = source_table.to_pylist()
        if skewed_column := SKEWED_COLUMNS.get(name):
            [(hot_key, _)] = Counter(
                filter(None, source_table[skewed_column].to_pylist())
            ).most_common(1)
            for row in rng.sample(rows, len(rows) // 3):
                row[skewed_column] = hot_key
        for row in rows:
            for column in row:
                if column not in NON_NULL_COLUMNS and rng.random() < 0.04:
                    row[column] = rng.choice(
                        [None, None, *EDGE_CASE_VALUES.get(column, [])]
                    )
        for row in rng.sample(rows, len(rows) // 20):
            rows.append(
                row
                | {key: -1 - row[key] for key in ("row_id", "file_id") if key in row}
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
