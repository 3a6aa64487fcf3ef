"""Generate a small landing area made up mostly of edge cases.

Keys are duplicated, deleted, reinserted, null, negative or very large; timestamps are null or out of order; foreign keys
are orphaned; and any value may be null. All data, including password columns and corrupted text, is synthetic.
"""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from lakelayers.plans.source_tables import CUSTOMER, METADATA_COLUMNS, SOURCES

FULL_LOAD_DATES = [
    date(2024, 10, 1),
    date(2024, 11, 1),
    date(2024, 12, 1),
    date(2025, 1, 1),
]
INCREMENTAL_LOAD_DATES = sorted(
    [*FULL_LOAD_DATES, date(2024, 11, 15), date(2024, 11, 30), date(2024, 12, 2)]
)
TIMESTAMPS = [
    None,
    datetime(2024, 9, 1),
    datetime(2024, 12, 1),
    datetime(2024, 12, 30, 2),
    datetime(2024, 12, 30, 2, 0, 0, 1),
]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
    "decimal(38,6)": pa.decimal128(38, 6),
}
VALUES_BY_TYPE = {
    "bigint": [-(2**63), -7, 0, *range(1, 14), 2**40, 2**63 - 1],
    "smallint": [-32768, 0, 1, 2, 3, 32767],
    "tinyint": [-128, 1, 2, 5, 6, 9],
    "boolean": [True, False],
    "string": [
        "",
        " ",
        "NULL",
        "Air",
        " Air ",
        "air",
        "\tÉ@x.example ",
        "a,b|c\nd",
        "Shipping",
        "東京 🗼",
    ],
    "binary": [b"", b"\x00", b"\x00\xff"],
    "timestamp_ntz": [
        datetime(2023, 1, 31, 23, 59, 59, 999999),
        datetime(2023, 2, 1),
        datetime(2023, 12, 15),
        datetime(2024, 2, 29, 12),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 7, 1),
        datetime(2024, 11, 1, 9),
        datetime(2024, 12, 31, 23),
        datetime(2025, 3, 1),
    ],
    "decimal(19,4)": list(
        map(Decimal, ["0", "0.0050", "-3.3350", "19.9999", "20", "123456789.1249"])
    ),
    "decimal(8,2)": list(map(Decimal, ["0", "999999.99"])),
    "decimal(5,4)": list(map(Decimal, ["0", "0.0001", "0.5", "1", "-0.25"])),
    "decimal(38,6)": list(
        map(
            Decimal,
            ["0", "0.004999", "0.005", "-0.005", "20", "40", "98765432109876.543215"],
        )
    ),
}
RAW_EXPORT_VALUES = {
    "sales_order_id": ["1", " +2 ", "9223372036854775808", "1.0"],
    "revision_number": ["007", "-2147483648", "2147483648", "\t3"],
    "order_date": ["2024-02-29", " 2024-01-01", "2023-02-29", "2024-1-1"],
    "order_status": ["5", "-128", "128", "five"],
    "online_order_flag": ["TRUE", "0", "False ", "yes"],
    "customer_id": ["12", "-0", "1,200", "١٢"],
    "total_due": ["1.00005", "-1.00005", "12", "999999999999999.99995", "1e3", ".5"],
    "modified_date": [
        "2024-03-10 02:30:00",
        "2024-12-31 23:59:59",
        "2024-12-31 24:00:00",
        "2024-12-31T10:00:00",
    ],
}
CSV_LINES = [
    "sales_order_id,sales_order_detail_id,order_qty,product_id,unit_price,note,modified_date",
    "1,2,3,4,5.25,plain,2024-03-10 02:30:00",
    "1,2,3,4,5.25,plain,2024-03-10 02:30:00",
    '"1",+2,-3,4,5,"a ""quoted"", note",2024-02-29 00:00:00',
    ',,,,,"",',
    "",
    " ",
    "1,2,3",
    "1,2,3,4,5,6,2024-01-01 00:00:00,8",
    "1, 2,3,4,5,padded,2024-01-01 00:00:00",
    "1,2,3,4,5.00001,too fine,2024-01-01 00:00:00",
    "1,2,2147483648,4,5,too many,2024-01-01 00:00:00",
    '1,2,3,4,5,stray " quote,2024-01-01 00:00:00',
    '1,2,3,4,5,"never closed,2024-01-01 00:00:00',
    "1,2,3,4,5,no such day,2023-02-29 00:00:00",
]


def write_edge_case_landing(folder, seed=7):
    rng = random.Random(seed)
    for source in SOURCES:
        load_dates = FULL_LOAD_DATES if source.full_copies else INCREMENTAL_LOAD_DATES
        rows = generate_edge_case_loads(rng, source.columns, source.keys, load_dates)
        _write_raw_table(
            folder, source.name, {**source.columns, **METADATA_COLUMNS}, rows
        )

    evolved_columns = {
        **CUSTOMER.columns,
        "loyalty_tier": "string",
        "credit_cents": "bigint",
    }
    rows = generate_edge_case_loads(
        rng, evolved_columns, CUSTOMER.keys, [date(2025, 1, 2)]
    )
    _write_raw_table(
        folder, "customer_batch", {**evolved_columns, **METADATA_COLUMNS}, rows
    )

    metadata = {"ingest_date": FULL_LOAD_DATES[-1]}
    raw_rows = [
        {
            name: rng.choice([None, "", " ", *values])
            for name, values in RAW_EXPORT_VALUES.items()
        }
        for _ in range(120)
    ]
    types = {
        "record_id": "bigint",
        **dict.fromkeys(RAW_EXPORT_VALUES, "string"),
        "ingest_date": "date",
    }
    _write_raw_table(
        folder,
        "order_text",
        types,
        [{"record_id": n, **row, **metadata} for n, row in enumerate(raw_rows)],
    )

    lines = [
        {"file_name": "a.csv", "line_no": n, "line_text": text, **metadata}
        for n, text in enumerate(CSV_LINES, 1)
    ]
    types = {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "ingest_date": "date",
    }
    _write_raw_table(folder, "line_csv", types, lines)


def generate_edge_case_loads(rng, columns, keys, load_dates):
    """Return rows in random order. Per the source contract, rows sharing a key, timestamp and load are identical."""

    def random_value(name):
        return (
            None if rng.random() < 0.12 else rng.choice(VALUES_BY_TYPE[columns[name]])
        )

    records_by_key = {}
    for i in range(60):
        record = {name: random_value(name) for name in columns}
        if keys == ("sales_order_detail_id",) and i % 3:
            record[keys[0]] = 3_000_000_000 + i
        records_by_key[tuple(record[key] for key in keys)] = record

    rows = []
    for record in rng.sample(list(records_by_key.values()), len(records_by_key) - 2):
        for load_date in load_dates:
            for timestamp in rng.sample(TIMESTAMPS, rng.choice([0, 1, 1, 1, 2])):
                if rng.random() < 0.4:
                    changed_column = rng.choice(
                        [name for name in columns if name not in keys]
                    )
                    record = {**record, changed_column: random_value(changed_column)}
                row = {
                    **record,
                    "row_guid": str(rng.randrange(2)),
                    "modified_date": timestamp,
                    "ingest_date": load_date,
                }
                rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _write_raw_table(folder, name, types, rows):
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in types.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"raw_{name}.parquet")
