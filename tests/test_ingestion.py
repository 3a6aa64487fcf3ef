from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from lakelayers.jobs import ingest, intake
from lakelayers.operators.frames import literal_frame
from lakelayers.plans.source_tables import (
    CUSTOMER,
    CUSTOMER_ADDRESS,
    ORDER_LINE,
    Source,
)
from lakelayers.sources.landing import Landing, land
from tests.support import to_multiset, make_landing_df

LOAD_TIME = datetime(2025, 1, 1, 2)
CSV_SCHEMA = "id int, price decimal(6,2), note string"


def test_incremental_ingestion_matches_full_ingestion(spark, warehouse, odd_landing):
    landing = Landing(spark, odd_landing)
    for visible_landing in (landing.before(date(2024, 11, 20)), landing, landing):
        incremental_df = ingest.ingest_table(
            visible_landing, warehouse, ORDER_LINE, LOAD_TIME, new_loads_only=True
        )
    assert to_multiset(incremental_df) == to_multiset(
        ingest.ingest_table(landing, warehouse, ORDER_LINE, LOAD_TIME)
    )


def test_remerging_a_load_creates_no_duplicates(spark, warehouse):
    def make_load(day, quantity):
        line = {"order_qty": quantity, "ingest_date": date(2024, 1, day)}
        return make_landing_df(
            spark, ORDER_LINE, [line, {**line, "sales_order_detail_id": 1}]
        )

    for batch_df in (make_load(1, 10), make_load(2, 20), make_load(2, 21)):
        merged_df = ingest.merge_loads(warehouse, ORDER_LINE, batch_df)
    assert to_multiset(merged_df, "sales_order_detail_id", "order_qty") == Counter(
        [(None, 10), (None, 21), (1, 21)]
    )


def test_rejects_source_without_key(spark, warehouse, odd_landing):
    with pytest.raises(ValueError, match="has no key"):
        ingest.ingest_table(
            Landing(spark, odd_landing),
            warehouse,
            Source("customer", (), CUSTOMER.columns),
        )


def test_ingestion_fails_fast_and_rerun_loads_remaining_tables(
    spark, warehouse, tmp_path
):
    landing = Landing(spark, str(tmp_path / "landing"))
    sources = [
        Source(name, ("id",), {"id": "bigint"}) for name in ("first", "second", "third")
    ]

    def write_load(source):
        land(
            make_landing_df(spark, source, [{"id": 1}, {}]),
            landing.path(source.name),
            LOAD_TIME.date(),
        )

    write_load(sources[0])
    write_load(sources[2])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.ingest_tables(landing, warehouse, sources, LOAD_TIME)
    assert warehouse.stored_tables() == [("bronze", "first")]

    write_load(sources[1])
    assert to_multiset(
        ingest.ingest_tables(landing, warehouse, sources, LOAD_TIME)
    ) == Counter((s.name, 2) for s in sources)


def test_schema_evolution_adds_column_to_table_but_not_view(spark, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    source = CUSTOMER_ADDRESS
    initial_df = make_landing_df(spark, source, [{"customer_id": 1, "address_id": 1}])
    evolved_source = Source(
        source.name, source.keys, {**source.columns, "floor": "int"}
    )
    evolved_df = make_landing_df(
        spark, evolved_source, [{"customer_id": 1, "address_id": 2, "floor": 3}]
    )
    for day, batch_df in enumerate([initial_df, evolved_df], 1):
        land(batch_df, landing.path(source.name), date(2024, 1, day))
        bronze_df = ingest.ingest_table(
            landing, warehouse, source, LOAD_TIME, new_loads_only=True
        )
    assert to_multiset(bronze_df, "address_id", "floor") == Counter([(1, None), (2, 3)])

    ingest.publish_views(warehouse, [source], LOAD_TIME)
    assert spark.table("bronze_customeraddress").columns == [
        *source.columns,
        "row_guid",
        "modified_date",
        "_loaded_at",
    ]


def test_csv_ingestion_casts_valid_rows_and_quarantines_malformed_rows(
    warehouse, tmp_path
):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        "x,1,not a number",
        "1,1.005,too fine",
        '1,1,stray " quote',
        "1,1",
        "1,1,a,b",
        " ",
        "#,,",
        '\\,"\\"',
    ]
    long_note = 'say "hi", ' * 2000
    valid_lines = ['1,2.5,"{}"'.format(long_note.replace('"', '""')), ",, é ", ",, é "]
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "a b+c.csv").write_text(
        "\r\n".join(["id,price,note", *valid_lines, "", *malformed_lines]),
        encoding="utf-8",
    )
    (csv_dir / "again.csv").write_text("id,price,note\nid,price,note\n")

    intake.ingest_csv_folder(warehouse, "notes", str(csv_dir), CSV_SCHEMA)
    typed_rows = [
        (1, Decimal("2.5"), long_note),
        (None, None, " é "),
        (None, None, " é "),
    ]
    assert to_multiset(warehouse.table("bronze", "notes").read()) == Counter(
        ("a b+c.csv", *row) for row in typed_rows
    )
    rejected_rows = [
        ("again.csv", "id,price,note"),
        *(("a b+c.csv", line) for line in malformed_lines),
    ]
    assert to_multiset(warehouse.table("quarantine", "notes").read()) == Counter(
        rejected_rows
    )


def test_rejected_records_keep_their_original_text(spark, warehouse):
    raw_df = literal_frame(
        spark,
        [(1, " 7 ", " "), (2, " 8", "soon"), (3, "x", "y")],
        "n int, id string, day string",
    )
    intake.ingest_untyped(warehouse, "export", raw_df, "id int, day date", keep=["n"])
    assert to_multiset(warehouse.table("bronze", "export").read()) == Counter(
        [(1, 7, None)]
    )
    rejected_rows = [(2, " 8", "soon", "day"), (3, "x", "y", "id,day")]
    assert to_multiset(warehouse.table("quarantine", "export").read()) == Counter(
        rejected_rows
    )
