from datetime import date

import pyarrow.parquet as pq
import pytest

from lakelayers.session import temporary_settings
from lakelayers.sources.landing import land


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_and_loads_use_zstd_unless_session_overrides_codec(
    spark, warehouse, tmp_path, chosen, codec
):
    df = spark.range(10)
    with temporary_settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        warehouse.keyed_table("bronze", "numbers", ["id"]).replace(df).merge(
            df, lambda existing_df: df
        )
        land(df, str(tmp_path / "landing"), date(2024, 1, 1))
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}
