import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from lakelayers.llm.queries import TOKENIZER_FILE, stored_token_ids
from lakelayers.llm.token_files import OrcLayout, read_token_files, write_token_files
from lakelayers.llm.tokenizing import ByteLevelEncoder, encoder_for
from lakelayers.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import nulls_first


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("slot_bits", [1, 8, 20])
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_file, slot_bits):
    parts = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        " ",
        "　",
        " ",
        "\x00",
        "'s",
        "'",
    ]
    parts += [
        "ll",
        "the",
        "É",
        "ß",
        "日本",
        "🙂",
        "12",
        ".",
        "!?",
        "<|endoftext|>",
        "<|end",
        "́",
        "’",
    ]
    rng = random.Random(0)
    encoder = ByteLevelEncoder(tokenizer_file.read_text(), slot_bits)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(6_000)]
    actual = [
        ids
        for start in range(0, len(texts), 500)
        for ids in encode_texts(encoder, texts[start : start + 500])
    ]
    assert actual == reference_token_ids(tokenizer_file, texts)
    assert encode_texts(encoder, ["", ""]) == [[], []]


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_file):
    word_bpe_file = tokenizer_file.with_name("word_bpe_49k.json")
    texts = ["Hello  World's", "", "é 🙂"]
    assert isinstance(encoder_for(tokenizer_file.read_text()), ByteLevelEncoder)
    assert encode_texts(
        encoder_for(word_bpe_file.read_text()), texts
    ) == reference_token_ids(word_bpe_file, texts)


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, tokenizer_file):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-5, "b"),
        (-5, "a"),
        (-5, "a"),
        (2**62, prose(0, 150_000)),
    ]
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows)),
        str(tmp_path),
        str(tokenizer_file),
        50_256,
    )

    rows.sort(
        key=lambda row: (nulls_first(row[0]), zlib.crc32((row[1] or "").encode()))
    )
    ids = [
        [*tokens, 50_256]
        for tokens in reference_token_ids(tokenizer_file, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(rows, offsets, ids)
    ]
    assert (
        list(map(tuple, read_token_files(spark, str(tmp_path)).sort("start").collect()))
        == expected
    )

    tables = [
        orc.read_table(path) for path in sorted((tmp_path / "documents").glob("*.orc"))
    ]
    assert pa.concat_tables(tables)["ids"].to_pylist() == ids


def test_empty_input_round_trips_and_overwrite_raises(spark, tmp_path, tokenizer_file):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), str(tokenizer_file), 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), str(tokenizer_file), 0
        )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, tokenizer_file
):
    df = make_documents_df(spark, [(2 * i, prose(i, 30)) for i in range(8_000)])
    layout = OrcLayout(stripe_bytes=64 << 10, compression="none")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(df, str(tmp_path), str(tokenizer_file), 0, layout)
    (path,) = (tmp_path / "documents").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert (
        orc_file.nstripes > 4
        and orc_file.row_index_stride == 1_000
        and orc_file.file_version == "0.12"
    )
    # ORC run-length encoding stores these token IDs in at most three bytes each.
    assert path.stat().st_size < 3 * sum(
        orc_file.read(["n_tokens"])["n_tokens"].to_pylist()
    )

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        assert (
            read_token_files(spark, str(tmp_path))
            .select(spark_partition_id())
            .distinct()
            .count()
            > 2
        )
    assert [
        row.doc_id for row in read_token_files(spark, str(tmp_path), [9_000]).collect()
    ] == [9_000]
    assert (
        0 < count_scanned_rows(read_token_files(spark, str(tmp_path), [9_000])) <= 1_000
    )
    # This odd-numbered ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(read_token_files(spark, str(tmp_path), [9_001])) == 0


def test_stored_token_ids_query_matches_reference_tokenizer(
    spark, sample, tokenizer_file
):
    rows = sorted(read_sample_table(sample, "documents"), key=lambda row: row["doc_id"])
    ids = [
        np.array([*tokens, 0], "<u4")
        for tokens in reference_token_ids(tokenizer_file, [row["text"] for row in rows])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row["doc_id"], start, len(tokens), zlib.crc32(tokens))
        for row, start, tokens in zip(rows, offsets, ids)
    ]
    assert sorted(map(tuple, stored_token_ids(spark, sample).collect())) == expected
