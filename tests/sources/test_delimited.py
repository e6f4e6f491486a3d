"""Tests for delimited file I/O. The garbled strings and malformed records are synthetic test data."""

import csv
import io
from dataclasses import replace
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, isnotnull, lit, spark_partition_id

from tallyworks.sources import records as record_reader
from tallyworks.sources.delimited import (
    CSV,
    TSV,
    UNSPLIT_RECORD,
    TableFiles,
    read_delimited,
    read_tables_with_lineage,
    read_with_lineage,
    read_written,
    write_delimited,
)
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_sorted_rows,
    session_with,
    write_files,
)

SPECIAL_CHARS = ['"', ",", "\t", "\n", "\r", "\\", " ", "#", "\0", "x"]
SPECIAL_CHAR_COMBINATIONS = [
    "".join(characters)
    for length in (1, 2, 3)
    for characters in product(SPECIAL_CHARS, repeat=length)
]
TEXTS = [None, *EDGE_CASE_TEXTS, *SPECIAL_CHAR_COMBINATIONS, "\\N", "long " * 30_000]


@pytest.mark.parametrize("layout", [CSV, TSV], ids=["csv", "tsv"])
@pytest.mark.parametrize("line_breaks", [True, False])
def test_round_trip_preserves_all_strings(spark, tmp_path, layout, line_breaks):
    texts = [text for text in TEXTS if line_breaks or "\n" not in (text or "")]
    records = [
        record
        for text in texts
        for record in ((text, None), (None, text), (text, text))
    ]
    input_df = make_df(spark, "a string, b string", [*records, ("a", "b")])
    write_delimited(input_df, f"{tmp_path}/table", layout)
    result_df = read_delimited(spark, f"{tmp_path}/table", ["a", "b"], layout)
    assert collect_sorted_rows(result_df) == [
        (*row, None) for row in collect_sorted_rows(input_df)
    ]
    assert collect_sorted_rows(
        read_written(spark, f"{tmp_path}/table", ["a", "b"], layout)
    ) == collect_sorted_rows(input_df)


def session_with_split_size(spark, split_bytes):
    """Return a session that splits files every ``split_bytes`` bytes and limits Arrow batches to three lines."""
    settings = {
        "files.maxPartitionBytes": split_bytes,
        "files.maxPartitionNum": 8,
        "execution.arrow.maxRecordsPerBatch": 3,
    }
    return session_with(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )


def read_ordered_records(session, folder, num_columns, layout):
    """Return records by file name, ordered by file split and then by read order within each split."""
    df = read_with_lineage(
        session, folder, [f"field{i}" for i in range(num_columns)], layout, lit(True)
    )
    records_by_file = {}
    for row in sorted(df.collect(), key=lambda row: row.stretch):
        records_by_file.setdefault(row.file.rpartition("/")[2], []).append(
            list(row[:num_columns])
        )
    return records_by_file


@pytest.mark.parametrize(
    ("layout", "range_bytes"), [(CSV, 7), (TSV, 2), (TSV, 61), (CSV, 10**6)]
)
def test_random_text_matches_python_csv_reader_for_any_split_size(
    spark, tmp_path, layout, range_bytes
):
    rng, files, expected = Random(range_bytes), {}, {}
    for name in map(str, range(12)):
        tokens = [
            '"',
            '""',
            "\n",
            "\n",
            "\r\n",
            "\r",
            "a",
            "é😀",
            " ",
            layout.separator,
            layout.separator + '"',
        ]
        weights = [rng.random() ** 2 for _ in tokens]
        files[name] = (
            "head"
            + "".join(rng.choices(tokens, weights, k=150))
            + 'end"'
            + rng.choice(["", "\n"])
        )
        lines = io.StringIO(files[name], newline="")
        records = csv.reader(
            lines, delimiter=layout.separator, quoting=csv.QUOTE_NOTNULL
        )
        if padded := [(record + [None] * 12)[:12] for record in records if record][
            layout.header :
        ]:
            expected[name] = padded
    assert (
        read_ordered_records(
            session_with_split_size(spark, range_bytes),
            write_files(tmp_path, files),
            12,
            layout,
        )
        == expected
    )


@pytest.mark.parametrize("layout", [CSV, TSV], ids=["csv", "tsv"])
def test_plain_lines_parse_identically_with_and_without_multiline_record(
    spark, tmp_path, layout
):
    rng = Random(0)
    syntax = record_reader.DelimitedSyntax(layout.separator)
    tokens = [
        *SPECIAL_CHARS[5:],
        '"',
        '"',
        "é",
        "\ufeff",
        layout.separator,
        layout.separator,
    ]
    lines_df = make_df(
        spark,
        "line string",
        [("".join(rng.choices(tokens, k=rng.randint(1, 7))),) for _ in range(9_000)],
    )
    text = "".join(
        f"{line}\r\n"
        for (line,) in [
            ("head",),
            *lines_df.filter(syntax.is_plain(col("line"))).collect(),
        ]
    )
    plain_df, multiline_df = (
        read_with_lineage(
            spark,
            write_files(tmp_path / name, {"t": text + suffix}),
            ["a", "b"],
            layout,
            lit(True),
        )
        for name, suffix in (("plain", ""), ("other", '"one\nmore"'))
    )
    assert "Arrow" not in physical_plan(plain_df) and "Arrow" in physical_plan(
        multiline_df
    )
    assert plain_df.drop("file").collect() == multiline_df.drop("file").collect()[:-1]


def test_file_with_multiline_records_is_read_in_parallel(spark, tmp_path):
    records = [
        [str(i), f'line\n"{i}",\n' * (i % 7 == 0) + "end"] for i in range(20_000)
    ]
    records[9_000][1] = "looks,like\nrecords,too\n" * 5_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a\nb", "c"], *records])
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "16k"})
    folder = write_files(tmp_path, {"t": buffer.getvalue()})
    assert read_ordered_records(session, folder, 2, CSV) == {"t": records}
    partition_counts_df = (
        read_delimited(session, folder, ["a", "b"], CSV)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < len(records) / 10


def test_reports_unclosed_quote(spark, tmp_path, monkeypatch):
    folder = write_files(tmp_path, {"t": '1\t2\n3\t"open\n' + "5\t6\n" * 50})
    df = read_delimited(session_with_split_size(spark, 16), folder, ["a", "b"], TSV)
    assert collect_sorted_rows(df, "a", isnotnull(UNSPLIT_RECORD)) == [
        ("1", False),
        ("3", True),
    ]
    monkeypatch.setattr(record_reader, "MAX_FIELD_BYTES", 100)
    with pytest.raises(ValueError, match="not closed in time"):
        read_delimited(session_with_split_size(spark, 16), folder, ["a", "b"], TSV)


@pytest.mark.parametrize("separator", ["|", "\\", "::"])
def test_supports_custom_separators(spark, tmp_path, separator):
    folder = write_files(tmp_path, {"t": 'a:b,c\n"d,\n",\n'.replace(",", separator)})
    df = read_delimited(spark, folder, ["a", "b"], replace(TSV, separator=separator))
    assert collect_sorted_rows(df) == [
        ("a:b", "c", None),
        (f"d{separator}\n", None, None),
    ]


def test_flags_records_with_wrong_field_count(spark, tmp_path):
    write_files(tmp_path, {"t.tsv": "1\t2\n3\n4\t5\t6\n"})
    rows = read_delimited(spark, f"{tmp_path}/t.tsv", ["a", "b"], TSV).collect()
    assert {row.a: row[UNSPLIT_RECORD] for row in rows} == {
        "1": None,
        "3": "3",
        "4": "4\t5\t6",
    }


@pytest.mark.parametrize("layout", [CSV, TSV], ids=["csv", "tsv"])
def test_supports_per_file_line_endings_and_arbitrary_headers(spark, tmp_path, layout):
    files, expected = {}, []
    for i, (line_ending, text) in enumerate(
        [*product(["\n", "\r\n"], ["x", "x\ny", "x\r\ny"]), ("\r", "x")]
    ):
        records = ['First,"Second"'] * layout.header + [f'{i},"{text}"', '8,""', "9,"]
        files[f"{i}.txt"] = "".join(
            record.replace(",", layout.separator) + line_ending for record in records
        )
        expected += [(str(i), text), ("8", ""), ("9", None)]
    df = read_delimited(spark, write_files(tmp_path, files), ["a", "b"], layout)
    assert_same_rows(df.select("a", "b").collect(), expected)


@pytest.mark.parametrize("layout", [CSV, TSV], ids=["csv", "tsv"])
def test_parallel_read_preserves_all_null_records(spark, tmp_path, layout):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "4096"})
    text = "a,b\n" * layout.header + ',\n , \n"say ""hi""",12" pizza\n' * 2_000
    folder = write_files(tmp_path, {"t": text.replace(",", layout.separator)})
    df = read_delimited(session, folder, ["a", "b"], layout)
    assert df.select(spark_partition_id()).distinct().count() > 10
    counts = collect_sorted_rows(df.groupBy("a", "b").count())
    assert counts == [
        (" ", " ", 2_000),
        ('say "hi"', '12" pizza', 2_000),
        (None, None, 2_000),
    ]


def test_preserves_all_null_record_after_header(spark, tmp_path):
    df = read_delimited(
        spark,
        write_files(tmp_path, {"t": "a\tb\n\t\n"}),
        ["a", "b"],
        replace(TSV, header=True),
    )
    assert collect_sorted_rows(df) == [(None, None, None)]


def test_handles_bom_stray_quote_and_missing_trailing_newline(spark, tmp_path):
    write_files(tmp_path, {"t.tsv": '\ufeff1\t12" pizza\n2\t'})
    assert collect_sorted_rows(
        read_delimited(spark, f"{tmp_path}/t.tsv", ["a", "b"], TSV)
    ) == [
        ("1", '12" pizza', None),
        ("2", None, None),
    ]


def test_locates_table_file_or_folder_by_configured_name(spark, tmp_path):
    folder = write_files(
        tmp_path, {"one.csv": "", "many/part-0.csv": "", "Other.csv": ""}
    )
    layout = replace(CSV, names={"renamed": "Other"})
    paths = [
        layout.locate(spark, folder, table)
        for table in ("one", "many", "renamed", "absent")
    ]
    assert paths == [f"{folder}/one.csv", f"{folder}/many", f"{folder}/Other.csv", None]


def test_shared_scan_keeps_records_and_readers_separate_per_table(spark, tmp_path):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "128"})
    plain_values = [str(i) for i in range(90)]
    multiline_values = [f"{i}\nlines\n" for i in range(30)]
    files = {
        "plain": "\n".join(plain_values),
        "broken": "".join(f'"{text}"\n' for text in multiline_values),
        "empty": "",
    }
    folder = write_files(tmp_path, files)
    names = ["broken", "plain", "empty", "broken"]
    dfs = read_tables_with_lineage(
        session,
        [TableFiles(f"{folder}/{name}", ["a"], lit(True)) for name in names],
        TSV,
    )
    for df, expected in zip(
        dfs, [multiline_values, plain_values, [], multiline_values], strict=True
    ):
        assert collect_sorted_rows(df, "a") == sorted((text,) for text in expected)
    assert ["MapInArrow" in physical_plan(df) for df in dfs] == [
        True,
        False,
        False,
        True,
    ]
