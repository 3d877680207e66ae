"""Tests for reading CSV exports. The malformed lines are synthetic."""

import csv
import gzip
import random
import re

import pytest

from tallyhouse.schemas import RAW_MCC, SRC_ORDER
from tallyhouse.sources import exports, ingest, readers
from tallyhouse.sources.exports import read_lines, write_export
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    capture_materialized_plans,
    table,
    write_lines,
)

HEADER = "code,description,notes,updated_by"
LINES = [
    '1,"x,y", z,NA\r',
    "",
    '2,"""q""",""',
    "3,,,\\",
    '4,"open,a,b',
    "5,a,b,c,d",
    HEADER,
]


def collect_in_source_order(df, *columns):
    return df.orderBy(SRC_ORDER).select(*(columns or RAW_MCC.data_columns)).collect()


@pytest.mark.parametrize(
    "parse, rows, rejected",
    [
        (
            readers.parse_strict,
            [("1", "x,y", " z", "NA"), ("3", None, None, "\\")],
            [1, 2, 4, 5],
        ),
        (
            readers.parse_delimited,
            [
                ("1", '"x', 'y"', " z,NA"),
                (None, None, None, None),
                ("2", '"""q"""', '""', None),
                ("3", None, None, "\\"),
                ("4", '"open', "a", "b"),
                ("5", "a", "b", "c,d"),
            ],
            [],
        ),
        (
            readers.parse_lenient,
            [("1", "x,y", "z", ""), ("2", '"q"', "", ""), ("3", "", "", "\\")],
            [4, 5],
        ),
    ],
    ids=["strict", "delimited", "lenient"],
)
def test_each_parser_loads_or_rejects_every_line(
    warehouse, tmp_path, parse, rows, rejected
):
    write_lines(tmp_path / "drop 1+%" / "mcc_data.csv", HEADER, *LINES)
    result = ingest.load_table(warehouse, f"{tmp_path}/drop*", RAW_MCC, parse)
    assert collect_in_source_order(result.rows) == [*rows, tuple(HEADER.split(","))]
    assert collect_in_source_order(result.rejected, "folder", "line") == [
        ("drop 1+%", LINES[i]) for i in rejected
    ]


def test_lenient_parser_maps_columns_by_each_file_header(warehouse, tmp_path):
    write_lines(
        tmp_path / "a/mcc_data.csv", '\ufeff"NOTES", Code ,other,code\r', " null,1,x,2"
    )
    write_lines(tmp_path / "b/mcc_data.csv", "description", "Toys")
    write_lines(tmp_path / "c/mcc_data.csv", '"code', "3")
    result = ingest.load_table(
        warehouse, f"{tmp_path}/?", RAW_MCC, readers.parse_lenient
    )
    assert collect_in_source_order(result.rows) == [
        ("1", None, "null", None),
        (None, "Toys", None, None),
    ]
    assert collect_in_source_order(result.rejected, "folder", "line") == [("c", "3")]


@pytest.fixture
def session(spark):
    """Return a Spark session that reads even small files in many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 13)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def load_and_collect(spark, export_dir):
    """Load the MCC export with defaults and return the report, loaded rows and rejected lines."""
    warehouse = Warehouse.at(spark)
    report_df = ingest.load_table_with_fallback(warehouse, str(export_dir), RAW_MCC)
    specs = (ingest.with_folder_column(RAW_MCC), ingest.rejected_lines_spec(RAW_MCC))
    return report_df, *map(warehouse.read, specs)


def test_preserves_source_order_across_splits_part_files_and_folders(session, tmp_path):
    lines = [str(number) for number in range(4000)]
    write_lines(tmp_path / "a/mcc_data.csv/part-9", *lines[:1000])
    write_lines(tmp_path / "a/mcc_data.csv/part-10", *lines[1000:2000])
    compressed = gzip.compress("\n".join(lines[2000:3000]).encode())
    (tmp_path / "a/mcc_data.csv/part-11.gz").write_bytes(compressed)
    write_lines(tmp_path / "b/mcc_data.csv", *lines[3000:])
    lines_df = read_lines(session, f"{tmp_path}/*", RAW_MCC)
    # Simulate executor loss: subsequent scans in this session use different input splits.
    session.conf.set("spark.sql.files.minPartitionNum", 4)
    expected = [(n + 1, line, line in ("0", "3000")) for n, line in enumerate(lines)]
    assert collect_in_source_order(lines_df, SRC_ORDER, "line", "is_header") == expected


def test_export_round_trips_arbitrary_text(scattered, tmp_path):
    rng = random.Random(4)
    tokens = (
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "\ufeff",
        "NA",
        "null",
        "x",
    )
    values = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(4))
        for _ in range(2000)
    ]
    raw_df = table(
        scattered, RAW_MCC, (dict(zip(RAW_MCC.data_columns, row)) for row in values)
    )
    write_export(raw_df, str(tmp_path), RAW_MCC)
    expected = [tuple(value or None for value in row) for row in values]
    assert collect_in_source_order(load_and_collect(scattered, tmp_path)[1]) == expected


def test_falls_back_from_strict_to_lenient_parsing_per_folder(warehouse, tmp_path):
    write_lines(tmp_path / "in/sound/mcc_data.csv", "any header", " 1,a,b,c")
    write_lines(tmp_path / "in/sound/users_data.csv", "id")
    write_lines(
        tmp_path / "in/torn/mcc_data.csv", HEADER, " 2,a,b,c", "", "3,cut", '4,"cut'
    )
    write_lines(tmp_path / "in/stray/notes.txt", "nothing to load")
    report_df = ingest.load_folders(warehouse, f"{tmp_path}/in/*")
    assert report_df.filter("status = 'missing' AND row_count = 0").count() == 9
    assert_same_rows(
        report_df.filter("status <> 'missing'").collect(),
        [
            ("sound", "mcc_data.csv", "loaded", 1, 0),
            ("sound", "users_data.csv", "loaded", 0, 0),
            ("torn", "mcc_data.csv", "fallback", 2, 1),
        ],
    )
    loaded_df = warehouse.read(ingest.with_folder_column(RAW_MCC))
    assert collect_in_source_order(loaded_df, "folder", "code") == [
        ("sound", " 1"),
        ("torn", "2"),
        ("torn", "3"),
    ]


def test_multiline_records_load_unchanged_across_splits(session, tmp_path):
    rng = random.Random(5)
    tokens = ('"', ",", "\n", "\n", "\r\n", " ", "NA", "x")
    values = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(4)]
        for _ in range(900)
    ]
    values[400][1] = "longer than\na split, " * 400
    with open(tmp_path / "mcc_data.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows([HEADER.split(","), *values])
    assert session.read.text(csv_file.name).rdd.getNumPartitions() > 10

    report_df, loaded_df, _ = load_and_collect(session, tmp_path)
    assert report_df.select("status", "row_count").collect() == [("loaded", 900)]
    expected = [
        (n, *(value or None for value in row)) for n, row in enumerate(values, start=2)
    ]
    assert collect_in_source_order(loaded_df, *RAW_MCC.columns) == expected


def test_falls_back_to_single_line_records_only_for_malformed_quoting(
    session, tmp_path
):
    multiline_record = ['1,"two', 'lines",,']
    write_lines(
        tmp_path / "odd/mcc_data.csv", HEADER, *multiline_record, '2,"open', "3"
    )
    write_lines(
        tmp_path / "paired/mcc_data.csv",
        HEADER,
        '4,"open',
        "5",
        '6,"open',
        *multiline_record,
    )
    write_lines(
        tmp_path / "surplus/mcc_data.csv",
        HEADER,
        *multiline_record,
        '7,"a',
        'b",,,',
        "8",
    )
    report_df, loaded_df, rejected_df = load_and_collect(session, f"{tmp_path}/*")
    assert_same_rows(
        report_df.drop("export").collect(),
        [
            ("odd", "fallback", 1, 3),
            ("paired", "fallback", 1, 4),
            ("surplus", "fallback", 2, 1),
        ],
    )
    expected = [("3", ""), ("5", ""), ("1", "two\nlines"), ("8", "")]
    assert collect_in_source_order(loaded_df, "code", "description") == expected
    assert collect_in_source_order(rejected_df, "line")[-1] == ('7,"a\nb",,,',)


def test_folders_with_same_name_load_separately(warehouse, tmp_path):
    for month in range(40):
        write_lines(
            tmp_path / f"in/{month}/drop/mcc_data.csv",
            HEADER,
            " 1,,," if month else " 2",
        )
    report_df = ingest.load_folders(warehouse, f"{tmp_path}/in/*/drop")
    actual_df = report_df.filter("file_name = 'mcc_data.csv'").select(
        "folder", "status", "row_count"
    )
    expected = [
        (f"{month}/drop", "loaded" if month else "fallback", 1) for month in range(40)
    ]
    assert_same_rows(actual_df.collect(), expected)
    assert collect_in_source_order(warehouse.read(RAW_MCC), "code") == [
        ("2",),
        *[(" 1",)] * 39,
    ]


def test_multiline_read_avoids_shuffling_every_line(spark, tmp_path, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, exports)
    records = ['1,"a\n\nb",c,"d\ne"', "2,a,b,c"]
    write_lines(tmp_path / "mcc_data.csv", HEADER, *records)
    lines_df = read_lines(spark, str(tmp_path), RAW_MCC, multiline=True)
    assert collect_in_source_order(lines_df, SRC_ORDER, "line") == list(
        enumerate([HEADER, *records], start=1)
    )
    assert plans and not any(
        re.search(r"Sort \[file#.*src_order#", plan) for plan in plans
    )


def test_export_uses_minimal_quoting_and_keeps_rows_matching_header(
    scattered, tmp_path
):
    columns = RAW_MCC.data_columns
    write_export(
        table(scattered, RAW_MCC, [dict(zip(columns, columns))] * 20),
        str(tmp_path),
        RAW_MCC,
    )
    part_files = sorted((tmp_path / "mcc_data.csv").glob("part-*"))
    assert (
        "".join(part.read_text() for part in part_files).splitlines()[1:]
        == [HEADER] * 20
    )
    assert (
        collect_in_source_order(load_and_collect(scattered, tmp_path)[1])
        == [tuple(columns)] * 20
    )


def test_gzip_export_round_trips(scattered, tmp_path):
    rows = [dict(code=str(number), notes="a\nb") for number in range(20)]
    write_export(table(scattered, RAW_MCC, rows), str(tmp_path), RAW_MCC, "gzip")
    assert {part.suffix for part in (tmp_path / "mcc_data.csv").glob("part-*")} == {
        ".gz"
    }
    actual = collect_in_source_order(
        load_and_collect(scattered, tmp_path)[1], "code", "notes"
    )
    assert [row.asDict() for row in actual] == rows
