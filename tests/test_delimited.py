"""Tests for the TSV and CSV readers. The malformed lines are synthetic test data."""

import csv
from dataclasses import replace
from itertools import product

import pytest

from martwright.functions.text import MISSING
from martwright.sources.delimited import (
    CSV,
    QUOTED_TSV,
    SINGLE_LINE_CSV,
    TSV,
    read_with_schema,
    read_with_inferred_schema,
    read_with_line_numbers,
)
from tests.support.awkward import TEXTS
from tests.support.compare import assert_rows
from tests.support.plans import largest_task_share
from tests.support.sessions import configured

SCHEMA = "n bigint, a string, b string"


@pytest.fixture
def file_of(tmp_path):
    def write_file(content: str) -> str:
        (tmp_path / "input").write_bytes(content.encode())
        return str(tmp_path / "input")

    return write_file


def test_unquoted_files_preserve_quotes_null_markers_and_spaces(spark, file_of):
    path = file_of('x\ty\tz\n1\t"x y\t\\N\n2\t pad \t\n2\t pad \t\n\t"both"\tback\\\n')
    expected = [(1, '"x y', MISSING), (2, " pad ", None), (2, " pad ", None)]
    assert_rows(
        read_with_schema(spark, path, TSV, SCHEMA),
        [*expected, (None, '"both"', "back\\")],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unquoted_files_preserve_control_characters(spark, file_of, line_end):
    rows = [
        (1, "\0a", "\0"),
        (2, "a\0\0b", "\x1a\N{LINE SEPARATOR}"),
        (3, "last", None),
    ]
    lines = ["x\ty\tz", *(f"{n}\t{a}\t{b or ''}" for n, a, b in rows), ""]
    assert_rows(
        read_with_schema(spark, file_of(line_end.join(lines)), TSV, SCHEMA), rows
    )


@pytest.mark.parametrize("dialect", [TSV, QUOTED_TSV], ids=["tsv", "quoted"])
def test_rows_with_only_blank_fields_are_preserved(spark, file_of, dialect):
    path = file_of("n\ta\tb\n\t \t\n1\tx\ty\n\t\t\n\n\t\t\0\r\n")
    expected = [
        (None, " ", None),
        (1, "x", "y"),
        (None, None, None),
        (None, None, "\0"),
    ]
    assert_rows(read_with_schema(spark, path, dialect, SCHEMA), expected)
    assert_rows(read_with_inferred_schema(spark, path, dialect), expected)


def test_quoted_tsv_unescapes_doubled_quotes(spark, file_of):
    path = file_of('x\ty\tz\n1\t"a\t""b"""\t\\N\n')
    assert_rows(
        read_with_schema(spark, path, QUOTED_TSV, SCHEMA), [(1, 'a\t"b"', MISSING)]
    )


def test_configured_null_marker_is_read_as_null(spark, file_of):
    path = file_of("x\ty\tz\n\\N\t\\N\t\n1\tN\t\\N\n")
    df = read_with_schema(spark, path, replace(TSV, null_mark=MISSING), SCHEMA)
    assert_rows(df, [(None, None, None), (1, "N", None)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"], ids=["lf", "crlf", "cr"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_NONNUMERIC, csv.QUOTE_MINIMAL])
def test_stdlib_csv_output_round_trips(spark, tmp_path, line_end, quoting):
    rows = [(n, text, TEXTS[-1 - n]) for n, text in enumerate(TEXTS)]
    rows += [(-1, "one\r\ntwo", "three\r"), (-2, "\r\n", "four\nfive\r\n")]
    with open(tmp_path / "input", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=quoting, lineterminator=line_end)
        writer.writerows([("b", "a", "n"), *rows])
    df = read_with_schema(spark, str(tmp_path / "input"), CSV, SCHEMA)
    assert_rows(df, [(n, a or None, b or None) for n, a, b in rows])


@pytest.mark.parametrize(
    "dialect, more",
    [(TSV, ","), (QUOTED_TSV, "\t"), (CSV, ",\r\n")],
    ids=["tsv", "quoted", "csv"],
)
def test_special_character_combinations_round_trip(spark, file_of, dialect, more):
    def format_field(value: str) -> str:
        return '"' + value.replace('"', '""') + '"' if dialect.quoted else value

    values = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product('a "\\\0' + more, repeat=n)
    ]
    lines = [
        dialect.separator.join(["1", format_field(value), format_field(value)])
        for value in ["h", *values]
    ]
    df = read_with_schema(spark, file_of("\n".join(lines)), dialect, SCHEMA)
    assert_rows(df, [(1, value, value) for value in values])


def test_large_single_line_csv_is_split_across_tasks_and_numbered_in_order(
    spark, tmp_path
):
    for name, numbers in {"part-0": range(1, 4), "part-1": range(4, 5001)}.items():
        (tmp_path / name).write_text(
            "n,a,b\n" + "".join(f'{n},"x,y",\n' for n in numbers)
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_with_schema(spark, str(tmp_path), SINGLE_LINE_CSV, SCHEMA)
        assert largest_task_share(df) < 0.2
        expected = [(n, n, "x,y", None) for n in range(1, 5001)]
        assert_rows(
            read_with_line_numbers(spark, str(tmp_path), SINGLE_LINE_CSV, SCHEMA),
            expected,
        )


def test_line_endings_are_detected_per_file(spark, tmp_path):
    for number, line_end in enumerate(["\r\n", "\n", "\r"], start=1):
        (tmp_path / f"part {number}").write_bytes(
            f'n,a,b{line_end}{number},"x\r\ny",z{line_end}'.encode()
        )
    expected = [(number, number, "x\r\ny", "z") for number in (1, 2, 3)]
    assert_rows(read_with_line_numbers(spark, str(tmp_path), CSV, SCHEMA), expected)


def test_only_the_first_line_of_each_file_is_a_header(spark, tmp_path):
    for part in ("one", "two"):
        (tmp_path / part).write_text(f"a\tb\n{part}\t1\na\tb\n")
    expected = [("one", "1"), ("two", "1"), ("a", "b"), ("a", "b")]
    assert_rows(read_with_inferred_schema(spark, str(tmp_path), TSV), expected)


@pytest.mark.parametrize("line", ["one\ta\tb", "1\ta", "1\ta\tb\tc", "\t "])
def test_malformed_record_fails_the_load(spark, file_of, line):
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_with_schema(spark, file_of(f"x\ty\tz\n{line}\n"), TSV, SCHEMA).collect()


def test_schema_is_inferred_from_all_values(spark, file_of):
    columns = {
        "whole": (["1", "-2", ""], "bigint"),
        "mixed": (["1", "2.5", "1e3"], "double"),
        "huge": (["1", "9" * 20, "3"], "double"),
        "suffixed": (["1", "2", "3d"], "string"),
        "padded": (["1", " 2", "3"], "string"),
        "marked": (["1", MISSING, "3"], "string"),
        "flags": (["true", "false", "true"], "string"),
        "days": (["2020-01-01", "2020-01-02", ""], "string"),
        "blank": (["", "", ""], "string"),
    }
    lines = [columns, *zip(*(values for values, _ in columns.values()))]
    path = file_of("".join(",".join(line) + "\n" for line in lines))
    expected = [(name, data_type) for name, (_, data_type) in columns.items()]
    assert read_with_inferred_schema(spark, path, CSV).dtypes == expected


def test_value_in_last_row_widens_inferred_type(spark, file_of):
    path = file_of("a,b,c,d\n" + "1,1,,x\n" * 5000 + "1.5,late,7,x\n")
    types = [
        data_type for _, data_type in read_with_inferred_schema(spark, path, CSV).dtypes
    ]
    assert types == ["double", "string", "bigint", "string"]


def test_column_names_are_sanitized(spark, file_of):
    path = file_of("Height(in cm),a.b,Année\n1,2,3\n")
    assert read_with_inferred_schema(spark, path, CSV).columns == [
        "Height_in_cm_",
        "a_b",
        "Ann_e",
    ]


def test_colliding_column_names_are_rejected(spark, file_of):
    with pytest.raises(ValueError, match="distinct column names"):
        read_with_inferred_schema(spark, file_of("a b,A-B\n1,2\n"), CSV)
