"""Readers for UTF-8 TSV and CSV files with a header row.

Values are read verbatim: whitespace is not trimmed, backslashes are literal, and only empty fields
are null. A record that does not match the schema fails the load instead of being parsed as nulls.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    instr,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from martwright.operators.sorting import with_file_position


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting rules for a file.

    With ``multiline``, quoted fields may contain line breaks. Spark then reads each file in a
    single task, so such data should be split across many files. Fields equal to ``null_mark`` are
    read as null. Empty fields are always null.
    """

    separator: str
    quoted: bool
    multiline: bool = False
    null_mark: str = ""

    def options(self) -> dict[str, str | bool]:
        """Return the Spark CSV options for this dialect. Quotes are escaped by doubling."""
        # Spark treats an unset quote or escape as NUL, which may appear in the data, so always set
        # all three options. Unquoted files use CR, which cannot occur inside a line.
        quote = '"' if self.quoted else "\r"
        return {
            "header": True,
            "sep": self.separator,
            "quote": quote,
            "escape": quote,
            "charToEscapeQuoteEscaping": quote,
            "multiLine": self.multiline,
            "nullValue": self.null_mark,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "mode": "FAILFAST",
        }


TSV = Dialect("\t", quoted=False)
QUOTED_TSV = Dialect("\t", quoted=True)
CSV = Dialect(",", quoted=True, multiline=True)
SINGLE_LINE_CSV = Dialect(",", quoted=True)

# Inferred types, ordered from narrowest to widest.
_TYPES = ("bigint", "double", "string")
_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One non-numeric value makes a column a string. Most string columns have one within this many rows.
_SAMPLE_ROWS = 100


def read_with_schema(
    spark: SparkSession, path: str, dialect: Dialect, schema: str
) -> DataFrame:
    """Read delimited files, mapping fields to ``schema`` by position and ignoring header names."""
    return _read(spark, path, dialect, schema)


def read_with_line_numbers(
    spark: SparkSession, path: str, dialect: Dialect, schema: str
) -> DataFrame:
    """Read like :func:`read_with_schema` and prepend a ``line_no`` column.

    ``line_no`` increases by file name, then by position within each file.
    """
    scans = _build_scans(spark, path, dialect, schema)
    if _may_have_blank_rows(scans[0], dialect):
        raise ValueError("Lines that may be all white space cannot be numbered")
    return with_file_position(scans, "line_no")


def read_with_inferred_schema(
    spark: SparkSession, path: str, dialect: Dialect
) -> DataFrame:
    """Read delimited files, taking column names from the header and inferring types in a full scan.

    A column is a bigint if all its values are integers, a double if all are numeric, and a string
    otherwise. Spark's own schema inference is not used because it parses ``1d`` as a number and
    infers non-string types for values such as ``true`` or ``2020-01``.
    """
    raw_df = _read(spark, path, dialect)
    names = [header_to_identifier(header) for header in raw_df.columns]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"The headers of {path} do not give distinct column names: {names}"
        )
    raw_df = raw_df.toDF(*names)
    types = _infer_types(raw_df)
    return raw_df.select([col(name).cast(types.get(name, "string")) for name in names])


def header_to_identifier(header: str) -> str:
    """Replace every character other than an ASCII letter or digit with an underscore."""
    return re.sub(r"[^A-Za-z0-9]", "_", header)


def _read(
    spark: SparkSession, path: str, dialect: Dialect, schema: str | None = None
) -> DataFrame:
    df = reduce(
        lambda acc, scan: acc.union(scan), _build_scans(spark, path, dialect, schema)
    )
    if _may_have_blank_rows(df, dialect):
        return df.union(_blank_rows(spark.read.text(path), dialect, df.schema))
    return df


def _build_scans(
    spark: SparkSession, path: str, dialect: Dialect, schema: str | None
) -> list[DataFrame]:
    """Build a single scan, or one scan per line ending for multiline dialects.

    Without an explicit ``lineSep``, the parser normalizes line endings inside quoted fields to LF.
    """
    files_by_ending = (
        _group_files_by_line_ending(spark, path) if dialect.multiline else {}
    )
    if len(files_by_ending) <= 1:
        files_by_ending = {next(iter(files_by_ending), None): path}
    return [
        spark.read.options(**dialect.options()).csv(paths, schema, lineSep=line_ending)
        for line_ending, paths in files_by_ending.items()
    ]


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by their header's line ending. Collects one row per file to the driver."""
    lines = spark.read.text(path, lineSep="\n").filter("_metadata.file_block_start = 0")
    cr_position = instr("value", "\r")
    line_ending = when(cr_position == 0, "\n").when(
        cr_position == length("value"), "\r\n"
    )
    line_ending = line_ending.otherwise("\r")
    line_id = monotonically_increasing_id()
    endings = lines.select("_metadata.file_path", line_ending, line_id)
    headers = (
        endings.toDF("file", "end", "line").groupBy("file").agg(min_by("end", "line"))
    )
    files_by_ending = defaultdict(list)
    for file_uri, ending in headers.collect():
        files_by_ending[ending].append(unquote(file_uri))
    return files_by_ending


def _may_have_blank_rows(df: DataFrame, dialect: Dialect) -> bool:
    return dialect.separator.isspace() or len(df.columns) == 1


def _blank_rows(lines: DataFrame, dialect: Dialect, schema: StructType) -> DataFrame:
    """Parse the rows containing only separators and whitespace, which Spark's CSV reader skips.

    An empty line counts as a row only in a single-column file.
    """
    blank_lines = lines.filter(col("value").rlike(r"\A[\x00-\x20]*\z"))
    if len(schema) > 1:
        blank_lines = blank_lines.filter(col("value") != "")
    fields = split("value", re.escape(dialect.separator), -1)
    error = raise_error(
        f"[MALFORMED_RECORD] A blank line does not have {len(schema)} fields"
    )
    fields = when(size(fields) == len(schema), fields).otherwise(error)
    values = (nullif(fields[index], lit("")) for index in range(len(schema)))
    return blank_lines.select(
        [value.cast(field.dataType) for value, field in zip(values, schema)]
    )


def _infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer types for candidate numeric columns from all values. Omitted columns are strings."""
    ranks = raw_df.select(
        [_type_rank(col(name)).alias(name) for name in raw_df.columns]
    )
    sample = ranks.take(_SAMPLE_ROWS)
    string_rank = _TYPES.index("string")
    candidates = [
        name
        for name in raw_df.columns
        if all(row[name] != string_rank for row in sample)
    ]
    if not candidates:
        return {}
    max_ranks = ranks.agg(*map(F.max, candidates)).first()
    return {
        name: _TYPES[rank]
        for name, rank in zip(candidates, max_ranks)
        if rank is not None
    }


def _type_rank(value: Column) -> Column:
    fits_bigint = value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull()
    return (
        when(~value.rlike(_NUMBER), _TYPES.index("string"))
        .when(fits_bigint, _TYPES.index("bigint"))
        .when(value.isNotNull(), _TYPES.index("double"))
    )
