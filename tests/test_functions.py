"""Edge-case tests for the text, date and key column expressions."""

import hashlib
import json
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col

from martwright.functions.dates import date_from_parts, day_ordinal, month_number
from martwright.functions.keys import hash_key, key_as_json, key_fingerprint, random_key
from martwright.functions.text import (
    MISSING,
    first_word,
    last_word,
    split_list,
    normalize_name,
    parse_integer,
    replace_missing,
    second_word,
)
from tests.support.compare import assert_rows
from tests.support.sessions import configured

TEXT_SCHEMA = "text string"


def texts(spark, cases):
    return spark.createDataFrame([case[:1] for case in cases], TEXT_SCHEMA)


def test_names_split_at_single_spaces_only(spark):
    cases = [
        ("Ana Bell", "Ana", "Bell", "Bell"),
        ("Ana Maria Bell", "Ana", "Maria", "Bell"),
        ("Ana", "Ana", MISSING, MISSING),
        ("Ana  Bell", "Ana", "", "Bell"),
        ("Ana ", "Ana", "", ""),
        (" Ana", "", "Ana", "Ana"),
        ("Ana\tBell", "Ana\tBell", MISSING, MISSING),
        ("  ", "", "", ""),
        ("", "", MISSING, MISSING),
        (None, None, MISSING, MISSING),
    ]
    name = col("text")
    words_df = texts(spark, cases).select(
        name, first_word(name), second_word(name), last_word(name)
    )
    assert_rows(words_df, cases)


def test_only_ascii_digits_parse_as_integers(spark):
    invalid_values = ["19??", " 7", "7\n", "+7", "-7", "7.0", "", "9" * 19, "٧", None]
    cases = [("007", 7, 7), ("9" * 18, 10**18 - 1, 10**18 - 1), (MISSING, 0, None)]
    cases += [(text, None, None) for text in invalid_values]
    text = col("text")
    parsed_df = texts(spark, cases).select(
        text, parse_integer(text), parse_integer(text, None)
    )
    assert_rows(parsed_df, cases)


def test_only_the_exact_null_marker_is_replaced(spark):
    cases = [(MISSING, "0"), ("\\n", "\\n"), (" \\N", " \\N"), (None, None)]
    assert_rows(
        texts(spark, cases).select("text", replace_missing(col("text"), "0")), cases
    )


def test_split_list_preserves_empty_and_padded_items(spark):
    cases = [
        ("A,,A", ["A", "", "A"]),
        ("A, B,", ["A", " B", ""]),
        ("", [""]),
        (None, None),
    ]
    assert_rows(texts(spark, cases).select("text", split_list(col("text"))), cases)


def test_name_normalization_ignores_only_case_accents_and_whitespace(spark):
    cases = [
        (" The  CAF\N{LATIN CAPITAL LETTER E WITH ACUTE}\t", "the cafe"),
        ("the\N{NO-BREAK SPACE}cafe\N{COMBINING ACUTE ACCENT}", "the cafe"),
        ("The Cafe!", "the cafe!"),
        ("दिल", "दिल"),
        *((text, None) for text in ("", " ", MISSING, None)),
    ]
    assert_rows(texts(spark, cases).select("text", normalize_name(col("text"))), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_date_parts_return_null_without_raising(spark, ansi):
    cases = [
        (2001, "JAN", 31, 1, date(2001, 1, 31), 730396),
        (2001, "FEB", 1, 2, date(2001, 2, 1), 730396),
        (2001, "DEC", 31, 12, date(2001, 12, 31), 730726),
        (2000, "FEB", 29, 2, date(2000, 2, 29), 730059),
        (1900, "FEB", 29, 2, None, 693559),
        (2001, "FEB", 30, 2, None, 730425),
        (7, "MAY", 4, 5, date(7, 5, 4), 2679),
        (0, "JAN", 1, 1, None, 1),
        (12001, "JAN", 1, 1, None, 4380366),
        (2**62, "JAN", 1, 1, None, None),
        (2001, "Jan", 5, None, None, None),
        (2001, None, 5, None, None, None),
        (2001, "MAY", None, 5, None, None),
        (None, "MAY", 5, 5, None, None),
    ]
    parts_df = spark.createDataFrame(
        [case[:3] for case in cases], "y bigint, m string, d bigint"
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        ymd = col("y"), month_number(col("m")), col("d")
        assert_rows(
            parts_df.select("*", ymd[1], date_from_parts(*ymd), day_ordinal(*ymd)),
            cases,
        )


def test_hash_keys_are_the_sha1_of_utf8(spark):
    cases = [
        (text, hashlib.sha1(text.encode()).hexdigest())
        for text in ("Drama", "", "café")
    ]
    assert_rows(texts(spark, cases).select("text", hash_key(col("text"))), cases)


def test_random_keys_are_distinct_uuids(spark):
    keys = [
        key
        for (key,) in spark.range(200, numPartitions=4).select(random_key()).collect()
    ]
    assert len({uuid.UUID(key) for key in keys}) == 200


def test_composite_keys_preserve_null_positions(spark):
    keys_df = spark.createDataFrame(
        [("x", None), (None, "x"), (None, None)], "a string, b string"
    )
    rows = keys_df.select(
        "a", "b", key_as_json(["a", "b"]), key_fingerprint(["a", "b"])
    ).collect()
    assert all(json.loads(key_json) == {"a": a, "b": b} for a, b, key_json, _ in rows)
    assert len({fingerprint for *_, fingerprint in rows}) == 3
