"""Expressions that parse text in raw dumps: missing-value markers, numbers, lists and names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    substring_index,
    translate,
    trim,
    when,
)

# Two-character marker for missing values in the raw dumps.
MISSING = "\\N"

# Eighteen digits always fit a bigint. Unlike $, \z does not match before a trailing line break.
_UNSIGNED_INTEGER = r"\A[0-9]{1,18}\z"

# Maps precomposed Latin letters to the base letter of their NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def replace_missing(text: Column, replacement: str | None) -> Column:
    """Replace ``MISSING`` with ``replacement``, leaving other values unchanged."""
    return when(text == MISSING, lit(replacement)).otherwise(text)


def parse_integer(text: Column, missing_as: int | None = 0) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, mapping ``MISSING`` to ``missing_as``.

    Anything else, including signs and padding that a plain cast would accept, yields null.
    """
    digits = replace_missing(text, None if missing_as is None else str(missing_as))
    return when(
        (text == MISSING) | text.rlike(_UNSIGNED_INTEGER), digits.try_cast("bigint")
    )


def split_list(text: Column) -> Column:
    """Split a comma-separated string without trimming, keeping empty and duplicate items."""
    return split(text, ",")


def first_word(name: Column) -> Column:
    """Return the text before the first space, or the whole name if there is no space."""
    return substring_index(name, " ", 1)


def second_word(name: Column) -> Column:
    """Return the second space-delimited token, or ``MISSING`` if there is no space."""
    return last_word(substring_index(name, " ", 2))


def last_word(name: Column) -> Column:
    """Return the text after the last space, or ``MISSING`` if there is no space."""
    return when(name.contains(" "), substring_index(name, " ", -1)).otherwise(MISSING)


def normalize_name(name: Column) -> Column:
    """Lowercase, strip Latin accents and collapse whitespace. Blank or missing names yield null."""
    lowercased = lower(replace_missing(name, None))
    translated = translate(
        lowercased, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    unaccented = regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")
    return nullif(trim(regexp_replace(unaccented, r"[\s\p{Z}]+", " ")), lit(""))
