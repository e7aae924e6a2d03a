"""Text expressions: null tokens, stripping, cleaning and fingerprints."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    to_json,
    translate,
    unhex,
    upper,
    when,
)

# Strings that represent a missing value in a delimited file. They are matched exactly.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# All Unicode whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Spanish accented uppercase letters and their ASCII equivalents.
ACCENTED_LETTERS = "ÁÉÍÓÚÜÑ"
UNACCENTED_LETTERS = "AEIOUUN"


@cache
def _null_token_literals() -> list[Column]:
    return [lit(token) for token in NULL_TOKENS]


def is_null_token(text: Column) -> Column:
    """Return whether the text exactly matches one of `NULL_TOKENS`."""
    return text.isin(_null_token_literals())


def null_if_token(text: Column) -> Column:
    """Replace null tokens with null."""
    return when(~is_null_token(text), text)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Most values start and end with a visible ASCII character, so a fast path checks those two
    bytes and skips the regex.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    content_pattern = rf"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?"
    return when(is_trimmed, text).otherwise(regexp_extract(text, content_pattern, 0))


def clean(text: Column) -> Column:
    """Trim and uppercase the text, preserving accents and internal spaces."""
    return upper(strip(text))


def all_non_empty(*columns: str) -> Column:
    """Return whether all the given columns are non-null and non-empty."""
    condition = lit(True)
    for name in columns:
        condition &= coalesce(col(name) != "", lit(False))
    return condition


def strip_accents(upper_text: Column) -> Column:
    """Remove precomposed and combining accents from uppercase text."""
    return regexp_replace(
        translate(upper_text, ACCENTED_LETTERS, UNACCENTED_LETTERS), r"\p{M}", ""
    )


def fingerprint(*columns: Column | str) -> Column:
    """Hash string columns with SHA-256, distinguishing nulls, empty strings and column boundaries.

    The digest replaces a wide row in shuffles and streaming state.
    """
    return unhex(sha2(to_json(array(*columns)), 256))
