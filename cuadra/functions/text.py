"""String functions. By project convention, empty strings are treated as null and concatenation skips nulls."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, as_column

_WORD_SEPARATOR = r"([^\p{L}\p{N} ])"
_WORD_BREAK = "| "


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def text_or_default(value: ColumnOrName, placeholder: str) -> Column:
    """Cast the value to a string, returning `placeholder` if it is null or empty."""
    return F.coalesce(
        empty_as_null(as_column(value).cast("string")), F.lit(placeholder)
    )


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate strings and numbers, skipping nulls. Returns null only if the result is empty."""
    return empty_as_null(F.concat_ws("", *parts))


def spaced(*parts: ColumnOrName) -> Column:
    """Join the parts with spaces. Nulls keep their separators, so a missing middle name leaves two spaces."""
    space = F.lit(" ")
    tokens = [token for part in parts for token in (space, part)]
    return F.concat_ws("", *tokens[1:])


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters or digits, as in `Ana-Luz D'Oro`.

    `initcap` only splits words on spaces, so a temporary marker ending in a space is inserted after
    all other separators. Unlike a higher-order function over the words, this supports codegen.
    """
    marked_text = F.regexp_replace(text, _WORD_SEPARATOR, f"$1{_WORD_BREAK}")
    return F.replace(F.initcap(marked_text), F.lit(_WORD_BREAK))


def text_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first delimiter, or the whole string if absent. Empty results become null."""
    delimiter_pos = F.instr(text, delimiter)
    start = F.when(delimiter_pos > 0, delimiter_pos + len(delimiter)).otherwise(1)
    return empty_as_null(F.substr(text, start))


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains `substring`. Case-insensitive but accent-sensitive."""
    return F.upper(text).contains(substring.upper())


def starts_with_ignore_case(text: ColumnOrName, prefix: str) -> Column:
    """Check whether the text starts with `prefix`. Case-insensitive but sensitive to accents and whitespace."""
    return F.upper(text).startswith(prefix.upper())
