"""String helpers for trimming text and parsing integers, lists and booleans."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    forall,
    instr,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

# Unicode whitespace and the four information separators; Spark's trim only removes spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
OPTIONAL_WHITESPACE = f"[{WHITE_SPACE}]*+"
_INTEGER_PATTERN = rf"\A{OPTIONAL_WHITESPACE}[+-]?[0-9]++{OPTIONAL_WHITESPACE}\z"

# Accepted values for boolean arguments.
TRUE_STRINGS = ("true", "1", "yes", "y", "si", "sí")
FALSE_STRINGS = ("false", "0", "no", "n")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{OPTIONAL_WHITESPACE}\z")


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def as_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and padding as BIGINT; otherwise return null."""
    # Check for plain digits first, since they are the common case and much cheaper to match.
    digits = when(text.rlike(r"\A[0-9]++\z"), text).when(
        text.rlike(_INTEGER_PATTERN), strip(text)
    )
    return digits.try_cast("bigint")


def comma_list(text: Column) -> Column:
    """Split a comma-separated string into trimmed, non-empty items, preserving order."""
    items = transform(split(null_to_empty(text), ","), strip)
    return array_remove(items, "")


def yes_no(word: Column) -> Column:
    """Parse a case-insensitive boolean string, returning null if it is unrecognised."""
    normalised = lower(strip(word))
    return when(normalised.isin(*TRUE_STRINGS), True).when(
        normalised.isin(*FALSE_STRINGS), False
    )


def substring_before(text: Column, separator: str) -> Column:
    """Return the text before the first separator, or the whole text if there is none."""
    return substring_index(text, separator, 1)


def substring_after(text: Column, separator: str) -> Column:
    """Return the text after the first separator, or null if there is none."""
    position = instr(text, separator)
    return when(position > 0, substr(text, position + len(separator)))


def format_console_line(*parts: Column | str) -> Column:
    """Concatenate literals and columns into a console line, rendering nulls as ``null``."""
    return concat(
        *(
            (
                lit(part)
                if isinstance(part, str)
                else coalesce(part.cast("string"), lit("null"))
            )
            for part in parts
        )
    )


def folder_name(text: Column) -> Column:
    """Build a filesystem-safe partition value that is unique to the input text.

    Use it only for partitioning; the original text must be stored in a separate column.
    """
    slug = substring(regexp_replace(text, r"[^\w./-]", "_"), -60, 60)
    return when(text.rlike(r"\A[\w./-]{1,80}\z"), text).otherwise(
        concat(slug, lit("~"), md5(text))
    )


def sanitize_path(path: Column) -> Column:
    """Return a safe relative path unchanged, or replace an unsafe one with its hash.

    A path is unsafe if it is absolute, traverses to a parent, contains a NUL, or has an empty,
    reserved or overlong segment. The replacement keeps the file extension.
    """

    def is_valid_segment(segment: Column) -> Column:
        return ~segment.isin("", ".", "..", "_temporary") & (
            octet_length(segment) <= 255
        )

    extension = regexp_extract(path, r"\.\w{1,8}\z", 0)
    return when(
        forall(split(path, "/"), is_valid_segment) & ~path.contains("\0"), path
    ).otherwise(concat(lit("renamed/"), sha2(path, 256), extension))
