"""Column expressions that derive the department, party and vote count of a vote record."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tallymill.functions.json_values import JsonField, is_string, string_value
from tallymill.functions.text import as_integer, empty_to_null, null_to_zero, strip

# Fallback labels for votes with no department, and for votes with no party code or description.
UNKNOWN_DEPARTMENT = "DESCONOCIDO"
BLANK_OR_VOID = "VOTOS BLANCOS/NULOS"

# Non-string JSON values that mean "no party", as serialised by Spark.
_NO_PARTY_CODES = ("0", "0.0", "-0.0", "false", "[]", "{}")


def department_label(name: Column) -> Column:
    """Return the department label used to aggregate votes."""
    return coalesce(strip(name), lit(UNKNOWN_DEPARTMENT))


def party_label(code: Column, description: Column) -> Column:
    """Return the party code, or the description if absent (blank, void and challenged votes)."""
    return coalesce(empty_to_null(code), strip(description), lit(BLANK_OR_VOID))


def parse_vote_count(text: Column) -> Column:
    """Parse a vote count from a string, defaulting to 0 for invalid values."""
    return null_to_zero(as_integer(text))


def json_party_code(code: JsonField) -> Column:
    """Parse a JSON party code: 7 and "7" are equivalent, 0 means no party, but "0" is valid."""
    return when(code.text.isin(*_NO_PARTY_CODES), string_value(code.value)).otherwise(
        code.text
    )


def json_vote_count(votes: JsonField) -> Column:
    """Parse a JSON vote count: its integer value, 1 for true, and 0 for anything else."""
    is_true = when(votes.text == "true", ~is_string(votes.value))
    return coalesce(votes.integer(), is_true.cast("int"), lit(0))
