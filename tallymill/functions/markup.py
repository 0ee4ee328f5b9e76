"""HTML entity decoding and web app shell detection."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, replace, substring, when
from pyspark.sql.types import StringType

# A page is an app shell if its prefix contains every marker in any one of these groups.
APP_SHELL_MARKERS = (
    ("<app-root",),
    ("<!doctype html",),
    ("<html", "main-"),
    ("runtime", "polyfills"),
)
APP_SHELL_PREFIX_CHARS = 3000

# Python rejects integer strings with thousands of digits. Eight significant digits already exceed
# the maximum code point, so truncating such an entity doesn't change the result.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@arrow_udf(StringType())
def _unescape(texts: pa.Array) -> pa.Array:
    decoded = [
        text and html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        for text in texts.to_pylist()
    ]
    return pa.array(decoded, pa.string())


def decode_entities(text: Column) -> Column:
    """Decode one level of HTML5 entities.

    Most entities in escaped JSON are ``&quot;``, which is replaced on the JVM. Only values with
    other entities are passed to the Python UDF, which has the full entity table.
    """
    quotes_decoded = replace(text, lit("&quot;"), lit('"'))
    return coalesce(
        _unescape(when(quotes_decoded.rlike("&[#A-Za-z]"), quotes_decoded)),
        quotes_decoded,
    )


def is_app_shell(text: Column) -> Column:
    """Return true if the text looks like the app's HTML shell, served instead of data."""
    patterns = (
        "".join(f"(?=.*{marker})" for marker in group) for group in APP_SHELL_MARKERS
    )
    return substring(text, 1, APP_SHELL_PREFIX_CHARS).rlike(
        rf"(?is)\A(?:{'|'.join(patterns)})"
    )
