"""Parse and aggregate votes from JSON Lines and key-value text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    map_entries,
    schema_of_variant,
    struct,
    when,
)

from tallymill.functions.json_values import (
    strip_line,
    with_json_map,
    with_json_text_fields,
)
from tallymill.functions.text import (
    substring_after,
    as_integer,
    substring_before,
    is_blank,
    strip,
)
from tallymill.functions.votes import (
    department_label,
    json_party_code,
    json_vote_count,
    party_label,
)
from tallymill.operators.joins import cross_join_small
from tallymill.sources.scratch import materialize

TOTAL_KEY = ("departamento", "partido")

_VOTE_FIELDS = ("nombre_departamento", "nagrupacion_politica", "descripcion", "nvotos")


def with_integers(rows: DataFrame, text: Column, *integers: str) -> DataFrame:
    """Add ``is_object`` and the given JSON fields as BIGINT, null if missing or not an integer."""
    parsed, fields = with_json_text_fields(rows, "parsed", text, *integers)
    columns = {name: fields[name].integer() for name in integers}
    return parsed.withColumns({"is_object": isnotnull("parsed"), **columns}).drop(
        "parsed"
    )


def with_vote(
    rows: DataFrame,
    text: Column,
    integers: Sequence[str] = (),
    strings: Sequence[str] = (),
) -> DataFrame:
    """Add ``departamento``, ``partido`` and ``votos`` parsed from JSON, and an ``is_vote`` flag.

    The three columns are null if ``text`` is not a JSON object. Additional fields named in
    ``integers`` or ``strings`` are extracted in the same pass.
    """
    parsed, fields = with_json_text_fields(
        rows, "parsed", text, *_VOTE_FIELDS, *integers, *strings
    )
    department, party, description, votes = (fields[name] for name in _VOTE_FIELDS)
    is_vote = isnotnull("parsed")
    return parsed.withColumns(
        {
            "departamento": when(is_vote, department_label(department.string())),
            "partido": when(
                is_vote, party_label(json_party_code(party), description.string())
            ),
            "votos": when(is_vote, json_vote_count(votes)),
            "is_vote": is_vote,
            **{name: fields[name].integer() for name in integers},
            **{name: fields[name].text for name in strings},
        }
    ).drop("parsed")


def parse_votes(
    rows: DataFrame, text: Column, integers: Sequence[str] = ()
) -> DataFrame:
    """Apply ``with_vote`` and drop rows whose text is not a JSON object."""
    return with_vote(rows, text, integers).where("is_vote").drop("is_vote")


def vote_totals(votes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum votes by department and party, along with any extra aggregations."""
    return votes.groupBy(*TOTAL_KEY).agg(F.sum("votos").alias("votos"), *extra_aggs)


def pair_line() -> Column:
    """Format a vote as a key-value line: ``department|party<TAB>votes``."""
    return concat_ws("\t", concat_ws("|", *TOTAL_KEY), "votos")


def total_line(*prefix_cols: str) -> Column:
    """Format a vote total as a tab-separated line."""
    return concat_ws("\t", *prefix_cols, *TOTAL_KEY, "votos")


def pair_totals(lines: DataFrame) -> DataFrame:
    """Sum votes from key-value lines, skipping keys without a ``|`` and non-integer values."""
    line, key = col("line"), col("key")
    # Aggregate first so that each distinct key is split only once.
    totals = (
        lines.select(strip(line).alias("line"))
        .select(
            substring_before(line, "\t").alias("key"),
            substring_after(line, "\t").alias("value"),
        )
        .groupBy(key)
        .agg(F.sum(as_integer(col("value"))).alias("votos"))
    )
    return totals.select(
        substring_before(key, "|").alias("departamento"),
        substring_after(key, "|").alias("partido"),
        "votos",
    ).dropna()


def read_keyed_vote(rows: DataFrame) -> DataFrame:
    """Add the vote, acta ID, ballot position and district, as a reader for ``LineFiles``.

    As in the unkeyed count, votes are also parsed from lines with padding that is invalid in JSON.
    """
    text = col("text")
    votes = with_vote(
        rows, strip_line(text), ["id_acta", "nposicion"], ["ubigeo_distrito"]
    )
    return votes.withColumn("is_object", col("is_vote") & (strip_line(text) == text))


def has_key() -> Column:
    """Return a predicate matching votes with both an acta ID and a ballot position."""
    return isnotnull("id_acta") & isnotnull("nposicion")


def last_written(keyed_votes: DataFrame) -> DataFrame:
    """Deduplicate votes by acta and ballot position, keeping the last one written.

    ``copias`` is the number of rows per key before deduplication.
    """
    record = struct("path", "first_line", "ubigeo_distrito", *TOTAL_KEY, "votos")
    return (
        keyed_votes.where(has_key())
        .groupBy("id_acta", "nposicion")
        .agg(F.max(record).alias("last"), count("*").alias("copias"))
        .select(
            "id_acta",
            "nposicion",
            "last.ubigeo_distrito",
            "last.departamento",
            "last.partido",
            "last.votos",
            "copias",
            "last.path",
            "last.first_line",
        )
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count how often each top-level field has each JSON type and how often it is missing."""
    parsed = with_json_map(lines, "members", strip_line(col("line")))
    # Append a null-key sentinel entry to every object to count the objects in the same pass.
    sentinel = expr(
        "array(named_struct('key', string(null), 'value', cast(null AS VARIANT)))"
    )
    entries = parsed.select(inline(concat(map_entries("members"), sentinel)))
    value_type, text = col("kind"), col("text")
    typed = entries.select(
        col("key").alias("field"), "value", schema_of_variant("value").alias("kind")
    ).withColumn("text", when(value_type == "STRING", col("value").cast("string")))
    type_stats = typed.groupBy(
        "field", substring_before(value_type, "<").alias("kind")
    ).agg(
        count("*").alias("times"),
        count_if(text.isNotNull() & is_blank(text)).alias("blank"),
        F.max(length(text)).alias("chars"),
    )
    return _profile_rows(materialize(type_stats, "member-kinds"))


def _profile_rows(type_stats: DataFrame) -> DataFrame:
    def count_occurrences(*type_names: str) -> Column:
        matches = substring_before(col("kind"), "(").isin(*type_names)
        return F.sum(when(matches, col("times")).otherwise(0))

    object_count = type_stats.where(isnull("field")).select(
        col("times").alias("objects")
    )
    return (
        cross_join_small(type_stats.where(isnotnull("field")), object_count)
        .groupBy("field")
        .agg(
            count_occurrences("STRING").alias("n_string"),
            count_occurrences("BIGINT", "DECIMAL", "DOUBLE").alias("n_number"),
            count_occurrences("BOOLEAN").alias("n_boolean"),
            count_occurrences("ARRAY", "OBJECT").alias("n_nested"),
            count_occurrences("VOID").alias("n_null"),
            (F.max("objects") - F.sum("times")).alias("n_absent"),
            F.sum("blank").alias("n_blank"),
            F.max("chars").alias("max_chars"),
        )
    )
