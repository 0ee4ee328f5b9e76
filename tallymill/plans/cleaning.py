"""JSONL cleaning: keep valid records, reassemble split records and report unrecoverable lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.cleaning import cleaning_counts, corruption_causes, read_record
from tallymill.operators.joins import union_all
from tallymill.operators.records import BLANK, BLOCK_LIMIT, LineFiles, is_dropped
from tallymill.operators.vote_files import with_integers
from tallymill.session import run_concurrently
from tallymill.sources.outputs import QUARANTINE, Output
from tallymill.sources.tables import read_table

COUNTS = "counts"

# Fields required to attribute a vote line.
VOTE_FIELDS = "id_acta,nombre_departamento,nvotos"

_SPAN = ("path", "first_line", "last_line")
_DISPLAY_FIELDS = ("id_acta", "nvotos")


@dataclass(frozen=True)
class CleaningResult:
    """The parsed segments (records, blank lines and dropped lines) and per-file counts."""

    pieces: DataFrame
    counts: DataFrame


def parse_field_names(fields: str | Sequence[str]) -> list[str]:
    """Parse a list or comma-separated string into unique, stripped, non-empty field names."""
    names = fields.split(",") if isinstance(fields, str) else fields
    return list(dict.fromkeys(filter(None, map(str.strip, names))))


def clean_files(
    lines: DataFrame,
    output: Output,
    required: str | Sequence[str] = (),
    fill: bool = False,
    block_limit: int = BLOCK_LIMIT,
    resync: bool = False,
    integers: Sequence[str] = (),
    listed: DataFrame | None = None,
) -> CleaningResult:
    """Publish each file's valid records as JSONL, with counts and the start of each dropped segment.

    Records missing a ``required`` field are dropped, unless ``fill`` adds the field as null. An
    unrecoverable line drops its whole block of ``block_limit`` lines; with ``resync``, only that
    line is dropped. Fields named in ``integers`` become columns of the returned ``pieces``. Every
    non-empty file is written and counted, as is every ``path`` in ``listed``, even an empty file.
    """
    parse_record = partial(
        read_record, required=parse_field_names(required), fill=fill, integers=integers
    )
    files = LineFiles(lines, parse_record, block_limit)
    segments = files.read_resyncing() if resync else files.read_dropping_blocks()
    dropped = segments.where(is_dropped()).select(
        "path", "first_line", "lines", "lost_text"
    )
    paths = (files.extents if listed is None else listed).select("path").distinct()
    output_rows = union_all([segments.where("is_kept"), paths])
    file_counts = paths.join(cleaning_counts(segments, "path"), "path", "left").fillna(
        0
    )
    with output.publish() as version:
        *_, counts = run_concurrently(
            output.spark,
            lambda: version.write_files(output_rows, "first_line", "record"),
            lambda: version.write(QUARANTINE, dropped),
            lambda: version.write(COUNTS, file_counts),
        )
    return CleaningResult(segments, counts)


def _clean_vote_lines(spark: SparkSession, data_dir: str, **options) -> CleaningResult:
    lines = read_table(spark, data_dir, "vote_lines")
    return clean_files(lines, Output.temporary(spark, "clean"), **options)


def jsonl_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the vote files, dropping each corrupt line's block, and return the remaining records."""
    segments = _clean_vote_lines(spark, data_dir, integers=_DISPLAY_FIELDS).pieces
    return segments.where("is_kept").select(*_SPAN, *_DISPLAY_FIELDS, "record")


def jsonl_clean_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the vote files without dropping valid lines, and return records and rejected lines."""
    segments = _clean_vote_lines(
        spark, data_dir, resync=True, integers=_DISPLAY_FIELDS
    ).pieces
    non_blank = segments.where(col("status") != BLANK)
    return non_blank.select(*_SPAN, "status", *_DISPLAY_FIELDS, "record")


def jsonl_required_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the vote files, dropping records missing a required field; return per-file counts."""
    return _clean_vote_lines(spark, data_dir, required=VOTE_FIELDS).counts


def jsonl_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the vote files, filling missing required fields with null."""
    segments = _clean_vote_lines(
        spark, data_dir, required=VOTE_FIELDS, fill=True
    ).pieces
    return segments.where("is_kept").select(
        "path", "first_line", "filled", "members", "record"
    )


def vote_file_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why lines in each vote file are unrecoverable, to trace corruption to its writer."""
    lines = read_table(spark, data_dir, "vote_lines")
    files = LineFiles(lines, partial(with_integers, text=col("text")))
    return corruption_causes(files.read_resyncing())
