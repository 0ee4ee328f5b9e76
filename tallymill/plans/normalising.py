"""Deep cleaning: trim strings and remove nulls and blanks from arbitrarily nested JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from tallymill.functions.deep_clean import METRIC_NAMES
from tallymill.functions.text import null_to_zero
from tallymill.operators import documents
from tallymill.operators.joins import row_counts, union_all
from tallymill.operators.ordering import first_per_key
from tallymill.plans.progress import read_feeds_and_pages
from tallymill.session import run_concurrently
from tallymill.sources.files import extract_worker_id
from tallymill.sources.filesystem import Location
from tallymill.sources.outputs import QUARANTINE, Output, open_file_source
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import broadcast_if_few_rows, repartition_if_small
from tallymill.sources.tables import read_table

FAILURES = "failed_files"

FOLDER_COUNTS = ("json_files", "jsonl_files", "failed_files", "jsonl_records")

_FILE_KEY = ["worker_id", "path"]


class InvalidJsonError(ValueError):
    """Raised in strict mode when a file or line is not valid JSON."""


def _raise_if_invalid(invalid_records: DataFrame) -> None:
    first = invalid_records.orderBy("path", "line_no").first()
    if first:
        line_suffix = "" if first.line_no is None else f", line {first.line_no}"
        raise InvalidJsonError(f"invalid JSON in {first.path}{line_suffix}")


def _cleaned_lines(lines: DataFrame) -> DataFrame:
    return materialize(
        documents.clean_lines(repartition_if_small(lines, "path", "line_no")),
        "cleaned-lines",
    )


def _invalid_lines(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(isnotnull("invalid_line")).select(
        *_FILE_KEY, "line_no", "invalid_line"
    )


def normalise_lines(
    lines: DataFrame, output: Output, strict: bool = False
) -> DataFrame:
    """Clean each line independently. Quarantine invalid lines, or raise if ``strict`` is set."""
    cleaned = _cleaned_lines(lines)
    if strict:
        _raise_if_invalid(_invalid_lines(cleaned))
    with output.publish() as version:
        version.write(QUARANTINE, _invalid_lines(cleaned))
    return cleaned.where(isnotnull("cleaned")).select(
        "path", "line_no", "cleaned", *METRIC_NAMES
    )


def _relative_path(files: DataFrame) -> Column:
    """Prefix each path with its election, if any, and its worker folder, unless already present."""
    path, worker = col("path"), col("worker_id")
    election_columns = [name for name in files.columns if name == "id_eleccion"]
    return concat_ws(
        "/", *election_columns, when(extract_worker_id(path) != worker, worker), path
    )


def normalise_files(
    json_files: DataFrame,
    jsonl_files: DataFrame,
    lines: DataFrame,
    output: Output,
    strict: bool = False,
) -> DataFrame:
    """Publish cleaned copies of the ``.json`` and ``.jsonl`` files and return counts per worker.

    A file with any invalid JSON is skipped entirely and recorded as a failure, with its first
    invalid line. With ``strict``, it fails the run before anything is published. Valid files are
    written in full under their original paths, preserving the worker folder layout.
    """
    is_jsonl = col("path").endswith(".jsonl")
    cleaned_files, cleaned_lines = run_concurrently(
        output.spark,
        lambda: materialize(
            documents.clean_documents(json_files).drop(*METRIC_NAMES), "cleaned"
        ),
        lambda: _cleaned_lines(lines.where(is_jsonl)),
    )
    failures = union_all(
        [
            cleaned_files.where("NOT readable").drop("readable", "cleaned"),
            first_per_key(_invalid_lines(cleaned_lines), _FILE_KEY, "line_no"),
        ]
    )
    if strict:
        _raise_if_invalid(failures)
    valid_json_files = cleaned_files.where("readable").drop("readable")
    with output.publish() as version:
        failures = version.write(FAILURES, failures)
        failed_keys = broadcast_if_few_rows(failures.select(*_FILE_KEY))
        valid_lines = cleaned_lines.join(failed_keys, _FILE_KEY, "left_anti").where(
            isnotnull("cleaned")
        )
        valid_jsonl_files = jsonl_files.where(is_jsonl).join(
            failed_keys, _FILE_KEY, "left_anti"
        )
        contents = union_all([valid_json_files, valid_lines, valid_jsonl_files])
        version.write_files(
            contents.withColumn("path", _relative_path(contents)), "line_no", "cleaned"
        )
    tables_to_count = {
        "json_files": valid_json_files,
        "jsonl_files": valid_jsonl_files,
        "failed_files": failures,
        "jsonl_records": valid_lines,
        "all_files": union_all([json_files, jsonl_files]),
    }
    return row_counts(tables_to_count, "worker_id").select("worker_id", *FOLDER_COUNTS)


def normalise_folder(
    folder: str, output: Output, strict: bool = False
) -> dict[str, int]:
    """Clean all JSON under a folder into ``output``; return zero counts for a missing folder."""
    spark = output.spark
    if not Location(spark, folder).exists():
        return dict.fromkeys(FOLDER_COUNTS, 0)
    json_source, jsonl_source = (
        open_file_source(spark, folder, pattern) for pattern in ("*.json", "*.jsonl")
    )
    worker_counts = normalise_files(
        json_source.documents(),
        jsonl_source.files,
        jsonl_source.numbered_lines(),
        output,
        strict,
    )
    totals = worker_counts.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in FOLDER_COUNTS)
    )
    return totals.first().asDict()


def deep_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each valid vote line, with metrics on retained and removed content."""
    lines = read_table(spark, data_dir, "vote_lines")
    return normalise_lines(lines, Output.temporary(spark, "deep-clean"))


def deep_clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each landed feed and page, with metrics on retained and removed content."""
    return documents.clean_documents(read_feeds_and_pages(spark, data_dir))


def worker_folder_deep_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the workers' pages, checkpoints and vote files, and count them by type."""
    pages, checkpoints, lines = (
        read_table(spark, data_dir, name)
        for name in ("listing_pages", "page_checkpoints", "vote_lines")
    )
    jsonl_files = materialize(lines.select(*_FILE_KEY).distinct(), "line-files")
    output = Output.temporary(spark, "deep-clean")
    return normalise_files(pages.union(checkpoints), jsonl_files, lines, output)
