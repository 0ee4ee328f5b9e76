"""Detect and redact credentials using known key patterns and password strength estimates."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from tallymill.llm.arrays import SMALL_BLOCK_BYTES, iter_text_blocks
from tallymill.llm.corpus import select_document_texts, deduplicate_by_id, readable
from tallymill.llm.counting import collect_most_frequent
from tallymill.llm.guessing import PasswordStrengthEstimator, total_bits
from tallymill.sources.scratch import Workspace

SECRET_KINDS = ("assign", "access", "hex", "password")
# Values guessable in about a million attempts count as placeholders, prose or common knowledge.
MIN_BITS = 20.0

_MIN_ASSIGNED_LENGTH = 12
_SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile("(AKIA[A-Z0-9]{14,})"),
    "hex": re.compile("([0-9a-f]{16,})"),
}

_KEY_NAME_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key"
_VALUE_PATTERN = r"""(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"'<>,;&]*[^\s"'<>,;&.:)]))"""
_CONTEXT_PATTERNS = [
    re.compile(pattern, re.IGNORECASE | re.ASCII)
    for pattern in (
        rf"""(?:{_KEY_NAME_PATTERN})(?:[_-]?key)?["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
        rf"(?:pass(?:word|phrase|code) is:?|--password|authorization: (?:bearer|basic)) {_VALUE_PATTERN}",
        r"://[^\s/:@]+:([^\s/@]+)@",
    )
]
# Credential lookups in code and template placeholders refer to a secret without containing it.
_REFERENCE_PATTERN = re.compile(r"\$[{(]|\$[A-Z_]+\Z|[{%\[]|[A-Za-z_][\w.]*[(\[]")
# A text that doesn't match this pattern cannot have findings.
_PREFILTER_PATTERN = f"(?i:{_KEY_NAME_PATTERN}|authorization)|://|AKIA|[0-9a-f]{{16}}"

_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "match_start": pa.int64(),
        "bits": pa.float64(),
        "patterns": pa.list_(pa.string()),
    }
)
_FINDINGS_SQL_TYPE = (
    "array<struct<kind: string, start: long, end: long, match_start: long, bits: double,"
    " patterns: array<string>>>"
)

_WORD_BLOCK_BYTES = 32 << 20
_WORD_BYTES = 1 << 20
_MIN_WORD_COUNT = 5


def find_secrets(
    docs: DataFrame, words: Sequence[str] | None = None, min_bits: float = MIN_BITS
) -> DataFrame:
    """Return the ``findings`` for each ``doc_id``, sorted by start, then ``SECRET_KINDS`` order.

    A finding has a ``kind`` and the ``start`` and exclusive ``end`` of the secret itself, in code
    points. Three kinds are pattern-based: ``assign`` is a value of 12 or more key characters
    assigned to a name such as "token", ``access`` is a cloud access key id, and ``hex`` is 16 or
    more hex digits. Any other value in a credential context (an assignment, sentence, option,
    header or URL) is a ``password`` if its estimated strength is at least ``min_bits``. Findings
    in such a context also include their ``bits`` and the ``patterns`` of their minimum-cost
    segmentation. The attacker's dictionary is ``words``, which defaults to the ``common_words`` of
    these documents. ``match_start`` is the start of the full match: the key name for ``assign``,
    and the same as ``start`` for all other kinds.

    Null and empty texts have no findings, long texts and values are not truncated, and findings
    of different kinds may overlap. Null ids are dropped, duplicate ids count once (see
    ``deduplicate_by_id``), other columns are ignored, and empty input produces empty output.
    """
    texts = select_document_texts(docs)
    words = common_words(texts) if words is None else words

    def get_findings(text: str, findings: list[dict]) -> list[dict]:
        return findings

    scan_udf = _make_scan_udf(
        words, min_bits, get_findings, _FINDINGS_SQL_TYPE, pa.list_(_FINDING_ARROW_TYPE)
    )
    empty_findings = array().cast(_FINDINGS_SQL_TYPE)
    return texts.select(
        "doc_id", coalesce(scan_udf("text"), empty_findings).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    min_bits: float = MIN_BITS,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text``, keeping all columns.

    Overlapping findings become one placeholder. Nulls and texts without findings are unchanged.
    """
    words = common_words(select_document_texts(docs)) if words is None else words

    def redact_text(text: str, findings: list[dict]) -> str:
        parts, cursor = [], 0
        for finding in findings:
            if finding["start"] >= cursor:
                parts += [text[cursor : finding["start"]], placeholder]
            cursor = max(cursor, finding["end"])
        return "".join(parts) + text[cursor:]

    scan_udf = _make_scan_udf(words, min_bits, redact_text, "string", pa.string())
    return deduplicate_by_id(docs).withColumn(
        "text", coalesce(scan_udf(readable("text")), "text")
    )


def common_words(texts: DataFrame) -> list[str]:
    """Return up to about 40,000 of the most frequent words, in descending order of frequency.

    ``texts`` is the output of ``select_document_texts``.
    """
    with Workspace(texts.sparkSession, "common-words") as workspace:
        counts = texts.mapInArrow(_count_words, "word string, count long")
        counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
        counts = workspace.store(counts.where(col("count") >= _MIN_WORD_COUNT))
        frequent = collect_most_frequent(counts, "word", _WORD_BYTES)
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_blocks(batches, _WORD_BLOCK_BYTES):
        lowercased = (
            pc.utf8_lower(block["text"])
            for block in iter_text_blocks([docs], SMALL_BLOCK_BYTES)
        )
        word_chunks = (
            pc.ascii_split_whitespace(texts).flatten() for texts in lowercased
        )
        words = pa.chunked_array(
            pc.ascii_trim(chunk, "\"'()[].,;:!?") for chunk in word_chunks
        )
        words, counts = pc.value_counts(words).flatten()
        word_counts = pa.record_batch({"word": words, "count": counts})
        yield word_counts.filter(pc.match_substring_regex(words, r"\A\pL{3,24}\z"))


def _make_scan_udf(
    words: Sequence[str],
    min_bits: float,
    result_fn: Callable,
    sql_type: str,
    arrow_type: pa.DataType,
) -> Callable[..., Column]:
    """Build a UDF that returns ``result_fn(text, findings)``, or null if there are no findings."""

    @arrow_udf(sql_type)
    def scan(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        estimator = PasswordStrengthEstimator(words)
        for texts in text_batches:
            results = [None] * len(texts)
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            ):
                text = texts[row].as_py()
                if findings := scan_text(text, estimator, min_bits):
                    results[row] = result_fn(text, findings)
            yield pa.array(results, arrow_type)

    return scan


def scan_text(
    text: str, estimator: PasswordStrengthEstimator, min_bits: float = MIN_BITS
) -> list[dict]:
    """Return the findings for a single text, as described in ``find_secrets``."""
    pattern_matches = {
        (match.span(1), kind): match.start()
        for kind, pattern in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    }
    candidate_spans = {
        match.span(match.lastindex)
        for pattern in _CONTEXT_PATTERNS
        for match in pattern.finditer(text)
        if not _REFERENCE_PATTERN.match(match[match.lastindex])
    }
    segmentations = {
        span: estimator.cheapest(text[slice(*span)]) for span in candidate_spans
    }
    unmatched_spans = candidate_spans - {span for span, _ in pattern_matches}
    password_matches = {
        (span, "password"): span[0]
        for span in unmatched_spans
        if total_bits(segmentations[span]) >= min_bits
    }
    findings = []
    for (span, kind), match_start in (pattern_matches | password_matches).items():
        findings.append(
            dict(kind=kind, start=span[0], end=span[1], match_start=match_start)
        )
        if span in segmentations:
            patterns = [segment.pattern for segment in segmentations[span]]
            findings[-1] |= {
                "bits": total_bits(segmentations[span]),
                "patterns": patterns,
            }
    return sorted(
        findings, key=lambda x: (x["start"], SECRET_KINDS.index(x["kind"]), x["end"])
    )
