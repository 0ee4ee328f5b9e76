"""Test password strength estimation and secret detection. All credentials here are fake."""

import random
from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import guessing, reports, secret_scan
from tallymill.llm.corpus import select_document_texts
from tallymill.llm.guessing import PasswordStrengthEstimator
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_dirty_docs_df,
    assign_random_ids,
)

GUESSER = PasswordStrengthEstimator(["horse", "battery", "unavailable"])
PASSWORD_FRAGMENTS = "horse P@ssw0rd 1987 12/31/1999 asdf abab xyz Q 7 - İ zzz".split()


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("", []),
        ("HorseB4ttery", ["word", "word"]),
        ("yrettab", ["word"]),
        ("horse1999-12-31", ["word", "date"]),
        ("k9!k9!k9!k9!", ["repeat"]),
        ("zxcvbnm,./", ["keyboard"]),
        ("mnopqrstuv", ["sequence"]),
        ("x7Rq2Lhorse", ["brute_force", "word"]),
    ],
)
def test_segments_password_into_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.cheapest(value)] == patterns


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(PASSWORD_FRAGMENTS), min_size=1, max_size=4).map("".join)
)
def test_segmentation_has_minimum_cost(value):
    matches = list(GUESSER.matches(value))

    @cache
    def enumerate_costs(start):
        candidates = [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        ends = range(start + 1, len(value) + 1)
        candidates += [(end, (end - start) * guessing.BRUTE_FORCE_BITS) for end in ends]
        penalty = guessing.SEGMENT_PENALTY_BITS
        costs = {
            bits + penalty + rest
            for end, bits in candidates
            for rest in enumerate_costs(end)
        }
        return {round(cost, 9) for cost in costs} or {-guessing.SEGMENT_PENALTY_BITS}

    segments = GUESSER.cheapest(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert GUESSER.bits(value) == pytest.approx(min(enumerate_costs(0)))


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ("pwd = 'x7#Rq!2L'", ["x7#Rq!2L"]),
        ("😀 my password is Vu8*kp3Z.", ["Vu8*kp3Z"]),
        ("db://ana:t9$Wq-4xJ@db.example/x", ["t9$Wq-4xJ"]),
        ("Authorization: Bearer k2J9x.Qm4Zt", ["k2J9x.Qm4Zt"]),
        ("password: unavailable, token: xxxxxxxx, pwd=changeme1 secret=********", []),
        ("password = getenv('PW') token: ${API_TOKEN}", []),
        ("x7#Rq!2L has no context", []),
    ],
)
def test_flags_only_high_entropy_values_in_credential_context(text, secrets):
    findings = secret_scan.scan_text(text, GUESSER)
    assert [text[finding["start"] : finding["end"]] for finding in findings] == secrets
    assert all(
        finding["kind"] == "password" and finding["bits"] >= 20 for finding in findings
    )


def test_detects_secret_patterns_across_full_text(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "apikey",
        "ſecret",
        "PassWd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "QWERTY1", "0123abcd", "x" * 11, "token=", "secret = '"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, "é " * 300_000 + "token=" + rng.randbytes(20_000).hex()]
    texts = assign_random_ids(
        [*texts, "AKIA" + "Z" * 13, "AKIA" + "Z" * 14, "f" * 15, "f" * 16]
    )
    actual = collect_by_id(secret_scan.find_secrets(make_dirty_docs_df(spark, texts)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [
            (finding["kind"], finding["start"], finding["end"])
            for finding in actual[doc_id]["findings"]
        ]
        assert [
            span for span in spans if span[0] != "password"
        ] == plain.shaped_secrets(text)


def test_report_lists_full_matches_in_order(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token=",
        "API_key: '",
        "apikey",
        "ſecret=",
        "PassWd",
        "=",
        '"',
        " ",
        "😀",
        "İ",
        "\0",
    ]
    fragments += ["AKIA", "QWERTY1" * 2, "0123abcd", "f" * 16, "x" * 11, "\n"]
    texts = [
        "😀 token=0123456789abcdef pwd=x7#Rq!2L",
        "f" * 15 + "apikey=" + "x" * 12,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["".join(rng.choices(fragments, k=1 + n % 12)) for n in range(3000)]
    make_docs_df(spark, dict(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_id(reports.secret_spans(spark, str(tmp_path)))
    assert actual[0]["spans"] == "assign:2:24,hex:8:24,password:29:37"
    assert actual[1]["spans"] == "hex:0:16,assign:15:34"
    for doc_id, text in enumerate(texts):
        matches = plain.shaped_secrets(text, whole_matches=True)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in matches)
        assert (
            actual[doc_id]["base_sha256"]
            == sha256(serialized_spans.encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex"):
            assert actual[doc_id][f"n_{kind}"] == serialized_spans.count(kind)


def test_common_corpus_words_are_not_flagged_as_secrets(spark):
    docs = make_docs_df(
        spark, {1: "Erforderlich, " * 5 + "und " * 9, 2: "pwd: erforderlich"}
    )
    assert secret_scan.common_words(select_document_texts(docs)) == [
        "und",
        "erforderlich",
    ]
    assert not collect_by_id(secret_scan.find_secrets(docs))[2]["findings"]
    assert collect_by_id(secret_scan.find_secrets(docs, words=[]))[2]["findings"]


def test_redaction_merges_overlapping_findings_and_is_idempotent(spark):
    docs = make_dirty_docs_df(
        spark, {1: None, 2: "ñ token='x0123456789abcdef!q' pwd=x7#Rq!2L.", 3: "clean"}
    )
    redacted_df = secret_scan.redact_secrets(docs, words=[])
    assert redacted_df.columns == docs.columns
    expected = {1: None, 2: "ñ token='[SECRET]' pwd=[SECRET].", 3: "clean"}
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(redacted_df).items()
    } == expected
    assert not secret_scan.scan_text(expected[2], GUESSER)


def test_empty_corpus_returns_no_secrets(no_docs):
    assert collect_by_id(secret_scan.find_secrets(no_docs)) == {}
