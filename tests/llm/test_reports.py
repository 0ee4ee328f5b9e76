"""Test the reports and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill import sql
from tallymill.llm import reports
from tallymill.llm.__main__ import main
from tallymill.llm.corpus import read_corpus_table
from tallymill.llm.tokenizing import resolve_tokenizer_path
from tallymill.sources.scratch import materialize
from tests.comparing import assert_same_rows, rows_of, collect_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import collect_by_id
from tests.plain.values import table


def collect_texts(docs):
    return {doc_id: row["text"] for doc_id, row in collect_by_id(docs).items()}


@pytest.mark.parametrize("report", [reports.repeated_words, reports.near_duplicates])
def test_report_matches_sql(spark, sample_dir, report):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        relation = conn.sql(sql.build_query(report.__name__))
        expected = [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]
    assert_same_rows(rows_of(report(spark, sample_dir)), expected)


def test_sizes_counts_and_digests_match_source_texts(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(reports.COUNTING_TOKENIZER))
    jobs = (
        reports.shard_plan,
        reports.token_counts,
        reports.repeated_bytes,
        reports.secret_spans,
    )
    shards, counts, repeats, secrets = (
        collect_by_id(job(spark, sample_dir)) for job in jobs
    )
    for doc_id, (spans, kept_bytes) in plain.repeated_bytes(texts).items():
        text, row = texts[doc_id], shards[doc_id] | counts[doc_id] | repeats[doc_id]
        text_bytes = text.encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        n_tokens = len(tokenizer.encode(text).ids)
        assert (row["n_tokens"], row["over_limit"]) == (n_tokens, n_tokens > 512)
        assert (row["n_spans"], row["kept_sha256"]) == (
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        matches = plain.shaped_secrets(text, whole_matches=True)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in matches)
        assert (
            secrets[doc_id]["base_sha256"]
            == sha256(serialized_spans.encode()).hexdigest()
        )
        assert secrets[doc_id]["n_hex"] == serialized_spans.count("hex")


def test_cli_publishes_all_verbatim_leaks(sample_dir, output):
    main(["benchmark_leaks", sample_dir, output.folder])
    verbatim_leaks = {
        (document["doc_id"], item["item_id"])
        for document in table(sample_dir, "documents")
        for item in table(sample_dir, "benchmark")
        if item["text"] in document["text"]
    }
    assert (
        set()
        < verbatim_leaks
        <= set(
            collect_sorted_tuples(output.latest("benchmark_leaks"), "doc_id", "item_id")
        )
    )


def test_detects_toxicity_in_held_out_documents(spark, large_dir):
    scores = collect_by_id(reports.toxicity_scores(spark, large_dir).where("held_out"))
    labels = [row for row in table(large_dir, "labels") if row["doc_id"] in scores]
    confusion = Counter(
        (row["toxic"], scores[row["doc_id"]]["predicted"]) for row in labels
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 1] <= 0.01 * confusion[0, 0]


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped_labels = [
        (
            row | {"toxic": 1 - row["toxic"]}
            if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
            else row
        )
        for row in table(sample_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    original_df, flipped_df = (
        reports.toxicity_scores(spark, str(data_dir))
        for data_dir in (sample_dir, tmp_path)
    )
    assert collect_sorted_tuples(original_df) == collect_sorted_tuples(flipped_df)


def test_quality_verdicts_match_unseen_labels(spark, large_dir):
    verdicts = collect_by_id(reports.quality_verdicts(spark, large_dir))
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.values())
    labels = [
        row
        for row in table(large_dir, "labels")
        if not verdicts[row["doc_id"]]["base_failed"]
    ]
    confusion = Counter(
        (row["quality"], verdicts[row["doc_id"]]["kept"]) for row in labels
    )
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.02 * confusion[0, False]
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    input_dtypes = docs.dtypes
    snapshots = [collect_texts(docs)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        assert docs.dtypes == input_dtypes
        snapshots.append(collect_texts(docs))
    raw, non_toxic, deduped, decontaminated, redacted = snapshots

    scores = collect_by_id(reports.toxicity_scores(spark, sample_dir))
    assert (
        non_toxic.keys() == {n for n in raw if not scores[n]["predicted"]} < raw.keys()
    )
    assert deduped.keys() == {
        root for _, root in plain.near_duplicates(non_toxic).values()
    }
    items = [row["text"] for row in table(sample_dir, "benchmark")]
    leaked_ids = {
        n for n, text in deduped.items() if any(item in text for item in items)
    }
    assert (
        leaked_ids
        and not leaked_ids & decontaminated.keys()
        and len(decontaminated) > 0.95 * len(deduped)
    )
    changed_ids = {n for n in decontaminated if redacted[n] != decontaminated[n]}
    assert (
        changed_ids
        == {n for n in decontaminated if plain.shaped_secrets(decontaminated[n])}
        != set()
    )
    assert not any(map(plain.shaped_secrets, redacted.values()))
    assert docs.where("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(reports.PACKING_TOKENIZER))
    expected = [
        (*piece_key, zlib.crc32(np.array(ids, "<u4")))
        for piece_key, ids in plain.pieces(redacted, tokenizer).items()
    ]
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert collect_sorted_tuples(packed_df, "doc_id", "piece", "ids_crc32") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_corpus(
    spark, sample_dir, docs, no_docs, texts, name, stage
):
    assert rows_of(stage(spark, no_docs, sample_dir)) == []
    result_df = stage(spark, docs, sample_dir)
    if name == "packing":
        assert collect_by_id(result_df.where("piece = 0")).keys() == texts.keys()
        return
    output_texts = collect_texts(result_df)
    assert result_df.dtypes == docs.dtypes
    assert (
        {doc_id for doc_id in texts if not texts[doc_id]}
        < output_texts.keys()
        <= texts.keys()
    )
