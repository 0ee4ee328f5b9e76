"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count

from tallymill.cli import main
from tallymill.plans import shop as shop_jobs
from tallymill.plans import topics as topic_jobs
from tallymill.sources.filesystem import Location
from tallymill.sources.outputs import QUARANTINE
from tallymill.sources.schemas import TABLES
from tallymill.sources.tables import read_table, stream_parquet, stream_table
from tallymill.streaming import carts, consumers, fan_out, keyed, latest, shop, tallies
from tests.awkward import write_table
from tests.comparing import assert_same_rows, rows_of, collect_sorted_tuples
from tests.plain import actas as plain_actas
from tests.plain import shop as plain_shop
from tests.plain import topics as plain_topics
from tests.plain.values import group_by, table


def emitted_lines(log, output):
    return (
        fan_out.fan_out(log, output)
        .groupBy("line", "sink")
        .agg(count("*").alias("times"))
    )


def consume(log, output):
    return consumers.consume(log, "group", output)


@pytest.fixture
def in_instalments(spark, awkward_dir, tmp_path, output, monkeypatch):
    """Run a streaming job over a randomly ordered table in four micro-batches with two restarts."""
    monkeypatch.setattr(keyed, "MERGE_EVERY", 2)

    def run_job(job, table_name):
        rows = list(table(awkward_dir, table_name))
        random.Random(3).shuffle(rows)
        topic_dir = str(tmp_path / "topic")
        for batch_ids in ([0], [1, 2, 3], []):
            for batch_id in batch_ids:
                write_table(
                    topic_dir, table_name, rows[batch_id::4], f"part-{batch_id}"
                )
            result = job(
                stream_parquet(spark, topic_dir, TABLES[table_name], batch_bytes=1),
                output,
            )
        return rows_of(result)

    return run_job


@pytest.mark.parametrize(
    ("job", "name", "plain_version"),
    [
        (shop.pass_on_orders, "shop_event_log", plain_shop.stream_event_filter),
        (shop.enrich, "shop_event_log", plain_shop.stream_event_enrich),
        (shop.count_by_type, "shop_event_log", plain_shop.counts_by_type),
        (shop.count_views, "shop_event_log", plain_shop.stream_product_views),
        (shop.count_by_hour, "shop_event_log", plain_shop.stream_hourly_activity),
        (shop.drop_repeats, "shop_event_log", plain_shop.stream_event_dedup),
        (carts.track_carts, "shop_event_log", plain_shop.stream_cart_abandonment),
        (emitted_lines, "shop_event_log", plain_shop.shop_event_stream),
        (consume, "tally_log", plain_topics.tally_topic_consume),
        (tallies.total_reports, "tally_log", plain_topics.stream_tally_totals),
        (tallies.total_landings, "acta_details", plain_actas.stream_vote_totals),
    ],
)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    awkward_dir, in_instalments, job, name, plain_version
):
    assert_same_rows(in_instalments(job, name), plain_version(awkward_dir))


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    ("job", "name", "plain_version"),
    [
        (shop.drop_repeats, "shop_event_log", plain_shop.stream_event_dedup),
        (tallies.total_reports, "tally_log", plain_topics.stream_tally_totals),
    ],
)
def test_batch_is_committed_exactly_once_after_crash(
    awkward_dir, in_instalments, monkeypatch, job, name, plain_version, after_commit
):
    original_commit = Location.create_empty
    commit_attempts = []

    def crash_at_second_commit(marker):
        commit_attempts.append(marker)
        if len(commit_attempts) != 2 or after_commit:
            original_commit(marker)
        if len(commit_attempts) == 2:
            raise InterruptedError

    def run_with_retry(log, output):
        try:
            return job(log, output)
        except PySparkException:
            assert len(commit_attempts) == 2
            return job(log, output)

    monkeypatch.setattr(Location, "create_empty", crash_at_second_commit)
    assert_same_rows(in_instalments(run_with_retry, name), plain_version(awkward_dir))
    assert len(commit_attempts) == (4 if after_commit else 5)


def test_stream_rejects_existing_output_without_checkpoint(spark, awkward_dir, output):
    with output.publish() as version:
        version.write(shop.TOTALS, spark.range(1))
    with pytest.raises(ValueError, match="progress"):
        shop.count_by_type(shop.read_log_stream(spark, awkward_dir), output)


def test_consumer_groups_receive_unread_records_once(
    spark, awkward_dir, in_instalments, output
):
    commits = read_table(spark, awkward_dir, "group_commits")
    progress = in_instalments(
        lambda log, sink: consumers.resume_groups(log, commits, sink), "tally_log"
    )
    assert_same_rows(progress, plain_topics.consumer_group_resume(awkward_dir))
    assert output.appended(consumers.RECORDS).count() == sum(
        row["delivered"] for row in progress
    )

    log = stream_table(spark, awkward_dir, "tally_log")
    updated_commits = commits.unionByName(consumers.new_commits(output))
    assert consumers.resume_groups(
        log, updated_commits, output.child("again")
    ).isEmpty()


def record(number, message):
    metadata = dict(
        topic="t", partition_no=0, offset_no=number, appended_at=datetime(2025, 1, 1)
    )
    return metadata | dict(msg_key="k", msg_value=message)


def tally(number):
    return record(number, f"mesa={number} votos=1")


def shop_event(number):
    event_type = "PURCHASE" if number % 3 == 0 else "ADD_CART"
    event = dict(
        user=f"u{number // 2}",
        event=event_type,
        product="p",
        timestamp="2025-01-01T10:00",
    )
    return record(number, json.dumps(event))


def landing(number):
    metadata = dict(path=f"{number}.json", id_eleccion=1, worker_id="w")
    metadata["modified_at"] = datetime(2025, 1, 1)
    return metadata | {"data": {"detalle": [{"nvotos": "1"}]}}


@pytest.mark.parametrize(
    ("job", "name", "row"),
    [
        (carts.track_carts, "shop_event_log", shop_event),
        (tallies.total_reports, "tally_log", tally),
        (tallies.total_landings, "acta_details", landing),
    ],
)
def test_small_batch_does_not_rescan_history(
    spark, tmp_path, output, work_done, job, name, row
):
    def measure_batch(record_ids):
        write_table(
            tmp_path / "topic", name, map(row, record_ids), f"part-{record_ids.start}"
        )
        stream = stream_parquet(spark, f"{tmp_path}/topic", TABLES[name])
        return work_done(lambda: job(stream, output))

    assert measure_batch(range(3000)) >= 3000
    assert measure_batch(range(2995, 3005)) < 150


def test_polling_table_state_rows_are_bounded_by_bucket_count(spark, tmp_path, output):
    def run_batch(rows):
        write_table(
            tmp_path / "topic", "tally_log", rows, f"part-{rows[0]['offset_no']}"
        )
        stream = stream_parquet(spark, f"{tmp_path}/topic", TABLES["tally_log"])
        return collect_sorted_tuples(
            tallies.total_reports(stream, output), "mesas", "votos", "reportes"
        )

    assert run_batch([tally(number) for number in range(10_000)]) == [
        (10_000, 10_000, 10_000)
    ]
    newer = record(10_000, "mesa=1 votos=6")
    stale = record(-1, "mesa=2 votos=100")
    assert run_batch([newer, stale, tally(10_001)]) == [(10_001, 10_006, 10_003)]
    state = spark.read.format("statestore").load(f"{output.folder}/_progress")
    assert state.count() <= latest.NUM_BUCKETS < 10_000


def test_records_are_replayed_only_for_rewound_or_new_groups(spark, tmp_path, output):
    commits = []

    def resume(new_offsets, **group_offsets):
        if new_offsets:
            write_table(
                tmp_path / "topic",
                "tally_log",
                map(tally, new_offsets),
                f"part-{new_offsets[0]}",
            )
        committed_at = datetime(2025, 1, 1 + len(commits))
        commits.extend(
            (group, "t", 0, offset, committed_at)
            for group, offset in group_offsets.items()
        )
        log = stream_parquet(spark, str(tmp_path / "topic"), TABLES["tally_log"])
        previous_version_count = len(output.versions())
        commits_df = spark.createDataFrame(commits, TABLES["group_commits"])
        consumers.resume_groups(log, commits_df, output)
        new_versions = output.versions()[previous_version_count:]
        delivered = (
            rows_of(output.read(consumers.RECORDS, versions=new_versions))
            if new_versions
            else []
        )
        groups = group_by(delivered, "group_id").items()
        return {
            group: sorted(row["offset_no"] for row in rows) for (group,), rows in groups
        }

    assert resume(range(10), a=8, b=7) == {"a": [8, 9], "b": [7, 8, 9]}
    assert resume([10], a=2, c=9) == {"a": [*range(2, 11)], "b": [10], "c": [9, 10]}
    assert resume([11], b=11) == {"a": [11], "b": [11], "c": [11]}
    assert resume([]) == {}


def test_event_job_writes_five_sinks_and_quarantine(awkward_dir, output):
    main(
        [
            "shop-events",
            f"{awkward_dir}/shop_event_log.parquet",
            "--topic=shop",
            output.folder,
        ]
    )
    assert len(list(Path(output.versions()[0].path(fan_out.LINES)).glob("sink=*"))) == 5
    rejected = (
        row
        for row in plain_shop.event_quarantine(awkward_dir)
        if row["topic"] == "shop"
    )
    assert_same_rows(rows_of(output.appended(QUARANTINE)), rejected)


def test_strict_jobs_fail_on_invalid_message(spark, awkward_dir, output):
    with pytest.raises(PySparkException, match=r"_\w+ at \w+/\d+/\d+"):
        fan_out.fan_out(shop.read_log_stream(spark, awkward_dir), output, strict=True)
    with pytest.raises(PySparkException, match=r"_\w+ at \w+/\d+/\d+"):
        shop_jobs.quarantine_messages(
            shop_jobs.read_log(spark, awkward_dir), output, strict=True
        )
    assert not output.versions()


def test_producer_resumes_offsets_without_duplicates(spark, data_dir, tmp_path, output):
    feed = read_table(spark, data_dir, "tally_feed_lines")
    topics_dir = str(tmp_path / "topics")
    lines = sorted(table(data_dir, "tally_feed_lines"), key=lambda row: row["line_id"])
    for batch in (feed.orderBy("line_id").limit(100), feed, feed):
        log = topic_jobs.publish_keyed(batch, topics_dir, output)

    records = rows_of(log.orderBy("line_id"))
    keyed_lines = [
        (row["line_id"], *row["line"].split(":", 1)) for row in lines if row["line"]
    ]
    keyed_lines = [line for line in keyed_lines if len(line) == 3]
    assert [
        (row["line_id"], row["msg_key"], row["msg_value"]) for row in records
    ] == keyed_lines
    assert output.latest(QUARANTINE).count() == len(lines) - len(records)
    for sequence_col, key_col in (
        ("offset_no", "partition_no"),
        ("key_seq", "msg_key"),
    ):
        for group_rows in group_by(records, "topic", key_col).values():
            assert [row[sequence_col] for row in group_rows] == list(
                range(len(group_rows))
            )
    assert len(group_by(records, "msg_key", "partition_no")) == len(
        group_by(records, "msg_key")
    )
    assert {row["partition_no"] for row in records} == ({0, 1, 2} if lines else set())


def test_consumer_reads_published_records(spark, awkward_dir, tmp_path, output):
    topics_dir = str(tmp_path / "topics")
    main(["publish-tallies", awkward_dir, topics_dir, str(tmp_path / "producer")])
    main(["consume", topics_dir, "--topic=votes-1", "--group=board", output.folder])
    sent = spark.read.parquet(topics_dir, recursiveFileLookup=True).where(
        "topic = 'votes-1'"
    )
    received = spark.read.parquet(f"{output.folder}/board/{consumers.RECORDS}")
    columns = ("partition_no", "offset_no", "msg_key", "msg_value")
    assert (
        collect_sorted_tuples(received, *columns)
        == collect_sorted_tuples(sent, *columns)
        != []
    )


def test_round_trip_delivers_each_line_once_per_group(
    spark, data_dir, tmp_path, output
):
    feed = read_table(spark, data_dir, "tally_feed_lines")
    topics_dir = str(tmp_path / "topics")
    initial, rerun, other_group = (
        rows_of(topic_jobs.round_trip(feed, topics_dir, g, output)) for g in "aab"
    )
    lines = sorted(table(data_dir, "tally_feed_lines"), key=lambda row: row["line_id"])
    messages = (
        dict(zip(("topic", "key", "value"), (row["topic"], *row["line"].split(":", 1))))
        for row in lines
        if ":" in (row["line"] or "")
    )
    expected = {
        key: (len(group_rows), group_rows[0]["value"], group_rows[-1]["value"])
        for key, group_rows in group_by(messages, "topic", "key").items()
    }
    for rows in (initial, rerun, other_group):
        actual = {
            key: (row["delivered"], row["first_value"], row["last_value"])
            for key, (row,) in group_by(rows, "topic", "msg_key").items()
        }
        assert actual == expected and len(rows) == len(expected)
        for group_rows in group_by(rows, "topic", "partition_no").values():
            delivered_count = sum(row["delivered"] for row in group_rows)
            assert {row["committed_offset"] for row in group_rows} == {delivered_count}
    for group_rows in group_by(initial, "topic").values():
        assert sum(row["first_run"] for row in group_rows) == min(
            6, sum(row["delivered"] for row in group_rows)
        )
    consumer = output.child("consumer")
    reports = (
        consumer.read(topic_jobs.OFFSETS, versions=[run])
        for run in consumer.versions()[:2]
    )
    first_run_offsets, final_offsets = map(rows_of, reports)
    expected_lag = sum(row["delivered"] - row["first_run"] for row in initial)
    assert sum(row["lag"] for row in first_run_offsets) == expected_lag
    assert not any(row["lag"] for row in final_offsets)


def test_both_producers_send_messages_to_kafka_writer(awkward_dir, output, monkeypatch):
    original_save = DataFrameWriter.save
    sent_batches = []

    def mock_kafka_save(writer, path=None, format=None, **options):
        if format != "kafka":
            return original_save(writer, path, format, **options)
        assert options == {"kafka.bootstrap.servers": "broker.example:9092"}
        sent_batches.append(rows_of(writer._df))

    monkeypatch.setattr(DataFrameWriter, "save", mock_kafka_save)
    target = "kafka://broker.example:9092"
    for _ in range(2):
        main(["publish-tallies", awkward_dir, target, output.child("tallies").folder])
    source = f"{awkward_dir}/shop_event_log.parquet"
    main(
        ["publish-events", source, target, "--to=clean", output.child("events").folder]
    )

    reports, rerun_reports, events = sent_batches
    lines = sorted(
        table(awkward_dir, "tally_feed_lines"), key=lambda row: row["line_id"]
    )
    assert (
        len(reports) == sum(":" in (row["line"] or "") for row in lines)
        and not rerun_reports
    )
    for (topic, key), group_rows in group_by(reports, "topic", "key").items():
        topic_lines = (row["line"] or "" for row in lines if row["topic"] == topic)
        expected_lines = [line for line in topic_lines if line.startswith(f"{key}:")]
        assert [f"{key}:{row['value']}" for row in group_rows] == expected_lines
    messages = plain_shop.event_json_publish(awkward_dir)
    expected_events = (
        dict(topic="clean", key=None, value=row["msg_value"]) for row in messages
    )
    assert_same_rows(events, expected_events)
