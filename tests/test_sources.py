"""Tests for reading files and publishing outputs."""

import gzip
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from tallymill.sources import files, scratch, topics
from tallymill.sources.filesystem import Location
from tests.comparing import read_published_files, collect_sorted_tuples


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, monkeypatch):
    folder = tmp_path / "run 1+%" / "worker_1" / "processed"
    folder.mkdir(parents=True)
    (folder / "long.jsonl").write_text("".join(f"{n}\r\n" for n in range(1, 3001)))
    (tmp_path / "short.jsonl").write_bytes(b"a\n\n\xff")
    monkeypatch.setattr(files, "SPLIT_BYTES", 1001)

    lines = files.FileSource(spark, str(tmp_path)).numbered_lines()
    long_file_df = lines.where("worker_id = 'worker_1'")
    assert collect_sorted_tuples(long_file_df.select("path").distinct()) == [
        ("run 1+%/worker_1/processed/long.jsonl",)
    ]
    assert long_file_df.where("line_no = int(line)").count() == 3000
    short_file_rows = collect_sorted_tuples(
        lines.where("path = 'short.jsonl'"), "line_no", "line"
    )
    assert short_file_rows == [(1, "a"), (2, ""), (3, "\ufffd")]


def test_parallel_file_write_preserves_line_order(spark, output, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = (
        spark.range(5000)
        .repartition(7)
        .select(
            when(col("id") < 4000, "a/hot").otherwise("b/cold").alias("path"),
            "id",
            col("id").cast("string").alias("line"),
        )
    )
    with output.publish() as version:
        version.write_files(lines, "id", "line")
    written = {
        path: list(map(int, text.split()))
        for path, text in read_published_files(output).items()
    }
    assert written == {"a/hot": list(range(4000)), "b/cold": list(range(4000, 5000))}


def test_write_files_prevents_path_traversal(spark, output):
    paths = [
        "../up.json",
        "/root.json",
        "a//b.json",
        "nul\0.json",
        "é" * 200,
        "fine.json",
    ]
    lines = spark.createDataFrame(
        [(path, 1, path) for path in paths], ["path", "place", "line"]
    )
    with output.publish() as version:
        manifest = collect_sorted_tuples(
            version.write_files(lines, "place", "line"), "stored_as", "path"
        )
    assert read_published_files(output) == {
        stored_as: path + "\n" for stored_as, path in manifest
    }
    assert len(manifest) == len(paths) and ("fine.json", "fine.json") in manifest


def test_file_source_reads_hidden_and_special_character_paths(spark, tmp_path):
    contents = {"_a/b/c/.d/_e.json": "1", "empty.json": "", "x [1]{a,b}*?.json": "2\n3"}
    for path, text in (
        contents | {"notes.txt": "", "_temporary/0/part.json": "4"}
    ).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    (tmp_path / "lines.gz").write_bytes(gzip.compress(b"a\nb"))
    documents = files.FileSource(spark, str(tmp_path), "*.json").documents()
    assert dict(collect_sorted_tuples(documents, "path", "body")) == contents
    gzip_lines = files.FileSource(spark, str(tmp_path / "lines.gz")).numbered_lines()
    assert collect_sorted_tuples(gzip_lines, "line_no", "line") == [(1, "a"), (2, "b")]


def test_interrupted_publish_keeps_previous_version_current(spark, output):
    with output.publish() as version:
        version.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), output.publish() as version:
        version.write("numbers", spark.range(50))
        raise InterruptedError
    assert output.latest("numbers").count() == 2

    with output.publish() as version:
        version.write("numbers", spark.range(3))
    assert [version.number for version in output.versions()] == [0, 1]
    assert output.latest("numbers").count() == 3
    assert output.appended("numbers").count() == 5


def test_new_version_overwrites_or_deletes_keys_in_scope(spark, output):
    for scope, df in [
        (spark.range(3), spark.range(3)),
        (spark.range(2), spark.range(1)),
    ]:
        with output.publish() as version:
            version.write("scope", scope)
            version.write("rows", df.withColumn("run", lit(version.number)))
    assert collect_sorted_tuples(output.current("rows", "scope", ["id"])) == [
        (0, 1),
        (2, 0),
    ]


def test_location_lists_directory_entries(spark, tmp_path):
    folder = tmp_path / "a b,c"
    assert Location(spark, str(folder)).names() == []
    folder.mkdir()
    assert Location(spark, str(folder)).names() == []
    for name in ("z", "x,y", "{w}"):
        (folder / name).touch()
    assert Location(spark, str(folder)).names() == ["x,y", "z", "{w}"]


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    assert scratch.create_run_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_run_folder(cluster_session, "x")


def test_kafka_columns_round_trip_through_log_records(spark):
    kafka_df = spark.createDataFrame(
        [(None, "ñ".encode(), "shop", 2, 2**40, datetime(2025, 1, 1))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    records = topics.from_kafka(kafka_df)
    assert records.schema.simpleString() == topics.LOG_RECORD.simpleString()
    assert collect_sorted_tuples(topics.to_kafka(records)) == [("shop", None, "ñ")]


def test_kafka_options_include_group_id_and_topics():
    options = topics.kafka_options("kafka://broker.example:9092", ["a", "b"], "board")
    assert (options["kafka.group.id"], options["subscribe"]) == ("board", "a,b")
