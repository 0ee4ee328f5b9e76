"""Integration tests that run the vote jobs on files through the CLI.

The input files are synthetic and include deliberately malformed records.
"""

import gzip
import json
from pathlib import Path

import pytest

from tallymill.cli import main
from tallymill.operators.cleaning import read_record
from tallymill.operators.records import LineFiles
from tallymill.plans import cleaning, folder_flow, normalising, vote_totals
from tallymill.plans.consolidation import ConsolidatedVotes
from tallymill.plans.landed import LandedTables
from tallymill.sources.files import FileSource
from tallymill.sources.outputs import QUARANTINE, Output
from tallymill.sources.tables import read_table
from tests.comparing import read_published_files, read_part_lines, collect_sorted_tuples

MALFORMED_JSONL = '{"a":1}\n{"a":\n2}\n\n{"b":"\\u00f1"}\n{broken\n{"a":4}\n'
VOTES_JSONL = """\
{"nombre_departamento":" NORTE ","nagrupacion_politica":"A","nvotos":10,"candidato_nombres":"ANA"}
{"nombre_departamento":"NORTE","nagrupacion_politica":"A","nvotos":"5","id_acta":1,"nposicion":1}
{"nombre_departamento":"NORTE","nagrupacion_politica":null,"descripcion":" NULOS ","nvotos":3}
{"nombre_departamento":"NORTE","nagrupacion_politica":0,"nvotos":2}
{"nagrupacion_politica":"A","nvotos":"12.5"}

{"nombre_departamento":"SUR","nagrupacion_politica":"B","nvotos":12.7,"id_acta":1,"nposicion":1}
{bad json
"""
LONG_PATH = f"año 2025/{'w' * 100}/processed/{'ñ' * 100} #1.jsonl"
EXPECTED_TOTALS = [
    "DESCONOCIDO\tA\t0",
    "NORTE\tA\t15",
    "NORTE\tNULOS\t3",
    "NORTE\tVOTOS BLANCOS/NULOS\t2",
    "SUR\tB\t12",
]


@pytest.fixture
def folder_of(tmp_path_factory):
    def write_files(files):
        input_dir = tmp_path_factory.mktemp("input")
        for relative_path, text in files.items():
            (input_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / relative_path).write_text(text, "utf-8")
        return str(input_dir)

    return write_files


def vote_file_path(worker, run="run"):
    return f"{run}/{worker}/processed/actas_detalle_votos.jsonl"


def published(output, table):
    return read_part_lines(output.versions()[-1].path(table))


@pytest.mark.parametrize(
    ("options", "kept", "counts"),
    [
        ([], [{"a": 1}, {"a": 2}, {"b": "ñ"}], (5, 3, 1, 0)),
        (["--required", " a,,"], [{"a": 1}, {"a": 2}], (5, 2, 1, 1)),
        (
            ["--required=a", "--fill-missing"],
            [{"a": 1}, {"a": 2}, {"b": "ñ", "a": None}],
            (5, 3, 1, 0),
        ),
        (["--resync"], [{"a": 1}, {"a": 2}, {"b": "ñ"}, {"a": 4}], (6, 4, 1, 0)),
    ],
)
def test_clean_keeps_valid_records_and_quarantines_malformed(
    folder_of, output, options, kept, counts
):
    source = folder_of({"votes.jsonl": MALFORMED_JSONL}) + "/votes.jsonl"
    main(["clean", source, output.folder, *options])

    lines = read_published_files(output)["votes.jsonl"].splitlines()
    assert list(map(json.loads, lines)) == kept
    assert not any("\\u" in line for line in lines)
    count_cols = ("total", "kept", "dropped_parse", "dropped_missing")
    assert collect_sorted_tuples(output.latest(cleaning.COUNTS), *count_cols) == [
        counts
    ]
    quarantined = collect_sorted_tuples(
        output.latest(QUARANTINE), "path", "first_line", "lost_text"
    )
    assert quarantined == [("votes.jsonl", 6, "{broken")]


@pytest.mark.parametrize(
    ("last_line", "passes", "pieces"), [("{broken", 1, 3), ("}", 2, 1)]
)
def test_resync_rescans_input_only_for_nested_objects(spark, last_line, passes, pieces):
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    rows = [
        ("a.jsonl", n, "w", line)
        for n, line in enumerate(['{"a":', '{"b":1}', last_line])
    ]
    lines = spark.createDataFrame(
        rows, "path string, line_no long, worker_id string, line string"
    )
    files = LineFiles(
        lines.coalesce(1).mapInArrow(count_lines, lines.schema), read_record
    )
    assert files.read_resyncing().count() == pieces
    assert lines_read.value == passes * len(rows)


def test_count_overwrites_totals_and_reports_skipped_lines(folder_of, output, capsys):
    main(["count", folder_of({"old.jsonl": '{"nvotos": 1}'}), output.folder])
    main(["count", folder_of({"votes.jsonl": VOTES_JSONL}), output.folder])
    assert published(output, vote_totals.TOTALS) == EXPECTED_TOTALS
    assert "|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_rerunning_map_does_not_change_reduced_totals(folder_of, output, capsys):
    map_output = output.child("mapped")
    reduce_output = output.child("reduced")
    for _ in range(2):
        main(["map-pairs", folder_of({"votes.jsonl": VOTES_JSONL}), map_output.folder])
    pairs_path = map_output.versions()[-1].path(vote_totals.PAIRS)
    assert capsys.readouterr().out.endswith(f"pairs: {pairs_path}\n")
    for source in (
        pairs_path,
        map_output.folder,
        f"{map_output.folder}/{vote_totals.PAIRS}",
    ):
        main(["reduce-pairs", source, reduce_output.folder])
        assert published(reduce_output, vote_totals.TOTALS) == EXPECTED_TOTALS


def test_upload_overwrites_only_matching_worker_partitions(spark, folder_of, output):
    first_upload = folder_of(
        {
            vote_file_path("w1"): '{"nvotos": 1}',
            vote_file_path("w1", "rerun"): '{"nvotos":\n2}',
            vote_file_path("w2"): '{"nvotos": 10}',
            vote_file_path("w3"): '{"nvotos": 100}',
            vote_file_path("w4"): '{"nvotos": 1000}',
            "run/idle/manifest_worker.json": "{}",
        }
    )
    second_upload = folder_of(
        {
            vote_file_path("w2"): '{"nvotos": 20}\n7',
            vote_file_path("w3"): "{cut",
            vote_file_path("w4"): "",
        }
    )
    main(["consolidate", first_upload, output.folder])
    main(["consolidate", second_upload, output.folder])
    assert collect_sorted_tuples(
        ConsolidatedVotes(output).report(FileSource(spark, first_upload).files)
    ) == [
        ("idle", "not_found", 0, 0, 0, 0),
        ("w1", "published", 2, 3, 2, 3),
        ("w2", "published", 1, 2, 2, 20),
        ("w3", "published", 1, 1, 0, 0),
        ("w4", "published", 1, 0, 0, 0),
    ]
    totals_output = Output(spark, output.folder + "-totals")
    main(["count", output.folder, totals_output.folder])
    assert published(totals_output, vote_totals.TOTALS) == [
        "DESCONOCIDO\tVOTOS BLANCOS/NULOS\t23"
    ]


def test_upload_writes_compressed_files_with_bounded_record_count(spark, output):
    line = VOTES_JSONL.splitlines()[0]
    lines = spark.range(60_000, numPartitions=1).selectExpr(
        f"'{vote_file_path('w1')}' AS path",
        "id AS line_no",
        "'w1' AS worker_id",
        f"'{line}' AS line",
    )
    consolidated = ConsolidatedVotes(output)
    consolidated.upload(lines)
    files = [
        part.read_bytes() for part in Path(output.folder).rglob("worker=w1/part-*")
    ]
    assert sum(map(len, files)) < 60_000 * len(line) / 10
    lines_per_file = [gzip.decompress(file).decode().splitlines() for file in files]
    assert (
        sum(lines_per_file, []) == [line] * 60_000
        and max(map(len, lines_per_file)) <= 50_000
    )
    assert collect_sorted_tuples(consolidated.report(lines), "records", "votos") == [
        (60_000, 600_000)
    ]


def test_vote_flow_is_idempotent(folder_of, output):
    input_dir = folder_of(
        {vote_file_path("w1"): VOTES_JSONL, vote_file_path("w2") + ".tmp": VOTES_JSONL}
    )
    for _ in range(2):
        main(["vote-flow", input_dir, output.folder])
        assert published(output.child("count"), vote_totals.TOTALS) == EXPECTED_TOTALS


def test_vote_flow_handles_files_without_valid_records(folder_of, output):
    main(["vote-flow", folder_of({vote_file_path("w1"): "{cut"}), output.folder])
    assert published(output.child("count"), vote_totals.TOTALS) == []


def test_election_flow_is_idempotent(awkward_dir, output):
    def run_flow():
        main(["election-flow", "--tables", awkward_dir, output.folder])
        return published(output.child("count"), vote_totals.TOTALS)

    first_totals = run_flow()
    assert first_totals and run_flow() == first_totals
    assert not any("X0000000" in line for line in first_totals)


def test_election_flow_stores_all_vote_lines_compressed(spark, awkward_dir, output):
    totals = vote_totals.count_landed(
        LandedTables.from_tables(spark, awkward_dir), output
    ).totals

    def read_stage_lines(stage, pattern):
        parts = Path(output.child(stage).folder).rglob(pattern)
        return sorted(
            x for part in parts for x in gzip.decompress(part.read_bytes()).splitlines()
        )

    processed_lines = read_stage_lines("processed", "part-*.json*")
    assert processed_lines == read_stage_lines("consolidated", "part-*.txt*")
    assert (
        len(processed_lines)
        == sum(count for (count,) in collect_sorted_tuples(totals, "lineas"))
        > 0
    )


def test_compact_excludes_personal_data(folder_of, output):
    main(["compact", folder_of({vote_file_path("w1"): VOTES_JSONL}), output.folder])
    votes = output.latest(vote_totals.COMPACT)
    quarantined = output.latest(QUARANTINE)
    assert collect_sorted_tuples(votes, "department", "votos", "copias") == [
        ("SUR", 12, 2)
    ]
    assert collect_sorted_tuples(quarantined, "first_line") == [(1,), (3,), (4,), (5,)]
    assert "ANA" not in repr(
        collect_sorted_tuples(votes) + collect_sorted_tuples(quarantined)
    )


def test_deep_clean_normalises_folder_and_reports_failures(folder_of, output):
    input_dir = folder_of(
        {
            "w1/raw/a.json": '{"a": " x ",\n "b": null}',
            "w1/raw/cut.json": '{"a":',
            "w1/processed/good.jsonl": '{"n": 1}\n\nnull\n[" ", 2]\n',
            "w1/processed/bad.jsonl": "1\n{\n}",
            "w1/notes.txt": "{",
            "w1/raw/empty.json": "",
            "w1/raw/_m.json": "[null]",
            LONG_PATH: "",
        }
    )
    counts = normalising.normalise_folder(input_dir, output)
    assert counts == dict(json_files=2, jsonl_files=2, failed_files=3, jsonl_records=2)
    assert read_published_files(output) == {
        "w1/raw/a.json": '{"a":"x"}\n',
        "w1/raw/_m.json": "[]\n",
        "w1/processed/good.jsonl": '{"n":1}\n[2]\n',
        LONG_PATH: "",
    }
    assert dict(
        collect_sorted_tuples(output.latest(normalising.FAILURES), "path", "line_no")
    ) == {
        "w1/processed/bad.jsonl": 2,
        "w1/raw/cut.json": None,
        "w1/raw/empty.json": None,
    }
    rerun_output = Output(output.spark, output.folder + "-again")
    assert normalising.normalise_folder(output.folder, rerun_output) == counts | {
        "failed_files": 0
    }
    assert read_published_files(rerun_output) == read_published_files(output)


def test_folder_flow_output_is_readable_by_downstream_jobs(folder_of, output, capsys):
    first_output, second_output, flow_output = map(
        output.child, ["first", "second", "flow"]
    )
    main(
        [
            "folder-flow",
            folder_of({"old/gone.jsonl": '{"nvotos": 1}'}),
            first_output.folder,
        ]
    )
    input_files = {
        vote_file_path("w1"): VOTES_JSONL,
        LONG_PATH: '" "\n[\nnull]',
        "w2/.x.jsonl": "",
        "w2/y": "1",
    }
    main(["folder-flow", folder_of(input_files), first_output.folder])
    assert (
        f"files: {first_output.versions()[-1].path('files')}" in capsys.readouterr().out
    )
    assert read_published_files(first_output).keys() == input_files.keys() - {"w2/y"}
    assert read_published_files(first_output)[LONG_PATH] == "[]\n"
    assert collect_sorted_tuples(
        first_output.latest(QUARANTINE), "first_line", "lost_text"
    ) == [(8, "{bad json")]

    main(["folder-flow", first_output.folder, second_output.folder])
    main(["vote-flow", second_output.folder, flow_output.folder])
    assert read_published_files(second_output) == read_published_files(first_output)
    before, after = (
        collect_sorted_tuples(run.latest(folder_flow.SUMMARY))
        for run in (first_output, second_output)
    )
    assert before == after
    for job_output in (first_output, second_output, flow_output.child("count")):
        assert published(job_output, vote_totals.TOTALS) == EXPECTED_TOTALS


def test_large_and_deeply_nested_records_are_preserved(folder_of, output):
    values = [
        "[" * 1100 + "]" * 1100,
        '{"a":' * 50_000 + "1" + "}" * 50_000,
        "9" * 5000,
    ]
    values.append(f'{{"{"n" * 50_001}":0.{"1" * 1001}}}')
    lines = [
        line
        for value in values
        for line in (value, f'{{"x":{value},"nvotos":2.5}}', "{}")
    ]
    text = "".join(line + "\n" for line in lines)
    input_dir, flow_output, clean_output = folder_of({"w/v.jsonl": text}), *map(
        output.child, "ab"
    )
    main(["folder-flow", input_dir, flow_output.folder])
    assert read_published_files(flow_output) == {"w/v.jsonl": text}
    assert published(flow_output, vote_totals.TOTALS) == [
        "DESCONOCIDO\tVOTOS BLANCOS/NULOS\t8"
    ]
    main(["clean", input_dir, clean_output.folder, "--required=nvotos"])
    assert read_published_files(clean_output)["w/v.jsonl"].splitlines() == lines[1::3]


def test_strict_deep_clean_publishes_nothing_on_invalid_json(
    spark, folder_of, awkward_dir, output, capsys
):
    with pytest.raises(SystemExit):
        main(
            [
                "deep-clean",
                "--strict",
                folder_of({"w1/bad.jsonl": "1\n{"}),
                output.folder,
            ]
        )
    assert "w1/bad.jsonl, line 2" in capsys.readouterr().err
    with pytest.raises(normalising.InvalidJsonError):
        normalising.normalise_lines(
            read_table(spark, awkward_dir, "vote_lines"), output, True
        )
    assert not output.versions()


def test_deep_clean_returns_zero_counts_for_missing_folder(tmp_path, output):
    assert set(
        normalising.normalise_folder(str(tmp_path / "missing"), output).values()
    ) == {0}


def test_reports_are_listed_and_published(awkward_dir, output, capsys):
    main(["reports"])
    assert "vote_pairs_reduce: The votes" in capsys.readouterr().out
    main(["report", "vote_pairs_reduce", awkward_dir, output.folder])
    assert output.latest("vote_pairs_reduce").count() > 0
