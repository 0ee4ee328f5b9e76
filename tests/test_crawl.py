"""Crawl tests that run against a fake service, with no network access."""

import io
import json
import os
import sys
from datetime import datetime
from functools import partial
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from tallymill import cli
from tallymill.plans import crawl, ingest, progress
from tallymill.plans.landed import LandedTables
from tallymill.sources.outputs import QUARANTINE
from tallymill.sources.service import HttpService, RecordedService
from tallymill.sources.tables import read_table
from tests.awkward import write_table
from tests.comparing import assert_same_rows, rows_of, collect_sorted_tuples
from tests.plain import crawl as plain
from tests.plain.fetching import election_crawl_fetch
from tests.plain.responses import landing_path

# Pickle by value: the fake service runs in Spark tasks, which can't import the tests package.
cloudpickle.register_pickle_by_value(sys.modules["tests"])

SITE_RESPONSES = {
    "raw/fecha/listarFecha.json": {"fecha": "2025-10-05"},
    plain.ROOT_FEED_PATH: [
        {"ubigeo": "01", "nombre": "NORTE"},
        {"ubigeo": "02", "nombre": "SUR"},
    ],
    "raw/ubigeos/provincias/01.json": [{"ubigeo": "0101"}],
    "raw/ubigeos/provincias/02.json": [{"ubigeo": "0201"}],
    "raw/ubigeos/distritos/0101.json": [{"ubigeo": "010101"}],
    "raw/ubigeos/distritos/0201.json": [{"ubigeo": "020101"}],
    "raw/locales/010101.json": [{"codigoLocalVotacion": "1"}],
    "raw/locales/020101.json": [],
    "raw/actas/listado/010101_pagina_0.json": {
        "totalPaginas": 2,
        "content": [{"id": 1}],
    },
    "raw/actas/listado/010101_pagina_1.json": {
        "totalPaginas": 2,
        "content": [{"id": 2}],
    },
    "raw/actas/detalle/1.json": {
        "id": 1,
        "detalle": [{"nagrupacionPolitica": 4, "nvotos": 30}],
    },
    "raw/actas/detalle/2.json": {
        "id": 2,
        "detalle": [{"nagrupacionPolitica": 4, "nvotos": "5"}],
    },
}


class FlakyOpener:
    """Fails the first request for each path with a 503. Paths in `down` are always unreachable."""

    def __init__(self, down):
        self.down, self.asked = down, set()

    def open(self, request, timeout):
        url = request.full_url
        path = landing_path(request.full_url)
        if path in self.down:
            raise URLError("unreachable")
        if path not in self.asked:
            self.asked.add(path)
            raise HTTPError(url, 503, "busy", {}, io.BytesIO(b"busy"))
        body = json.dumps({"success": True, "data": SITE_RESPONSES[path]}).encode()
        return addinfourl(
            io.BytesIO(body), {"Content-Type": "application/json"}, url, 200
        )


def run_crawl(output, monkeypatch, down=()):
    """Crawl the first department through the CLI and return the requests made by this run."""
    service = partial(HttpService, new_opener=lambda: FlakyOpener(down))
    monkeypatch.setattr(cli, "HttpService", service)
    previous_version_count = len(output.versions())
    options = ["--ubigeos=01", "--elections=10", "--connections=2", "--pause=0"]
    cli.main(["crawl", "https://results.example/backend", output.folder, *options])
    return output.read(
        crawl.REQUESTS, versions=output.versions()[previous_version_count:]
    )


def test_crawl_traverses_hierarchy_and_rerun_resumes_from_failures(output, monkeypatch):
    blocked = "raw/actas/listado/010101_pagina_1.json"
    first_run_df = run_crawl(output, monkeypatch, down=[blocked])
    failed_df = first_run_df.where("outcome != 'landed'")
    assert collect_sorted_tuples(failed_df, "path", "outcome") == [
        (blocked, "no_answer")
    ]
    assert {path for (path,) in collect_sorted_tuples(first_run_df, "path")} == {
        p for p in SITE_RESPONSES if "2" not in p
    }
    checkpoints = output.child(progress.CHECKPOINTS)
    assert collect_sorted_tuples(
        checkpoints.latest(progress.CHECKPOINTS), "ultima_pagina"
    ) == [(0,)]

    second_run_df = run_crawl(output, monkeypatch)
    assert collect_sorted_tuples(second_run_df, "path") == [
        ("raw/actas/detalle/2.json",),
        (blocked,),
    ]
    unassigned_df = progress.plan_crawl(
        LandedTables.from_output(output), output.child("plan")
    )
    assert collect_sorted_tuples(unassigned_df, "path") == [
        ("raw/ubigeos/provincias/02.json",)
    ]
    assert collect_sorted_tuples(
        checkpoints.latest(progress.CHECKPOINTS), "ultima_pagina"
    ) == [(1,)]
    assert output.appended(QUARANTINE).isEmpty()


@pytest.mark.parametrize(
    "services", ["https://a.example", "https://a.example,https://a.example/"]
)
def test_two_elections_cannot_share_a_service(output, services, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "crawl",
                services,
                output.folder,
                "--ubigeos=01",
                "--elections",
                "10",
                "11",
            ]
        )
    assert "service of its own" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("prefix", "options"), [("10/w1", []), ("w1", ["--election=10"])]
)
def test_ingests_directly_from_worker_folder(tmp_path, output, prefix, options):
    for path, data in {**SITE_RESPONSES, "raw/actas/detalle/2.json": None}.items():
        file = tmp_path / "landed" / prefix / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps({"data": data}, indent=2))
    failed_feed = tmp_path / "landed" / f"{prefix}-later" / plain.ROOT_FEED_PATH
    failed_feed.parent.mkdir(parents=True)
    failed_feed.write_text('{"success": false, "data": null}')
    os.utime(failed_feed, (2**31 - 1, 2**31 - 1))
    source_args = ["--folders", str(tmp_path / "landed"), *options]
    for _ in range(1 + len(options)):
        cli.main(
            ["ingest", *source_args, "--ubigeos=01", "--format=json", output.folder]
        )

    manifest_df = ingest.read_ingested(output, ingest.MANIFEST, "json")
    columns = (
        "id_eleccion",
        "locales",
        "actas_listado",
        "actas_detalle",
        "errores_detalle",
    )
    assert collect_sorted_tuples(manifest_df, *columns) == [(10, 1, 2, 1, 1)]
    votes_df = ingest.read_ingested(output, ingest.VOTES, "json")
    assert collect_sorted_tuples(votes_df, "nombre_departamento", "nvotos") == [
        ("NORTE", "30")
    ]


def test_ingest_writes_manifest_for_worker_without_listing_pages(tmp_path, output):
    root_feed = tmp_path / "landed" / "w1" / plain.ROOT_FEED_PATH
    root_feed.parent.mkdir(parents=True)
    root_feed.write_text(json.dumps({"data": SITE_RESPONSES[plain.ROOT_FEED_PATH]}))
    source_args = ["--folders", str(tmp_path / "landed"), "--election=10"]
    cli.main(["ingest", *source_args, "--ubigeos=01", output.folder])
    manifest_df = ingest.read_ingested(output, ingest.MANIFEST)
    assert collect_sorted_tuples(
        manifest_df, "id_eleccion", "departamentos", "actas_listado"
    ) == [(10, 1, 0)]
    assert ingest.read_ingested(output, ingest.VOTES).isEmpty()


def test_batched_replay_routes_responses_by_outcome(spark, awkward_dir, output):
    landed = LandedTables.from_tables(spark, awkward_dir)
    service = RecordedService(read_table(spark, awkward_dir, "service_responses"))
    requests_df = crawl.Crawl(service, output, landed, requests_per_wave=25).run(
        landed.listing_pages.select("id_eleccion").distinct(),
        read_table(spark, awkward_dir, "worker_launches"),
    )
    expected = (row for row in election_crawl_fetch(awkward_dir) if row["run_no"] == 1)
    assert_same_rows(rows_of(requests_df), expected)
    for table, outcome_filter in [
        (crawl.DOCUMENTS, "outcome = 'landed'"),
        (QUARANTINE, "outcome NOT IN ('landed', 'no_data', 'no_answer')"),
    ]:
        stored_ids = collect_sorted_tuples(output.appended(table), "response_id")
        assert (
            stored_ids
            == collect_sorted_tuples(requests_df.where(outcome_filter), "response_id")
            != []
        )


def test_replay_scans_recording_twice_regardless_of_batch_count(
    spark, tmp_path, output
):
    responses = {
        "ubigeos/departamentos": [{"ubigeo": "01"}],
        "ubigeos/provincias?idUbigeoDepartamento=01": [{"ubigeo": "0101"}],
        "ubigeos/distritos?idUbigeoProvincia=0101": [{"ubigeo": "010101"}],
        "ubigeos/locales?idUbigeo=010101": [],
        "actas?pagina=0&idUbigeo=10101": {"content": [{"id": n} for n in range(12)]},
        **{f"actas/{n}": {"id": n} for n in range(12)},
    }
    defaults = dict(id_eleccion=10, fetched_at=datetime(2025, 1, 1), status=200)
    rows = [
        dict(
            defaults,
            response_id=n,
            url=f"/backend/{route}",
            body=json.dumps({"data": data}),
        )
        for n, (route, data) in enumerate(responses.items())
    ]
    write_table(tmp_path, "service_responses", rows)
    write_table(
        tmp_path, "worker_launches", [dict(launch_id=1, worker_id="w", ubigeos="01")]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    recording_df = read_table(spark, str(tmp_path), "service_responses")
    service = RecordedService(recording_df.mapInArrow(count_rows, recording_df.schema))
    requests_df = crawl.Crawl(service, output, requests_per_wave=4).run(
        recording_df.select("id_eleccion").distinct(),
        read_table(spark, str(tmp_path), "worker_launches"),
    )
    assert collect_sorted_tuples(requests_df, "outcome") == [("landed",)] * len(rows)
    assert len(output.versions()) == 7
    assert rows_read.value == 2 * len(rows)
