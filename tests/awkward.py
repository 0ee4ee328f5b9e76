"""Generators for small input tables with a high proportion of edge cases.

All data is synthetic, including the candidate names and the corrupted text.
Keys have low cardinality, so ties, duplicates and near matches are frequent.
"""

import html
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.sources.schemas import TABLES

ABSENT = object()
ELECTIONS = [7, 2**40]
WORKERS = ["w1", "w10", "w2", "007", "", "año/x=1 %20"]
DISTRICTS = ["010101", "010102", "010201", "020101", "+07", "000", "A B", "30104"]
NAMES = ["NORTE", "NORTE", " NORTE\xa0", "norte", "SUR|ESTE", "", " ", "ÑAÑA 😀", None]
PARTIES = ["1", "1", "2", "2", "10", "0", "2 ", "", None, "\uffff", "😀"]
DESCRIPTIONS = ["VOTOS NULOS", " VOTOS NULOS\u2003", "VOTOS IMPUGNADOS", "2", "", None]
VOTES = [
    *"0123456789",
    "25",
    " 7\x1f",
    "+03",
    "-4",
    "12.5",
    "",
    "x",
    None,
    "1_0",
    "٣",
    "9" * 20,
]
EVENT_TYPES = ["VIEW_PRODUCT", "VIEW_PRODUCT", "ADD_CART", "PURCHASE"]
JSON_EDGE_CASES = [
    None,
    ABSENT,
    True,
    False,
    "",
    " ",
    [],
    {},
    0,
    -3,
    2**31,
    2**63,
    "12",
    "x",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-10-12",
    "2025-10-12 10:00:00",
    "2025-10-12T10:00:00Z",
    "2025-02-30T10:00",
    "2025-10-12T24:00:00",
    "2025-10-12T10:00:60",
    "2025-10-12T10:00:00\n",
    "2025-10-12T10:00:00.1234567890",
    "0000-01-01T00:00",
]
# These local times are nonexistent or ambiguous in the test session's time zone.
DST_TRANSITIONS = [datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 30)]


def write_table(folder, name, rows, file_name=None):
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, f"{folder}/{file_name or name}.parquet")


def write_tables(folder, seed):
    for name in TABLES:
        write_table(folder, name, getattr(EdgeCaseGenerator(f"{seed}{name}"), name)())


class EdgeCaseGenerator(random.Random):
    """Random test data generator. Each method named after a table yields that table's rows."""

    def rarely(self, default, *edge_cases, chance=0.12):
        return self.choice(edge_cases) if self.random() < chance else default

    def time(self, start=datetime(2025, 10, 10, 9), steps=7, step=timedelta(hours=1)):
        return start + self.randrange(steps) * step

    def time_text(self, time):
        time = self.rarely(time, *DST_TRANSITIONS, chance=0.04)
        variants = [
            time.isoformat(timespec="minutes"),
            f"{time:%Y-%m-%dT%H:%M:%S}.000001999",
        ]
        return self.rarely(
            self.rarely(time.isoformat(), *variants), *INVALID_TIMESTAMPS
        )

    def object(self, **members):
        return {name: value for name, value in members.items() if value is not ABSENT}

    def json(self, value):
        return json.dumps(value, ensure_ascii=self.random() < 0.3)

    def body(self, value, chance=0.12):
        text = self.json(value)
        malformed = [text[:-1], text + " x", text + text, text + "]", f"{text},{text}"]
        malformed += ["\ufeff" + text]
        nonstandard = [
            text.replace('"', "'"),
            '{"data": NaN}',
            '{"data": [1,]}',
            '{"event": "a\t}',
        ]
        other = [
            None,
            "",
            "null",
            "[]",
            "7",
            '" "',
            '{"data": "x"}',
            '{"data": {}}',
            f" {text}\n",
        ]
        return self.rarely(text, *malformed, *nonstandard, *other, chance=chance)

    def envelope(self, data, chance=0.12):
        success = self.rarely(True, *JSON_EDGE_CASES)
        message = self.rarely("", *JSON_EDGE_CASES)
        return self.body(
            self.object(success=success, message=message, data=data), chance
        )

    def geo_files(self):
        def make_places(*codes):
            return [
                self.object(ubigeo=code, nombre=self.choice(NAMES)) for code in codes
            ]

        feeds = {
            "ubigeos/departamentos/departamentos": [
                *make_places("02", " 01", "01", 3, "04"),
                None,
                5,
            ],
            "ubigeos/provincias/01": make_places(
                "0101", "0102\xa0", "0101", "0109", ABSENT
            ),
            "ubigeos/provincias/02": make_places("0201", "0102"),
            "ubigeos/provincias/3": make_places(301),
            "ubigeos/provincias/": make_places("0001"),
            "ubigeos/provincias/99": make_places("9901"),
            "ubigeos/distritos/0101": make_places("010101", "010102", "010101", None),
            "ubigeos/distritos/0102": [
                *make_places("010201", "010102", "+07"),
                "text",
                [],
            ],
            "ubigeos/distritos/0201": make_places("020101", "000", " A B ", "9" * 20),
            "ubigeos/distritos/301": make_places(30104),
            "ubigeos/distritos/0001": [],
            "ubigeos/distritos/9901": make_places("990101"),
            "fecha/listarFecha": {
                "fecha": " hoy ",
                "content": [1.0, None],
                "gran": 10**40,
            },
        }
        bodies = {path: self.envelope(data, chance=0) for path, data in feeds.items()}
        for district in [*DISTRICTS, *range(40)]:
            codes = self.choices(
                ["1", "2", 2, " 2", "3", None, ABSENT], k=self.randrange(5)
            )
            entries = [
                self.object(
                    codigoLocalVotacion=code, nombreLocalVotacion=self.choice(NAMES)
                )
                for code in codes
            ]
            bodies[f"locales/{district}"] = self.envelope(entries, chance=0.3)
        for path, body in bodies.items():
            yield dict(path=f"raw/{path}.json", modified_at=self.time(), body=body)

    def worker_launches(self):
        for launch_id in range(30):
            codes = self.choices(
                ["01", " 02\t", "3", "03", "04", "", "77"], k=self.randrange(5)
            )
            yield dict(
                launch_id=launch_id,
                worker_id=self.choice([*WORKERS, None]),
                ubigeos=self.rarely(",".join(codes), None),
                storage_mode=self.rarely(
                    self.choice(["local", "hdfs", None]), "HDFS", ""
                ),
                descargar_detalle=self.rarely(
                    self.choice([None, " SÍ", "Y", "0", "No"]), "", "2"
                ),
            )

    def copies(self, path):
        for election in ELECTIONS:
            for worker in self.sample(WORKERS, self.choice([0, 1, 1, 1, 1, 2, 3])):
                copy_path = self.rarely(
                    path, path + ".tmp", "x/" + path, path.upper(), chance=0.04
                )
                metadata = dict(worker_id=worker, modified_at=self.time())
                yield dict(path=copy_path, id_eleccion=election) | metadata

    def figures(self):
        voters = self.rarely(self.randrange(70, 76), 0, 20, 300, -1, None)
        return dict(
            codigoMesa=self.rarely(f"{self.randrange(500):04}", "", None, "7"),
            codigoEstadoActa=self.rarely(self.choice("CCCCOP"), "c", "", None),
            totalElectoresHabiles=self.rarely(100, 0, -5, 73, None),
            totalVotosEmitidos=self.rarely(voters, 12, None),
            totalVotosValidos=self.rarely(self.randrange(20), None),
            totalAsistentes=voters,
            porcentajeParticipacionCiudadana=self.choice([71.5, 70, 1e-7, None]),
            centroPoblado=self.choice(NAMES),
        )

    def listing_entry(self):
        defaults = self.figures() | dict(
            id=self.randrange(-2, 260),
            idMesa=self.randrange(9),
            idAmbitoGeografico=1,
            codigoLocalVotacion=self.choice(["1", "2", "9"]),
        )
        entry = {
            name: self.rarely(v, *JSON_EDGE_CASES, chance=0.06)
            for name, v in defaults.items()
        }
        entry["idUbigeo"] = self.choice([5, 5.0, 5.5, 1e30])
        return self.rarely(self.object(**entry), None, 3, "text", [], chance=0.03)

    def listing_pages(self):
        for district in [*DISTRICTS, "990101", "a/b", "1_pagina_2"]:
            for page in [0, 1, 2, *self.sample([3, 9, 10, 300, "01", 10**9], 2)]:
                for copy in self.copies(
                    f"raw/actas/listado/{district}_pagina_{page}.json"
                ):
                    page_size = self.randrange(30 if district < "0102" else 3)
                    content = [self.listing_entry() for _ in range(page_size)]
                    total_pages = self.rarely(
                        self.randrange(6), 4.0, *JSON_EDGE_CASES, chance=0.3
                    )
                    data = self.object(
                        totalPaginas=total_pages,
                        content=self.rarely(content, None, ABSENT, {}, "", chance=0.05),
                    )
                    yield copy | {"body": self.envelope(data)}

    def page_checkpoints(self):
        for district in [*DISTRICTS, "a/b", *range(12)]:
            for copy in self.copies(f"raw/actas/checkpoints/{district}.json"):
                page = self.rarely(
                    self.randrange(3), 1.0, 2**31 - 1, *JSON_EDGE_CASES, chance=0.4
                )
                yield copy | {"body": self.body(self.object(ultima_pagina=page))}

    def items(self, factory, max_items):
        values = [
            self.rarely(factory(), None, chance=0.04)
            for _ in range(self.randrange(max_items + 1))
        ]
        return self.rarely(values, None, chance=0.05)

    def vote_line(self):
        def make_candidate():
            return dict(
                nombres=self.choice(["ANA", None]), cdocumentoIdentidad="X0000000"
            )

        return dict(
            nagrupacionPolitica=self.choice(PARTIES),
            descripcion=self.choice(DESCRIPTIONS),
            nvotos=self.choice(VOTES),
            nposicion=self.rarely(1, None),
            candidato=self.items(make_candidate, 2),
        )

    def detail(self, acta_id):
        def make_timeline_event():
            time = self.time_text(
                self.time(step=timedelta(minutes=25, microseconds=300_000))
            )
            return dict(
                codigoEstadoActa=self.choice([*"RDCCC", "", None]), fechaRegistro=time
            )

        def make_attachment():
            file_id = self.rarely(str(self.randrange(900)), "", None, "7")
            return dict(id=file_id, tipo=self.choice([*"1123", " 1", None]))

        duplicate_votes = [
            dict(nagrupacionPolitica="1", nvotos=n)
            for n in self.choice(["23", "5", "50"])
        ]
        return self.figures() | dict(
            id=self.rarely(acta_id, None),
            ubigeoNivel01=self.choice(NAMES),
            codigoSolucionTecnologica=self.choice(["1", "2", None]),
            detalle=self.rarely(self.items(self.vote_line, 6), duplicate_votes),
            lineaTiempo=self.items(make_timeline_event, 6),
            archivos=self.items(make_attachment, 3),
        )

    def acta_details(self):
        for acta_id in range(-2, 270):
            file_stem = self.rarely(acta_id, f"0{acta_id}", f"+{acta_id}", chance=0.03)
            for copy in self.copies(f"raw/actas/detalle/{file_stem}.json"):
                yield copy | {"data": self.rarely(self.detail(acta_id), None, None, {})}

    def response_body(self, acta_id):
        data = self.detail(acta_id)
        for line in filter(None, data["detalle"] or []):
            line["nvotos"] = self.rarely(line["nvotos"], 7, 7.9, 1e2, True, chance=0.5)
        for name in ("id", "codigoEstadoActa", "detalle", "archivos"):
            data[name] = self.rarely(data[name], [7], *JSON_EDGE_CASES)
        text = self.envelope(self.object(**data)) or ""
        variants = [
            f"<HTML><Pre class='x'>\n{html.escape(text)}</PRE><pre>1</pre>",
            f"<!doctype html><pre>{html.escape(html.escape(text))}</pre>",
            html.escape(text) + "&nbsp",
            f"<pre>{text}",
            "<pre> </pre>",
            "<pre>7</pre>",
            f"log &lt; line\n{text}\u2003",
            'log {"success"\xa0: true}',
            f"<!DOCTYPE html> {text}",
            f"polyfills {'é' * self.choice([2983, 2984])}RUNTIME {text}",
            "<html><script src=main-1.js>",
            '{"a": "&eacute;&#x1F600;&amp;quot; &bogus; &#0000000065;&#123456789012;"}',
            '{"a": "&quot;"}',
            "😀\n" * 5000,
            "{ }",
            None,
        ]
        return self.rarely(text, *variants, chance=0.6)

    def api_responses(self):
        other_routes = [
            "/actas?pagina=0&idUbigeo=10101",
            "/actas?idUbigeo=1234567&tamanio=100&pagina=12",
            "/actas?pagina=x&idUbigeo=1",
            "/actas/7?x=1",
            "/Actas/7",
            "/actas/٣",
            "/ubigeos/locales?xidUbigeo=1&idUbigeo=02",
            "/ubigeos/distritos?idUbigeoProvincia=0109",
            "/ubigeos/provincias?idEleccion=7&idUbigeoDepartamento=04",
            "/ubigeos/provincias?idUbigeoDepartamento=",
            "/ubigeos/departamentos?idEleccion=7",
            "/fecha/listarFecha",
            "/estado",
        ]
        for index in range(400):
            acta_id = self.randrange(250, 290)
            route = self.rarely(f"/actas/{acta_id}", *other_routes, chance=0.35)
            row = dict(
                response_id=index * 7919 % 401,
                id_eleccion=self.choice(ELECTIONS),
                worker_id=self.choice(WORKERS[:3]),
                url=f"https://results.example/backend{route}",
                fetched_at=self.time(),
                status=self.rarely(200, 201, 404, 500),
                content_type=self.choice(["text/html", None]),
                body=self.response_body(acta_id),
            )
            yield from [row] * self.rarely(1, 2, 3)

    def service_responses(self):
        def make_page():
            content = [self.listing_entry() for _ in range(self.randrange(4))]
            return self.object(totalPaginas=self.randrange(9), content=content)

        def make_places_factory(*codes):
            return lambda: [{"ubigeo": code} for code in codes]

        routes = {
            "/ubigeos/provincias?idUbigeoDepartamento=04": make_places_factory(
                "0401", "0201"
            ),
            "/ubigeos/distritos?idUbigeoProvincia=0109": make_places_factory(
                "010901", "020101"
            ),
            "/ubigeos/distritos?idUbigeoProvincia=0401": make_places_factory("040101"),
            **{f"/actas/{acta_id}": lambda: {"id": 1} for acta_id in range(290)},
        }
        for district in [*DISTRICTS[:4], "010901", "040101"]:
            routes[f"/ubigeos/locales?idUbigeo={district}"] = list
            routes |= {
                f"/actas?pagina={n}&idUbigeo={int(district)}": make_page
                for n in range(8)
            }
        response_ids = iter(self.sample(range(10_000), 10_000))
        for route, make_data in routes.items():
            for election in self.choices(ELECTIONS, k=5):
                body = self.envelope(
                    self.rarely(make_data(), None, {}, [], 7, chance=0.2)
                )
                row = dict(
                    response_id=next(response_ids),
                    id_eleccion=election,
                    url=f"https://results.example/backend{route}",
                    fetched_at=self.time(steps=2),
                    status=self.rarely(200, 0, 404, 500),
                    body=self.rarely(
                        body, f"<pre>{html.escape(body or '')}</pre>", "<app-root>"
                    ),
                )
                yield from [row] * self.rarely(1, 2, 3)

    def vote_record(self):
        defaults = dict(
            id_acta=self.rarely(self.randrange(30), " 4", 4.5),
            nposicion=self.randrange(4),
            nombre_departamento=self.choice(NAMES),
            nagrupacion_politica=self.choice(
                [*PARTIES, 1, 2, 0.0, -0.0, "false", "[]"]
            ),
            descripcion=self.choice(DESCRIPTIONS),
            nvotos=self.choice([*VOTES, *range(20), 12.7, -0.9, 3.0, 1e3, 1e30]),
            ubigeo_distrito=self.choice(DISTRICTS),
            nota=self.rarely(
                ABSENT, '} ] \\ " \\u00e9 {', [[" a ", None], {"": " ", "b": {}}]
            ),
        )
        members = {
            name: self.rarely(v, *JSON_EDGE_CASES, chance=0.06)
            for name, v in defaults.items()
        }
        return self.object(**members)

    def file_lines(self, count, corruption_rate):
        for _ in range(count):
            record = self.vote_record()
            text = self.json(record)
            ignorable = [[None], [""], ["\xa0\x1c"], ["null"], ["17"], ['" "']]
            ignorable += [[f"[{text}]"], ["{}"]]
            multiline = [
                json.dumps(record, indent=1).split("\n"),
                ["[", text, ",", "", None, "7", "]"],
                ['{"nvotos": 5, "inner":', text, "}\r"],
            ]
            malformed = [
                [text[:-9]],
                [text + text],
                [text + " x"],
                ["\ufeff" + text],
                ["}"],
                ["["],
            ]
            malformed += [
                [text + "\xa0"],
                ["{", "\xa0", "}"],
                ["[", "1", "2", "]"],
                ["[", "] 1"],
            ]
            if self.random() < corruption_rate:
                yield from self.choice(malformed)
            else:
                yield from self.rarely(
                    [text],
                    [f" {text}\r"],
                    *ignorable,
                    *multiline * bool(corruption_rate),
                )

    def vote_lines(self):
        file_specs = [
            (1900, 0.002),
            (200, 0.1),
            (150, 1e-9),
            (40, 0),
            (40, 0),
            (30, 1e-9),
        ]
        file_specs += [(9, 0), (9, 0)]
        for index, (count, corruption_rate) in enumerate(file_specs):
            worker = [*WORKERS, "idle"][index % 7]
            suffix = ".tmp" if worker == "idle" else ""
            path = f"run{index}/{worker}/processed/actas_detalle_votos.jsonl{suffix}"
            line_no = self.choice([-5, 1, 2**40])
            for line in self.file_lines(count, corruption_rate):
                line_no += self.rarely(1, 2, 5000) if index % 3 != 1 else 1
                yield dict(path=path, line_no=line_no, worker_id=worker, line=line)
        yield dict(path="run9/w1/blank.jsonl", line_no=1, worker_id="w1", line=" ")

    def vote_pair_lines(self):
        for _ in range(400):
            key_sep = self.rarely("|", "", "||")
            value_sep = self.rarely("\t", " ", "\t\t", "\t1\t")
            parts = [
                self.choice(NAMES),
                key_sep,
                self.choice(PARTIES),
                value_sep,
                self.choice(VOTES),
            ]
            line = "".join(filter(None, parts))
            yield dict(
                path="pairs.txt", line=self.rarely(line, None, "", f"\t{line}\t")
            )

    def log(self, topics, count, make_message):
        offsets = {}
        for _ in range(count):
            topic_partition = self.choice(topics), self.choice([0, 1, 10])
            offsets[topic_partition] = offsets.get(
                topic_partition, topic_partition[1] * 2**29 - 1
            ) + self.rarely(1, 2, 9000)
            yield dict(
                topic=topic_partition[0],
                partition_no=topic_partition[1],
                offset_no=offsets[topic_partition],
            ) | make_message()

    def shop_message(self):
        event_time = self.time(datetime(2025, 10, 12, 8), 100, timedelta(minutes=15))
        defaults = dict(
            user=self.choice([*"aaabcdefghijk", ""]),
            event=self.rarely(self.choice(EVENT_TYPES), "purchase"),
            product=self.rarely(
                self.choice("pppqrstuvw"), "p ", "null", '"\\\x1f\n/é😀', "\uffff"
            ),
            category=self.choice("xxy"),
            city=self.choice(["Norte", "Norte", "Sur"]),
            price=self.rarely(
                self.choice([10, 900]), " +12 ", -7.9, 2**31 - 0.5, "1.5", 1e3
            ),
            timestamp=self.time_text(event_time),
        )
        event = {
            name: self.rarely(v, *JSON_EDGE_CASES, chance=0.04)
            for name, v in defaults.items()
        }
        delay = timedelta(minutes=self.choice([0, 75, 120, -15]))
        delay += timedelta(microseconds=self.randrange(-1, 2))
        text = self.body(self.object(**event), 0.05)
        letter = self.choice("E_P")
        escaped = text and text.replace(letter, f"\\u{ord(letter):04x}")
        return dict(
            appended_at=event_time + delay, msg_value=self.rarely(text, escaped)
        )

    def shop_event_log(self):
        messages = [self.shop_message() for _ in range(1500)]
        return self.log(["shop", "Shop", "shared"], 1200, lambda: self.choice(messages))

    def payload(self):
        items = [
            f"mesa={self.choice(['1', '01', '2', '3', 'a=b'])}",
            f"votos={self.choice(VOTES)}",
        ]
        items += self.rarely(
            [], ["mesa="], ["mesa"], ["xmesa=9", ""], ["Votos=1"], ["votos=2"]
        )
        self.shuffle(items)
        return self.rarely(" ".join(items), None, "", "a:b", "\t".join(items))

    def tally_log(self):
        def make_message():
            time = self.time(steps=40, step=timedelta(seconds=20))
            return dict(
                appended_at=time, msg_key=self.choice(NAMES), msg_value=self.payload()
            )

        return self.log(["votes-1", "votes-2", "shared"], 500, make_message)

    def tally_feed_lines(self):
        for line_id in self.sample(range(-(10**15), 10**15), 300):
            key = self.choice([*filter(None, NAMES), "", *map(str, range(30))])
            text = self.rarely(f"{key}:{self.payload() or ''}", None, "", key)
            yield dict(
                line_id=line_id, topic=self.choice(["votes-1", "votes-2"]), line=text
            )

    def group_commits(self):
        for _ in range(150):
            partition = self.choice([0, 1, 10, 99])
            offset = partition * 2**29 + self.choice([0, 3, 8, 9010, 18020, 10**6])
            row = dict(
                group_id=self.choice(["g", "g", "g", "G", ""]),
                topic=self.choice(["votes-1", "votes-1", "shared", "shop", "gone"]),
                partition_no=partition,
                committed_offset=self.rarely(offset, None, -1),
                committed_at=self.time(
                    datetime(2025, 10, 10, 8, 58), 8, timedelta(seconds=140)
                ),
            )
            yield from [row] * self.rarely(1, 2)
