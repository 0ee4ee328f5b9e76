"""Sequential reference crawler that replays each election's recorded API responses."""

from tests.plain import crawl
from tests.plain.responses import attempts, landing_path
from tests.plain.values import (
    as_text,
    group_by,
    get_field,
    parse_json,
    select_fields,
    whole,
)


class Crawler:
    def __init__(self, folder, election):
        self.election, self.requests = election, {}
        self.launches = [
            row for row in crawl.worker_assignments(folder) if row["status"] == "ok"
        ]
        files = [*crawl.pages(folder), *crawl.details(folder).values()]
        data_by_path = {
            row["path"]: row["data"] for row in files if row["id_eleccion"] == election
        }
        self.landed = crawl.feeds(folder) | data_by_path
        responses = attempts(folder, "service_responses")
        responses_with_path = (
            row | {"path": landing_path(row["url"])} for row in responses
        )
        self.answers = group_by(responses_with_path, "id_eleccion", "path")

    def get(self, run_no, path, kind):
        if path not in self.landed and (run_no, path) not in self.requests:
            response_queue = self.answers[self.election, path]
            no_response = dict(
                response_id=None, url=None, status=None, outcome="no_answer", good=False
            )
            response = response_queue.pop(0) if response_queue else no_response
            row = select_fields(response, "response_id", "url", "status", "outcome") | {
                "entries": None
            }
            if response["good"]:
                data = get_field(parse_json(response["document"]), "data")
                entries = get_field(data, "content") if kind == "listado" else data
                if kind != "detalle" and isinstance(entries, list):
                    self.landed[path], row["entries"] = data, len(entries)
                elif kind == "detalle" and isinstance(data, dict) and data:
                    self.landed[path] = data
                row["outcome"] = "landed" if path in self.landed else "no_data"
            self.requests[run_no, path] = row | dict(
                path=path, run_no=run_no, tipo=kind
            )
        return self.landed.get(path)

    def children(self, run_no, parents, kind, assigned_departments):
        """Map each child ubigeo to its department, fetching only for assigned departments."""
        department_by_code = {}
        for parent, department in sorted(parents.items()):
            path = f"raw/ubigeos/{kind}/{parent}.json"
            if parent and department in assigned_departments:
                self.get(run_no, path, kind)
            for entry in self.landed.get(path, []):
                department_by_code.setdefault(_get_ubigeo(entry), department)
        return department_by_code

    def run(self, run_no):
        assigned_departments = set()
        detail_departments = set()
        for launch in self.launches:
            assigned_departments.update(launch["ubigeos_asignados"])
            detail_departments.update(
                launch["ubigeos_asignados"] * launch["descargar_detalle"]
            )
        departments = map(
            _get_ubigeo,
            assigned_departments
            and self.get(run_no, crawl.ROOT_FEED_PATH, "departamentos")
            or [],
        )
        provinces = self.children(
            run_no,
            {code: code for code in departments},
            "provincias",
            assigned_departments,
        )
        districts = self.children(run_no, provinces, "distritos", assigned_departments)
        for district in (
            code
            for code in districts
            if code and districts[code] in assigned_departments
        ):
            self.get(run_no, f"raw/locales/{district}.json", "locales")
        previous_request_count = None
        while previous_request_count != len(self.requests):
            previous_request_count, pages = len(self.requests), self.pages()
            pages_by_district = group_by(pages, "district")
            for district in (
                code
                for code in districts
                if code and districts[code] in assigned_departments
            ):
                totals = (
                    whole(page.get("totalPaginas"), 32)
                    for page in pages_by_district[district,]
                )
                for page_no in range(max([1, *filter(None, totals)])):
                    self.get(
                        run_no,
                        f"raw/actas/listado/{district}_pagina_{page_no}.json",
                        "listado",
                    )
        department_by_acta = {
            whole(get_field(entry, "id")): districts[page["district"]]
            for page in pages
            for entry in page["content"] * (page["district"] in districts)
        }
        for id_acta, department in department_by_acta.items():
            if id_acta is not None and department in detail_departments:
                self.get(run_no, crawl.detail_path(id_acta), "detalle")

    def pages(self):
        listing_pages = []
        for path, data in self.landed.items():
            if path.startswith("raw/actas/listado/"):
                district, _, page_no = path[len("raw/actas/listado/") : -5].rpartition(
                    "_pagina_"
                )
                listing_pages.append(
                    data | dict(district=district, number=int(page_no))
                )
        return sorted(
            listing_pages, key=lambda page: (page["number"], page["district"])
        )


def _get_ubigeo(entry):
    return (as_text(get_field(entry, "ubigeo")) or "").strip()


def election_crawl_fetch(folder):
    for election in crawl.elections(folder):
        crawler = Crawler(folder, election)
        crawler.run(1)
        crawler.run(2)
        yield from (
            row | {"id_eleccion": election} for row in crawler.requests.values()
        )
