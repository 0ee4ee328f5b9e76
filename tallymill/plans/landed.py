"""Load a crawl's landed documents from tables or directly from worker folders."""

from collections.abc import Callable
from functools import cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    regexp_extract,
    schema_of_variant,
    when,
)

from tallymill.functions import paths
from tallymill.functions.json_values import is_valid_json, with_json_struct
from tallymill.functions.text import as_integer
from tallymill.operators.ordering import first_per_key
from tallymill.operators.responses import decode_details
from tallymill.plans.responses import DOCUMENTS
from tallymill.sources.outputs import Output, open_file_source
from tallymill.sources.schemas import LANDED_DOCUMENT, LANDING, TABLES
from tallymill.sources.tables import read_table

_ELECTION_AND_PATH = r"(?:\A|/)(?:([0-9]+)/)?[^/]+/(raw/.*)"


class LandedTables:
    """Geography feeds, listing pages and acta details, with the schemas of their source tables.

    ``load_table`` loads a table by name. It is called lazily, only for the tables a job uses.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._table = cache(load_table)

    @property
    def geo_files(self) -> DataFrame:
        """Deduplicated geography feeds."""
        return self._table("geo_files")

    @property
    def listing_pages(self) -> DataFrame:
        """Listing pages, including duplicates across workers."""
        return self._table("listing_pages")

    @property
    def acta_details(self) -> DataFrame:
        """Decoded acta details, including duplicates across workers."""
        return self._table("acta_details")

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_folders(
        cls, spark: SparkSession, folder: str, default_election: int | None = None
    ) -> Self:
        """Read JSON files laid out as ``<election>/<worker>/raw/...``.

        Worker folders outside an election folder are assigned to ``default_election``, if given.
        """
        path_election = as_integer(regexp_extract("path", _ELECTION_AND_PATH, 1))
        documents = (
            open_file_source(spark, folder, "*.json")
            .documents()
            .withColumns(
                {
                    "id_eleccion": coalesce(path_election, lit(default_election)),
                    "path": regexp_extract("path", _ELECTION_AND_PATH, 2),
                }
            )
        )
        return cls(
            partial(
                _filter_documents_for_table, documents.where(isnotnull("id_eleccion"))
            )
        )

    @classmethod
    def from_output(cls, output: Output) -> Self:
        """Read the documents published by a crawl or a response landing job."""
        return cls.from_landings(output.appended(DOCUMENTS, LANDING))

    @classmethod
    def from_landings(cls, landings: DataFrame) -> Self:
        """Build the tables from a DataFrame with the ``LANDING`` schema."""
        column_mapping = {"fetched_at": "modified_at", "document": "body"}
        return cls(
            partial(
                _filter_documents_for_table, landings.withColumnsRenamed(column_mapping)
            )
        )

    def plus(self, other: Self) -> Self:
        """Union these tables with those of another crawl, deduplicating the geography feeds."""

        def load_table(name: str) -> DataFrame:
            combined = self._table(name).unionByName(other._table(name))
            return _deduplicate_feeds(combined) if name == "geo_files" else combined

        return type(self)(load_table)

    def where(self, **conditions: Column) -> Self:
        """Return a copy filtered by ``conditions``, which are keyed by table name."""
        return type(self)(
            lambda name: self._table(name).where(conditions.get(name, "true"))
        )


def _filter_documents_for_table(documents: DataFrame, name: str) -> DataFrame:
    """Select the documents that belong to table ``name``, based on their paths."""
    documents = documents.select(*LANDED_DOCUMENT.names)
    path = col("path")
    if name == "listing_pages":
        return documents.where(paths.LISTINGS.holds(path))
    if name == "acta_details":
        return decode_details(documents.where(paths.DETAILS.holds(path)), "body")
    feeds = documents.where(path.startswith("raw/") & ~path.startswith("raw/actas/"))
    return _deduplicate_feeds(feeds.select(*TABLES[name].names))


def _deduplicate_feeds(feeds: DataFrame) -> DataFrame:
    """Deduplicate feeds by path.

    Prefer a ``data`` array, then other non-null ``data``, then any valid JSON. Ties go to the
    most recently modified copy.
    """
    body, data = col("body"), col("feed.data")
    data_type = schema_of_variant(data)
    priority = (
        when(data_type.startswith("ARRAY"), 3)
        .when(data_type != "VOID", 2)
        .when(is_valid_json(body), 1)
    )
    scored_feeds = with_json_struct(feeds, "feed", body, "data VARIANT").withColumn(
        "feed", priority
    )
    deduplicated = first_per_key(
        scored_feeds, ["path"], desc("feed"), desc("modified_at"), "body"
    )
    return deduplicated.drop("feed")
