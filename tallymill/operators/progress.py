"""Track crawl progress: landed files, resume checkpoints and pending requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    localtimestamp,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tallymill.functions import paths
from tallymill.functions.json_values import typed_value, with_json_struct
from tallymill.functions.text import null_to_zero
from tallymill.operators import geography
from tallymill.operators.details import FILE_KEY, has_data, with_acta_id
from tallymill.operators.joins import join_salted, cross_join_small, union_all
from tallymill.operators.listing import (
    ACTA_KEY,
    DISTRICT_KEY,
    PAGE_KEY,
    entry_field,
    latest_copies,
    page_files,
    parse_pages,
)
from tallymill.operators.ordering import first_per_key
from tallymill.sources.schemas import LANDED_FILE

# Consolidated listings are built in chunks of this many pages to bound the row size.
PAGES_PER_PART = 256
# Expected page numbers are generated in ranges of this size to spread the work across tasks.
PAGES_PER_RANGE = 1 << 16


def checkpoint_copies(page_checkpoints: DataFrame) -> DataFrame:
    """Parse each checkpoint file's district and ``ultima_pagina`` (null if missing or invalid)."""
    path = col("path")
    files = page_checkpoints.where(paths.CHECKPOINTS.holds(path)).withColumn(
        "ubigeo_distrito", paths.CHECKPOINTS.code(path)
    )
    top_level_files = files.where(~col("ubigeo_distrito").contains("/"))
    page = typed_value(col("note.ultima_pagina"), "int")
    return with_json_struct(
        top_level_files, "note", col("body"), "ultima_pagina VARIANT"
    ).select(
        *DISTRICT_KEY,
        "worker_id",
        "modified_at",
        when(page >= 0, page).alias("ultima_pagina"),
    )


def latest_checkpoint_pages(page_checkpoints: DataFrame) -> DataFrame:
    """Return the page number from each district's latest valid checkpoint."""
    valid_checkpoints = checkpoint_copies(page_checkpoints).where(
        isnotnull("ultima_pagina")
    )
    return latest_copies(valid_checkpoints, DISTRICT_KEY).select(
        *DISTRICT_KEY, "ultima_pagina", col("modified_at").alias("actualizado_en")
    )


def resume_pages(listing_pages: DataFrame, page_checkpoints: DataFrame) -> DataFrame:
    """Return the page at which each worker resumes each district.

    Use the worker's checkpoint, falling back to its last written page and then to page 0.
    """
    files = union_all([checkpoint_copies(page_checkpoints), page_files(listing_pages)])
    written_page = when(isnotnull("pagina"), struct("modified_at", "pagina"))
    worker_progress = files.groupBy("id_eleccion", "worker_id", "ubigeo_distrito").agg(
        F.max("ultima_pagina").alias("noted"),
        F.max(written_page)["pagina"].alias("written"),
    )
    return worker_progress.withColumns(
        {
            "pagina": coalesce("noted", "written", lit(0)),
            "origen": when(isnotnull("noted"), "checkpoint")
            .when(isnotnull("written"), "pages")
            .otherwise("start"),
        }
    ).drop("noted", "written")


def last_contiguous_pages(index: DataFrame) -> DataFrame:
    """Return the last ``pagina`` before the first gap for each district with a usable page 0."""
    # Emit each usable page number and its successor. The lowest number that appears only as a
    # successor is the first gap.
    candidates = index.where("usable").select(
        *DISTRICT_KEY,
        posexplode(array("pagina", col("pagina") + 1)).alias("ahead", "pagina"),
    )
    return (
        candidates.groupBy(*PAGE_KEY)
        .agg((F.min("ahead") > 0).alias("missing"))
        .groupBy(*DISTRICT_KEY)
        .agg(
            F.min("pagina").alias("first_page"),
            (F.min(when(col("missing"), col("pagina"))) - 1).alias("pagina"),
        )
        .where(col("first_page") == 0)
        .drop("first_page")
    )


def merge_checkpoints(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert landed page numbers into the checkpoints, timestamping inserted and updated rows."""
    old_page = col("ultima_pagina")
    new_page = col("pagina")
    action = when(old_page.isNull(), "inserted").when(new_page != old_page, "updated")
    return existing.join(updates, list(DISTRICT_KEY), "full").select(
        *DISTRICT_KEY,
        old_page.alias("pagina_anterior"),
        coalesce(new_page, old_page).alias("ultima_pagina"),
        action.otherwise("unchanged").alias("accion"),
        when(action.isNull(), col("actualizado_en"))
        .otherwise(localtimestamp())
        .alias("actualizado_en"),
    )


def page_index(listing_pages: DataFrame) -> DataFrame:
    """Return whether each page has a ``usable`` copy, and the latest usable copy's page total."""
    usable = isnotnull("content")
    latest = F.max(when(usable, struct("modified_at", "worker_id", "total_paginas")))
    return (
        parse_pages(listing_pages)
        .groupBy(*PAGE_KEY)
        .agg(
            bool_or(usable).alias("usable"),
            latest["total_paginas"].alias("total_paginas"),
        )
    )


def _page_totals(index: DataFrame) -> DataFrame:
    return index.groupBy(*DISTRICT_KEY).agg(
        F.max("total_paginas").alias("total_paginas"),
        count_if("usable").alias("paginas"),
    )


def missing_pages(
    index: DataFrame, extra_districts: DataFrame | None = None
) -> DataFrame:
    """Return the expected pages (page 0 and all below the district total) with no usable copy."""
    combined = index if extra_districts is None else union_all([index, extra_districts])
    range_start = col("first")
    last_page = greatest("total_paginas", lit(1)) - 1
    ranges = _page_totals(combined).withColumn(
        "first", explode(sequence(lit(0), last_page, lit(PAGES_PER_RANGE)))
    )
    # The ranges are small before exploding, so Spark would otherwise put them in one partition.
    num_partitions = index.sparkSession.sparkContext.defaultParallelism
    pages = sequence(range_start, least(range_start + (PAGES_PER_RANGE - 1), last_page))
    expected = ranges.repartition(num_partitions, *DISTRICT_KEY, range_start).select(
        *DISTRICT_KEY, explode(pages).alias("pagina")
    )
    return expected.join(index.where("usable"), list(PAGE_KEY), "left_anti")


def completeness(index: DataFrame) -> DataFrame:
    """Report each district's expected and usable page counts and its missing page numbers."""
    gaps = missing_pages(index).withColumnRenamed("pagina", "missing")
    return (
        union_all([index, gaps])
        .groupBy(*DISTRICT_KEY)
        .agg(
            F.max("total_paginas").alias("total_paginas"),
            count_if("usable").alias("paginas"),
            sort_array(collect_list("missing")).alias("faltantes"),
        )
        .withColumn("completo", size("faltantes") == 0)
    )


def consolidated_lists(pages: DataFrame) -> DataFrame:
    """Collect each district's entry ids in page order."""
    ids = transform("content", lambda entry: entry_field(entry, "id"))
    sorted_pages = sort_array(collect_list(struct("pagina", ids.alias("ids"))))
    return pages.groupBy(*DISTRICT_KEY).agg(
        paths.lookup_code(col("ubigeo_distrito")).alias("id_ubigeo_actas"),
        count("*").alias("paginas"),
        F.sum(size("content")).alias("total_actas_descargadas"),
        flatten(sorted_pages["ids"]).alias("ids"),
    )


def consolidated_documents(pages: DataFrame) -> DataFrame:
    """Build a JSON document per district with both code formats, the total and ordered entries.

    Each row holds one line (``body``) of the file at ``path``; ``part`` gives the line order.
    """
    entries = array_join(transform("content", lambda entry: to_json(entry)), ",")
    page = when(size("content") > 0, struct("pagina", entries.alias("entries")))
    parts = pages.groupBy(
        *DISTRICT_KEY, expr(f"pagina div {PAGES_PER_PART}").alias("part")
    ).agg(
        array_join(sort_array(collect_list(page))["entries"], ",").alias("entries"),
        F.sum(size("content")).alias("actas"),
    )
    part = col("part")
    district = col("ubigeo_distrito")
    district_stats = parts.groupBy(*DISTRICT_KEY).agg(
        F.min(part).alias("first_part"),
        F.min(when(col("actas") > 0, part)).alias("first_filled"),
        F.max(part).alias("last_part"),
        F.sum("actas").alias("total"),
    )
    header = to_json(
        struct(
            district.alias("ubigeoDistrito"),
            paths.lookup_code(district).alias("idUbigeoActas"),
            col("total").alias("totalActasDescargadas"),
        )
    )
    json_prefix = concat(
        lit('{"success":true,"message":"","data":'),
        regexp_replace(header, r"\}\z", ',"content":['),
    )
    body = concat_ws(
        "",
        when(part == col("first_part"), json_prefix),
        when((col("actas") > 0) & (part > col("first_filled")), ","),
        "entries",
        when(part == col("last_part"), "]}}"),
    )
    path = paths.LISTINGS.path(concat(district, lit("_consolidado")))
    return join_salted(parts, district_stats, DISTRICT_KEY, ["part"]).select(
        concat_ws("/", "id_eleccion", path).alias("path"), part, body.alias("body")
    )


def pending_details(listing: DataFrame, acta_details: DataFrame) -> DataFrame:
    """Return the listed actas that have no detail file containing data."""
    file_counts = (
        with_acta_id(acta_details)
        .groupBy(*ACTA_KEY)
        .agg(count("*").alias("copias"), count_if(has_data()).alias("with_data"))
    )
    return (
        listing.join(file_counts, list(ACTA_KEY), "left")
        .where(null_to_zero("with_data") == 0)
        .select(
            *ACTA_KEY,
            "ubigeo_departamento",
            "ubigeo_distrito",
            "codigo_mesa",
            null_to_zero("copias").alias("copias"),
            when(isnull("copias"), "absent").otherwise("no_data").alias("motivo"),
        )
    )


def worker_loads(listing_pages: DataFrame, acta_details: DataFrame) -> DataFrame:
    """Count landed files per election and worker, and how many another worker landed first."""
    keys = ["id_eleccion", "worker_id"]
    files = union_all(
        table.select(*LANDED_FILE.names) for table in (listing_pages, acta_details)
    )
    first_counts = (
        first_per_key(files, FILE_KEY, "modified_at", "worker_id")
        .groupBy(*keys)
        .count()
    )
    n_files = col("files")
    return (
        files.groupBy(*keys)
        .agg(
            count("*").alias("files"),
            F.min("modified_at").alias("started_at"),
            F.max("modified_at").alias("ended_at"),
        )
        .join(first_counts, keys, "left")
        .withColumns(
            {
                "redundant": n_files - null_to_zero("count"),
                "relative_load": n_files
                / avg(n_files).over(Window.partitionBy("id_eleccion")),
            }
        )
        .drop("count")
    )


def pending_feeds(geo_files: DataFrame, known_districts: DataFrame) -> DataFrame:
    """Return missing or unreadable geography feeds reachable from the root, with their ``tipo``."""

    def list_feeds(
        df: DataFrame, column: str, folder: paths.DocumentFolder, kind: str
    ) -> DataFrame:
        return df.where(col(column) != "").select(
            folder.path(col(column)).alias("path"), lit(kind).alias("tipo")
        )

    root = geo_files.sparkSession.range(1, numPartitions=1).select(
        lit(paths.DEPARTMENTS_PATH).alias("path"), lit("departamentos").alias("tipo")
    )
    departments = geography.departments(geo_files)
    provinces = geography.provinces(geo_files)
    required = [
        root,
        list_feeds(departments, "ubigeo_departamento", paths.PROVINCES, "provincias"),
        list_feeds(provinces, "ubigeo_provincia", paths.DISTRICTS, "distritos"),
        list_feeds(known_districts, "ubigeo_distrito", paths.POLLING_PLACES, "locales"),
    ]
    landed = geography.readable_feeds(geo_files).select(
        "path", lit(True).alias("landed")
    )
    return (
        union_all([*required, landed])
        .groupBy("path")
        .agg(F.max("tipo").alias("tipo"), count("landed").alias("copies"))
        .where(col("copies") == 0)
        .drop("copies")
    )


def pending_pages(
    index: DataFrame, elections: DataFrame, known_districts: DataFrame
) -> DataFrame:
    """Return each missing listing page's ``path`` per election, for districts that have a code."""
    districts = known_districts.select("ubigeo_distrito").where(
        col("ubigeo_distrito") != ""
    )
    # Repartition first: the elections fit in one task, but each expands to thousands of rows.
    elections = elections.repartition(
        elections.sparkSession.sparkContext.defaultParallelism
    )
    pages = missing_pages(
        index.join(districts, "ubigeo_distrito", "left_semi"),
        cross_join_small(elections, districts),
    )
    return page_requests(pages)


def page_requests(pages: DataFrame) -> DataFrame:
    """Build a request row (election, ``path`` and ``tipo``) for each page."""
    path = paths.page_path(col("ubigeo_distrito"), col("pagina"))
    return pages.select("id_eleccion", path.alias("path"), lit("listado").alias("tipo"))


def pending_detail_requests(listing: DataFrame, acta_details: DataFrame) -> DataFrame:
    """Build a request row (election, ``path`` and ``tipo``) for each pending detail."""
    path = paths.DETAILS.path(col("id_acta"))
    return pending_details(listing, acta_details).select(
        "id_eleccion", path.alias("path"), lit("detalle").alias("tipo")
    )
