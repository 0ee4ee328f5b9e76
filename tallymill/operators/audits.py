"""Acta audits: arithmetic checks, recounts, scan coverage, turnout outliers and duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from tallymill.functions import paths
from tallymill.functions.clock import local_time, seconds_between
from tallymill.functions.text import empty_to_null, null_to_zero
from tallymill.operators.details import (
    COUNT_SHEET,
    FILE_KEY,
    OPENING_SHEET,
    pruned_vote_lines,
    explode_vote_lines,
    has_scan,
    vote_sum,
    with_data,
)
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import join_salted
from tallymill.operators.listing import DISTRICT_KEY
from tallymill.operators.ordering import sequenced, with_previous, with_running
from tallymill.operators.quantiles import at_or_above_percentile, histogram
from tallymill.sources.schemas import to_json_field_name
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import broadcast_if_few_rows

# Columns that must match between an acta's listing entry and its detail document.
RECONCILED_COLUMNS = (
    "codigo_mesa",
    "codigo_estado_acta",
    "total_electores_habiles",
    "total_votos_emitidos",
    "total_votos_validos",
    "total_asistentes",
)

# Turnout outlier threshold in median absolute deviations, and the minimum actas per district.
OUTLIER_DEVIATIONS = 5
OUTLIER_MIN_ACTAS = 10


def rule_violations() -> Column:
    """Return the arithmetic rules that ``data`` violates, with the actual and declared values."""
    votes_cast = col("data.totalVotosEmitidos")
    rules = {
        "valid_sum": (vote_sum(parties_only=True), col("data.totalVotosValidos")),
        "cast_sum": (vote_sum(), votes_cast),
        "attendance": (votes_cast, col("data.totalAsistentes")),
        "electors": (votes_cast, col("data.totalElectoresHabiles")),
    }
    checks = (
        struct(
            lit(name).alias("regla"),
            actual.alias("hallado"),
            declared.alias("declarado"),
        )
        for name, (actual, declared) in rules.items()
    )

    def is_violated(check: Column) -> Column:
        actual = check["hallado"]
        declared = check["declarado"]
        return when(check["regla"] == "electors", actual > declared).otherwise(
            actual != declared
        )

    return F.filter(array(*checks), is_violated)


def arithmetic_errors(actas: DataFrame) -> DataFrame:
    """Return one row per acta and violated arithmetic rule."""
    errors = actas.select(
        *FILE_KEY, col("data.id").alias("id_acta"), inline(rule_violations())
    )
    return errors.select(*FILE_KEY, "regla", "id_acta", "hallado", "declarado")


def reconciliation_mismatches(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Return actas that are missing from the listing or the details, or differ between them."""
    listed = listing.withColumn("path", paths.DETAILS.path(col("id_acta")))
    detail_values = struct(
        *(f"data.{to_json_field_name(name)}" for name in RECONCILED_COLUMNS)
    )
    detail_rows = details.select(*FILE_KEY, detail_values.alias("figures"))
    mismatched_columns = array_compact(
        array(
            *(
                when(
                    ~col(name).eqNullSafe(col("figures")[to_json_field_name(name)]),
                    name,
                )
                for name in RECONCILED_COLUMNS
            )
        )
    )
    only_in = when(isnull("figures"), "only_listing").when(
        isnull("id_acta"), "only_detail"
    )
    return (
        listed.join(detail_rows, list(FILE_KEY), "full")
        .select(
            *FILE_KEY,
            only_in.otherwise("differs").alias("resultado"),
            when(only_in.isNull(), mismatched_columns)
            .otherwise(array())
            .alias("campos"),
            "ubigeo_distrito",
        )
        .where((col("resultado") != "differs") | (size("campos") > 0))
    )


def recounts(acta_details: DataFrame) -> DataFrame:
    """Return the changes in each party's votes between consecutive versions of an acta."""
    metadata = ["worker_id", "modified_at"]
    versions = with_data(acta_details).select(
        *FILE_KEY, *metadata, pruned_vote_lines().alias("lines")
    )
    recounted = (
        versions.groupBy(*FILE_KEY).count().where(col("count") > 1).drop("count")
    )
    versions = versions.join(
        broadcast_if_few_rows(recounted), list(FILE_KEY), "left_semi"
    )
    versions = sequenced(versions, *FILE_KEY, "modified_at", "worker_id")
    numbered = with_running(versions, FILE_KEY, "revision", lit(1))
    lagged = with_previous(numbered, FILE_KEY, "earlier", col("lines"))
    revision_key = [*FILE_KEY, "revision", *metadata]
    sides = lagged.where(col("revision") > 1).select(
        *revision_key, posexplode(array("earlier", "lines")).alias("side", "side_lines")
    )
    before = col("votos_antes")
    after = col("votos_despues")
    return (
        explode_vote_lines(sides, *revision_key, "side", lines=col("side_lines"))
        .groupBy(*revision_key, "partido")
        .agg(
            F.sum(when(col("side") == 0, col("votos"))).alias("votos_antes"),
            F.sum(when(col("side") == 1, col("votos"))).alias("votos_despues"),
        )
        .where(~before.eqNullSafe(after))
        .select(
            *FILE_KEY,
            col("revision").cast("int"),
            "partido",
            before,
            after,
            (null_to_zero(after) - null_to_zero(before)).alias("diferencia"),
            *metadata,
        )
    )


def scan_coverage(actas: DataFrame) -> DataFrame:
    """Count, per department, actas with scanned sheets and votes with no scanned count sheet."""
    file_count = null_to_zero(array_size("data.archivos.tipo"))
    votes_without_scan = when(~has_scan(COUNT_SHEET), col("data.totalVotosEmitidos"))
    return actas.groupBy("id_eleccion", "ubigeo_departamento").agg(
        count("*").alias("actas"),
        F.sum(file_count).alias("archivos"),
        count_if(has_scan(COUNT_SHEET)).alias("con_escrutinio"),
        count_if(has_scan(OPENING_SHEET)).alias("con_instalacion"),
        count_if(file_count == 0).alias("sin_archivos"),
        null_to_zero(F.sum(votes_without_scan)).alias("votos_sin_respaldo"),
    )


def odd_turnouts(summary: DataFrame) -> DataFrame:
    """Return actas whose turnout, in basis points, is an outlier from their district's median."""
    turnouts = materialize(
        summary.where("total_electores_habiles > 0 AND total_asistentes >= 0").select(
            *DISTRICT_KEY,
            "id_acta",
            expr("total_asistentes * 10000BD div total_electores_habiles").alias(
                "participacion_pb"
            ),
        ),
        "turnouts",
    )
    district_window = Window.partitionBy(*DISTRICT_KEY)

    def with_median(df: DataFrame, name: str, value_column: str) -> DataFrame:
        upper_half = at_or_above_percentile(DISTRICT_KEY, value_column, 50)
        return df.withColumn(name, upper_half).withColumn(
            name, F.min(name).over(district_window)
        )

    deviation = col("desviacion_pb")
    outlier_bins = (
        histogram(turnouts, DISTRICT_KEY, "participacion_pb")
        .transform(with_median, "mediana_pb", "participacion_pb")
        .withColumn("distance", F.abs(col("participacion_pb") - col("mediana_pb")))
        .transform(with_median, "desviacion_pb", "distance")
        .withColumn("actas", F.sum("times").over(district_window))
        .where((col("actas") >= OUTLIER_MIN_ACTAS) & (deviation > 0))
        .where(col("distance") > OUTLIER_DEVIATIONS * deviation)
    )
    outliers = join_salted(
        turnouts, outlier_bins, [*DISTRICT_KEY, "participacion_pb"], ["id_acta"]
    )
    return outliers.select(
        "id_eleccion",
        "id_acta",
        "ubigeo_distrito",
        "participacion_pb",
        "mediana_pb",
        deviation,
    )


def duplicate_tallies(actas: DataFrame) -> DataFrame:
    """Return actas whose per-party vote counts match another acta in the same election."""
    tally = sort_array(collect_list(struct("partido", "votos")))
    tallies = materialize(
        explode_vote_lines(actas, *FILE_KEY)
        .groupBy(*FILE_KEY, "partido")
        .agg(F.sum("votos").alias("votos"))
        .where(col("votos") != 0)
        .groupBy(*FILE_KEY)
        .agg(
            unhex(sha2(to_json(tally), 256)).alias("tally"),
            F.sum("votos").alias("votos"),
        ),
        "tallies",
    )
    keys = ["id_eleccion", "tally"]
    groups = (
        tallies.groupBy(*keys)
        .agg(F.min("path").alias("grupo"), count("*").alias("actas"))
        .where(col("actas") > 1)
    )
    return join_salted(tallies, groups, keys, ["path"]).select(
        *FILE_KEY, "grupo", "actas", "votos"
    )


def linked_groups(actas: DataFrame) -> DataFrame:
    """Find connected components of actas that share a polling table code or a scan."""
    nodes = materialize(
        actas.select(
            struct(*FILE_KEY).alias("node"),
            empty_to_null(col("data.codigoMesa")).alias("mesa"),
            col("data.archivos.id").alias("scans"),
        ),
        "linked-actas",
    )
    values = concat(array("mesa"), coalesce("scans", array()))
    node_values = (
        nodes.select(
            "node", "node.id_eleccion", posexplode(values).alias("place", "value")
        )
        .where(col("value") != "")
        .withColumn("is_scan", col("place") > 0)
    )
    # Link each node to the smallest node with the same value to avoid generating all pairs.
    join_keys = ["id_eleccion", "is_scan", "value"]
    shared_values = (
        node_values.groupBy(*join_keys)
        .agg(F.min("node").alias("other"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    components = connected_components(
        join_salted(node_values, shared_values, join_keys, ["node"])
    )
    members = materialize(components.join(nodes.drop("scans"), "node"), "acta-groups")
    component_sizes = members.groupBy("root").agg(
        count("*").alias("actas"), count_distinct("mesa").alias("mesas")
    )
    return join_salted(members, component_sizes, ["root"], ["node"]).select(
        "node.*", col("root.path").alias("grupo"), "actas", "mesas"
    )


def state_periods(actas: DataFrame) -> DataFrame:
    """Return one row per continuous period an acta spent in a state, with the next state."""
    timelines = actas.select(
        *FILE_KEY,
        col("data.id").alias("id_acta"),
        col("data.codigoSolucionTecnologica").alias("tecnologia"),
        col("data.lineaTiempo.codigoEstadoActa").alias("estado"),
        col("data.lineaTiempo.fechaRegistro").alias("fecha"),
    )
    acta_cols = [*FILE_KEY, "id_acta", "tecnologia"]
    steps = posexplode(arrays_zip("estado", "fecha")).alias("indice", "step")
    state_events = (
        timelines.select(*acta_cols, steps)
        .select(
            *acta_cols,
            "indice",
            "step.estado",
            local_time(col("step.fecha")).alias("desde"),
        )
        .dropna(subset=["estado", "desde"])
    )
    window = Window.partitionBy(*FILE_KEY).orderBy("desde", "indice")
    return (
        state_events.withColumn(
            "continues", lag("estado").over(window).eqNullSafe(col("estado"))
        )
        .where(~col("continues"))
        .select(
            *acta_cols,
            row_number().over(window).alias("periodo"),
            "estado",
            "desde",
            lead("desde").over(window).alias("hasta"),
            lead("estado").over(window).alias("estado_siguiente"),
        )
    )


def state_transition_durations(periods: DataFrame) -> DataFrame:
    """Compute duration statistics, in seconds, per state transition and capture technology."""
    keys = ["id_eleccion", "tecnologia", "estado", "estado_siguiente"]
    wait = seconds_between(col("desde"), col("hasta")).cast("bigint")
    waits = histogram(
        periods.where(isnotnull("hasta")).withColumn("wait", wait), keys, "wait"
    )
    percentiles = {f"p{p}_s": at_or_above_percentile(keys, "wait", p) for p in (50, 95)}
    return (
        waits.withColumns(percentiles)
        .groupBy(*keys)
        .agg(
            F.sum("times").alias("transiciones"),
            (F.sum(col("wait") * col("times")) / F.sum("times")).alias("media_s"),
            *(F.min(name).alias(name) for name in percentiles),
            F.max("wait").alias("max_s"),
        )
    )
