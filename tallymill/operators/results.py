"""Election results: geographic totals, winners, turnout, progress and estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallymill.functions.clock import local_time, period_start
from tallymill.functions.text import null_to_zero
from tallymill.operators.details import (
    COUNTED,
    FILE_KEY,
    OBSERVED,
    PENDING,
    pruned_vote_lines,
    explode_vote_lines,
    explode_party_lines,
)
from tallymill.operators.geography import DEPARTMENT
from tallymill.operators.joins import join_null_safe, cross_join_small, union_all
from tallymill.operators.listing import ACTA_KEY, DISTRICT_KEY
from tallymill.operators.ordering import sequenced, with_running
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import broadcast_if_few_rows

# Geographic levels from finest to coarsest, and their code columns.
LEVELS = ("distrito", "provincia", "departamento")
PLACE_CODES = tuple(f"ubigeo_{level}" for level in LEVELS)


def votes_by_place(actas: DataFrame) -> DataFrame:
    """Roll up each party's votes and vote share by district, province, department and overall."""
    per_district = (
        explode_vote_lines(actas, *ACTA_KEY, *PLACE_CODES)
        .groupBy(*ACTA_KEY, *PLACE_CODES, "partido")
        .agg(F.sum("votos").alias("votos"))
        .groupBy("id_eleccion", *PLACE_CODES, "partido")
        .agg(F.sum("votos").alias("votos"), count("*").alias("actas"))
    )
    # Each acta belongs to one district, so acta counts are additive, like votes.
    level_codes = map_from_arrays(lit([*LEVELS, "total"]), array(*PLACE_CODES, lit("")))
    place_keys = ["id_eleccion", "nivel", "ubigeo"]
    return (
        per_district.select("*", explode(level_codes).alias("nivel", "ubigeo"))
        .groupBy(*place_keys, "partido")
        .agg(F.sum("votos").alias("votos"), F.sum("actas").alias("actas"))
        .withColumn("cuota", _share("votos", *place_keys))
    )


def _share(value_col: str, *partition_cols: str) -> Column:
    return try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*partition_cols))
    )


def winners(actas: DataFrame) -> DataFrame:
    """Return the leading party and the runner-up for each district with party votes."""
    district_cols = [*DISTRICT_KEY, "nombre_distrito"]
    rank_window = Window.partitionBy(*DISTRICT_KEY).orderBy(desc("votos"), "partido")

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    vote_margin = col("votos_ganador") - null_to_zero("votos_segundo")
    return (
        explode_party_lines(actas, *district_cols)
        .groupBy(*district_cols, "partido")
        .agg(F.sum("votos").alias("votos"))
        .withColumn("place", row_number().over(rank_window))
        .groupBy(*district_cols)
        .agg(
            value_at_rank(1, "partido").alias("ganador"),
            value_at_rank(1, "votos").alias("votos_ganador"),
            value_at_rank(2, "partido").alias("segundo"),
            value_at_rank(2, "votos").alias("votos_segundo"),
            F.sum("votos").alias("votos_partidos"),
        )
        .where(col("votos_partidos") > 0)
        .withColumn("margen", vote_margin / col("votos_partidos"))
    )


def province_turnout(summary: DataFrame) -> DataFrame:
    """Compute turnout (voters / electors) for each province and its department.

    Only actas with a positive elector count and a non-null voter count contribute to turnout.
    """
    electors = col("total_electores_habiles")
    voters = col("total_asistentes")
    has_turnout = (electors > 0) & voters.isNotNull()
    dept_window = Window.partitionBy("id_eleccion", "ubigeo_departamento")
    province_cols = [
        "id_eleccion",
        "ubigeo_provincia",
        "ubigeo_departamento",
        "nombre_provincia",
    ]
    return (
        summary.groupBy(*province_cols)
        .agg(
            count("*").alias("actas"),
            count_if(has_turnout).alias("actas_medibles"),
            F.sum(when(has_turnout, electors).otherwise(0)).alias("electores"),
            F.sum(when(has_turnout, voters).otherwise(0)).alias("asistentes"),
        )
        .withColumns(
            {
                "participacion": try_divide("asistentes", "electores"),
                "participacion_departamento": try_divide(
                    F.sum("asistentes").over(dept_window),
                    F.sum("electores").over(dept_window),
                ),
            }
        )
    )


def department_progress(
    listing: DataFrame, elections: DataFrame, known_districts: DataFrame
) -> DataFrame:
    """Count listed actas by status for each election and department."""
    status = col("codigo_estado_acta")
    metrics = {
        "distritos_con_actas": count_distinct("ubigeo_distrito"),
        "actas": count("*"),
        "contabilizadas": count_if(status == COUNTED),
        "observadas": count_if(status == OBSERVED),
        "pendientes": count_if(status == PENDING),
        "otras": count_if(status.isNull() | ~status.isin(COUNTED, OBSERVED, PENDING)),
        "electores_por_contar": F.sum(
            when(~status.eqNullSafe(COUNTED), col("total_electores_habiles"))
        ),
    }
    keys = ["id_eleccion", "ubigeo_departamento"]
    totals = listing.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    departments = known_districts.groupBy(*DEPARTMENT).agg(
        count("*").alias("distritos")
    )
    return (
        cross_join_small(elections, departments)
        .join(totals, keys, "left")
        .fillna(0, list(metrics))
        .withColumn("avance", try_divide("contabilizadas", "actas"))
    )


def place_load(listing: DataFrame, polling_places: DataFrame) -> DataFrame:
    """Count actas and electors per polling place, including unused and unknown places."""
    keys = [*DISTRICT_KEY, "codigo_local_votacion"]
    place_totals = materialize(
        listing.groupBy(*keys).agg(
            count("*").alias("actas"),
            count_distinct("codigo_mesa").alias("mesas"),
            F.sum("total_electores_habiles").alias("electores"),
        ),
        "used-places",
    )
    catalogue = (
        place_totals.select(*DISTRICT_KEY)
        .distinct()
        .join(polling_places, "ubigeo_distrito")
        .select(*keys, "nombre_local_votacion", lit(True).alias("known"))
    )
    return join_null_safe(catalogue, place_totals, keys, "full").select(
        *keys,
        "nombre_local_votacion",
        when(isnull("known"), "unknown_place")
        .when(isnull("actas"), "no_actas")
        .otherwise("matched")
        .alias("situacion"),
        *(null_to_zero(name).alias(name) for name in ("actas", "mesas", "electores")),
    )


def hourly_count(actas: DataFrame) -> DataFrame:
    """Compute each party's cumulative votes and share for every hour with counted actas."""
    counted_at = array_max(
        zip_with(
            "data.lineaTiempo.codigoEstadoActa",
            "data.lineaTiempo.fechaRegistro",
            lambda status, timestamp: when(status == COUNTED, local_time(timestamp)),
        )
    )
    counted = (
        actas.where(col("data.codigoEstadoActa") == COUNTED)
        .withColumn("counted_at", counted_at)
        .where(isnotnull("counted_at"))
    )
    hourly = materialize(
        explode_party_lines(
            counted, "id_eleccion", period_start(col("counted_at")).alias("hora")
        )
        .groupBy("id_eleccion", "hora", "partido")
        .agg(F.sum("votos").alias("votos")),
        "hourly-votes",
    )
    hours, parties = (
        hourly.select("id_eleccion", dim).distinct() for dim in ("hora", "partido")
    )
    cumulative_window = Window.partitionBy("id_eleccion", "partido").orderBy("hora")
    return (
        hours.join(parties, "id_eleccion")
        .join(hourly, ["id_eleccion", "hora", "partido"], "left")
        .fillna(0, "votos")
        .withColumn("votos_acumulados", F.sum("votos").over(cumulative_window))
        .withColumn(
            "cuota_acumulada", _share("votos_acumulados", "id_eleccion", "hora")
        )
    )


def projected_votes(with_id: DataFrame, without_id: DataFrame) -> DataFrame:
    """Project each party's votes, assuming uncounted actas match the nearest counted ones.

    Actas in ``with_id`` have ``data`` if their detail has landed; those in ``without_id`` are
    always uncounted. Uncounted electors are allocated to the finest geographic level that has
    counted electors. Each district's counted votes are then scaled by a single factor, which
    avoids joining uncounted actas to parties.
    """
    electors = col("total_electores_habiles")
    keys = ["id_eleccion", *PLACE_CODES]
    is_counted = col("data.codigoEstadoActa").eqNullSafe(COUNTED)
    actas = materialize(
        with_id.where(electors > 0).select(
            *keys,
            when(is_counted, electors).alias("counted"),
            when(~is_counted, electors).alias("open"),
            when(is_counted, pruned_vote_lines()).alias("lines"),
        ),
        "projection-base",
    )
    # This aggregation reduces each election to just one row per district.
    districts = (
        union_all(
            [
                actas,
                without_id.where(electors > 0).select(*keys, electors.alias("open")),
            ]
        )
        .groupBy(*keys)
        .agg(F.sum("counted").alias("counted"), F.sum("open").alias("open"))
        .withColumn("factor", lit(1.0))
        .repartition("id_eleccion")
    )
    for level_cols in [*([code] for code in PLACE_CODES), []]:
        level_window = Window.partitionBy("id_eleccion", *level_cols)
        counted = F.sum("counted").over(level_window)
        uncounted = F.sum("open").over(level_window)
        districts = districts.withColumns(
            {
                "factor": col("factor") + null_to_zero(uncounted / counted),
                "open": when(counted.isNull(), col("open")),
            }
        )
    return (
        explode_party_lines(actas, *DISTRICT_KEY, lines=col("lines"))
        .groupBy(*DISTRICT_KEY, "partido")
        .agg(F.sum("votos").alias("votos"))
        .join(districts, list(DISTRICT_KEY))
        .groupBy("id_eleccion", "partido")
        .agg(
            F.sum("votos").alias("votos_contados"),
            F.sum(col("votos") * col("factor")).alias("votos_proyectados"),
        )
    )


def draw_sample(actas: DataFrame, one_in_n: int, seed: int) -> DataFrame:
    """Return all actas with their vote ``lines`` and a weight (``peso``), null unless sampled.

    The sample is stratified by department and takes exactly ``ceil(size / one_in_n)`` actas from
    each. Picking the smallest hashes makes it deterministic. A sampled acta's weight is the
    stratum size divided by the stratum's sample size.
    """
    strata = ["id_eleccion", "departamento"]
    hashed = actas.select(
        *FILE_KEY,
        col("data.ubigeoNivel01").alias("departamento"),
        xxhash64(lit(seed), *FILE_KEY).alias("lot"),
    )
    hashed = sequenced(hashed, *strata, "lot", "path")
    sizes = broadcast_if_few_rows(hashed.groupBy(*strata).agg(count("*").alias("size")))
    sample_size = F.expr(f"(size + {one_in_n - 1}) div {one_in_n}")
    weights = join_null_safe(
        with_running(hashed, strata, "turn", lit(1)), sizes, strata
    ).select(
        *FILE_KEY,
        "departamento",
        when(col("turn") <= sample_size, col("size") / sample_size).alias("peso"),
    )
    return weights.join(
        actas.select(*FILE_KEY, pruned_vote_lines().alias("lines")), list(FILE_KEY)
    )


def estimated_shares(sample: DataFrame) -> DataFrame:
    """Estimate each party's share from the weighted party votes in the sampled actas."""
    sizes = sample.groupBy("id_eleccion").agg(
        count("*").alias("actas"), count("peso").alias("actas_muestra")
    )
    # Cast to decimal because sums of doubles depend on row order.
    weighted_votes = col("votos") * col("peso").cast("decimal(17, 12)")
    return (
        explode_party_lines(sample, "id_eleccion", "peso", lines=col("lines"))
        .groupBy("id_eleccion", "partido")
        .agg(null_to_zero(F.sum(weighted_votes)).alias("weighted"))
        .withColumn("all", F.sum("weighted").over(Window.partitionBy("id_eleccion")))
        .join(sizes, "id_eleccion")
        .select(
            "id_eleccion",
            "partido",
            "actas",
            "actas_muestra",
            try_divide(col("weighted").cast("double"), "all").alias("cuota_estimada"),
        )
    )
