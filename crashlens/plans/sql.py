"""What the load plans return, in DuckDB SQL. The tests compare the two."""

from crashlens import model
from crashlens.crosscheck import built, attribute_order_sql, union_all_sql, statement
from crashlens.model import (
    CHILD_TABLES,
    DIMENSION_TABLES,
    FEEDS,
    PEOPLE,
    REPORTS,
    STREETS,
    TABLES,
    Feed,
    Table,
)
from crashlens.reports.sql import DRIVER_CHART, HOUR_CHART, STREET_CHART


def _received_rows_sql(table: Table, comparison: str) -> str:
    return f"(FROM staged_{table.feed.code} WHERE received_at {comparison})"


def _row_and_null_counts_sql(table: Table) -> str:
    nulls = " + ".join(f"count(*) - count({column})" for column in table.columns)
    return f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, {nulls} AS null_cells
        FROM {table.name}"""


REBUILD_WAREHOUSE = statement(
    union_all_sql(map(_row_and_null_counts_sql, TABLES)), built_from="exported"
)

PUBLISH_REPORTS = statement(
    f"""
    SELECT 'street_ranking' AS report, position, nome_logradouro AS category,
        total_acidentes AS total, taxa_letalidade_pct AS measure, label FROM ({STREET_CHART})
    UNION ALL
    SELECT 'driver_profile', position, sexo, total_condutores_envolvidos, idade_media, label
    FROM ({DRIVER_CHART})
    UNION ALL
    SELECT 'hourly_lethality', position, hora_dia::TEXT, total_pessoas, letalidade_por_mil, NULL
    FROM ({HOUR_CHART})""",
    built_from="exported",
)

OPEN_WAREHOUSE = statement(
    union_all_sql(
        f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name,
            {place} AS column_position,
            '{data_type}' AS data_type, {name in table.key} AS is_key, count({name}) AS filled_rows
        FROM {table.name}"""
        for table in TABLES
        for place, (name, data_type) in enumerate(table.types.items(), start=1)
    )
)

REBUILD_RESUME_AFTER_STOP = statement(
    union_all_sql(
        f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
            {2 if table in CHILD_TABLES else 1} AS completed_in_run FROM {table.name}"""
        for table in TABLES
    )
)


def _incremental_counts_sql(table: Table) -> str:
    batch = f"exported_{table.feed.code}"
    key = ", ".join(table.key)
    if table in DIMENSION_TABLES:
        after = built(
            table, f"(FROM staged_{table.feed.code} UNION ALL BY NAME FROM {batch})"
        )
    else:
        offered = built(
            table, batch, "(FROM boletins UNION ALL BY NAME FROM exported_bol)"
        )
        after = f"FROM {table.name} UNION ALL FROM ({offered}) ANTI JOIN {table.name} USING ({key})"
    return f"""
        WITH later AS ({after})
        SELECT '{table.name}' AS table_name,
            (SELECT count(*) FROM {table.name}) AS rows_before,
            (SELECT count(*) FROM later ANTI JOIN {table.name} USING ({key})) AS rows_inserted,
            (SELECT count(*) FROM (FROM {table.name} EXCEPT FROM later)) AS rows_updated,
            (SELECT count(*) FROM later) AS rows_after"""


INCREMENTAL_WAREHOUSE_LOAD = statement(
    union_all_sql(map(_incremental_counts_sql, TABLES))
)

LOAD_REPORTS = statement("FROM boletins")
LOAD_REPORT_STREETS = statement("FROM boletim_logradouros")
LOAD_VEHICLES = statement("FROM veiculos")
LOAD_PEOPLE = statement("FROM envolvidos")

DIM_ACCIDENT_TYPE = statement("FROM tipo_acidente")
DIM_WEATHER = statement("FROM tempo")
DIM_ROAD_SURFACE = statement("FROM pavimento")
DIM_DISTRICT = statement("FROM regional")
DIM_OUTCOME_CLASS = statement("FROM ups")
DIM_NEIGHBOURHOOD = statement("FROM bairro")
DIM_STREET = statement("FROM logradouro")
DIM_VEHICLE_CATEGORY = statement("FROM categoria_veiculo")
DIM_VEHICLE_KIND = statement("FROM especie_veiculo")
DIM_VEHICLE_STATE = statement("FROM situacao_veiculo")
DIM_RESCUE_TYPE = statement("FROM tipo_socorro")
DIM_SEVERITY = statement("FROM severidade_envolvido")
DIM_LICENCE_CATEGORY = statement("FROM categoria_habilitacao")


def _codes(feed: Feed, code_type: str) -> str:
    return union_all_sql(
        f"""SELECT '{table.name}' AS table_name, {table.key[0]}::{code_type} AS code,
            {table.attributes[0]} AS description FROM {table.name}"""
        for table in DIMENSION_TABLES
        if table.feed is feed
    )


REPORT_DIMENSIONS = statement(_codes(model.REPORT_FEED, "TEXT"))
VEHICLE_DIMENSIONS = statement(_codes(model.VEHICLE_FEED, "INT"))
PEOPLE_DIMENSIONS = statement(_codes(model.PEOPLE_FEED, "TEXT"))

ACCIDENT_MART = statement(
    """
    WITH first_streets AS (
        SELECT DISTINCT ON (numero_boletim) * FROM boletim_logradouros ORDER BY seq_logradouros)
    SELECT numero_boletim, data_hora_boletim, year(data_hora_boletim)::INT AS accident_year,
        desc_tipo_acidente, desc_tempo, desc_regional, num_logradouro, nome_logradouro, nome_bairro,
        (SELECT count(DISTINCT s.num_logradouro) FROM boletim_logradouros s
         WHERE s.numero_boletim = a.numero_boletim) AS streets,
        (SELECT count(*) FROM veiculos v WHERE v.numero_boletim = a.numero_boletim) AS vehicles,
        people, deaths
    FROM accident_rows a
    LEFT JOIN tipo_acidente USING (tipo_acidente) LEFT JOIN tempo USING (cod_tempo)
    LEFT JOIN regional USING (cod_regional) LEFT JOIN first_streets USING (numero_boletim)
    LEFT JOIN logradouro USING (num_logradouro) LEFT JOIN bairro USING (numero_bairro)"""
)

INSERT_IF_ABSENT = statement(
    f"""
    WITH earlier AS ({built(REPORTS, _received_rows_sql(REPORTS, "< '2023-01-01'"))}),
        later AS ({built(REPORTS, _received_rows_sql(REPORTS, ">= '2023-01-01'"))})
    SELECT *, 'stored' AS origin FROM earlier
    UNION ALL SELECT *, 'inserted' FROM later ANTI JOIN earlier USING (numero_boletim)"""
)

MERGE_STREET_DIMENSION = statement(
    f"""
    WITH earlier AS ({built(STREETS, _received_rows_sql(STREETS, "< '2023-01-01'"))})
    SELECT later.*, CASE WHEN earlier.num_logradouro IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS merge_action
    FROM logradouro later LEFT JOIN earlier ON earlier.num_logradouro = later.num_logradouro"""
)

UPSERT_PEOPLE_CORRECTIONS = statement(
    f"""
    SELECT {", ".join(PEOPLE.columns)},
        min(received_at) OVER person AS first_received, received_at AS last_received
    FROM feed_people SEMI JOIN feed_reports USING (numero_boletim) WHERE num_envolvido IS NOT NULL
    WINDOW person AS (PARTITION BY numero_boletim, num_envolvido)
    QUALIFY row_number() OVER (person ORDER BY received_at DESC, {attribute_order_sql(PEOPLE)}) = 1"""
)

REPORT_VERSION_HISTORY = statement(f"""
    WITH deliveries AS (
        SELECT DISTINCT ON (numero_boletim, received_at) *,
            struct_pack({", ".join(REPORTS.columns)}) AS content
        FROM staged_bol WHERE numero_boletim IS NOT NULL ORDER BY {attribute_order_sql(REPORTS)}),
    changes AS (
        FROM deliveries QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY numero_boletim ORDER BY received_at))
    SELECT {", ".join(REPORTS.columns)}, (row_number() OVER report)::INT AS version,
        received_at AS valid_from, lead(received_at) OVER report AS valid_to
    FROM changes WINDOW report AS (PARTITION BY numero_boletim ORDER BY received_at)""")


def _route_counts_sql(table: Table) -> str:
    return f"""
        SELECT '{table.name}' AS table_name, batch_year,
            count(*) FILTER (came = batch_year AND freed <= batch_year) AS loaded_at_once,
            count(*) FILTER (came = batch_year AND freed > batch_year) AS parked,
            count(*) FILTER (came < batch_year AND freed = batch_year) AS replayed,
            count(*) FILTER (came <= batch_year AND freed > batch_year) AS still_waiting
        FROM batches LEFT JOIN (
            SELECT min(year(c.received_at)) AS came,
                coalesce(min(year(r.received_at)), 1e9) AS freed
            FROM {table.feed.name} c LEFT JOIN feed_reports r USING (numero_boletim)
            WHERE numero_boletim IS NOT NULL AND {table.key[1]} IS NOT NULL
            GROUP BY {", ".join(table.key)}) ON true
        GROUP BY ALL"""


_BATCH_YEARS_SQL = union_all_sql(
    f"SELECT year(received_at)::INT AS batch_year FROM {feed.name}" for feed in FEEDS
)
REPLAY_EARLY_CHILDREN = f"""
    WITH batches AS (SELECT DISTINCT * FROM ({_BATCH_YEARS_SQL})) {union_all_sql(map(_route_counts_sql, CHILD_TABLES))}"""


def _monthly_summary_sql(reports: str, people: str) -> str:
    return f"""
        SELECT date_trunc('month', data_hora_boletim)::DATE AS accident_month,
            count(DISTINCT numero_boletim) AS accidents, count(num_envolvido) AS people,
            count(*) FILTER (cod_severidade = 2) AS deaths
        FROM {reports} LEFT JOIN {people} USING (numero_boletim)
        WHERE data_hora_boletim IS NOT NULL GROUP BY ALL"""


REFRESH_CHANGED_MONTHS = statement(f"""
    WITH old_reports AS ({built(REPORTS, _received_rows_sql(REPORTS, "< '2023-10-01'"))}),
        old_people AS ({built(PEOPLE, _received_rows_sql(PEOPLE, "< '2023-10-01'"), "old_reports")}),
        earlier AS ({_monthly_summary_sql("old_reports", "old_people")}),
        later AS ({_monthly_summary_sql("boletins", "envolvidos")})
    SELECT accident_month, coalesce(later.accidents, 0) AS accidents,
        coalesce(later.people, 0) AS people, coalesce(later.deaths, 0) AS deaths,
        CASE WHEN earlier.accidents IS NULL THEN 'added' WHEN later.accidents IS NULL THEN 'removed'
            WHEN earlier = later THEN 'unchanged' ELSE 'changed' END AS refresh_action
    FROM earlier FULL JOIN later USING (accident_month)""")
