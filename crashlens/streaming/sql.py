"""Batch DuckDB reference queries that the tests compare with the streaming jobs' final tables."""

from crashlens.crosscheck import attribute_order_sql, union_all_sql, statement
from crashlens.model import FEEDS, REPORTS
from crashlens.reports.sql import HOUR_CHART

STREAM_INGEST_EXPORTS = statement(
    union_all_sql(f"""SELECT file_name, '{feed.code}' AS feed, count(*) AS staged_rows,
            count(DISTINCT numero_boletim) AS report_numbers
                FROM exported_{feed.code} GROUP BY ALL""" for feed in FEEDS)
)

STREAM_LOAD_REPORTS = statement(f"""
    SELECT DISTINCT ON (numero_boletim) {", ".join(REPORTS.columns)}, received_at
    FROM staged_bol WHERE numero_boletim IS NOT NULL ORDER BY received_at, {attribute_order_sql(REPORTS)}
    """)

STREAM_HOURLY_LETHALITY = statement(f"SELECT * EXCLUDE (position) FROM ({HOUR_CHART})")

STREAM_STREET_COUNTS = """
    SELECT num_logradouro, max(nome_logradouro) AS nome_logradouro,
        count(DISTINCT numero_boletim) AS accidents, max(received_at) AS last_received
    FROM feed_locations WHERE num_logradouro IS NOT NULL AND numero_boletim IS NOT NULL
    GROUP BY ALL"""

STREAM_DISTRICT_WINDOWS = statement("""
    WITH happenings AS (
        SELECT cod_regional, data_hora_boletim AS t, min(received_at) > t + INTERVAL 30 DAY AS late
        FROM staged_bol WHERE numero_boletim IS NOT NULL AND cod_regional IS NOT NULL
            AND t IS NOT NULL
        GROUP BY numero_boletim, cod_regional, t)
    SELECT cod_regional, t::DATE - to_days(back::INT) AS window_start,
        window_start + INTERVAL 7 DAY AS window_end,
        count(*) FILTER (NOT late) AS on_time_events, count(*) FILTER (late) AS late_events
    FROM happenings, range(7) r(back) GROUP BY 1, 2""")

STREAM_DEATH_ALERTS = """
    SELECT DISTINCT ON (numero_boletim, num_envolvido) numero_boletim, num_envolvido,
        greatest(p.received_at, r.received_at) AS alert_at, cod_regional
    FROM feed_people p JOIN feed_reports r USING (numero_boletim)
    WHERE cod_severidade = 2 AND num_envolvido IS NOT NULL
        AND alert_at <= least(p.received_at, r.received_at) + INTERVAL 7 DAY
    ORDER BY alert_at, cod_regional NULLS LAST"""

STREAM_ACCIDENT_BURSTS = statement("""
    WITH sightings AS (
        SELECT DISTINCT numero_boletim, data_hora_boletim AS t,
            floor(coordenada_x / 1000)::INT AS cell_x, floor(coordenada_y / 1000)::INT AS cell_y
        FROM staged_bol WHERE numero_boletim IS NOT NULL AND t IS NOT NULL
            AND coordenada_x > 0 AND coordenada_x < 1e7 AND coordenada_y > 0
                AND coordenada_y < 1e7),
    starts AS (
        SELECT cell_x, cell_y, t AS first_time FROM sightings QUALIFY
            (t <= lag(t) OVER (PARTITION BY cell_x, cell_y ORDER BY t) + INTERVAL 24 HOUR)
                IS NOT TRUE)
    SELECT a.cell_x, a.cell_y, first_time, max(t) AS last_time,
        count(DISTINCT numero_boletim) AS accidents
    FROM sightings a ASOF JOIN starts b ON a.cell_x = b.cell_x AND a.cell_y = b.cell_y
        AND t >= first_time
    GROUP BY ALL HAVING accidents >= 2""")
