"""Brute-force DuckDB reference queries that the tests compare with the spatial analyses."""

from crashlens.crosscheck import statement

_HOUSE_NUMBER_EXPR = (
    "IF(numero_imovel SIMILAR TO '[0-9]{1,9}', nullif(numero_imovel::BIGINT, 0), NULL)"
)


def _build_distance_predicate(radius_cm: int) -> str:
    return f"""b.x BETWEEN a.x - {radius_cm} AND a.x + {radius_cm}
        AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= {radius_cm**2}"""


GRID_HOTSPOTS = statement("""
    WITH cells AS (
        SELECT (x // 10000)::INT AS cell_x, (y // 10000)::INT AS cell_y, count(*) AS accidents,
            sum(deaths)::BIGINT AS deaths
        FROM located_rows GROUP BY ALL)
    SELECT a.*, sum(b.accidents)::BIGINT AS block_accidents,
        bool_and(a.accidents >= 5 AND (a = b OR a.accidents > b.accidents)) AS is_peak
    FROM cells a JOIN cells b ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
        AND abs(a.cell_y - b.cell_y) <= 1
    GROUP BY ALL""")

BLACK_SPOT_CLUSTERS = statement(f"""
    WITH RECURSIVE near AS (
        SELECT a.numero_boletim AS report, b.numero_boletim AS other
        FROM located_rows a JOIN located_rows b ON {_build_distance_predicate(3000)}),
    core AS (SELECT report FROM near GROUP BY ALL HAVING count(*) >= 5),
    reach(origin, report) AS (
        SELECT report, report FROM core
        UNION SELECT origin, other FROM reach JOIN core USING (report) JOIN near USING (report)),
    members AS (SELECT report, min(origin) AS cluster_id FROM reach GROUP BY ALL)
    SELECT report AS numero_boletim, cluster_id, report IN (FROM core) AS is_core,
        count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM members""")

ACCIDENTS_BEFORE_FATAL_ONES = statement(f"""
    WITH pairs AS (
        SELECT a.numero_boletim, b.numero_boletim AS earlier, b.deaths AS earlier_deaths,
            date_diff('second', b.data_hora_boletim, a.data_hora_boletim) AS gap
        FROM located_rows a JOIN located_rows b ON {_build_distance_predicate(10000)}
        WHERE a.deaths > 0 AND gap BETWEEN 1 AND 365 * 86400)
    SELECT numero_boletim, count(earlier) AS earlier_accidents,
        count(*) FILTER (earlier_deaths > 0) AS earlier_fatal,
        first(earlier ORDER BY gap, earlier) AS last_report, min(gap) AS seconds_since
    FROM located_rows LEFT JOIN pairs USING (numero_boletim)
    WHERE deaths > 0 AND data_hora_boletim IS NOT NULL GROUP BY ALL""")

WORST_STREET_STRETCH = statement(
    f"""
    WITH spots AS (
        SELECT num_logradouro, min({_HOUSE_NUMBER_EXPR}) AS n FROM boletim_logradouros
        WHERE num_logradouro IS NOT NULL GROUP BY num_logradouro, numero_boletim HAVING n > 0)
    SELECT DISTINCT ON (num_logradouro) num_logradouro, n AS from_number, n + 199 AS to_number,
        count(*) OVER (street ORDER BY n RANGE BETWEEN CURRENT ROW AND 199 FOLLOWING) AS accidents,
        count(*) OVER street AS street_accidents
    FROM spots WINDOW street AS (PARTITION BY num_logradouro) ORDER BY accidents DESC, n"""
)

FILL_MISSING_COORDINATES = statement(f"""
    WITH addresses AS (
        SELECT DISTINCT ON (numero_boletim) numero_boletim, num_logradouro, {_HOUSE_NUMBER_EXPR} AS n
        FROM boletim_logradouros ORDER BY seq_logradouros),
    lost AS (SELECT numero_boletim FROM boletins ANTI JOIN located_rows USING (numero_boletim)),
    donors AS (FROM addresses JOIN located_rows USING (numero_boletim) WHERE n > 0)
    SELECT DISTINCT ON (lost.numero_boletim) lost.numero_boletim, d.numero_boletim AS donor_report,
        coordenada_x, coordenada_y, abs(a.n - d.n) AS number_gap
    FROM lost LEFT JOIN addresses a ON a.numero_boletim = lost.numero_boletim AND a.n > 0
    LEFT JOIN donors d USING (num_logradouro) ORDER BY number_gap, d.n, donor_report""")
