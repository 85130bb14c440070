"""What the drill-downs return, in DuckDB SQL. The tests compare the two."""

from crashlens.crosscheck import (
    round_half_up_sql,
    attribute_order_sql,
    statement,
    parse_time_sql,
)
from crashlens.model import LOCATION_FEED, REPORT_STREETS, VEHICLES
from crashlens.reports.sql import DRIVER_CHART, HOUR_CHART, STREET_CHART

_VEHICLE_COLUMNS = ", ".join(VEHICLES.columns)
_ROLE = """CASE 'S' WHEN condutor THEN 'driver' WHEN pedestre THEN 'pedestrian'
    WHEN passageiro THEN 'passenger' ELSE 'unknown' END AS road_user"""
_CASUALTIES = """(sum(people) FILTER (people > 0))::BIGINT AS people,
    (sum(deaths) FILTER (people > 0))::BIGINT AS deaths"""
_NAME_TOTALS = f"""(
    SELECT nome_logradouro, count(DISTINCT numero_boletim) AS accidents, {_CASUALTIES}
    FROM street_rows WHERE nome_logradouro IS NOT NULL GROUP BY ALL)"""
_DISTRICT_TOTALS = f"""
    SELECT cod_regional, count(*) AS accidents, {_CASUALTIES} FROM accident_rows GROUP BY ALL"""
_HOUR_TOTALS = """(
    SELECT hour(data_hora_boletim)::INT AS hora_dia, count(*) AS accidents
    FROM boletins GROUP BY ALL)"""

PARSED_REPORT_TIMES = f"""
    SELECT numero_boletim, data_hora_boletim, {parse_time_sql("data_hora_boletim")} AS read_as
    FROM feed_reports"""

REPORT_TIMES_WITH_SECONDS = f"""
    SELECT * REPLACE (IF(len(string_split(data_hora_boletim, ':')) = 3, read_as, NULL) AS read_as)
    FROM ({PARSED_REPORT_TIMES})"""

USED_LOCATION_FIELDS = f"SELECT {', '.join(LOCATION_FEED.columns)} FROM feed_locations"

LICENCE_SOURCE_ROWS = """
    SELECT categoria_habilitacao, desc_habilitacao AS descricao_habilitacao FROM feed_people"""

VEHICLES_WITH_COMPLETE_KEY = f"""
    SELECT {_VEHICLE_COLUMNS} FROM feed_vehicles
    WHERE numero_boletim IS NOT NULL AND seq_veic IS NOT NULL"""

VEHICLE_VERSIONS_WITH_REPORT = f"""
    SELECT DISTINCT {_VEHICLE_COLUMNS}
    FROM feed_vehicles SEMI JOIN feed_reports USING (numero_boletim)
    """

DISTINCT_REPORT_STREETS = (
    f"SELECT DISTINCT {', '.join(REPORT_STREETS.columns)} FROM feed_locations"
)

LATEST_VEHICLE_DELIVERIES = f"""
    SELECT DISTINCT ON (numero_boletim, seq_veic) {_VEHICLE_COLUMNS}, received_at FROM feed_vehicles
    WHERE numero_boletim IS NOT NULL AND seq_veic IS NOT NULL
    ORDER BY received_at DESC, {attribute_order_sql(VEHICLES)}"""

STREET_NAMES = statement("SELECT num_logradouro, nome_logradouro FROM logradouro")

STREETS_WITH_LATEST_DELIVERY = statement("""
    SELECT s.*, max(received_at) AS received_at
    FROM logradouro s JOIN feed_locations USING (num_logradouro) GROUP BY ALL""")

STREETS_OF_ACCIDENTS = statement("""
    SELECT numero_boletim, seq_logradouros, data_hora_boletim, num_logradouro, nome_logradouro
    FROM street_rows""")

REPORTS_WITH_CASUALTIES = statement("""
    SELECT numero_boletim, nullif(people, 0) AS people, IF(people > 0, deaths, NULL) AS deaths
    FROM accident_rows""")

ACCIDENTS_PER_STREET_ID = statement("""
    SELECT num_logradouro, count(DISTINCT numero_boletim) AS accidents
    FROM street_rows GROUP BY ALL""")

STREETS_ELIGIBLE_FOR_RANKING = statement(f"FROM {_NAME_TOTALS} WHERE accidents >= 50")

STREET_LETHALITY = statement(
    f"SELECT *, {round_half_up_sql('100 * deaths', 'people', 2)} AS lethality_pct FROM {_NAME_TOTALS}"
)

DEADLIEST_STREETS = statement(
    f"FROM {_NAME_TOTALS} ORDER BY deaths DESC, nome_logradouro LIMIT 10"
)

STREET_LABELS = statement(f"SELECT nome_logradouro, label FROM ({STREET_CHART})")

DISTRICT_CASUALTIES = statement(_DISTRICT_TOTALS)

DISTRICTS_BY_ACCIDENTS = statement(
    f"{_DISTRICT_TOTALS} ORDER BY accidents DESC, cod_regional NULLS FIRST"
)

ACCIDENT_SIZES = statement("""
    SELECT people, count(*) AS accidents, count(*) FILTER (deaths > 0) AS fatal_accidents,
        sum(people)::BIGINT AS total_people
    FROM accident_rows WHERE people > 0 GROUP BY people""")

PEOPLE_DRIVING = statement("FROM envolvidos WHERE condutor = 'S'")

PEOPLE_OF_DRIVING_AGE = statement("""
    SELECT numero_boletim, num_envolvido, idade
    FROM envolvidos WHERE idade >= 16 AND idade <= 95""")

PEOPLE_OF_RECORDED_SEX = statement(
    """
    SELECT numero_boletim, num_envolvido, sexo FROM envolvidos WHERE sexo = 'M' OR sexo = 'F'"""
)

INVOLVEMENT_IDS = statement("""
    SELECT numero_boletim, num_envolvido, concat(numero_boletim, num_envolvido) AS involvement_id
    FROM envolvidos""")

INVOLVEMENT_ID_COLLISIONS = statement("""
    SELECT sexo, count(*) AS drivers, count(DISTINCT concat(numero_boletim, num_envolvido)) AS ids
    FROM profiled_drivers GROUP BY ALL""")

COMMON_LICENCE_CATEGORIES = statement("""
    SELECT categoria_habilitacao, count(*) AS drivers
    FROM profiled_drivers GROUP BY ALL HAVING drivers > 1000""")

RECORDED_AGES = statement(
    f"SELECT {_ROLE}, count(*) AS people, count(idade) AS with_age FROM envolvidos GROUP BY ALL"
)

MEAN_AGE_BY_ROLE = statement(f"""
    SELECT {_ROLE}, avg(idade) AS mean_age
    FROM envolvidos WHERE idade BETWEEN 1 AND 109 GROUP BY ALL
    """)

DRIVER_AGES_BEFORE_ROUNDING = statement(f"""
    SELECT sexo, sum(idade)::BIGINT AS total_years, count(*) AS drivers,
        {round_half_up_sql("sum(idade)", "count(*)", 1)} AS mean_age
    FROM profiled_drivers GROUP BY ALL""")

DRIVER_SHARES = statement(
    f"SELECT sexo, total_condutores_envolvidos, share_pct FROM ({DRIVER_CHART})"
)

DRIVER_LABELS = statement(f"SELECT sexo, label FROM ({DRIVER_CHART})")

ACCIDENT_HOURS = statement("""
    SELECT numero_boletim, data_hora_boletim, hour(data_hora_boletim)::INT AS hora_dia FROM boletins
    """)

PEOPLE_WITH_ACCIDENT_TIME = statement("""
    SELECT numero_boletim, num_envolvido, cod_severidade, data_hora_boletim
    FROM envolvidos JOIN boletins USING (numero_boletim)""")

DEATH_INDICATORS = statement("""
    SELECT numero_boletim, num_envolvido, cod_severidade, IF(cod_severidade = 2, 1, 0) AS deaths
    FROM envolvidos""")

DEATHS_BY_SEX = statement("""
    SELECT sexo, count(*) AS people, count(*) FILTER (cod_severidade = 2) AS deaths
    FROM envolvidos GROUP BY ALL""")

ACCIDENTS_PER_HOUR = statement(f"FROM {_HOUR_TOTALS}")

HOURS_IN_ORDER = statement(
    f"FROM {_HOUR_TOTALS} WHERE hora_dia IS NOT NULL ORDER BY hora_dia"
)

HOUR_POSITIONS = statement(f"SELECT hora_dia, position FROM ({HOUR_CHART})")

RECORDED_SPEED_LIMITS = statement("""
    SELECT numero_boletim, velocidade_permitida, nullif(velocidade_permitida, 0) AS speed_limit
    FROM boletins""")

POSITIONS_IN_WHOLE_METRES = statement("""
    SELECT numero_boletim, try_cast(coordenada_x AS INT) AS metres_x,
        try_cast(coordenada_y AS INT) AS metres_y
    FROM boletins""")
