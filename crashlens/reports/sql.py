"""What the reports return, in DuckDB SQL. The tests compare the two."""

from crashlens.crosscheck import round_half_up_sql, statement

_TOTALS = "count(*) AS accidents, sum(people)::BIGINT AS people, sum(deaths)::BIGINT AS deaths"
_LETHALITY = "1000 * sum(deaths) / nullif(sum(people), 0) AS deaths_per_1000"

STREET_CHART = f"""
    SELECT nome_logradouro, reports AS total_acidentes, involved AS total_pessoas_envolvidas,
        killed AS total_vitimas_fatais,
        {round_half_up_sql("100 * killed", "involved", 2)} AS taxa_letalidade_pct,
        (row_number() OVER (ORDER BY reports DESC, nome_logradouro) - 1)::INT AS position,
        taxa_letalidade_pct || '% letalidade (' || killed || ' óbitos)' AS label
    FROM (SELECT nome_logradouro, count(DISTINCT numero_boletim) AS reports,
              (sum(people) FILTER (people > 0))::BIGINT AS involved,
              (sum(deaths) FILTER (people > 0))::BIGINT AS killed
          FROM street_rows GROUP BY ALL)
    WHERE reports >= 50 AND nome_logradouro IS NOT NULL QUALIFY position < 10"""

DRIVER_CHART = f"""
    SELECT sexo, n AS total_condutores_envolvidos, age AS idade_media,
        {round_half_up_sql("100 * n", "sum(n) OVER ()", 1)} AS share_pct,
        (row_number() OVER (ORDER BY n DESC, sexo) - 1)::INT AS position,
        printf('Sexo %s: Média de %.1f anos', sexo, age) AS label
    FROM (SELECT sexo, count(DISTINCT concat(numero_boletim, num_envolvido)) AS n,
              {round_half_up_sql("sum(idade)", "count(*)", 1)} AS age
          FROM profiled_drivers GROUP BY ALL)
    WHERE n > 1000"""

HOUR_CHART = f"""
    SELECT h AS hora_dia, people AS total_pessoas, deaths AS obitos,
        {round_half_up_sql("1000 * deaths", "people", 2)} AS letalidade_por_mil,
        (row_number() OVER (ORDER BY h) - 1)::INT AS position
    FROM (SELECT hour(data_hora_boletim)::INT AS h, {_TOTALS} FROM accident_rows GROUP BY ALL)
    WHERE h IS NOT NULL AND people > 0"""

STREET_RANKING = statement(STREET_CHART)
DRIVER_PROFILE = statement(DRIVER_CHART)
HOURLY_LETHALITY = statement(HOUR_CHART)

CASUALTIES_PER_REPORT = statement("""
    SELECT numero_boletim, people AS qtd_pessoas_total, deaths AS qtd_vitimas_fatais
    FROM accident_rows WHERE people > 0""")

WEEKDAY_HOUR_LETHALITY = statement("""
    WITH grid AS (
        SELECT d::INT AS weekday, h::INT AS hora_dia, count(numero_boletim) AS accidents,
            coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(deaths), 0)::BIGINT AS deaths
        FROM (SELECT i // 24 + 1 AS d, i % 24 AS h FROM range(168) r(i))
        LEFT JOIN accident_rows ON isodow(data_hora_boletim) = d AND hour(data_hora_boletim) = h
        GROUP BY ALL),
    terms AS (
        SELECT *, nullif(people, 0) AS n, deaths / n AS p, 1.96 ** 2 / n AS q,
            1.96 * sqrt(p * (1 - p) / n + q / (4 * n)) AS margin FROM grid)
    SELECT weekday, hora_dia, accidents, people, deaths, 1000 * p AS deaths_per_1000,
        1000 * IF(p = 0, 0, (p + q / 2 - margin) / (1 + q)) AS low_per_1000,
        1000 * (p + q / 2 + margin) / (1 + q) AS high_per_1000
    FROM terms""")

MONTHLY_DISTRICT_TREND = statement(
    """
    WITH kept AS (
        SELECT *, date_trunc('month', data_hora_boletim) AS m FROM accident_rows
        WHERE m IS NOT NULL AND cod_regional IS NOT NULL),
    series AS (
        SELECT cod_regional, m::DATE AS accident_month, count(numero_boletim) AS accidents,
            coalesce(sum(deaths), 0)::BIGINT AS deaths
        FROM (SELECT cod_regional, unnest(months) AS m FROM (
            SELECT cod_regional,
                generate_series(min(min(m)) OVER (), max(max(m)) OVER (), INTERVAL 1 MONTH)
                    AS months
            FROM kept GROUP BY cod_regional))
        LEFT JOIN kept USING (cod_regional, m) GROUP BY ALL)
    SELECT *, (sum(deaths) OVER (district ROWS 11 PRECEDING))::BIGINT AS deaths_12_months,
        lag(accidents, 12) OVER district AS accidents_year_before,
        100 * (accidents - accidents_year_before) / nullif(accidents_year_before, 0) AS change_pct
    FROM series WINDOW district AS (PARTITION BY cod_regional ORDER BY accident_month)"""
)

DAILY_ACCIDENT_SPIKES = statement("""
    WITH daily AS (
        SELECT cod_regional, data_hora_boletim::DATE AS accident_day, count(*) AS accidents
        FROM boletins WHERE accident_day IS NOT NULL AND cod_regional IS NOT NULL GROUP BY ALL),
    judged AS (
        SELECT *, (SELECT coalesce(sum(accidents), 0) / 28 FROM daily b
                   WHERE b.cod_regional = a.cod_regional
                       AND a.accident_day - b.accident_day BETWEEN 1 AND 28) AS baseline
        FROM daily a WHERE accident_day >= (SELECT min(accident_day) + 28 FROM daily))
    SELECT *, (accidents - baseline) / sqrt(greatest(baseline, 0.25)) AS score
    FROM judged WHERE score > 3""")

DRUNK_DRIVING_BY_HOUR = statement("""
    WITH tests AS (
        SELECT numero_boletim, bool_or(embriaguez = 'S') AS drunk FROM envolvidos
        WHERE condutor = 'S' AND embriaguez IN ('S', 'N') GROUP BY ALL)
    SELECT cod_regional, hour(data_hora_boletim)::INT AS hora_dia, count(*) AS accidents,
        count(*) FILTER (drunk) AS drunk_accidents, 100 * avg(drunk::INT) AS drunk_pct,
        sum(deaths)::BIGINT AS deaths, sum(deaths * drunk::INT)::BIGINT AS drunk_accident_deaths
    FROM accident_rows JOIN tests USING (numero_boletim)
    WHERE hora_dia IS NOT NULL AND cod_regional IS NOT NULL GROUP BY ALL""")

ROAD_USER_SEVERITY = statement("""
    SELECT CASE 'S' WHEN condutor THEN 'driver' WHEN pedestre THEN 'pedestrian'
            WHEN passageiro THEN 'passenger' ELSE 'unknown' END AS road_user,
        IF(sexo IN ('M', 'F'), sexo, 'unknown') AS sex,
        IF(idade BETWEEN 1 AND 109, idade // 10 * 10, -1) AS age_band, count(*) AS people,
        count(*) FILTER (cod_severidade = 3) AS unhurt,
        count(*) FILTER (cod_severidade = 1) AS injured,
        count(*) FILTER (cod_severidade = 2) AS dead,
        count(*) FILTER (coalesce(cod_severidade, 0) NOT IN (1, 2, 3)) AS unknown_outcome
    FROM envolvidos GROUP BY ALL""")

SEAT_BELT_ODDS_RATIO = statement("""
    WITH strata AS (
        SELECT year(data_hora_boletim)::INT AS accident_year, tipo_acidente, velocidade_permitida,
            count(*) FILTER (cinto_seguranca = 'N' AND cod_severidade = 2) AS a,
            count(*) FILTER (cinto_seguranca = 'N' AND cod_severidade <> 2) AS b,
            count(*) FILTER (cinto_seguranca = 'S' AND cod_severidade = 2) AS c,
            count(*) FILTER (cinto_seguranca = 'S' AND cod_severidade <> 2) AS d, count(*) AS n
        FROM envolvidos JOIN boletins USING (numero_boletim)
        WHERE 'S' IN (condutor, passageiro) AND cinto_seguranca IN ('S', 'N')
            AND cod_severidade IN (1, 2, 3) AND data_hora_boletim IS NOT NULL
        GROUP BY ALL)
    SELECT accident_year, sum(a)::BIGINT AS unbelted_dead, sum(b)::BIGINT AS unbelted_alive,
        sum(c)::BIGINT AS belted_dead, sum(d)::BIGINT AS belted_alive,
        sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
        sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
    FROM strata GROUP BY ALL""")

DRIVER_AGE_BY_LICENCE = statement(
    """
    SELECT categoria_habilitacao, sexo, descricao_habilitacao, count(*) AS drivers,
        avg(idade) AS mean_age, quantile_cont(idade, 0.25) AS age_p25,
        quantile_cont(idade, 0.5) AS age_p50, quantile_cont(idade, 0.75) AS age_p75
    FROM profiled_drivers JOIN categoria_habilitacao USING (categoria_habilitacao) GROUP BY ALL"""
)

ROAD_CONDITIONS_CUBE = statement(f"""
    SELECT grouping(tipo_acidente, cod_tempo, cod_pavimento, velocidade_permitida)::INT
        AS rolled_up,
        tipo_acidente, cod_tempo, cod_pavimento, velocidade_permitida, {_TOTALS}, {_LETHALITY}
    FROM accident_rows
    GROUP BY CUBE (tipo_acidente, cod_tempo, cod_pavimento, velocidade_permitida)
    HAVING count(*) > 0""")

VEHICLE_KIND_LETHALITY = statement(f"""
    SELECT cod_especie, desc_especie, sum(n)::BIGINT AS vehicles, {_TOTALS}, {_LETHALITY}
    FROM (SELECT numero_boletim, cod_especie, count(*) AS n FROM veiculos GROUP BY ALL)
    JOIN accident_rows USING (numero_boletim) JOIN especie_veiculo USING (cod_especie)
    GROUP BY ALL""")

VEHICLE_KIND_PAIRS = statement(
    """
    SELECT a.cod_especie AS kind_a, b.cod_especie AS kind_b, count(*) AS vehicle_pairs,
        count(DISTINCT numero_boletim) AS accidents,
        count(DISTINCT numero_boletim) FILTER (deaths > 0) AS fatal_accidents
    FROM veiculos a JOIN veiculos b USING (numero_boletim) JOIN accident_rows USING (numero_boletim)
    WHERE kind_a < kind_b OR (kind_a = kind_b AND a.seq_veic < b.seq_veic) GROUP BY ALL"""
)

STREET_CONCENTRATION = statement(f"""
    WITH totals AS (
        SELECT nome_logradouro, {_TOTALS}
        FROM (SELECT DISTINCT nome_logradouro, numero_boletim, people, deaths FROM street_rows)
        WHERE nome_logradouro IS NOT NULL GROUP BY ALL)
    SELECT *, row_number() OVER ranked AS street_rank,
        100 * sum(accidents) OVER ranked / sum(accidents) OVER () AS cumulative_pct
    FROM totals WINDOW ranked AS (ORDER BY accidents DESC, nome_logradouro)""")

TOP_STREETS_BY_DISTRICT_YEAR = statement("""
    WITH counts AS (
        SELECT cod_regional, year(data_hora_boletim)::INT AS accident_year, num_logradouro,
            nome_logradouro, count(*) AS accidents
        FROM street_reports WHERE accident_year IS NOT NULL AND cod_regional IS NOT NULL
        GROUP BY ALL),
    ranked AS (
        SELECT cod_regional, accident_year, (row_number() OVER (
                PARTITION BY cod_regional, accident_year ORDER BY accidents DESC, num_logradouro
            ))::INT AS street_rank, num_logradouro, nome_logradouro, accidents
        FROM counts)
    SELECT a.*, b.street_rank AS previous_rank FROM ranked a LEFT JOIN ranked b
        ON (a.cod_regional, a.num_logradouro) = (b.cod_regional, b.num_logradouro)
        AND a.accident_year = b.accident_year + 1
    WHERE a.street_rank <= 10""")

WORSENING_STREETS = statement("""
    WITH recent AS (
        SELECT *, year(data_hora_boletim) = accident_year AS latest, avg(latest::INT) OVER () AS p
        FROM street_reports
        JOIN (SELECT max(year(data_hora_boletim))::INT AS accident_year FROM boletins)
        ON year(data_hora_boletim) >= accident_year - 3)
    SELECT num_logradouro, nome_logradouro, count(*) FILTER (NOT latest) AS earlier_accidents,
        count(*) FILTER (latest) AS accidents, p * count(*) AS expected,
        (accidents - expected) / nullif(sqrt(expected * (1 - p)), 0) AS score, accident_year
    FROM recent GROUP BY num_logradouro, nome_logradouro, p, accident_year
    HAVING accidents >= 5 AND score > 3""")

JUNCTION_RANKING = statement("""
    SELECT street_a, street_b, a.nome_logradouro AS name_a, b.nome_logradouro AS name_b,
        accidents, deaths, rank() OVER (ORDER BY accidents DESC, deaths DESC) AS junction_rank
    FROM street_links JOIN logradouro a ON a.num_logradouro = street_a
    JOIN logradouro b ON b.num_logradouro = street_b WHERE street_a < street_b""")

NEIGHBOURHOOD_CASUALTIES = statement("""
    WITH places AS (
        SELECT numero_bairro, count(DISTINCT num_logradouro) AS streets,
            count(DISTINCT numero_boletim) AS accidents
        FROM street_rows GROUP BY ALL),
    victims AS (
        SELECT numero_bairro, count(num_envolvido) AS people,
            count(*) FILTER (pedestre = 'S') AS pedestrians,
            count(*) FILTER (cod_severidade = 2) AS deaths,
            count(*) FILTER (pedestre = 'S' AND cod_severidade = 2) AS pedestrian_deaths
        FROM (SELECT DISTINCT numero_bairro, numero_boletim FROM street_rows)
        LEFT JOIN envolvidos USING (numero_boletim) GROUP BY ALL)
    FROM bairro JOIN places USING (numero_bairro) JOIN victims USING (numero_bairro)""")
