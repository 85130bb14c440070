"""What the models with an exact answer return, in DuckDB SQL. The tests compare the two."""

from crashlens.crosscheck import statement

STREET_EXPECTED_ACCIDENTS = statement("""
    WITH counts AS (
        SELECT num_logradouro, tipo_logradouro, count(DISTINCT numero_boletim) AS accidents
        FROM logradouro LEFT JOIN boletim_logradouros USING (num_logradouro) GROUP BY ALL)
    SELECT *, avg(accidents) OVER peers AS peer_mean,
        least(1, peer_mean / nullif(var_pop(accidents) OVER peers, 0)) AS peer_weight,
        accidents + peer_weight * (peer_mean - accidents) AS expected_accidents
    FROM counts WINDOW peers AS (PARTITION BY tipo_logradouro)""")

ACCIDENT_FACTOR_RULES = statement("""
    WITH RECURSIVE taken AS (SELECT *, deaths > 0 AS fatal FROM accident_rows WHERE people > 0),
    items AS (
        SELECT numero_boletim, unnest(['tipo_acidente=' || tipo_acidente, 'cod_tempo=' || cod_tempo,
            'cod_pavimento=' || cod_pavimento,
                'velocidade_permitida=' || velocidade_permitida]) AS item
        FROM taken
        UNION SELECT numero_boletim, 'cod_especie=' || cod_especie FROM veiculos),
    subsets(numero_boletim, factors, last_item) AS (
        SELECT numero_boletim, item, item FROM items WHERE item IS NOT NULL
        UNION ALL
        SELECT numero_boletim, factors || ' & ' || item, item
        FROM subsets JOIN items USING (numero_boletim) WHERE item > last_item),
    counts AS (
        SELECT factors, count(*) AS accidents, count(*) FILTER (fatal) AS fatal_accidents
        FROM subsets JOIN taken USING (numero_boletim) GROUP BY ALL)
    SELECT counts.*, fatal_accidents / accidents AS confidence, confidence / (f / n) AS lift
    FROM counts, (SELECT count(*) AS n, count(*) FILTER (fatal) AS f FROM taken)
    WHERE 200 * accidents >= n AND fatal_accidents > 0
        AND 2 * fatal_accidents * n >= 3 * accidents * f
    """)
