"""What the network analyses return, in DuckDB SQL. The tests compare the two."""

from crashlens.crosscheck import statement

STREET_NETWORK_COMPONENTS = statement("""
    WITH RECURSIVE labels(street, label) USING KEY (street) AS (
        SELECT DISTINCT num_logradouro, num_logradouro FROM street_reports
        UNION ALL
        SELECT street_b, min(news.label) FROM labels news
        JOIN street_links ON street_a = news.street
        JOIN recurring.labels known ON known.street = street_b
        WHERE news.label < known.label GROUP BY street_b)
    SELECT street AS num_logradouro, label AS network_id,
        count(*) OVER (PARTITION BY label) AS network_streets,
        (SELECT count(*) FROM street_links WHERE street_a = street) AS linked_streets
    FROM labels""")

STREET_NETWORK_PAGERANK = statement("""
    WITH RECURSIVE nodes AS (
        SELECT street_a, sum(accidents)::BIGINT AS link_weight, count(*) OVER () AS n
        FROM street_links GROUP BY street_a),
    scores(step, street_a, score) AS (
        SELECT 0, street_a, 1 / n FROM nodes
        UNION ALL
        SELECT step + 1, street_b, 0.15 / n + 0.85 * sum(score * accidents / link_weight)
        FROM scores JOIN nodes USING (street_a) JOIN street_links USING (street_a)
        WHERE step < 20 GROUP BY step, street_b, n)
    SELECT street_a AS num_logradouro, link_weight, score
    FROM scores JOIN nodes USING (street_a) WHERE step = 20""")

HOPS_FROM_BUSIEST_STREET = statement("""
    WITH RECURSIVE counts AS (
        SELECT num_logradouro, count(*) AS accidents FROM street_reports GROUP BY ALL),
    reached(num_logradouro, hops, via_street) USING KEY (num_logradouro) AS (
        (SELECT num_logradouro, 0, NULL::BIGINT FROM counts ORDER BY accidents DESC, 1 LIMIT 1)
        UNION ALL
        SELECT street_b, hops + 1, min(street_a)
        FROM reached JOIN street_links ON street_a = num_logradouro
        WHERE street_b NOT IN (SELECT num_logradouro FROM recurring.reached)
        GROUP BY street_b, hops)
    FROM reached JOIN counts USING (num_logradouro)""")
