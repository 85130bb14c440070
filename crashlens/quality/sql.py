"""What the audits return, in DuckDB SQL. The tests compare the two."""

from crashlens.crosscheck import (
    attribute_order_sql,
    union_all_sql,
    statement,
    parse_time_sql,
)
from crashlens.model import (
    DIMENSION_TABLES,
    FACT_TABLES,
    FEEDS,
    FOREIGN_KEYS,
    PEOPLE,
    REPORTS,
    TABLES,
    Table,
)


def _key_not_null_sql(table: Table) -> str:
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in table.key) + ")"


def _distinct_rows_sql(table: Table) -> str:
    return f"(SELECT DISTINCT {', '.join(table.feed_columns)} FROM staged_{table.feed.code})"


_LAYOUTS = (
    "(VALUES "
    + ", ".join(f"('{f.code}', {f.width})" for f in FEEDS)
    + ") l(feed, width)"
)

EXPORT_FILE_MANIFEST = statement(f"""
    WITH headers AS (
        SELECT file_name, ends_with(hex(line_bytes), '0D') AS crlf,
            [';', ',', chr(9), '|'] AS marks,
            regexp_replace(line_text, '"[^"]*"', '', 'g') AS bare,
            [len(string_split(bare, mark)) FOR mark IN marks] AS widths
        FROM text_lines WHERE line_no = 1),
    sizes AS (
        SELECT file_name, feed, count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines,
            sum(octet_length(line_bytes) + 1)::BIGINT AS byte_count
        FROM text_lines GROUP BY ALL)
    SELECT file_name, feed,
        IF(list_max(widths) > 1, marks[list_position(widths, list_max(widths))], NULL) AS delimiter,
        list_max(widths)::INT AS header_fields, data_lines, byte_count, crlf,
        coalesce(delimiter = ';' AND header_fields >= width, false) AS loadable
    FROM sizes JOIN headers USING (file_name) LEFT JOIN {_LAYOUTS} USING (feed)""")

QUARANTINE_MALFORMED_LINES = statement(f"""
    SELECT file_name, line_no,
        ['too_few_fields', 'bad_number', 'too_many_fields'][sign(len(fields) - header_fields) + 2]
            AS reason,
        IF(reason = 'bad_number', bad_number, NULL) AS bad_column, line_text
    FROM ({union_all_sql(f"FROM checked_{feed.code}" for feed in FEEDS)})
    WHERE len(fields) <> header_fields OR bad_number IS NOT NULL""")

INFER_COLUMN_TYPES = statement(rf"""
    WITH cells AS (
        SELECT feed, generate_subscripts(fields, 1) AS field_position,
            trim(unnest(fields), ' ') AS v
        FROM body_lines WHERE len(fields) = header_fields),
    counts AS (
        SELECT feed, field_position::INT AS field_position, count(*) FILTER (v <> '') AS filled,
            count(try_cast(v AS BIGINT)) FILTER (v SIMILAR TO '[+-]?\d+') AS integers,
            count(*) FILTER (v SIMILAR TO '[+-]?\d+(\.\d+)?') AS numbers,
            count({parse_time_sql("v")}) AS times
        FROM (SELECT feed, unnest(generate_series(1, width)) AS field_position FROM {_LAYOUTS})
        LEFT JOIN cells USING (feed, field_position) GROUP BY ALL)
    SELECT *,
        CASE filled WHEN 0 THEN 'string' WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
            WHEN times THEN 'timestamp' ELSE 'string' END AS strict_type,
        CASE WHEN filled = 0 THEN 'string' WHEN integers >= 0.95 * filled THEN 'bigint'
            WHEN numbers >= 0.95 * filled THEN 'double' WHEN times >= 0.95 * filled THEN 'timestamp'
            ELSE 'string' END AS likely_type
    FROM counts""")

TIMESTAMP_FORMAT_AUDIT = f"""
    SELECT date_trunc('month', received_at)::DATE AS delivery_month,
        CASE WHEN data_hora_boletim IS NULL OR data_hora_boletim SIMILAR TO ' *' THEN 'missing'
            WHEN moment IS NULL THEN 'unreadable'
            WHEN len(string_split(data_hora_boletim, ':')) = 3 THEN 'with_seconds'
            ELSE 'without_seconds' END AS outcome,
        count(*) AS row_count, min(moment) AS earliest, max(moment) AS latest
    FROM (SELECT *, {parse_time_sql("data_hora_boletim")} AS moment FROM feed_reports) GROUP BY ALL"""

AUDIT_PRIMARY_KEYS = statement(
    union_all_sql(
        f"""SELECT '{layer}' AS layer, '{table.name}' AS table_name,
            coalesce(sum(n), 0)::BIGINT AS row_count,
            coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS null_keys,
            count(*) FILTER (keyed AND n > 1) AS duplicate_keys
        FROM (SELECT {_key_not_null_sql(table)} AS keyed, count(*) AS n FROM {rows}
              GROUP BY {", ".join(table.key)})"""
        for table in TABLES
        for layer, rows in (
            ("raw", _distinct_rows_sql(table)),
            ("warehouse", table.name),
        )
    )
)

AUDIT_FOREIGN_KEYS = statement(
    union_all_sql(
        f"""SELECT '{layer}' AS layer, '{child.name}' AS child_table, '{column}' AS column_name,
            count(c.{column}) AS checked_rows,
            count(c.{column}) FILTER (p.{column} IS NULL) AS orphan_rows,
            count(DISTINCT c.{column}) FILTER (p.{column} IS NULL) AS missing_values
        FROM {rows} c LEFT JOIN {parent.name} p ON c.{column} = p.{column}"""
        for child, column, parent in FOREIGN_KEYS
        for layer, rows in (
            ("warehouse", child.name),
            ("incoming", f"exported_{child.feed.code}"),
        )
    )
)

LOAD_RECONCILIATION = statement(
    union_all_sql(f"""SELECT '{table.name}' AS table_name, count(*) AS rows_in,
            count(*) FILTER (fate = 1) AS null_key, count(*) FILTER (fate = 2) AS orphan,
            count(*) FILTER (fate = 3) AS repeated, count(*) FILTER (fate = 4) AS conflicting,
            count(*) FILTER (fate = 5) AS loaded
        FROM (SELECT CASE WHEN NOT {_key_not_null_sql(table)} THEN 1
                WHEN numero_boletim NOT IN (SELECT numero_boletim FROM boletins) THEN 2
                WHEN row_number() OVER (PARTITION BY {", ".join(table.columns)}) > 1 THEN 3
                WHEN rank() OVER (PARTITION BY {", ".join(table.key)}
                                  ORDER BY {", ".join(table.attributes)}) > 1 THEN 4
                ELSE 5 END AS fate
              FROM staged_{table.feed.code})""" for table in FACT_TABLES)
)


def _key_conflicts_sql(table: Table) -> str:
    varying = ", ".join(
        f"IF(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in table.attributes
    )
    return f"""
        SELECT '{table.name}' AS table_name, numero_boletim,
            {0 if table is REPORTS else table.key[1]} AS sequence_number,
            count(*) AS versions, concat_ws(',', {varying}) AS fields
        FROM {_distinct_rows_sql(table)} WHERE {_key_not_null_sql(table)} GROUP BY ALL HAVING versions > 1"""


KEY_CONFLICT_FIELDS = statement(union_all_sql(map(_key_conflicts_sql, FACT_TABLES)))

DIMENSION_LABEL_CONFLICTS = union_all_sql(
    f"""SELECT '{table.name}' AS table_name, code, count(*) AS descriptions,
        max(label) AS kept_description, last(n ORDER BY label) AS kept_rows,
        last(label ORDER BY n, label) AS usual_description, max(n) AS usual_rows
    FROM (SELECT {table.key[0]}::TEXT AS code, {table.feed_columns[1]} AS label, count(*) AS n
          FROM {table.feed.name} GROUP BY ALL)
    WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY code HAVING descriptions > 1"""
    for table in DIMENSION_TABLES
)

FEED_COLUMN_PROFILE = union_all_sql(
    f"""SELECT '{feed.name}' AS feed, '{column}' AS column_name, count(*) - count(v) AS null_rows,
        count(*) FILTER (v SIMILAR TO ' *') AS blank_rows, count(DISTINCT v) AS distinct_values,
        max(length(v))::INT AS max_length, first(v ORDER BY n DESC, v) AS top_value,
        coalesce(max(n), 0) AS top_rows
    FROM (SELECT {column}::TEXT AS v, count({column}) OVER (PARTITION BY {column}) AS n
          FROM {feed.name})"""
    for feed in FEEDS
    for column in feed.columns
)

CORRECTED_DEATHS = statement(f"""
    WITH latest AS (
        SELECT DISTINCT ON (numero_boletim, num_envolvido) * FROM feed_people
        ORDER BY received_at DESC, {attribute_order_sql(PEOPLE)}),
    compared AS (
        SELECT year(data_hora_boletim)::INT AS accident_year,
            (p.cod_severidade = 2) IS TRUE AS was_dead, (l.cod_severidade = 2) IS TRUE AS is_dead
        FROM envolvidos p JOIN latest l USING (numero_boletim, num_envolvido)
        JOIN boletins USING (numero_boletim))
    SELECT accident_year, count(*) FILTER (was_dead) AS loaded_deaths,
        count(*) FILTER (is_dead > was_dead) AS missed,
        count(*) FILTER (is_dead < was_dead) AS withdrawn,
        count(*) FILTER (is_dead) AS current_deaths
    FROM compared WHERE was_dead OR is_dead GROUP BY ALL""")

FATALITY_FLAG_MISMATCHES = statement(
    """
    SELECT numero_boletim, indicador_fatalidade, people, deaths,
        CASE WHEN deaths > 0 THEN 'death_without_flag' WHEN people > 0 THEN 'flag_without_death'
            ELSE 'flag_without_people' END AS problem
    FROM accident_rows WHERE (indicador_fatalidade IS NOT DISTINCT FROM 'S') <> (deaths > 0)"""
)

STREET_NAME_VARIANTS = statement("""
    WITH folded AS (
        SELECT *, trim(regexp_replace(strip_accents(upper(nome_logradouro)), ' +', ' ', 'g'))
            AS bare
        FROM logradouro WHERE bare <> '')
    SELECT a.num_logradouro AS street_a, b.num_logradouro AS street_b, numero_bairro,
        a.nome_logradouro AS name_a, b.nome_logradouro AS name_b,
        levenshtein(a.bare, b.bare)::INT AS edits
    FROM folded a JOIN folded b USING (numero_bairro)
    WHERE street_a < street_b AND name_a <> name_b AND edits <= 2""")

DOUBLE_REPORTED_ACCIDENTS = statement("""
    SELECT a.numero_boletim AS report_a, b.numero_boletim AS report_b,
        abs(date_diff('second', a.data_hora_boletim, b.data_hora_boletim)) AS seconds_apart,
        sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) / 100 AS metres_apart,
        (a.tipo_acidente = b.tipo_acidente) IS TRUE AS same_type
    FROM located_rows a JOIN located_rows b ON b.data_hora_boletim
        BETWEEN a.data_hora_boletim - INTERVAL 30 MINUTE
            AND a.data_hora_boletim + INTERVAL 30 MINUTE
    WHERE report_a < report_b AND metres_apart <= 50""")
