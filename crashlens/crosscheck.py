"""DuckDB SQL reference implementation of the staging and load rules, used to verify Spark output.

Each package's ``sql`` module builds its queries on these relations, favouring simplicity over
scalability. The statements read views named after the tables in a data directory.
This module is used only for testing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from crashlens.model import (
    CHILD_TABLES,
    DIMENSION_TABLES,
    FEEDS,
    TABLES,
    Feed,
    Field,
    Table,
)


def parse_time_sql(expr: str) -> str:
    pattern = r" *\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}(:\d{1,2})? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '%/0000 %'
        THEN try_strptime(trim({expr}), ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) END"""


def round_half_up_sql(numerator: str, denominator: str, digits: int) -> str:
    scale = 10**digits
    return f"((2 * {scale} * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0) / {scale})::DOUBLE"


def union_all_sql(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def built(
    table: Table, source_relation: str, reports_relation: str = "boletins"
) -> str:
    """Return the SQL that builds a warehouse table from ``source_relation``."""
    key = ", ".join(table.key)
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    if table in DIMENSION_TABLES:
        column_pairs = zip(table.feed_columns[1:], table.attributes)
        max_exprs = ", ".join(
            f"max({source}) AS {name}" for source, name in column_pairs
        )
        return f"SELECT {key}, {max_exprs} FROM {source_relation} GROUP BY ALL HAVING {key_not_null}"
    semi_join = (
        f"SEMI JOIN {reports_relation} USING (numero_boletim)"
        if table in CHILD_TABLES
        else ""
    )
    return f"""SELECT {", ".join(table.columns)} FROM {source_relation} {semi_join} WHERE {key_not_null}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {attribute_order_sql(table)}) = 1"""


def attribute_order_sql(table: Table) -> str:
    return ", ".join(f"{name} NULLS LAST" for name in table.attributes)


def _validated_lines_sql(feed: Feed) -> str:
    def bad_number_clause(field: Field) -> str:
        expr = f"trim(fields[{field.position}], ' ')"
        pattern = r"[+-]?\d+(\.\d+)?" if "decimal" in field.type else r"[+-]?\d+"
        return f"""WHEN {expr} <> '' AND (NOT regexp_full_match({expr}, '{pattern}')
            OR try_cast({expr} AS {field.type}) IS NULL) THEN '{field.name}'"""

    checks = " ".join(
        bad_number_clause(field) for field in sorted(feed.fields) if field.is_numeric
    )
    return f"SELECT *, CASE {checks} END AS bad_number FROM body_lines WHERE feed = '{feed.code}'"


def _valid_rows_sql(feed: Feed) -> str:
    def cast_field(field: Field) -> str:
        expr = f"fields[{field.position}]"
        if field.is_numeric:
            return f"try_cast({expr} AS {field.type})"
        return f"nullif({expr}, '')" if field.type == "string" else parse_time_sql(expr)

    columns = ", ".join(f"{cast_field(field)} AS {field.name}" for field in feed.fields)
    return f"""SELECT {columns}, file_name FROM checked_{feed.code}
        WHERE len(fields) = header_fields AND bad_number IS NULL"""


_STAGING = {
    "staged_bol": f"""SELECT * REPLACE ({parse_time_sql("data_hora_boletim")} AS data_hora_boletim)
        FROM feed_reports""",
    "staged_log": "FROM feed_locations",
    "staged_veic": "FROM feed_vehicles",
    "staged_env": "FROM feed_people",
    "text_lines": r"""
        SELECT *, nullif(regexp_extract(file_name, '^si-(bol|log|veic|env)-.*\.csv$', 1), '')
            AS feed,
            regexp_replace(array_to_string(
                [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], ''
            ), '\r$', '') AS line_text
        FROM export_lines""",
    "split_lines": """
        SELECT *, [IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
        FROM text_lines""",
    "body_lines": """
        SELECT *, arg_min(len(fields), line_no) OVER (PARTITION BY file_name) AS header_fields
        FROM split_lines QUALIFY line_no > 1 AND line_text <> ''""",
    **{f"checked_{feed.code}": _validated_lines_sql(feed) for feed in FEEDS},
    **{f"exported_{feed.code}": _valid_rows_sql(feed) for feed in FEEDS},
}

_VIEWS = {
    "accident_rows": """
        SELECT b.*, count(num_envolvido) AS people, count(*) FILTER (cod_severidade = 2) AS deaths
        FROM boletins b LEFT JOIN envolvidos USING (numero_boletim) GROUP BY ALL""",
    "located_rows": """
        SELECT *, (coordenada_x * 100)::BIGINT AS x, (coordenada_y * 100)::BIGINT AS y
        FROM accident_rows WHERE x BETWEEN 1 AND 999999999 AND y BETWEEN 1 AND 999999999""",
    "street_rows": """
        FROM boletim_logradouros
        JOIN logradouro USING (num_logradouro) JOIN accident_rows USING (numero_boletim)""",
    "street_reports": "SELECT DISTINCT * EXCLUDE (seq_logradouros, numero_imovel) FROM street_rows",
    "street_links": """
        SELECT a.num_logradouro AS street_a, b.num_logradouro AS street_b,
            count(*) AS accidents, sum(a.deaths)::BIGINT AS deaths
        FROM street_reports a JOIN street_reports b USING (numero_boletim)
        WHERE street_a <> street_b GROUP BY ALL""",
    "profiled_drivers": """
        FROM envolvidos WHERE condutor = 'S' AND idade BETWEEN 16 AND 95 AND sexo IN ('M', 'F')""",
}


def statement(query: str, built_from: str = "staged") -> str:
    """Prepend the CTEs that ``query`` depends on. The warehouse is built from the feed tables
    (``staged``) or from the line archive (``exported``).
    """
    tables = {
        table.name: built(table, f"{built_from}_{table.feed.code}") for table in TABLES
    }
    ctes: list[str] = []
    for name, body in reversed({**_STAGING, **tables, **_VIEWS}.items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({body})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({query})" if ctes else query
