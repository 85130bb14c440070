"""What the staging queries return, in DuckDB SQL. The tests compare the two."""

from crashlens.crosscheck import statement
from crashlens.model import REPORT_FEED

STAGE_REPORTS = statement("SELECT * EXCLUDE (file_name) FROM exported_bol")
STAGE_LOCATIONS = statement("SELECT * EXCLUDE (file_name) FROM exported_log")
STAGE_VEHICLES = statement("SELECT * EXCLUDE (file_name) FROM exported_veic")
STAGE_PEOPLE = statement("SELECT * EXCLUDE (file_name) FROM exported_env")
STORE_STAGED_VEHICLES = STAGE_VEHICLES
VALID_LOCATIONS = statement("FROM exported_log")

_REPORT_FIELD_EXPRS = ", ".join(
    f"nullif(fields[{field.position}], '') AS {field.name}"
    for field in REPORT_FEED.fields
)
RAW_REPORT_FIELDS = statement(
    f"SELECT {_REPORT_FIELD_EXPRS}, file_name FROM checked_bol WHERE len(fields) = header_fields"
)

REPORT_DUPLICATE_COUNTS = statement("""
    SELECT nullif(fields[1], '') AS numero_boletim, count(*) AS copies,
        count(DISTINCT file_name) AS files
    FROM checked_bol WHERE len(fields) = header_fields GROUP BY ALL""")
