"""A golden dataset of five synthetic accidents whose expected results were computed by hand."""

from crashlens.model import FEEDS
from tests.support import format_export_line, header, make_records

REPORTS = make_records(
    "numero_boletim data_hora_boletim tipo_acidente desc_tipo_acidente",
    ("B1", "05/03/2021 07:08:09", "H01", "CHOQUE"),
    ("B1", "05/03/2021 07:08:09", "H01", "CHOQUE"),  # Exact duplicate
    (
        "B2",
        "05/03/2021 07:30",
        "H01",
        "COLISÃO",
    ),  # Conflicting description for the code
    ("B2", "05/03/2021 09:30", "H09", "QUEDA"),  # Dropped by deduplication
    (
        "B3",
        "04/11/2018 00:30",
        "H02",
        "ATROPELAMENTO",
    ),  # Falls in a daylight saving gap
    ("B4", "31/02/2021 10:00", "H02", None),  # Invalid date
    ("B5", "06/03/2021 23:59", "H02", "ATROPELAMENTO"),  # No people
    (
        None,
        "06/03/2021 12:00",
        "H03",
        "CAPOTAMENTO",
    ),  # Null key; still populates the dimension
)
LOCATIONS = make_records(
    "numero_boletim seq_logradouros num_logradouro tipo_logradouro nome_logradouro numero_bairro",
    ("B1", 1, 10, "RUA", "ALFA", 1),
    ("B1", 2, 11, "RUA", "ALFA", 1),  # Duplicate street name within a report
    ("B2", 1, 10, "AVE", "ALFA", 2),  # Conflicting attributes for the same street id
    ("B2", 2, 20, "RUA", "BETA", 2),
    ("B3", 1, 20, "RUA", "BETA", 2),
    ("B4", 1, 30, "RUA", None, None),
    ("B5", 1, 40, "RUA", "GAMA", 1),
    ("B9", 1, 50, "RUA", "DELTA", 3),  # Orphan row
)
VEHICLES = make_records(
    "numero_boletim seq_veic cod_especie desc_especie",
    ("B1", 1, 6, "AUTOMÓVEL"),
    ("B1", 1, 6, "AUTOMÓVEL"),
    ("B2", 1, 4, "MOTOCICLETA"),
    ("B2", None, 7, "ÔNIBUS"),
    ("B9", 1, 8, "CAMINHÃO"),
)
PEOPLE = make_records(
    "numero_boletim num_envolvido condutor sexo idade cod_severidade",
    ("B1", 1, "S", "M", 16, 1),
    ("B1", 2, "N", "F", 30, 2),
    ("B2", 1, "S", "F", 95, 1),
    ("B2", 1, "S", "F", 95, 2),  # Dropped by deduplication
    ("B2", 2, "S", "M", 41, None),
    ("B2", 3, "S", "M", 96, 3),
    ("B3", 1, "S", "M", 15, 2),
    ("B4", 1, "S", "M", 30, 1),
    ("B4", 2, "S", "0", 50, 1),
    ("B4", None, "S", "M", 50, 2),
    ("B9", 1, "S", "F", 20, 2),
)
FEED_ROWS = (REPORTS, LOCATIONS, VEHICLES, PEOPLE)


def build_export_files(*feed_rows: list[dict]) -> dict[str, list[str]]:
    """Format the rows of the four feeds as export files, split into two files per feed."""
    return {
        f"si-{feed.code}-{part}.csv": [
            header(feed),
            *(format_export_line(feed, r) for r in rows[part::2]),
        ]
        for feed, rows in zip(FEEDS, feed_rows, strict=True)
        for part in (0, 1)
    }
