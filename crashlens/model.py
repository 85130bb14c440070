"""Data model for the four source feeds and seventeen warehouse tables.

Columns keep their Portuguese names from the municipal records; the README has a glossary.
Every load, audit and profile is driven by the declarations below.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

REPORT_NUMBER = "numero_boletim"
REPORT_TIME = "data_hora_boletim"
PERSON_NUMBER = "num_envolvido"
SEVERITY = "cod_severidade"
DISTRICT = "cod_regional"
STREET_ID = "num_logradouro"
STREET_NAME = "nome_logradouro"
NEIGHBOURHOOD_ID = "numero_bairro"
VEHICLE_KIND = "cod_especie"
COORDINATES = ("coordenada_x", "coordenada_y")
ROAD_CONDITIONS = (
    "tipo_acidente",
    "cod_tempo",
    "cod_pavimento",
    "velocidade_permitida",
)
RECEIVED_AT = "received_at"

# Injury severity codes for the people involved.
INJURED, DEAD, UNHURT = 1, 2, 3


class Field(NamedTuple):
    """A field ingested from an export file. Positions are 1-based."""

    position: int
    name: str
    type: str = "string"

    @property
    def is_numeric(self) -> bool:
        return self.type not in ("string", "timestamp_ntz")


@dataclass(frozen=True)
class Feed:
    """A set of export files that share a schema. Positions not listed in ``fields`` are unused."""

    code: str
    name: str
    width: int
    fields: tuple[Field, ...]

    @property
    def file_prefix(self) -> str:
        return f"si-{self.code}-"

    @property
    def file_pattern(self) -> str:
        return f"{self.file_prefix}*.csv"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}


# Positional schemas of the four feeds, with fields in staging-table order.
REPORT_FEED = Feed(
    code="bol",
    name="feed_reports",
    width=24,
    fields=(
        Field(1, "numero_boletim"),
        Field(2, "data_hora_boletim", "timestamp_ntz"),
        Field(4, "tipo_acidente"),
        Field(5, "desc_tipo_acidente"),
        Field(6, "cod_tempo", "int"),
        Field(7, "desc_tempo"),
        Field(8, "cod_pavimento", "int"),
        Field(9, "desc_pavimento"),
        Field(13, "local_sinalizado"),
        Field(10, "cod_regional", "int"),
        Field(11, "desc_regional"),
        Field(14, "velocidade_permitida", "int"),
        Field(15, "coordenada_x", "decimal(12,2)"),
        Field(16, "coordenada_y", "decimal(12,2)"),
        Field(18, "indicador_fatalidade"),
        Field(19, "valor_ups", "int"),
        Field(20, "desc_ups"),
    ),
)
LOCATION_FEED = Feed(
    code="log",
    name="feed_locations",
    width=16,
    fields=(
        Field(1, "numero_boletim"),
        Field(5, "seq_logradouros", "int"),
        Field(6, "num_logradouro", "bigint"),
        Field(7, "tipo_logradouro"),
        Field(15, "numero_imovel"),
        Field(8, "nome_logradouro"),
        Field(11, "numero_bairro", "bigint"),
        Field(12, "nome_bairro"),
    ),
)
VEHICLE_FEED = Feed(
    code="veic",
    name="feed_vehicles",
    width=11,
    fields=(
        Field(1, "numero_boletim"),
        Field(3, "seq_veic", "int"),
        Field(4, "cod_categ", "int"),
        Field(5, "desc_categ"),
        Field(6, "cod_especie", "int"),
        Field(7, "desc_especie"),
        Field(8, "cod_situacao", "int"),
        Field(9, "desc_situacao"),
        Field(10, "tipo_socorro", "int"),
        Field(11, "desc_socorro"),
    ),
)
PEOPLE_FEED = Feed(
    code="env",
    name="feed_people",
    width=18,
    fields=(
        Field(1, "numero_boletim"),
        Field(3, "num_envolvido", "int"),
        Field(4, "condutor"),
        Field(5, "cod_severidade", "int"),
        Field(6, "desc_severidade"),
        Field(7, "sexo"),
        Field(8, "cinto_seguranca"),
        Field(9, "embriaguez"),
        Field(10, "idade", "int"),
        Field(12, "categoria_habilitacao"),
        Field(13, "desc_habilitacao"),
        Field(16, "especie_veiculo"),
        Field(17, "pedestre"),
        Field(18, "passageiro"),
    ),
)
FEEDS = (REPORT_FEED, LOCATION_FEED, VEHICLE_FEED, PEOPLE_FEED)

# Low-cardinality categorical columns. Excludes columns whose cardinality grows with the data.
CODED_COLUMNS = {column for feed in FEEDS for column in feed.columns} - {
    *(REPORT_NUMBER, REPORT_TIME, *COORDINATES),
    *(STREET_ID, STREET_NAME, "numero_imovel", NEIGHBOURHOOD_ID, "nome_bairro"),
    *("seq_logradouros", "seq_veic", PERSON_NUMBER, "idade"),
}

# Maps warehouse column names to feed column names where they differ.
_FEED_COLUMN_NAMES = {"descricao_habilitacao": "desc_habilitacao"}


@dataclass(frozen=True)
class Table:
    """A warehouse table. The order of ``attributes`` sets precedence when deduplicating facts."""

    name: str
    feed: Feed
    key: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.attributes]

    @property
    def feed_columns(self) -> list[str]:
        """The source feed's names for ``columns``, in the same order."""
        return [_FEED_COLUMN_NAMES.get(column, column) for column in self.columns]

    @property
    def types(self) -> dict[str, str]:
        feed_types = self.feed.types
        return {
            name: feed_types[source]
            for name, source in zip(self.columns, self.feed_columns)
        }


ACCIDENT_TYPES = Table(
    "tipo_acidente", REPORT_FEED, ("tipo_acidente",), ("desc_tipo_acidente",)
)
WEATHER = Table("tempo", REPORT_FEED, ("cod_tempo",), ("desc_tempo",))
ROAD_SURFACES = Table("pavimento", REPORT_FEED, ("cod_pavimento",), ("desc_pavimento",))
DISTRICTS = Table("regional", REPORT_FEED, ("cod_regional",), ("desc_regional",))
OUTCOME_CLASSES = Table("ups", REPORT_FEED, ("valor_ups",), ("desc_ups",))
NEIGHBOURHOODS = Table("bairro", LOCATION_FEED, ("numero_bairro",), ("nome_bairro",))
STREETS = Table(
    "logradouro",
    LOCATION_FEED,
    ("num_logradouro",),
    ("nome_logradouro", "tipo_logradouro", "numero_bairro"),
)
VEHICLE_CATEGORIES = Table(
    "categoria_veiculo", VEHICLE_FEED, ("cod_categ",), ("desc_categ",)
)
VEHICLE_KINDS = Table(
    "especie_veiculo", VEHICLE_FEED, ("cod_especie",), ("desc_especie",)
)
VEHICLE_STATES = Table(
    "situacao_veiculo", VEHICLE_FEED, ("cod_situacao",), ("desc_situacao",)
)
RESCUE_TYPES = Table("tipo_socorro", VEHICLE_FEED, ("tipo_socorro",), ("desc_socorro",))
SEVERITIES = Table(
    "severidade_envolvido", PEOPLE_FEED, ("cod_severidade",), ("desc_severidade",)
)
LICENCES = Table(
    "categoria_habilitacao",
    PEOPLE_FEED,
    ("categoria_habilitacao",),
    ("descricao_habilitacao",),
)

REPORTS = Table(
    "boletins",
    REPORT_FEED,
    ("numero_boletim",),
    (
        "data_hora_boletim",
        "local_sinalizado",
        "velocidade_permitida",
        "coordenada_x",
        "coordenada_y",
        "indicador_fatalidade",
        "tipo_acidente",
        "cod_tempo",
        "cod_pavimento",
        "cod_regional",
        "valor_ups",
    ),
)
REPORT_STREETS = Table(
    "boletim_logradouros",
    LOCATION_FEED,
    ("numero_boletim", "seq_logradouros"),
    ("numero_imovel", "num_logradouro"),
)
VEHICLES = Table(
    "veiculos",
    VEHICLE_FEED,
    ("numero_boletim", "seq_veic"),
    ("cod_categ", "cod_especie", "cod_situacao", "tipo_socorro"),
)
PEOPLE = Table(
    "envolvidos",
    PEOPLE_FEED,
    ("numero_boletim", "num_envolvido"),
    (
        "condutor",
        "sexo",
        "cinto_seguranca",
        "embriaguez",
        "idade",
        "pedestre",
        "passageiro",
        "cod_severidade",
        "categoria_habilitacao",
    ),
)

DIMENSION_TABLES = (
    ACCIDENT_TYPES,
    WEATHER,
    ROAD_SURFACES,
    DISTRICTS,
    OUTCOME_CLASSES,
    NEIGHBOURHOODS,
    STREETS,
    VEHICLE_CATEGORIES,
    VEHICLE_KINDS,
    VEHICLE_STATES,
    RESCUE_TYPES,
    SEVERITIES,
    LICENCES,
)
CODE_TABLES = tuple(
    table for table in DIMENSION_TABLES if table.key[0] in CODED_COLUMNS
)
CHILD_TABLES = (REPORT_STREETS, VEHICLES, PEOPLE)
FACT_TABLES = (REPORTS, *CHILD_TABLES)
TABLES = (*DIMENSION_TABLES, *FACT_TABLES)


class ForeignKey(NamedTuple):
    child: Table
    column: str
    parent: Table


# A column is a foreign key if it matches another table's single-column primary key.
FOREIGN_KEYS = tuple(
    ForeignKey(child, column, parent)
    for child in TABLES
    for column in child.columns
    for parent in TABLES
    if parent is not child and parent.key == (column,)
)
