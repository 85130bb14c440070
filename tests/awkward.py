"""A small synthetic dataset that covers as many edge cases as possible.

Values are sampled from short lists, so ties and boundary values (30 metres, 30 minutes, 24 hours,
seven days) are common. One report, one street, one point and one neighbourhood are hot keys. The
export files are deliberately corrupted.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

from crashlens.model import FEEDS, RECEIVED_AT, Feed
from tests.support import format_export_line, header

HOT_REPORT_ID = "R0"
HOT_STREET_ID = 2**33

_FLAGS = ["S", "S", "S", "N", "N", "S ", "s", "?", None]
_LABELS = ["Z", "a", "Á", "a ", "", 'x; "y"', "back\\slash", None]
_NAMES = [
    *(
        "SÃO JOÃO",
        "sao  joao ",
        "SAO JOAO",
        "SAO JOA",
        "XSAO JOAOX",
        "SAO JOAQUIM",
        "AO JOAO",
    ),
    *("A", "AB", "B", "ABC", "CAB", " ", "", None),
    *("LONGA " * 40 + suffix for suffix in ("UM", "UMA", "DOIS")),
]
_HOUSE_NUMBERS = [
    "0",
    "1",
    "9",
    "10",
    "00010",
    "200",
    "201",
    "16300",
    "16384",
    "16499",
    "40000",
]
_INVALID_HOUSE_NUMBERS = ["120A", "S/N", " 5", "1234567890", "", None]
_INVALID_TIMESTAMPS = [
    "31/02/2021 10:00",
    "2021-03-05 07:08",
    "05/03/2021",
    "5/3/2021 24:00",
    " ",
    "",
    None,
]
_INVALID_COORDINATES = [
    (0, 0),
    (None, 5),
    (10_000_000, 5),
    (-3, 40),
    (9_999_999_999.99, 1),
]
_INVALID_NUMBERS = [
    "x",
    "5.0",
    "1,5",
    "1e3",
    "99999999999999999999",
    "\t5",
    "- 5",
    ".5",
    "5.",
]
_VALID_NUMBERS = [" 5 ", "  ", "+2", "-1", "007", '"3"', '""']

# Midnight on the second date was skipped by Brazil's 2018 daylight saving transition.
_DAYS = [
    datetime(2017, 11, 4),
    datetime(2018, 11, 4),
    datetime(2020, 2, 28),
    datetime(2021, 12, 31),
    datetime(2022, 12, 31),
    datetime(2023, 9, 29),
]
_WEEK = timedelta(7)
_MONTH = timedelta(30)
_TICK = timedelta(microseconds=1)
_DELAYS = [
    _TICK * -1,
    _TICK * 0,
    _TICK * 0,
    _WEEK,
    _WEEK + _TICK,
    _MONTH,
    _MONTH + _TICK,
    _MONTH * 30,
]


class SyntheticDataset:
    """Seeded random ``reports``, ``locations``, ``vehicles``, ``people`` and ``files``."""

    def __init__(self, seed: int, size: int = 300):
        self._random = Random(seed)
        self.reports = []
        self.locations = []
        self.vehicles = []
        self.people = []
        for report_number in [
            "A1",
            "A11",
            "a1",
            "A1 ",
            "",
            None,
            *(f"B{n}" for n in range(size)),
        ]:
            self._add_accident(
                report_number, self._pick([0, 1, 1, 1, 1, 2, 3]), self._streets(), 3, 12
            )
        self._add_accident(
            HOT_REPORT_ID, size // 2, list(range(20, 32)), size // 2, size * 20
        )
        self._add_accident("CROWD", 1, list(range(28, 40)), 1, 1)
        for edge in pairwise([39, *range(100, 104)]):
            self._add_accident(f"CHAIN{edge[0]}", 1, list(edge), 1, 1)
        for n, isolated_streets in enumerate([[300, 301], [301, 302], [400]]):
            self._add_accident(f"ISLAND{n}", 1, isolated_streets, 1, 1)
        self.files = self._exports()

    def tables(self) -> dict:
        names = ("reports", "locations", "vehicles", "people", "files")
        return {name: getattr(self, name) for name in names}

    def _pick(self, values):
        return self._random.choice(values)

    def _sometimes(self, alternatives, default, probability=0.1):
        return (
            self._pick(alternatives) if self._random.random() < probability else default
        )

    def _streets(self) -> list[int | None]:
        return [
            self._sometimes([HOT_STREET_ID] * 9 + [None], self._pick(range(30)), 0.4)
            for _ in range(self._pick([0, 1, 1, 2, 2, 3]))
        ]

    def _moment(self, day: datetime) -> datetime:
        hours = self._pick([0, 0.5, 1, 12, 24, 48.5, 75])
        return day + timedelta(hours=hours, seconds=self._pick([0, 0, 1]))

    def _codes(self, **choices: list) -> dict:
        return {name: self._pick(values) for name, values in choices.items()}

    def _deliver(self, rows: list, feed: Feed, day: datetime, **values) -> None:
        labels = {
            name: self._pick(_LABELS)
            for name in feed.columns
            if name.startswith("desc_")
        }
        row = {**labels, **values, RECEIVED_AT: day + self._pick(_DELAYS)}
        rows.extend([row] * self._sometimes([2, 3], 1))

    def _numbers(self, count: int) -> list[int | None]:
        """Return sequence numbers from 1 to ``count``, plus random duplicates and nulls."""
        numbers = list(range(1, count + 1))
        return numbers + [
            self._pick([n, n, None]) for n in numbers if self._random.random() < 0.2
        ]

    def _add_report(self, report_number: str | None, day: datetime) -> None:
        ts = self._moment(self._sometimes(_DAYS, day))
        ts_text = f"{ts:%d/%m/%Y %H:%M:%S}"
        if not ts.second:
            ts_text = self._pick(
                [ts_text, f" {ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts.minute} "]
            )
        point = [
            910 + 10 * self._pick(range(32)) + self._pick([0, 0, 0, 0.01]) for _ in "xy"
        ]
        x, y = self._sometimes(
            _INVALID_COORDINATES, self._sometimes([(1000, 1000)], point, 0.3), 0.15
        )
        fields = self._codes(
            tipo_acidente=["H01", "H01", "H02", "h02", None],
            cod_tempo=[0, 1, 1, None],
            cod_pavimento=[1, 2, None],
            cod_regional=[0, 1, 1, 2, None],
            velocidade_permitida=[0, 40, 40, 60, 80, 600, None],
            valor_ups=[1, 13, None],
            local_sinalizado=_FLAGS,
            indicador_fatalidade=_FLAGS,
        )
        fields.update(coordenada_x=x, coordenada_y=y, numero_boletim=report_number)
        ts_text = self._sometimes(_INVALID_TIMESTAMPS, ts_text)
        self._deliver(
            self.reports,
            FEEDS[0],
            self._pick([day, ts]),
            data_hora_boletim=ts_text,
            **fields,
        )

    def _add_accident(
        self,
        report_number: str | None,
        n_versions: int,
        streets: list,
        n_vehicles: int,
        n_people: int,
    ) -> None:
        day = self._pick(_DAYS)
        for _ in range(n_versions):
            self._add_report(report_number, day)
        for sequence in self._numbers(len(streets)):
            street = streets[(sequence or 1) - 1]
            fields = self._codes(
                nome_logradouro=[_NAMES[(street or 0) % len(_NAMES)]] * 5 + [None],
                tipo_logradouro=[["RUA", "AVE", None][(street or 0) % 3], None],
                numero_bairro=[[2**32, 2**32, 2**32, 7, None][(street or 0) % 5], None],
                nome_bairro=_LABELS,
                numero_imovel=_HOUSE_NUMBERS + _INVALID_HOUSE_NUMBERS,
            )
            fields.update(
                numero_boletim=report_number,
                seq_logradouros=sequence,
                num_logradouro=street,
            )
            self._deliver(self.locations, FEEDS[1], day, **fields)
        if report_number != HOT_REPORT_ID:
            n_vehicles = self._pick(range(n_vehicles + 1))
            n_people = self._pick([0, 1, 2, 3, n_people])
        for sequence in self._numbers(n_vehicles):
            fields = self._codes(
                cod_categ=[1, 2, None],
                cod_especie=[1, 1, 2, 10, None],
                cod_situacao=[0, 1],
                tipo_socorro=[1, None],
            )
            self._deliver(
                self.vehicles,
                FEEDS[2],
                day,
                numero_boletim=report_number,
                seq_veic=sequence,
                **fields,
            )
        for sequence in self._numbers(n_people):
            fields = self._codes(
                condutor=["S"] * 12 + _FLAGS,
                cod_severidade=[0, 1, 1, 1, 2, 3, 3, None],
                sexo=["M", "F"] * 8 + ["M", "m", "F ", None],
                idade=[16, 30, 47, 95] * 6 + [-1, 0, 1, 15, 96, 109, 110, 999, None],
                categoria_habilitacao=["A", "B", "b", None],
                **dict.fromkeys(
                    ["cinto_seguranca", "embriaguez", "pedestre", "passageiro"], _FLAGS
                ),
            )
            fields.update(numero_boletim=report_number, num_envolvido=sequence)
            self._deliver(self.people, FEEDS[3], day, **fields)

    def _corrupted_line(self, feed: Feed, row: dict, extra_fields: int) -> str:
        raw_values = {}
        for field in feed.fields:
            value = row.get(field.name)
            if field.is_numeric:
                value = self._sometimes(
                    _INVALID_NUMBERS, self._sometimes(_VALID_NUMBERS, value), 0.02
                )
            elif value is not None:
                value = self._sometimes(
                    [f"{value}ÿ", f"{value}\rx", f"#{value}"], value
                )
                if '"' in value or self._random.random() < 0.1:
                    value = '"' + value.replace('"', '""') + '"'
            raw_values[field.name] = value
        line = format_export_line(feed, raw_values, extra_fields)
        return self._sometimes(
            ["", "  ", line + ";", line + ";x;y", "a;b", header(feed, extra_fields)],
            line,
        )

    def _exports(self) -> dict[str, list[str]]:
        files = {
            "notes.txt": ["no delimiter here", ""],
            "shifts.csv": ['"a;b;c;d",e|f,g|h', "1,2,3"],
            "SI-BOL-upper.csv": ["a\tb\r", "\r"],
            "si-bol-old.csv.bak": [
                header(FEEDS[0]),
                format_export_line(FEEDS[0], {"numero_boletim": "OLD"}),
            ],
            "si-veic-.csv": [header(FEEDS[2])],
        }
        for feed, rows in zip(
            FEEDS, (self.reports, self.locations, self.vehicles, self.people)
        ):
            data_line = format_export_line(feed, {"numero_boletim": "HEADER"})
            variants = {
                "plain": (header(feed), 0, ""),
                "crlf [1] + 50%": (
                    header(feed).replace("Campo nº 1;", '"a;b";'),
                    0,
                    "\r",
                ),
                "padded": (header(feed) + ";", 1, ""),
                "headless": (data_line, 0, ""),
            }
            for name, (first_line, extra_fields, line_ending) in variants.items():
                body = [
                    self._corrupted_line(feed, self._pick(rows), extra_fields)
                    for _ in range(120)
                ]
                files[f"si-{feed.code}-{name}.csv"] = [
                    line + line_ending for line in [first_line, *body, first_line]
                ]
        return files
