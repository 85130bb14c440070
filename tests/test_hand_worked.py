"""Small cases with hand-computed results, covering each query's ties, nulls and thresholds."""

from __future__ import annotations

from datetime import datetime
from itertools import count

import pytest

from crashlens import registry
from crashlens.model import VEHICLE_FEED
from crashlens.reports.charts import casualties_per_report
from crashlens.warehouse import FeedWarehouse
from tests.support import (
    assert_same_rows,
    header,
    make_records,
    collect_sorted_rows,
    write_data,
)

QUERIES = registry.queries()
INJURED, DEAD, UNHURT = 1, 2, 3


class AccidentDatasetBuilder:
    """Build a dataset of accident reports and their child rows, and run queries against it."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.reports = []
        self.locations = []
        self.vehicles = []
        self.people = []

    def add(
        self,
        times=1,
        number=None,
        year=2020,
        streets=(),
        kinds=(),
        people=(),
        **columns,
    ):
        """Add ``times`` reports with their location, vehicle and person rows.

        Each street is an ID or an (ID, building number) tuple. Each person is a severity code
        or a dictionary of column values.
        """
        for _ in range(times):
            key = {"numero_boletim": number or f"N{len(self.reports):04}"}
            self.reports.append(
                {**key, "data_hora_boletim": f"1/1/{year} 0:00", **columns}
            )
            for seq_no, street in zip(count(1), streets):
                street, building = (
                    street if isinstance(street, tuple) else (street, None)
                )
                street_fields = {
                    "num_logradouro": street,
                    "nome_logradouro": f"RUA {street}",
                }
                self.locations.append(
                    {
                        **key,
                        **street_fields,
                        "seq_logradouros": seq_no,
                        "numero_imovel": building,
                    }
                )
            for seq_no, kind in zip(count(1), kinds):
                self.vehicles.append({**key, "seq_veic": seq_no, "cod_especie": kind})
            for seq_no, person in zip(count(1), people):
                person = (
                    person if isinstance(person, dict) else {"cod_severidade": person}
                )
                self.people.append({**key, "num_envolvido": seq_no, **person})

    def write(self):
        return write_data(
            self.folder, self.reports, self.locations, self.vehicles, self.people
        )

    def run(self, query_name):
        return QUERIES[query_name](self.spark, self.write())


@pytest.fixture
def city(strained, tmp_path):
    return AccidentDatasetBuilder(strained, tmp_path)


def at(x, y):
    return {"coordenada_x": x, "coordenada_y": y}


def test_sums_over_reports_without_people_are_null(city):
    city.add(50, streets=[1], cod_regional=1)
    city.add(streets=[2], cod_regional=2)
    city.add(streets=[2], cod_regional=2, people=[INJURED, None])
    assert collect_sorted_rows(city.run("district_casualties")) == [
        (1, 50, None, None),
        (2, 2, 2, 0),
    ]
    no_people = ("RUA 1", 50, None, None)
    no_deaths = ("RUA 2", 2, 2, 0)
    assert collect_sorted_rows(city.run("streets_eligible_for_ranking")) == [no_people]
    assert collect_sorted_rows(city.run("street_lethality")) == [
        (*no_people, None),
        (*no_deaths, 0.0),
    ]
    assert city.run("deadliest_streets").collect() == [no_deaths, no_people]


def test_fatal_severity_code_is_configurable(city):
    city.add(number="A", people=[DEAD, UNHURT, UNHURT])
    warehouse = FeedWarehouse.open(city.spark, city.write())
    assert collect_sorted_rows(casualties_per_report(warehouse, fatal_code=UNHURT)) == [
        ("A", 3, 2)
    ]


def test_worsening_streets_detects_increase_in_latest_year(city):
    for num_reports, year, street in [
        (2, 2021, 1),
        (20, 2024, 1),
        (78, 2023, 2),
        (9, 2020, 1),
    ]:
        city.add(num_reports, year=year, streets=[street])
    city.add(4, year=2024, streets=[3])
    city.add(16, year=2022, streets=[4])
    # The latest year has 24 of the 120 recent accidents. Street 3 has a z-score of 4, but too
    # few accidents to qualify.
    expected = (1, "RUA 1", 2, 20, 4.4, (20 - 4.4) / (4.4 * 0.8) ** 0.5, 2024)
    assert_same_rows(city.run("worsening_streets").collect(), [expected])


def test_connected_components_count_distinct_neighbours(city):
    cliques = [1, 2, 3, 4, 5], [4, 5, 6, 7, 8]
    for streets in (*cliques, [1, 2, 1], [1, 8], [8, 9], [20, None], [31, 30]):
        city.add(streets=streets)
    degrees = {1: 5, 2: 4, 3: 4, 4: 7, 5: 7, 6: 4, 7: 4, 8: 6, 9: 1}
    assert collect_sorted_rows(city.run("street_network_components")) == [
        *((street, 1, 9, degree) for street, degree in degrees.items()),
        *[(20, 20, 1, 0), (30, 30, 2, 1), (31, 30, 2, 1)],
    ]


def test_pagerank_of_weighted_star_graph_after_exactly_twenty_iterations(city):
    city.add(3, streets=[1, 2, 2])
    city.add(streets=[3, 1])
    city.add(streets=[9])
    # Each iteration updates the hub's score h to 0.05 + 0.85 (1 - h), oscillating around 0.9 / 1.85.
    prev_hub, hub = (
        0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * (-0.85) ** n_iter for n_iter in (19, 20)
    )
    expected = [
        (1, 4, hub),
        (2, 3, 0.05 + 0.85 * prev_hub * 3 / 4),
        (3, 1, 0.05 + 0.85 * prev_hub / 4),
    ]
    assert_same_rows(city.run("street_network_pagerank").collect(), expected)


def test_junctions_rank_by_accidents_then_deaths_with_equal_rank_for_ties(city):
    city.add(streets=[3, 1, 2, 1], people=[DEAD, DEAD, INJURED])
    city.add(2, streets=[5, 4])
    city.add(streets=[6, None, 7], people=[DEAD])
    ranked = [
        (1, 2, 1, 2, 2),
        (1, 3, 1, 2, 2),
        (2, 3, 1, 2, 2),
        (4, 5, 2, 0, 1),
        (6, 7, 1, 1, 5),
    ]
    expected = [(a, b, f"RUA {a}", f"RUA {b}", *rest) for a, b, *rest in ranked]
    assert collect_sorted_rows(city.run("junction_ranking")) == expected


def test_seat_belt_crude_and_adjusted_odds_ratios(city):
    def make_occupants(*counts, role="condutor"):
        cells = [("N", DEAD), ("N", INJURED), ("S", DEAD), ("S", UNHURT)]
        return [
            {role: "S", "cinto_seguranca": belt, "cod_severidade": outcome}
            for (belt, outcome), cell_count in zip(cells, counts)
            for _ in range(cell_count)
        ]

    city.add(
        people=make_occupants(2, 1, 1, 4), tipo_acidente="A", velocidade_permitida=60
    )
    city.add(people=make_occupants(1, 1, 1, 1, role="passageiro"), tipo_acidente="A")
    ineligible = make_records(
        "condutor cinto_seguranca cod_severidade", ("S", "S ", DEAD), ("S", "N", 0)
    )
    city.add(people=[*ineligible, *make_occupants(1, role="pedestre")])
    city.add(year=2021, people=make_occupants(1, 0, 1, 1))
    city.add(year="unreadable", people=make_occupants(1))
    adjusted_ratio = (2 * 4 / 8 + 1 / 4) / (1 / 8 + 1 / 4)
    expected = [
        (2020, 3, 2, 2, 5, 15 / 4, adjusted_ratio),
        (2021, 1, 0, 1, 1, None, None),
    ]
    assert_same_rows(city.run("seat_belt_odds_ratio").collect(), expected)


def test_cube_distinguishes_null_values_from_subtotals(city):
    shared_conditions = {
        "tipo_acidente": "A",
        "cod_pavimento": 1,
        "velocidade_permitida": 60,
    }
    city.add(people=[DEAD, INJURED, None, UNHURT], cod_tempo=5, **shared_conditions)
    city.add(**shared_conditions)
    cube_df = city.run("road_conditions_cube")
    assert cube_df.count() == 8 * 2 + 8
    assert collect_sorted_rows(cube_df.filter("rolled_up IN (6, 11, 15)")) == [
        (6, "A", None, None, 60, 2, 4, 1, 250.0),
        (11, None, 5, None, None, 1, 4, 1, 250.0),
        (11, None, None, None, None, 1, 0, 0, None),
        (15, None, None, None, None, 2, 4, 1, 250.0),
    ]


def test_factor_rule_support_and_lift_thresholds_are_inclusive(city):
    # 600 reports have people and a third are fatal, so an itemset needs 3 reports, half fatal.
    city.add(3, people=[DEAD], kinds=[2, 2], tipo_acidente="AT SUPPORT")
    city.add(2, people=[DEAD], tipo_acidente="TOO RARE")
    for weather, fatal_count, nonfatal_count in [
        (1, 2, 2),
        (2, 49, 50),
        (None, 144, 348),
    ]:
        city.add(fatal_count, people=[INJURED, DEAD], cod_tempo=weather)
        city.add(nonfatal_count, people=[INJURED], cod_tempo=weather)
    city.add(cod_tempo=1)
    assert_same_rows(
        city.run("accident_factor_rules").collect(),
        [
            ("cod_especie=2", 3, 3, 1.0, 3.0),
            ("cod_especie=2 & tipo_acidente=AT SUPPORT", 3, 3, 1.0, 3.0),
            ("tipo_acidente=AT SUPPORT", 3, 3, 1.0, 3.0),
            ("cod_tempo=1", 4, 2, 0.5, 1.5),
        ],
    )


def test_worst_stretch_spans_200_building_numbers_and_breaks_ties_by_lowest_start(city):
    for building in ("10", "0209", "500", "699", "0", "120A", "1234567890", None):
        city.add(streets=[(1, building)])
    city.add(streets=[(2, "400"), (2, "300"), (3, "S/N")])
    city.add(streets=[(2, "100")])
    city.add(streets=[(2, "500")])
    assert collect_sorted_rows(city.run("worst_street_stretch")) == [
        (1, 10, 209, 2, 4),
        (2, 100, 299, 1, 3),
    ]


def test_missing_coordinates_are_imputed_from_nearest_building(city):
    for report_number, building, x in [("b", "90", 1), ("C", "90", 2), ("A", "110", 3)]:
        city.add(number=report_number, streets=[(1, building), (2, "100")], **at(x, 7))
    city.add(number="between", streets=[(1, "100")], **at(0, 0))
    city.add(number="higher", streets=[(1, "101")], **at(10_000_000, 7))
    city.add(number="same", streets=[(1, "090")])
    city.add(number="second street", streets=[(2, "100")])
    city.add(number="unusable", streets=[(1, "0"), (1, "90")])
    assert collect_sorted_rows(city.run("fill_missing_coordinates")) == [
        ("between", "C", 2, 7, 10),
        ("higher", "A", 3, 7, 9),
        ("same", "C", 2, 7, 0),
        ("second street", None, None, None, None),
        ("unusable", None, None, None, None),
    ]


def test_hotspot_peak_is_strict_local_maximum_with_at_least_five_accidents(city):
    city.add(5, people=[DEAD], **at(199.99, 100))
    city.add(4, **at(200, 200))
    for num_reports, x in [(6, 1_000), (6, 1_100), (4, 5_000), (9, 0)]:
        city.add(num_reports, **at(x, 100))
    assert collect_sorted_rows(city.run("grid_hotspots")) == [
        (1, 1, 5, 5, 9, True),
        (2, 2, 4, 0, 9, False),
        (10, 1, 6, 0, 12, False),
        (11, 1, 6, 0, 12, False),
        (50, 1, 4, 0, 4, False),
    ]


def test_vehicle_pairs_are_unordered_and_exclude_self_pairs(city):
    city.add(kinds=[1, 1, 7, 1], people=[DEAD, DEAD])
    city.add(kinds=[7, None, 1])
    city.add(kinds=[9, None], people=[DEAD])
    assert collect_sorted_rows(city.run("vehicle_kind_pairs")) == [
        (1, 1, 3, 1, 1),
        (1, 7, 4, 2, 1),
    ]


def test_top_streets_include_previous_year_rank_outside_top_ten(city):
    city.add(streets=range(1, 13), cod_regional=1)
    city.add(2, year=2021, streets=[12], cod_regional=1)
    city.add(year=2021, streets=[99, 99, 99, 3], cod_regional=1)
    city.add(year=2023, streets=[12], cod_regional=1)
    city.add(year=2021, streets=[3], cod_regional=2)
    city.add(9, year=2021, streets=[3])
    assert collect_sorted_rows(city.run("top_streets_by_district_year")) == [
        *(
            (1, 2020, street, street, f"RUA {street}", 1, None)
            for street in range(1, 11)
        ),
        (1, 2021, 1, 12, "RUA 12", 2, 12),
        (1, 2021, 2, 3, "RUA 3", 1, 3),
        (1, 2021, 3, 99, "RUA 99", 1, None),
        (1, 2023, 1, 12, "RUA 12", 1, None),
        (2, 2021, 1, 3, "RUA 3", 1, None),
    ]


def test_reconciliation_counts_dropped_rows_under_first_matching_reason(city):
    report_rows = [
        ("A", "1/1/2020 0:00"),
        ("A", "01/01/2020 00:00:00"),
        ("A", None),
        (None, None),
    ]
    city.reports = make_records("numero_boletim data_hora_boletim", *report_rows)
    city.people = make_records(
        "numero_boletim num_envolvido idade desc_severidade",
        *[("A", 1, None, "not in the table"), ("A", 1, None, None), ("A", 1, 30, None)],
        *[
            ("A", 2, 30, None),
            ("a", 1, 30, None),
            ("a", 1, 30, None),
            ("a", None, 30, None),
        ],
    )
    assert collect_sorted_rows(city.run("load_reconciliation")) == [
        ("boletim_logradouros", 0, 0, 0, 0, 0, 0),
        ("boletins", 4, 1, 0, 1, 1, 1),
        ("envolvidos", 7, 1, 2, 1, 1, 2),
        ("veiculos", 0, 0, 0, 0, 0, 0),
    ]


def test_late_corrections_add_and_retract_deaths(city):
    histories = [
        [(1, DEAD)],
        [(1, INJURED), (2, DEAD)],
        [(1, INJURED), (2, UNHURT), (3, DEAD)],
        [(1, DEAD), (2, UNHURT)],
        [(1, DEAD), (2, INJURED)],
        [(1, DEAD), (1, INJURED)],
    ]
    person_versions = [
        (person_id, datetime(2021, 1, day), severity)
        for person_id, history in enumerate(histories)
        for day, severity in history
    ]
    city.add(
        people=make_records(
            "num_envolvido received_at cod_severidade", *person_versions
        )
    )
    city.add(year="unreadable", people=[DEAD])
    assert collect_sorted_rows(city.run("corrected_deaths")) == [
        (2020, 2, 2, 1, 3),
        (None, 1, 0, 0, 1),
    ]


def test_likely_type_must_match_95_percent_of_non_blank_values(strained, tmp_path):
    columns = [
        [" +7 "] * 19 + [""],
        ["7"] * 19 + ["x"],
        ["7"] * 18 + ["1,5"] * 2,
        ["9223372036854775807"] * 18 + ["9223372036854775808", "-0.5"],
        ["29/2/2020 1:05"] * 19 + ["29/2/2021 1:05"],
        *[[" "] * 20] * 6,
    ]
    lines = [header(VEHICLE_FEED), *map(";".join, zip(*columns)), "x;too short"]
    data_dir = write_data(tmp_path, files={"si-veic-1.csv": lines})
    types_df = QUERIES["infer_column_types"](strained, data_dir)
    assert types_df.count() == 69
    assert collect_sorted_rows(
        types_df.filter("feed = 'veic' AND field_position <= 6").drop("feed")
    ) == [
        (1, 19, 19, 19, 0, "bigint", "bigint"),
        (2, 20, 19, 19, 0, "string", "bigint"),
        (3, 20, 18, 18, 0, "string", "string"),
        (4, 20, 18, 20, 0, "double", "double"),
        (5, 20, 0, 0, 19, "string", "timestamp"),
        (6, 0, 0, 0, 0, "string", "string"),
    ]
