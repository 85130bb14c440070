"""End-to-end tests from raw CSV files to the three charts, using hand-computed expected results."""

from __future__ import annotations

import pytest

from crashlens import model
from crashlens.drilldowns import queries as drilldowns
from crashlens.plans.catalog import describe_tables
from crashlens.plans.rebuild import rebuild_warehouse
from crashlens.reports import charts
from crashlens.reports.streets import worsening_streets
from crashlens.warehouse import FeedWarehouse
from tests import golden
from tests.support import make_records, collect_sorted_rows, write_data, write_raw


@pytest.fixture(scope="module")
def warehouse(strained, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("golden")
    raw_dir = write_raw(base_dir / "raw", golden.build_export_files(*golden.FEED_ROWS))
    return rebuild_warehouse(strained, raw_dir, str(base_dir / "warehouse"))


def test_data_model_is_complete():
    assert (
        len(model.DIMENSION_TABLES),
        len(model.FACT_TABLES),
        len(model.FOREIGN_KEYS),
    ) == (13, 4, 16)
    assert sum(len(table.columns) for table in model.TABLES) == 61


def test_table_row_counts(warehouse):
    row_counts = dict(
        collect_sorted_rows(describe_tables(warehouse), "table_name", "row_count")
    )
    assert len(row_counts) == 17
    assert {name: count for name, count in row_counts.items() if count} == {
        "boletins": 5,
        "boletim_logradouros": 7,
        "veiculos": 2,
        "envolvidos": 8,
        "tipo_acidente": 4,
        "logradouro": 6,
        "bairro": 3,
        "especie_veiculo": 4,
        "severidade_envolvido": 3,
    }


def test_dimension_takes_max_of_each_attribute_independently(warehouse):
    assert ("H01", "COLISÃO") in collect_sorted_rows(
        warehouse.table(model.ACCIDENT_TYPES)
    )
    assert (10, "ALFA", "RUA", 2) in collect_sorted_rows(warehouse.table(model.STREETS))


def test_street_ranking(warehouse):
    assert collect_sorted_rows(charts.street_ranking(warehouse, min_accidents=1)) == [
        ("ALFA", 2, 7, 2, 28.57, 0, "28.57% letalidade (2 óbitos)"),
        ("BETA", 2, 4, 1, 25.0, 1, "25.0% letalidade (1 óbitos)"),
        ("GAMA", 1, None, None, None, 2, None),
    ]


def test_street_ranking_can_count_people_once_per_report(warehouse):
    ranking_df = charts.street_ranking(
        warehouse, min_accidents=1, top=1, once_per_report=True
    )
    assert collect_sorted_rows(ranking_df) == [
        ("ALFA", 2, 5, 1, 20.0, 0, "20.0% letalidade (1 óbitos)")
    ]


def test_driver_profile(warehouse):
    assert collect_sorted_rows(charts.driver_profile(warehouse, more_than=0)) == [
        ("F", 1, 95.0, 25.0, 1, "Sexo F: Média de 95.0 anos"),
        ("M", 3, 29.0, 75.0, 0, "Sexo M: Média de 29.0 anos"),
    ]


def test_hourly_lethality(warehouse):
    assert collect_sorted_rows(charts.hourly_lethality(warehouse)) == [
        (0, 1, 1, 1000.0, 0),
        (7, 5, 1, 200.0, 1),
    ]


def test_street_ranking_requires_50_accidents_and_breaks_ties_by_name(spark, tmp_path):
    accident_counts = {"A": 49, **dict.fromkeys("BCDEFGHIJKL", 50)}
    reports = make_records("numero_boletim", *((f"R{n}",) for n in range(50)))
    locations = make_records(
        "numero_boletim seq_logradouros num_logradouro nome_logradouro",
        *(
            (f"R{n}", ord(name), ord(name), name)
            for name in accident_counts
            for n in range(accident_counts[name])
        ),
    )
    feed_warehouse = FeedWarehouse.open(spark, write_data(tmp_path, reports, locations))
    ranking_df = charts.street_ranking(feed_warehouse)
    assert collect_sorted_rows(ranking_df, "position", "nome_logradouro") == list(
        enumerate("BCDEFGHIJK")
    )
    assert charts.street_ranking(feed_warehouse, top=99).count() == 11


def test_driver_profile_requires_over_1000_distinct_drivers_per_sex(spark, tmp_path):
    # Each sex has 1001 drivers, but two women's composite keys collide when concatenated.
    men = [("M", n, "M") for n in range(1001)]
    women = [("A1", 11, "F"), ("A11", 1, "F"), *(("F", n, "F") for n in range(999))]
    people = make_records(
        "numero_boletim num_envolvido sexo condutor idade",
        *((*person, "S", 40) for person in men + women),
        ("F", 5000, "F", "S ", 40),
    )
    reports = make_records("numero_boletim", ("M",), ("F",), ("A1",), ("A11",))
    feed_warehouse = FeedWarehouse.open(
        spark, write_data(tmp_path, reports, people=people)
    )
    columns = ("sexo", "total_condutores_envolvidos", "share_pct")
    assert collect_sorted_rows(charts.driver_profile(feed_warehouse), *columns) == [
        ("M", 1001, 100.0)
    ]
    exact_profile_df = charts.driver_profile(feed_warehouse, exact_identity=True)
    assert collect_sorted_rows(exact_profile_df, *columns) == [
        ("F", 1001, 50.0),
        ("M", 1001, 50.0),
    ]


def test_worsening_streets_requires_increase_above_citywide_trend(spark, tmp_path):
    # Street 1 drives the citywide trend, street 2 rises sharply, and street 3 has too little data.
    accident_counts = {
        1: {2022: 300, 2023: 150},
        2: {2019: 50, 2020: 2, 2023: 20},
        3: {2023: 4},
    }
    accidents = [
        (f"{street}-{year}-{n}", f"1/1/{year} 0:00", street)
        for street, yearly_counts in accident_counts.items()
        for year, count in yearly_counts.items()
        for n in range(count)
    ]
    reports = make_records(
        "numero_boletim data_hora_boletim", *(row[:2] for row in accidents)
    )
    locations = make_records(
        "numero_boletim num_logradouro seq_logradouros",
        *((row[0], row[2], 1) for row in accidents),
    )
    result_df = worsening_streets(
        FeedWarehouse.open(spark, write_data(tmp_path, reports, locations))
    )
    assert collect_sorted_rows(
        result_df, "num_logradouro", "earlier_accidents", "accidents"
    ) == [(2, 2, 20)]


def test_sorted_drilldowns_return_ordered_rows(spark, sample_dir):
    hours = [
        row.hora_dia for row in drilldowns.hours_in_order(spark, sample_dir).collect()
    ]
    assert hours == list(range(24))
    counts = [
        row.accidents
        for row in drilldowns.districts_by_accidents(spark, sample_dir).collect()
    ]
    assert len(counts) > 1
    assert counts == sorted(counts, reverse=True)
