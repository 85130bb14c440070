"""Tests for the foreign key audit's counts and its scan and shuffle cost."""

from __future__ import annotations

from crashlens.model import TABLES
from crashlens.quality import keys, queries
from crashlens.warehouse import FeedWarehouse
from tests import golden
from tests.support import measured, make_records, collect_sorted_rows, write_data


def test_null_duplicate_and_inexact_foreign_keys_are_counted_per_child_table(
    spark, tmp_path
):
    reports = make_records(
        "numero_boletim cod_tempo", ("A", 1), ("A", 2), ("UNUSED", None), (None, 3)
    )
    vehicles = make_records(
        "numero_boletim seq_veic cod_especie", ("A", 1, 6), ("A", 1, 6), ("LOST", 1, 7)
    )
    exports = golden.build_export_files(
        make_records(
            "numero_boletim cod_tempo", ("B", 3), ("B", 4), ("B", 4), ("C", None)
        ),
        make_records(
            "numero_boletim num_logradouro numero_bairro", ("B", 1, 1), (None, 1, None)
        ),
        make_records(
            "numero_boletim cod_especie", ("A", 7), ("B", 1), ("B", None), (None, 6)
        ),
        make_records("numero_boletim", ("a",), ("A ",), ("B",), ("A",), ("A",)),
    )
    data_dir = write_data(tmp_path, reports, vehicles=vehicles, files=exports)
    audit_rows = collect_sorted_rows(queries.audit_foreign_keys(spark, data_dir))
    assert len(audit_rows) == 32
    assert [row for row in audit_rows if any(row[3:])] == [
        ("incoming", "boletim_logradouros", "num_logradouro", 2, 2, 1),
        ("incoming", "boletim_logradouros", "numero_boletim", 1, 1, 1),
        ("incoming", "boletins", "cod_tempo", 3, 2, 1),
        ("incoming", "envolvidos", "numero_boletim", 5, 3, 3),
        ("incoming", "logradouro", "numero_bairro", 1, 1, 1),
        ("incoming", "veiculos", "cod_especie", 3, 1, 1),
        ("incoming", "veiculos", "numero_boletim", 3, 2, 1),
        ("warehouse", "boletins", "cod_tempo", 1, 0, 0),
        ("warehouse", "veiculos", "cod_especie", 1, 0, 0),
        ("warehouse", "veiculos", "numero_boletim", 1, 0, 0),
    ]


def test_feed_is_not_rescanned_per_lookup_table_and_layer(spark, tmp_path):
    vehicles = make_records(
        "numero_boletim seq_veic cod_categ", *(("A", n, 1) for n in range(1_000))
    )
    locations = make_records(
        "numero_boletim num_logradouro numero_bairro", *[("A", 1, 1)] * 1_000
    )
    exports = golden.build_export_files([], locations, vehicles, [])
    reports = make_records("numero_boletim", ("A",))
    data_dir = write_data(tmp_path, reports, vehicles=vehicles, files=exports)
    with measured(spark) as metrics:
        queries.audit_foreign_keys(spark, data_dir)
    # Allow two scans of the feed (codes and rows) and two of each export (restore and parse).
    assert metrics["rows_read"] < 6_500


def test_parent_table_is_shuffled_once_for_all_child_tables(spark, tmp_path):
    reports = make_records("numero_boletim", *((f"R{i}",) for i in range(2_000)))
    warehouse = FeedWarehouse.open(spark, write_data(tmp_path, reports))
    tables = {table: warehouse.offered(table) for table in TABLES}
    with measured(spark) as metrics:
        assert set(
            collect_sorted_rows(keys.audit_foreign_keys(tables, tables), "orphan_rows")
        ) == {(0,)}
    assert metrics["shuffled_rows"] < 1.5 * len(reports)
