"""Tests for staging raw exports. All input files are synthetic and deliberately corrupted."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from crashlens.model import FEEDS, REPORT_FEED, VEHICLE_FEED
from crashlens.quality.files import malformed_lines
from crashlens.sources import archive, exports
from tests.support import (
    format_export_line,
    header,
    collect_sorted_rows,
    write_data,
    write_raw,
)


def make_vehicle_line(report_number, extra=0, **fields):
    return format_export_line(
        VEHICLE_FEED, {"numero_boletim": report_number, **fields}, extra
    )


def stage(spark, raw_dir, files, feed=VEHICLE_FEED, **options):
    return exports.stage_exports(spark, write_raw(raw_dir, files), [feed], **options)[
        feed
    ]


def test_parses_accents_quotes_and_line_endings(spark, tmp_path):
    files = {
        "si-veic-unix.csv": [
            header(VEHICLE_FEED),
            make_vehicle_line("A", desc_socorro='"SÃO; ""X"" "'),
        ],
        "si-veic-dos.csv": [
            header(VEHICLE_FEED) + "\r",
            make_vehicle_line("B", desc_socorro=" padded ") + "\r",
            make_vehicle_line("C", desc_socorro='"quoted"') + "\r",
            make_vehicle_line("D") + "\r",
        ],
        "si-veic-dos.csv.bak": [header(VEHICLE_FEED), make_vehicle_line("IGNORED")],
    }
    assert collect_sorted_rows(
        stage(spark, tmp_path, files), "numero_boletim", "desc_socorro"
    ) == [
        ("A", 'SÃO; "X" '),
        ("B", " padded "),
        ("C", "quoted"),
        ("D", None),
    ]


def test_field_count_must_match_source_file_header(spark, tmp_path):
    lines = [
        make_vehicle_line("EXACT"),
        make_vehicle_line("WIDER", extra=1),
        "SHORT;1",
        "",
        make_vehicle_line("WIDEST", extra=2),
    ]
    files = {
        f"si-veic-{extra}.csv": [header(VEHICLE_FEED, extra), *lines]
        for extra in (0, 1)
    }
    staged_df = stage(spark, tmp_path, files)
    assert collect_sorted_rows(staged_df, "numero_boletim") == [("EXACT",), ("WIDER",)]
    assert staged_df.count() == len(staged_df.collect()) == 2


def test_first_line_is_always_skipped_as_header(spark, tmp_path):
    staged_df = stage(
        spark,
        tmp_path,
        {
            "si-veic-1.csv": [
                make_vehicle_line("A"),
                make_vehicle_line("A"),
                make_vehicle_line("B"),
            ]
        },
    )
    assert collect_sorted_rows(staged_df, "numero_boletim") == [("A",), ("B",)]


def test_invalid_number_drops_row_but_invalid_timestamp_does_not(spark, tmp_path):
    rows = [
        {
            "numero_boletim": "A",
            "cod_tempo": " 5 ",
            "coordenada_x": "1.005",
            "data_hora_boletim": "?",
        },
        {"numero_boletim": "B", "cod_tempo": "  "},
        {"numero_boletim": "C", "cod_tempo": "5.0"},
        {"numero_boletim": "D", "coordenada_x": "1,5"},
    ]
    files = {
        "si-bol-1.csv": [
            header(REPORT_FEED),
            *(format_export_line(REPORT_FEED, row) for row in rows),
        ]
    }
    staged_df = stage(spark, tmp_path, files, REPORT_FEED)
    assert collect_sorted_rows(staged_df, *rows[0]) == [
        ("A", 5, Decimal("1.01"), None),
        ("B", None, None, None),
    ]


def test_delimiter_is_configurable_and_mismatch_raises(spark, tmp_path):
    files = {
        "si-veic-1.csv": [
            line.replace(";", "|")
            for line in (header(VEHICLE_FEED), make_vehicle_line("A"))
        ]
    }
    assert stage(spark, tmp_path, files, delimiter="|").count() == 1
    with pytest.raises(exports.BadLayoutError, match="si-veic-1.csv"):
        stage(spark, tmp_path, files)


def test_empty_file_and_missing_feed_raise(spark, tmp_path):
    with pytest.raises(exports.BadLayoutError):
        stage(spark, tmp_path, {"si-veic-1.csv": []})
    with pytest.raises(exports.MissingFeedError, match=r"si-bol-\*.csv"):
        exports.stage_exports(spark, str(tmp_path), FEEDS)


def test_headers_of_many_files_are_read_on_executors(
    spark, city, tmp_path, monkeypatch
):
    write_raw(tmp_path, city.files)
    monkeypatch.setattr(exports, "FEW_FILES", 0)
    monkeypatch.setattr(exports, "FileSystem", None)
    headers = exports.read_headers(
        spark, [f"file:{tmp_path}/{name}" for name in city.files]
    )
    assert headers == {
        f"file:{tmp_path}/{name}": lines[0] for name, lines in city.files.items()
    }


def test_archive_round_trip_is_byte_identical(spark, city, tmp_path):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "6000")
    raw_dir = write_raw(tmp_path / "raw", city.files)
    archive.restore_folder(
        archive.archive_folder(small_split_session, raw_dir), str(tmp_path / "restored")
    )

    def read_files(directory):
        return {path.name: path.read_bytes() for path in directory.glob("[!.]*")}

    assert read_files(tmp_path / "restored" / "piece-0") == read_files(Path(raw_dir))


def test_large_file_restored_in_chunks_stages_same_rows(
    spark, city, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "LINES_PER_PIECE", 50)
    restored_path = archive.restore_folder(
        archive.read_archive(spark, awkward_dir), str(tmp_path / "pieces")
    )
    assert len(list(tmp_path.glob("pieces/piece-*"))) == 3
    staged_df = exports.stage_exports(spark, restored_path, [VEHICLE_FEED])[
        VEHICLE_FEED
    ]
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        stage(spark, tmp_path / "raw", city.files)
    )


def test_restore_prevents_path_traversal(spark, tmp_path):
    data_dir = write_data(tmp_path / "data", files={"../../escaped.csv": ["x"]})
    archive.restore_folder(
        archive.read_archive(spark, data_dir), str(tmp_path / "restored")
    )
    restored_files = [path for path in tmp_path.rglob("*escaped.csv") if path.is_file()]
    assert [path.parent for path in restored_files] == [
        tmp_path / "restored" / "piece-0"
    ]


def test_lines_with_malformed_quotes_are_staged_or_quarantined_exactly_once(
    spark, tmp_path
):
    quote_cases = [
        '5" pipe',
        '"unclosed',
        '"closed" tail',
        'a"b;c"d',
        ' "late;quote"',
        '""',
        '"""',
    ]
    lines = [
        make_vehicle_line(f"N{n}", desc_categ=text)
        for n, text in enumerate(quote_cases)
    ]
    lines += [
        make_vehicle_line(f"L{n}", desc_socorro=text)
        for n, text in enumerate(quote_cases)
    ]
    staged_df = stage(
        spark, tmp_path, {"si-veic-1.csv": [header(VEHICLE_FEED), *lines]}
    )
    quarantined_df = malformed_lines(archive.archive_folder(spark, str(tmp_path)))
    report_numbers = [row.numero_boletim for row in staged_df.collect()]
    report_numbers += [
        row.line_text.partition(";")[0] for row in quarantined_df.collect()
    ]
    assert sorted(report_numbers) == sorted(line.partition(";")[0] for line in lines)
