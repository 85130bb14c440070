from __future__ import annotations

from crashlens.cli import main
from crashlens.sources.store import TableStore
from tests import golden
from tests.support import write_data, write_raw


def test_cli_workflow_end_to_end(spark, tmp_path, capsys):
    files = golden.build_export_files(*golden.FEED_ROWS)
    files["si-bol-0.csv"].append("a line broken for the test")
    raw_dir = write_raw(tmp_path / "raw", files)
    warehouse, reports, rejects = (
        str(tmp_path / name) for name in ("wh", "reports", "rejects")
    )

    def run_cli(*argv):
        assert main(argv) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|si-bol-0.csv|bol|;|24|5|" in run_cli(
        "inspect", raw_dir, "--quarantine", rejects
    )
    assert "|6|too_few_fields|" in run_cli(
        "sql", rejects, "SELECT line_no, reason FROM quarantine"
    )
    assert "|boletins|5|" in run_cli("rebuild", raw_dir, warehouse)
    assert "|7|5|1|200.0|1|" in run_cli("report", warehouse, reports)
    assert "|B2|3|0|" in run_cli("analyse", warehouse, "casualties_per_report")
    assert run_cli("unused", warehouse) == ""
    assert TableStore(spark, warehouse).version == 1
    assert len(TableStore(spark, reports).tables) == 3


def test_run_writes_result_to_parquet(spark, tmp_path):
    data_dir = write_data(tmp_path, *golden.FEED_ROWS)
    output_dir = str(tmp_path / "out")
    assert main(["run", data_dir, "load_reports", "--output", output_dir]) == 0
    assert spark.read.parquet(output_dir).count() == 5


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["rebuild", str(tmp_path), str(tmp_path / "wh")]) == 1
    assert main(["analyse", str(tmp_path), "street_ranking"]) == 1
    stderr = capsys.readouterr().err
    assert "si-bol-*.csv" in stderr
    assert "no warehouse" in stderr
