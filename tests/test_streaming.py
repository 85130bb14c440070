"""Check that streaming jobs match the batch results regardless of arrival order or crashes."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from crashlens.functions.times import time_literal
from crashlens.model import (
    LOCATION_FEED,
    PEOPLE,
    PEOPLE_FEED,
    REPORT_FEED,
    VEHICLE_FEED,
)
from crashlens.plans import parking
from crashlens.runtime import BROADCAST_ROWS, PREFILTER_BYTES
from crashlens.sources.store import TableStore
from crashlens.streaming import aggregates, alerts, bursts, ingest, lethality, sql
from crashlens.streaming.runner import read_feed_stream
from crashlens.warehouse import FeedWarehouse
from tests.support import (
    assert_matches_sql,
    format_export_line,
    header,
    measured,
    make_records,
    collect_sorted_rows,
    write_feed,
    write_raw,
)

REPORT_AND_PEOPLE_FEEDS = (REPORT_FEED, PEOPLE_FEED)
JOBS = {
    "first_deliveries": (
        aggregates.start_first_deliveries,
        [REPORT_FEED],
        sql.STREAM_LOAD_REPORTS,
    ),
    "street_counts": (
        aggregates.start_street_counts,
        [LOCATION_FEED],
        sql.STREAM_STREET_COUNTS,
    ),
    "district_windows": (
        aggregates.start_district_windows,
        [REPORT_FEED],
        sql.STREAM_DISTRICT_WINDOWS,
    ),
    "hourly_lethality": (
        lethality.start_hourly_lethality,
        REPORT_AND_PEOPLE_FEEDS,
        sql.STREAM_HOURLY_LETHALITY,
    ),
    "death_alerts": (
        alerts.start_death_alerts,
        REPORT_AND_PEOPLE_FEEDS,
        sql.STREAM_DEATH_ALERTS,
    ),
    "bursts": (bursts.start_accident_bursts, [REPORT_FEED], sql.STREAM_ACCIDENT_BURSTS),
}


def run_and_crash(start_query, monkeypatch, after_commit):
    """Run a streaming job and inject a failure just before or just after it commits its tables."""
    original_commit = TableStore.commit

    def failing_commit(store, **metadata):
        if after_commit:
            original_commit(store, **metadata)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query().awaitTermination()


@pytest.mark.parametrize("table", JOBS)
def test_stream_matches_batch_despite_out_of_order_data_and_crashes(
    spark, city, awkward_dir, tmp_path, monkeypatch, table
):
    start_job, feeds, expected_sql = JOBS[table]
    rows_by_feed = {
        REPORT_FEED: city.reports,
        LOCATION_FEED: city.locations,
        PEOPLE_FEED: city.people,
    }

    def write_batch(batch_id):
        for feed in feeds:
            shuffled_rows = Random(0).sample(
                rows_by_feed[feed], len(rows_by_feed[feed])
            )
            write_feed(
                tmp_path / feed.name / f"{batch_id}.parquet",
                feed,
                shuffled_rows[batch_id::2],
            )

    def start_query():
        streams = [
            read_feed_stream(spark, str(tmp_path / feed.name), feed) for feed in feeds
        ]
        return start_job(*streams, str(tmp_path / "job"))

    write_batch(0)
    run_and_crash(start_query, monkeypatch, after_commit=True)
    write_batch(1)
    run_and_crash(start_query, monkeypatch, after_commit=False)
    start_query().awaitTermination()

    store = TableStore(spark, str(tmp_path / "job"))
    assert (store.version, store.notes["batch"]) == (2, 1)
    result_df = (
        bursts.get_accident_bursts(store) if table == "bursts" else store.read(table)
    )
    assert_matches_sql(result_df, awkward_dir, expected_sql)


def test_late_report_merges_two_bursts_in_running_query(spark, tmp_path):
    def process_batch(name, *days):
        rows = ((f"R{day}", f"{day}/1/2020 12:00", 500, 500) for day in days)
        columns = "numero_boletim data_hora_boletim coordenada_x coordenada_y"
        write_feed(
            tmp_path / "draft.parquet", REPORT_FEED, make_records(columns, *rows)
        )
        (tmp_path / "draft.parquet").rename(tmp_path / "landing" / f"{name}.parquet")
        query.processAllAvailable()
        bursts_df = bursts.get_accident_bursts(TableStore(spark, str(tmp_path / "job")))
        return collect_sorted_rows(bursts_df, "first_time", "accidents")

    (tmp_path / "landing").mkdir()
    report_stream = read_feed_stream(spark, str(tmp_path / "landing"), REPORT_FEED)
    query = bursts.start_accident_bursts(
        report_stream, str(tmp_path / "job"), every="100 milliseconds"
    )
    try:
        jan_1 = datetime(2020, 1, 1, 12)
        jan_4 = datetime(2020, 1, 4, 12)
        assert process_batch("on time", 1, 2, 4, 5, 9) == [(jan_1, 2), (jan_4, 2)]
        assert process_batch("late", 3) == [(jan_1, 5)]
    finally:
        query.stop()


def people_with_times(numbers):
    """Generate timestamped people, assigning every tenth to a hot report key that sorts first."""
    overrides = {
        "numero_boletim": "IF(id % 10 = 0, 'R0', 'R' || id)",
        "num_envolvido": "id",
    }
    columns = (
        f"CAST({overrides.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in PEOPLE.types.items()
    )
    return numbers.selectExpr(
        *columns, "TIMESTAMP_NTZ '2020-01-01 12:00' AS data_hora_boletim"
    )


def sightings(numbers):
    """Generate 300 accidents per day in grid cells that repeat every few days."""
    return numbers.selectExpr(
        "INT(id % 1000) AS cell_x",
        "0 AS cell_y",
        "INT(id DIV 300) AS day",
        "CAST(date_from_unix_date(day) AS TIMESTAMP_NTZ) AS data_hora_boletim",
        "STRING(id) AS numero_boletim",
    )


def reports_with_children(numbers):
    def build_staged_feed(feed):
        overrides = {"numero_boletim": "'R' || id", "data_hora_boletim": "NULL"}
        columns = (
            f"CAST({overrides.get(name, 1)} AS {dtype}) AS {name}"
            for name, dtype in feed.types.items()
        )
        return numbers.selectExpr(*columns)

    return build_staged_feed


def load_next_year(store, staged):
    year = 2020 + store.version
    arrival_columns = {"received_at": time_literal(datetime(year, 6, 1))}
    warehouse = FeedWarehouse(
        store.spark, lambda feed: staged(feed).withColumns(arrival_columns)
    )
    parking.load_year(store, warehouse, year)


@pytest.mark.parametrize(
    ("apply", "rows"),
    [
        (lethality.apply_deliveries, people_with_times),
        (bursts.apply_sightings, sightings),
        (load_next_year, reports_with_children),
    ],
)
def test_incremental_batch_reads_do_not_scale_with_history_size(
    strained, tmp_path, apply, rows
):
    session = strained.newSession()
    session.conf.set(PREFILTER_BYTES.name, "0")
    session.conf.set("parquet.page.row.count.limit", "200")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def measure_rows_read(history_size):
        store = TableStore(session, str(tmp_path / str(history_size)))
        next_id = 2_000_000
        apply(store, rows(session.range(next_id - history_size, next_id)))
        late_id_df = session.range(
            next_id - history_size + 1, next_id - history_size + 2
        )
        with measured(session) as metrics:
            apply(
                store,
                rows(session.range(next_id - 100, next_id + 500).union(late_id_df)),
            )
        return metrics["rows_read"]

    assert measure_rows_read(300_000) < 1.3 * measure_rows_read(30_000)


def test_new_burst_days_are_not_collected_to_driver(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(PREFILTER_BYTES.name, "0")
    session.conf.set(BROADCAST_ROWS.name, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = TableStore(session, str(tmp_path))
    with measured(session) as metrics:
        bursts.apply_sightings(store, sightings(session.range(0, 60_000, 1, 2)))
    assert bursts.get_accident_bursts(store, min_accidents=1).count() == 60_000
    assert metrics["collected_bytes"] < 500_000


def test_exports_are_staged_exactly_once_across_crashes(spark, tmp_path, monkeypatch):
    def write_export(name):
        line = format_export_line(VEHICLE_FEED, {"numero_boletim": "A"})
        write_raw(tmp_path / "raw", {name: [header(VEHICLE_FEED), line, line]})

    def start_query():
        return ingest.start_ingest(spark, str(tmp_path / "raw"), str(tmp_path / "job"))

    write_export("si-veic-1.csv")
    write_export("si-veic-[2].csv")
    run_and_crash(start_query, monkeypatch, after_commit=True)
    write_export("si-veic-3.csv")
    write_export("si-veic-3.csv.bak")
    run_and_crash(start_query, monkeypatch, after_commit=False)
    start_query().awaitTermination()
    summary_df = ingest.summarise_staged_files(TableStore(spark, str(tmp_path / "job")))
    assert collect_sorted_rows(summary_df) == [
        (f"si-veic-{name}.csv", "veic", 2, 1) for name in ("1", "3", "[2]")
    ]


def test_starting_job_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    ingest.start_ingest(
        spark, write_raw(tmp_path / "raw", {}), str(tmp_path / "job")
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
