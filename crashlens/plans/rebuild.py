"""Full refresh of the warehouse.

Readers see the previous version until all seventeen new tables are written and their keys are
verified, so a failed or interrupted refresh leaves the published data intact.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial
from operator import call
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.delimited import DELIMITER
from crashlens.model import (
    CHILD_TABLES,
    CODE_TABLES,
    DIMENSION_TABLES,
    FEEDS,
    REPORTS,
    TABLES,
    Feed,
    Table,
)
from crashlens.operators.frames import count_rows
from crashlens.quality.keys import verify_keys
from crashlens.runtime import run_in_parallel, temporary_tables
from crashlens.sources.exports import ExportError, stage_exports
from crashlens.sources.files import escape_glob
from crashlens.sources.store import TableStore
from crashlens.warehouse import FeedWarehouse, StoredWarehouse

# Tables with no dependencies. Child tables are built afterwards, as they need the stored reports.
PARENTS = (REPORTS, *DIMENSION_TABLES)
_PROGRESS_LOG = "progress"


class RebuildRun:
    """A single run of a resumable full refresh.

    Each completed table is recorded in the warehouse's ``progress`` log. With ``resume``, the run
    continues the unpublished refresh recorded there, provided that the ``source_id`` matches.

    As a context manager, it deletes uncommitted tables on failure or interruption. Orphan files
    from a killed process are never read, and ``find_removable_folders`` lists their folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        resume: bool = False,
        source_id: str = "",
    ):
        self.progress = TableStore(spark, warehouse_dir, log=_PROGRESS_LOG)
        self._published = TableStore(spark, warehouse_dir)
        refresh_metadata = {
            "for_version": self._published.version + 1,
            "source_id": source_id,
        }
        if not (resume and refresh_metadata.items() <= self.progress.notes.items()):
            self.progress.tables.clear()
            self.progress.notes.clear()
        self.run = self.progress.notes.get("run", 0) + 1
        self.progress.commit(run=self.run, **refresh_metadata)

    def __enter__(self) -> RebuildRun:
        return self

    def __exit__(self, *_: object) -> None:
        self.progress.discard_uncommitted()

    def pending(
        self, tables: Sequence[Table] = (*PARENTS, *CHILD_TABLES)
    ) -> list[Table]:
        return [table for table in tables if self.completed_in(table) is None]

    def completed_in(self, table: Table) -> int | None:
        """Return the number of the run that completed ``table``, or ``None`` if it is pending."""
        return self.progress.notes.get(f"completed.{table.name}")

    def write(self, source: FeedWarehouse, table: Table) -> None:
        """Write a table's files. Later runs ignore them unless ``complete`` has committed them."""
        if table in CHILD_TABLES:
            df = source.children_of(table, self.progress.read(REPORTS.name))
        else:
            df = source.table(table)
        self.progress.define(
            table.name, df.schema, [self.progress.write(table.name, df)]
        )

    def complete(self, source: FeedWarehouse, tables: Sequence[Table]) -> None:
        """Write any of ``tables`` that are still pending and commit them to the progress log.

        Code tables from the same feed share a single scan of it.
        """

        def complete_table(table_source: FeedWarehouse, table: Table) -> None:
            self.write(table_source, table)
            self.progress.commit(**{f"completed.{table.name}": self.run})

        def complete_code_tables(feed: Feed) -> None:
            with temporary_tables(source.spark) as write_temp:
                code_source = FeedWarehouse(
                    source.spark, {feed: write_temp(source.code_lists(feed))}.get
                )
                feed_tables = [table for table in code_tables if table.feed is feed]
                run_in_parallel(
                    source.spark, partial(complete_table, code_source), feed_tables
                )

        pending = self.pending(tables)
        code_tables = [table for table in pending if table in CODE_TABLES]
        jobs = [
            partial(complete_code_tables, feed)
            for feed in {table.feed for table in code_tables}
        ]
        jobs += [
            partial(complete_table, source, table)
            for table in pending
            if table not in code_tables
        ]
        run_in_parallel(source.spark, call, jobs)

    def finish(self, source: FeedWarehouse) -> StoredWarehouse:
        """Complete all tables, verify their keys, and publish them with the detected hot keys."""
        self.complete(source, PARENTS)
        self.complete(source, CHILD_TABLES)
        verify_keys(StoredWarehouse(self.progress).tables())
        self._published.tables.update(self.progress.tables)
        self._published.commit(hot_keys=source.hot_keys())
        return StoredWarehouse(self._published)


def _fingerprint_source(spark: SparkSession, feeds: Iterable[DataFrame]) -> str:
    """Hash the path, size and modification time of the feeds' input files.

    Without any input files the source cannot be fingerprinted, so each call returns a random ID.
    """
    paths = [escape_glob(unquote(path)) for df in feeds for path in df.inputFiles()]
    if not paths:
        return uuid4().hex
    file_hash_sql = "xxhash64(path, length, modificationTime)"
    files_df = spark.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        f"STRING(sum(CAST({file_hash_sql} AS DECIMAL(20))))"
    ).first()[0]


def build_warehouse(
    source: FeedWarehouse, warehouse_dir: str, resume: bool = False
) -> StoredWarehouse:
    """Replace the warehouse with tables built from staged feeds."""
    source_id = _fingerprint_source(source.spark, map(source.staged, FEEDS))
    with RebuildRun(source.spark, warehouse_dir, resume, source_id) as rebuild:
        return rebuild.finish(source)


def rebuild_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    delimiter: str = DELIMITER,
    resume: bool = False,
) -> StoredWarehouse:
    """Replace the warehouse with tables built from a folder of CSV exports.

    Raises ``ExportError`` before writing anything if a feed has no file or a header has too few
    columns. The CSV files are parsed once; each table then reads only the columns it needs.
    ``resume`` starts over if a file was added, removed or replaced since the interrupted run.
    """
    exports = stage_exports(spark, raw_dir, FEEDS, delimiter)
    rebuild = RebuildRun(
        spark, warehouse_dir, resume, _fingerprint_source(spark, exports.values())
    )
    feeds = list({table.feed for table in rebuild.pending()})
    with rebuild, temporary_tables(spark) as write_temp:
        staged_by_feed = dict(
            zip(
                feeds,
                run_in_parallel(spark, lambda feed: write_temp(exports[feed]), feeds),
            )
        )
        return rebuild.finish(FeedWarehouse(spark, staged_by_feed.__getitem__))


def attempt_rebuild(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, delimiter: str = DELIMITER
) -> DataFrame:
    """Run ``rebuild_warehouse``, logging any ``ExportError`` and reporting it in the result.

    Intended for monitored, scheduled jobs. Returns each ``table_name`` with the ``outcome``
    (published, missing_feed or bad_layout) and its published ``row_count`` after the attempt,
    which is null if there is no warehouse yet.
    """
    outcome = "published"
    try:
        rebuild_warehouse(spark, raw_dir, warehouse_dir, delimiter)
    except ExportError as error:
        logging.getLogger(__name__).error("rebuild refused: %s", error)
        outcome = error.reason
    store = TableStore(spark, warehouse_dir)
    read_table = store.read if store.version else lambda name: spark.range(0)
    counts_df = count_rows({table.name: read_table(table.name) for table in TABLES})
    row_count_sql = "row_count" if store.version else "BIGINT(NULL) AS row_count"
    return counts_df.selectExpr("table_name", f"'{outcome}' AS outcome", row_count_sql)


def find_removable_folders(spark: SparkSession, root: str) -> list[str]:
    """List folders referenced by neither the current version nor a resumable rebuild."""
    published = TableStore(spark, root)
    progress = TableStore(spark, root, log=_PROGRESS_LOG)
    unused = set(published.unused_folders())
    if progress.notes.get("for_version") == published.version + 1:
        unused &= set(progress.unused_folders())
    return sorted(unused)
