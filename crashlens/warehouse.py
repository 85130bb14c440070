"""The seventeen warehouse tables and the rules for deriving them from feed rows.

* A dimension has one row per non-null code in its feed, with the maximum value of each attribute.
* A fact table has one row per fully non-null key; deduplication keeps the row that sorts first.
* Streets, vehicles and people whose report was never received are orphans and are dropped.

Analyses are written against ``Warehouse``, so they run unchanged on stored tables or on the feeds.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from crashlens.model import (
    CHILD_TABLES,
    CODE_TABLES,
    DIMENSION_TABLES,
    FEEDS,
    REPORT_NUMBER,
    REPORTS,
    STREET_ID,
    TABLES,
    Feed,
    Table,
)
from crashlens.operators.dedupe import column_max_per_key, deduplicate_by_key
from crashlens.operators.frames import conform_to_schema
from crashlens.operators.joins import KeySkew, measure_skews, salted_join
from crashlens.runtime import Materializer, run_in_parallel, small_scans
from crashlens.sources.feeds import read_feed, received_between
from crashlens.sources.store import TableStore


class Warehouse(ABC):
    """Read access to the warehouse tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._skews: dict[tuple[Table, str], KeySkew] = {}

    @abstractmethod
    def table(
        self,
        table: Table,
        attributes: Sequence[str] | None = None,
        orphans_ok: bool = False,
    ) -> DataFrame:
        """Return a table's key columns and the given attributes (all by default).

        Callers that join the result to reports can pass ``orphans_ok`` to skip a redundant join.
        """

    @abstractmethod
    def _source(self, table: Table) -> DataFrame:
        """Return rows that have the table's value distribution and need no shuffle to read."""

    def tables(self) -> dict[Table, DataFrame]:
        return {table: self.table(table) for table in TABLES}

    def skew(self, table: Table, column: str) -> KeySkew:
        """Return a column's hot keys, such as a catch-all report or a ring road.

        Results are cached, and a table's report number and street id are measured in the same pass.
        """
        if (table, column) not in self._skews:
            columns = sorted(
                {column, *{REPORT_NUMBER, STREET_ID}.intersection(table.columns)}
            )
            skews = measure_skews(self._source(table), [[name] for name in columns])
            self._skews.update(
                {(table, name): skew for name, skew in zip(columns, skews)}
            )
        return self._skews[table, column]

    def hot_keys(self) -> list[tuple[str, str, Sequence]]:
        """Return (table, column, hot keys) for each cached ``skew``, to store with the tables."""
        return [
            (table.name, column, skew.hot)
            for (table, column), skew in self._skews.items()
        ]

    def register_views(self, tables: Sequence[Table] = TABLES) -> None:
        """Register tables as temporary views for use in ``spark.sql``."""
        for table in tables:
            self.table(table).createOrReplaceTempView(table.name)


class FeedWarehouse(Warehouse):
    """A warehouse whose tables are computed on demand from staged feeds."""

    def __init__(self, spark: SparkSession, read_staged: Callable[[Feed], DataFrame]):
        super().__init__(spark)
        self.staged = cache(read_staged)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> FeedWarehouse:
        """Open a warehouse backed by a directory of feed tables."""
        return cls(spark, partial(read_feed, spark, data_dir))

    def received(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> FeedWarehouse:
        """Return a warehouse limited to feed rows received in the given time range."""
        return FeedWarehouse(
            self.spark, lambda feed: received_between(self.staged(feed), since, before)
        )

    @contextmanager
    def in_small_scans(self) -> Iterator[FeedWarehouse]:
        """Yield a warehouse that reads the feeds through ``small_scans``.

        Results must be computed inside the ``with`` block.
        """
        with small_scans(
            self.spark, {feed: self.staged(feed) for feed in FEEDS}
        ) as staged:
            yield FeedWarehouse(self.spark, lambda feed: staged[feed])

    def code_lists(self, feed: Feed) -> DataFrame:
        """Compute the distinct entries of all of a feed's code tables in a single pass.

        Each row populates one table's columns, so this small result can replace the feed as the
        source of those tables.
        """
        grouping_sets = [
            table.feed_columns for table in CODE_TABLES if table.feed is feed
        ]
        return (
            self.staged(feed)
            .groupingSets(grouping_sets, *chain(*grouping_sets))
            .count()
        )

    def over_code_lists(self, materializer: Materializer) -> FeedWarehouse:
        """Return a warehouse backed by materialized ``code_lists``. It serves code tables only."""
        feeds = list({table.feed for table in CODE_TABLES})
        code_lists = run_in_parallel(
            self.spark, lambda feed: materializer(self.code_lists(feed)), feeds
        )
        return FeedWarehouse(self.spark, dict(zip(feeds, code_lists)).__getitem__)

    def offered(self, table: Table) -> DataFrame:
        """Return all feed rows in the table's schema, before filtering or deduplication."""
        return conform_to_schema(
            self.staged(table.feed).selectExpr(*table.feed_columns), table.types
        )

    def table(
        self,
        table: Table,
        attributes: Sequence[str] | None = None,
        orphans_ok: bool = False,
    ) -> DataFrame:
        output_columns = (
            table.columns if attributes is None else [*table.key, *attributes]
        )
        if table in DIMENSION_TABLES:
            return column_max_per_key(
                self.offered(table).selectExpr(*output_columns), table.key
            )
        # Columns after the last output column only break ties between rows with identical output,
        # so prune them from the scan and the shuffle.
        dedupe_columns = table.columns[
            : max(map(table.columns.index, output_columns)) + 1
        ]
        df = deduplicate_by_key(
            self.offered(table).selectExpr(*dedupe_columns), table.key
        )
        df = df.selectExpr(*output_columns)
        if table in CHILD_TABLES and not orphans_ok:
            return self.drop_orphans(table, df, self.table(REPORTS, []))
        return df

    def drop_orphans(
        self, table: Table, df: DataFrame, reports: DataFrame
    ) -> DataFrame:
        """Keep only the child table rows that have a matching report in ``reports``."""
        report_numbers = reports.select(REPORT_NUMBER)
        return salted_join(
            df, report_numbers, self.skew(table, REPORT_NUMBER), "left_semi"
        )

    def children_of(self, table: Table, reports: DataFrame) -> DataFrame:
        """Build the full child table for ``reports``, which must be unique by report number.

        Deduplication and orphan removal share one shuffle and one sort by report. Rows of the few
        hot reports are instead partitioned by the full key, and their report numbers are broadcast.
        """
        df = self.offered(table)
        report_numbers = reports.select(REPORT_NUMBER)
        is_hot = self.skew(table, REPORT_NUMBER).is_hot()
        non_skewed_df = deduplicate_by_key(
            df.filter(~is_hot).repartition(REPORT_NUMBER), table.key
        )
        skewed_df = deduplicate_by_key(df.filter(is_hot), table.key)
        # Use an inner join: Spark would push a semi join below the deduplication and sort twice.
        return non_skewed_df.join(report_numbers.hint("merge"), REPORT_NUMBER).union(
            skewed_df.join(broadcast(report_numbers.filter(is_hot)), REPORT_NUMBER)
        )

    def _source(self, table: Table) -> DataFrame:
        return self.staged(table.feed)


class StoredWarehouse(Warehouse):
    """A published snapshot of the warehouse, unaffected by later loads."""

    def __init__(self, store: TableStore):
        if missing := [table.name for table in TABLES if table.name not in store]:
            raise FileNotFoundError(
                f"no warehouse is published in {store.root}: lacks {missing}"
            )
        super().__init__(store.spark)
        self.store = store
        tables_by_name = {table.name: table for table in TABLES}
        for name, column, hot_keys in store.notes.get("hot_keys", ()):
            self._skews[tables_by_name[name], column] = KeySkew(
                (column,), tuple(map(tuple, hot_keys))
            )

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> StoredWarehouse:
        """Open the latest version in a warehouse directory."""
        return cls(TableStore(spark, warehouse_dir))

    def table(
        self,
        table: Table,
        attributes: Sequence[str] | None = None,
        orphans_ok: bool = False,
    ) -> DataFrame:
        df = self._source(table)
        return df if attributes is None else df.select(*table.key, *attributes)

    def _source(self, table: Table) -> DataFrame:
        return self.store.read(table.name)
