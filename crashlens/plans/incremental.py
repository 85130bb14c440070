"""Incremental loads that apply a batch to stored tables without re-reading earlier feeds.

Loads are idempotent, and no changes are visible until the store is committed, so an interrupted
load can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from crashlens.functions.delimited import DELIMITER
from crashlens.functions.times import local_epoch_micros
from crashlens.model import (
    CHILD_TABLES,
    CODE_TABLES,
    DIMENSION_TABLES,
    FACT_TABLES,
    FEEDS,
    PEOPLE,
    RECEIVED_AT,
    REPORTS,
    TABLES,
    Table,
)
from crashlens.operators.dedupe import nulls_last_struct
from crashlens.operators.frames import count_by_label, require, union_all
from crashlens.operators.joins import prune_by_keys
from crashlens.plans.rebuild import PARENTS
from crashlens.quality.keys import verify_keys
from crashlens.runtime import run_in_parallel, session_settings, temporary_tables
from crashlens.sources.exports import stage_exports
from crashlens.sources.store import TableStore
from crashlens.warehouse import FeedWarehouse, StoredWarehouse

# Only Spark's DataSource V2 Parquet reader can answer a count from the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_candidate_rows(store: TableStore, table: Table, batch: DataFrame) -> DataFrame:
    """Read stored rows matching the batch's keys, plus a few false positives, skipping most others.

    The result is never broadcast: stored keys compress so well that millions look like a small table.
    """
    return prune_by_keys(store.read(table.name), batch.select(*table.key)).hint("merge")


def insert_if_absent(
    store: TableStore, table: Table, batch: FeedWarehouse
) -> DataFrame:
    """Insert rows with new keys into a fact table and return them. Existing rows are unchanged.

    A child row is inserted only if its report is stored, so insert the batch's reports first.
    """
    incoming = batch.table(table, orphans_ok=True)
    store.ensure(table.name, incoming.schema)
    source_rows = batch.offered(table)
    new_rows = incoming.join(
        read_candidate_rows(store, table, source_rows), list(table.key), "left_anti"
    )
    if table in CHILD_TABLES:
        new_rows = batch.drop_orphans(
            table, new_rows, read_candidate_rows(store, REPORTS, source_rows)
        )
    return store.append(table.name, new_rows.sortWithinPartitions(*table.key))


def merge_dimension(store: TableStore, table: Table, batch: FeedWarehouse) -> DataFrame:
    """Merge a batch into a dimension table, giving the same result as a full rebuild.

    Returns the merged table with a ``merge_action``: inserted, updated or unchanged.
    """
    incoming = batch.table(table)
    store.ensure(table.name, incoming.schema)
    attributes_struct = f"struct({', '.join(table.attributes)})"
    existing = store.read(table.name).selectExpr(
        *table.key, f"{attributes_struct} AS old"
    )
    joined = existing.join(incoming, list(table.key), "full")
    merged = joined.withColumns(
        {name: greatest(name, f"old.{name}") for name in table.attributes}
    )
    merged = merged.selectExpr(
        *table.columns,
        f"""CASE WHEN old IS NULL THEN 'inserted'
                 WHEN old = {attributes_struct} THEN 'unchanged'
                 ELSE 'updated' END AS merge_action""",
    )
    folder = store.write(table.name, merged)
    store.define(table.name, incoming.schema, [folder])
    return store.scan(merged.schema, [folder])


def _count_facts(store: TableStore) -> dict[Table, int]:
    """Return each fact table's row count from Parquet footers, without scanning the rows."""
    with session_settings(store.spark, _AGGREGATE_PUSHDOWN_CONF):
        counts = run_in_parallel(
            store.spark, lambda table: store.read(table.name).count(), FACT_TABLES
        )
    return dict(zip(FACT_TABLES, counts))


def load_batch(
    warehouse: StoredWarehouse, batch: FeedWarehouse, verify: bool = False
) -> DataFrame:
    """Load staged feeds into all seventeen tables and commit the result as one new version.

    Keys stay valid by construction; ``verify`` also audits the whole warehouse before committing.
    Returns ``rows_before``, ``rows_inserted``, ``rows_updated`` and ``rows_after`` per table.
    """
    store = TableStore(warehouse.spark, warehouse.store.root)
    counts_before = _count_facts(store)
    one_row = store.spark.range(0, 1, 1, 1)

    with temporary_tables(store.spark) as materialize_temp:
        code_lists = batch.over_code_lists(materialize_temp)

        def load_table(table: Table) -> DataFrame:
            label = f"{TABLES.index(table)} AS label"
            if table in DIMENSION_TABLES:
                merged = merge_dimension(
                    store, table, code_lists if table in CODE_TABLES else batch
                )
                return merged.selectExpr(label, "merge_action", "1 AS n")
            unchanged = one_row.selectExpr(
                label, "'unchanged' AS merge_action", f"{counts_before[table]} AS n"
            )
            inserted = insert_if_absent(store, table, batch)
            return unchanged.union(inserted.selectExpr(label, "'inserted'", "1"))

        actions = run_in_parallel(store.spark, load_table, PARENTS) + run_in_parallel(
            store.spark, load_table, CHILD_TABLES
        )
    if verify:
        verify_keys(StoredWarehouse(store).tables())
    # The batch may have introduced new hot keys, so readers must measure skew again.
    store.commit(hot_keys=[])
    return count_by_label(
        union_all(actions),
        {"table_name": [table.name for table in TABLES]},
        rows_before="IF(merge_action != 'inserted', n, 0)",
        rows_inserted="IF(merge_action = 'inserted', n, 0)",
        rows_updated="IF(merge_action = 'updated', n, 0)",
        rows_after="n",
    )


def load_exports(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    delimiter: str = DELIMITER,
    verify: bool = False,
) -> DataFrame:
    """Stage a new directory of CSV exports and load it with ``load_batch``."""
    warehouse = StoredWarehouse.open(spark, warehouse_dir)
    exports = stage_exports(spark, raw_dir, FEEDS, delimiter)
    with temporary_tables(spark) as materialize_temp:
        staged = dict(
            zip(exports, run_in_parallel(spark, materialize_temp, exports.values()))
        )
        return load_batch(warehouse, FeedWarehouse(spark, staged.__getitem__), verify)


CURRENT_PEOPLE = "current_people"


def _latest_per_person(df: DataFrame) -> DataFrame:
    with_staleness = df.withColumn("staleness", -local_epoch_micros("last_received"))
    latest = with_staleness.groupBy(*PEOPLE.key).agg(
        F.min(nulls_last_struct(["staleness", *PEOPLE.attributes])).alias("winner"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    attribute_cols = [f"winner.{name}" for name in PEOPLE.attributes]
    return latest.select(
        *PEOPLE.key, *attribute_cols, "first_received", "last_received"
    )


def upsert_people(store: TableStore, batch: FeedWarehouse, reports: DataFrame) -> None:
    """Upsert a batch into ``current_people``, keeping the latest record for each person.

    This applies corrections, such as an injury later reclassified as a fatality. Rows track their
    first and last received times, so the upsert is idempotent and independent of batch order.
    """
    incoming = require(batch.staged(PEOPLE.feed), *PEOPLE.key).selectExpr(
        *PEOPLE.columns,
        f"{RECEIVED_AT} AS first_received",
        f"{RECEIVED_AT} AS last_received",
    )
    store.ensure(CURRENT_PEOPLE, incoming.schema)
    existing = store.read(CURRENT_PEOPLE, matching=incoming.select(*PEOPLE.key))
    latest = _latest_per_person(incoming.unionByName(existing))
    store.upsert(
        CURRENT_PEOPLE, batch.drop_orphans(PEOPLE, latest, reports), PEOPLE.key
    )
