"""A single streaming job that syncs all four of the shop's search indexes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.documents import NULL_KEY, from_document
from wakeline.session import run_concurrently
from wakeline.sinks.bulk import BulkLimits, BulkSender, Retry
from wakeline.sinks.indexes import ITEMS_MIRROR, USERS_MIRROR
from wakeline.sinks.tracked import TrackedTable
from wakeline.sinks.transports import create_recording_transport
from wakeline.sources.schemas import (
    ITEMS,
    ORDERS,
    ROW_TIMESTAMPS_SCHEMA,
    USERS,
    to_ddl,
    pick_columns,
)
from wakeline.storage import cached, make_unique_path
from wakeline.streaming.handover import TableJob
from wakeline.streaming.incremental import (
    TableDeltas,
    IncrementalViewJob,
    union_change_logs,
    extract_table_changes,
)
from wakeline.streaming.mirrors import (
    ORDER_ITEMS_MIRROR_SQL,
    USERS_MIRROR_SQL,
    OrderItemsMirror,
    UsersMirror,
)
from wakeline.streaming.totals import (
    PRODUCT_SALES_SQL,
    USER_SPEND_SQL,
    OrderLineTotals,
    ProductSales,
    UserSpend,
)

_INPUT_FIELDS = {
    USERS: USERS_MIRROR.fields,
    ORDERS: ("user_id",),
    ITEMS: ITEMS_MIRROR.fields,
}
_DOCUMENT_FIELDS = {
    **pick_columns(USERS.fields, ["name", "age"]),
    **pick_columns(ITEMS.fields, ["product_id", "order_id", "price"]),
    **ROW_TIMESTAMPS_SCHEMA,
    "price1": "bigint",
    "quantity": "bigint",
}


@dataclass(kw_only=True)
class _SharedDeltaTracker(IncrementalViewJob):
    """Tracks order items and orders in state shared by several ``views``, and passes the deltas to each view."""

    name = "shared_tables"

    views: Sequence[OrderLineTotals]

    def __post_init__(self) -> None:
        self.tracked = {}
        for table in (ITEMS, ORDERS):
            fields_per_view = [view.inputs[table] for view in self.views]
            self.tracked[table] = TrackedTable(
                self.spark, f"{self.state}/{table.name}", table, *fields_per_view
            )
        for view in self.views:
            view.tracked, view.lines.parents = self.tracked, self.tracked[ORDERS]

    def revise(self, deltas: TableDeltas, tag: str) -> None:
        run_concurrently(
            self.spark, [partial(view.revise, deltas, tag) for view in self.views]
        )


@dataclass(kw_only=True)
class ShopSearchSync(TableJob):
    """Maintains the users, order items, user spend and product sales indexes in one job.

    The indexes share one stream and checkpoint, so each changelog is read once, and a batch commits only when all of
    its documents are stored and delivered. The spend and sales views also share their order item and order state.
    """

    name = "shop_search_sync"

    users_index: str = "people"
    items_index: str = "lines"
    spend_index: str = "spend"
    sales_index: str = "sales"

    def __post_init__(self) -> None:
        if (
            len(
                {self.users_index, self.items_index, self.spend_index, self.sales_index}
            )
            < 4
        ):
            raise ValueError("the four indexes need four names")
        job_args = (self.source, f"{self.output}/{self.name}", self.checkpoint)
        sender = self.sender
        self.mirrors = [
            UsersMirror(*job_args, sender=sender, index_name=self.users_index),
            OrderItemsMirror(
                *job_args,
                sender=sender,
                index_name=self.items_index,
                write_parallelism=None,
            ),
        ]
        self.views = [
            UserSpend(*job_args, sender=sender, index_name=self.spend_index),
            ProductSales(*job_args, sender=sender, index_name=self.sales_index),
        ]
        # Views that already have their own state tables resume from them.
        has_per_view_state = any(view.tracked[ITEMS].exists() for view in self.views)
        self.trackers = (
            self.views
            if has_per_view_state
            else [_SharedDeltaTracker(*job_args, views=self.views)]
        )

    def prepare(self) -> None:
        snapshots = {
            table: self.first_records(table, fields)
            for table, fields in _INPUT_FIELDS.items()
        }
        tasks = [partial(job.load, snapshots[job.mirror.table]) for job in self.mirrors]
        run_concurrently(
            self.spark,
            [*tasks, *[partial(tracker.load, snapshots) for tracker in self.trackers]],
        )

    def stream(self) -> DataFrame:
        return union_change_logs(
            {
                table: self.later_records(table, fields)
                for table, fields in _INPUT_FIELDS.items()
            }
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            # Materialize the cache first, or each concurrent task would read the changelogs itself.
            batch_df.count()
            tasks = [
                partial(
                    job.apply, extract_table_changes(batch_df, job.mirror.table), tag
                )
                for job in self.mirrors
            ]
            run_concurrently(
                self.spark,
                [
                    *tasks,
                    *[
                        partial(tracker.follow, batch_df, tag)
                        for tracker in self.trackers
                    ],
                ],
            )

    def result(self) -> DataFrame:
        index_dfs = (
            job.index.documents().select(
                F.lit(job.index.name).alias("index_name"), "doc_id", "doc"
            )
            for job in (*self.mirrors, *self.views)
        )
        return decode_documents(reduce(DataFrame.union, index_dfs))


class _FakeClusterSync(ShopSearchSync):
    """Syncs to a fake search cluster. The result is the documents that the cluster accepted."""

    def result(self) -> DataFrame:
        return decode_documents(self.sender.transport.documents(self.spark))


def decode_documents(docs_df: DataFrame) -> DataFrame:
    """Parse documents from the four indexes into a common schema, with nulls for fields an index doesn't have."""
    return docs_df.select(
        "index_name",
        "doc_id",
        F.inline(F.array(from_document("doc", to_ddl(_DOCUMENT_FIELDS)))),
    )


def shop_search_sync_stream(
    spark: SparkSession, data_dir: str, *, limits: BulkLimits | None = None
) -> DataFrame:
    """Sync all changes to a fake search cluster and return its documents.

    The cluster rejects about one in seven actions on the first attempt.
    """
    transport = create_recording_transport(
        spark, make_unique_path(spark, "cluster"), refuse_one_in=7
    )
    # The fake cluster recovers immediately, so retries need no backoff.
    sender = BulkSender(
        transport, limits=limits or BulkLimits(), retry=Retry(first_pause=0)
    )
    return _FakeClusterSync.run_once(spark, data_dir, sender=sender)


# A null key and a key equal to NULL_KEY produce separate rows here, but a search cluster stores only one of them.
SHOP_DOCUMENTS_SQL = f"""
    SELECT index_name, coalesce(id, '{NULL_KEY}') AS doc_id, {", ".join(_DOCUMENT_FIELDS)} FROM (
        SELECT 'people' AS index_name, * FROM ({USERS_MIRROR_SQL})
        UNION ALL BY NAME SELECT 'lines' AS index_name, * FROM ({ORDER_ITEMS_MIRROR_SQL})
        UNION ALL BY NAME SELECT 'spend' AS index_name, * FROM ({USER_SPEND_SQL})
        UNION ALL BY NAME SELECT 'sales' AS index_name, * FROM ({PRODUCT_SALES_SQL}))"""
