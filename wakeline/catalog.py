"""Registry of the streaming and batch jobs available from the CLI."""

from __future__ import annotations

from wakeline.plans import (
    anomalies,
    audits,
    change_logs,
    counters,
    decoding,
    delivery,
    documents,
    drift,
    generate,
    loading,
    merging,
    profiles,
    repair,
    resources,
    revisions,
    sales,
    scans,
    topics,
    windows,
)
from wakeline.streaming.activity import OrdersWithoutItems, ProductNetSales
from wakeline.streaming.archives import (
    AppendDocuments,
    MessageDeduplicator,
    TopicArchive,
)
from wakeline.streaming.closing import ClosedWindowDeltas
from wakeline.streaming.handover import SnapshotHandover
from wakeline.streaming.ingest import StrictIngest
from wakeline.streaming.metrics import LatestMetric, ResourceMetrics
from wakeline.streaming.mirrors import ChangeTopicMirror, OrderItemsMirror, UsersMirror
from wakeline.streaming.orders import OrderDocuments, OrderLines
from wakeline.streaming.presence import ActiveResources, ReportingSessions
from wakeline.streaming.search_sync import ShopSearchSync
from wakeline.streaming.totals import (
    ProductSales,
    SegmentSpend,
    TopSpenders,
    UserProductSpend,
    UserSpend,
)
from wakeline.streaming.windows import ParentWindowTotals, WindowFold

STREAM_JOBS = (
    UsersMirror,
    OrderItemsMirror,
    ChangeTopicMirror,
    SnapshotHandover,
    UserSpend,
    ProductSales,
    ShopSearchSync,
    UserProductSpend,
    SegmentSpend,
    TopSpenders,
    OrderLines,
    OrderDocuments,
    ProductNetSales,
    OrdersWithoutItems,
    LatestMetric,
    ResourceMetrics,
    WindowFold,
    ParentWindowTotals,
    ClosedWindowDeltas,
    ReportingSessions,
    ActiveResources,
    StrictIngest,
    TopicArchive,
    MessageDeduplicator,
    AppendDocuments,
)

BATCH_JOBS = (
    sales.user_spend_backfill,
    sales.product_sales_backfill,
    sales.user_spend_salted_partials,
    sales.product_sales_as_of,
    sales.product_sales_cross,
    sales.product_buyers_approx,
    profiles.user_profiles,
    profiles.product_catalog_sales,
    profiles.user_spend_segments,
    revisions.order_lines_daily_delta,
    revisions.user_spend_daily_changes,
    revisions.product_sales_revisions,
    change_logs.item_change_feed,
    change_logs.item_retractions,
    change_logs.item_log_compaction,
    change_logs.user_history,
    audits.change_chain_audit,
    audits.change_lag_report,
    audits.orphan_rows,
    audits.item_list_price_check,
    drift.change_schema_drift,
    drift.update_column_profile,
    loading.snapshot_export,
    loading.order_items_bulk_load,
    scans.item_scan_settlement,
    merging.orders_daily_merge,
    generate.users_generate,
    generate.shop_dataset_generate,
    documents.document_ids,
    documents.user_documents,
    documents.upsert_actions,
    delivery.bulk_delivery,
    delivery.bulk_retry,
    repair.repair_mirror,
    decoding.json_lenient_decode,
    decoding.json_strict_decode,
    decoding.json_strict_check,
    decoding.json_timestamp_decode,
    decoding.json_schemaless_decode,
    decoding.json_field_profile,
    decoding.change_envelope_decode,
    topics.topic_offset_audit,
    topics.late_message_report,
    topics.hot_keys_approx,
    windows.window_delta,
    windows.zero_steps,
    windows.window_fold_backfill,
    windows.metric_rollups,
    windows.metric_quantiles_approx,
    counters.counter_increase,
    counters.stalled_counters,
    counters.counter_trend_fit,
    resources.resource_roots,
    resources.resource_subtree_totals,
    anomalies.metric_anomaly_model,
)
