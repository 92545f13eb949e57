"""Command line: run one job on a folder of tables and write its result.

    python -m kontor customer_rollup /data/dump --out /data/reports/rollup
    python -m kontor invoice_create_stock_batch /data/dump --out /data/runs/1 --master yarn
    python -m kontor request_hourly_stream /data/dump --log /data/log --out /data/streams/hourly
    python -m kontor --list

Read models write their result as parquet to ``--out``. Change-set jobs
write their tables below ``--out`` and their report to ``--out/report``.
Streaming jobs read the log folder given by ``--log`` and keep their
checkpoint below ``--out``, so running the same command again resumes; each
run writes its report to a new folder below ``--out/reports``.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys
import time
import uuid

from .operators import audit, invoices, orders, overview, parties, products, reports, trends
from .plans import (archive, cascade, changes, companies, entities, exports, history, ingest,
                    merge, replay, rollups, search_index, versions)
from .plans import invoices as invoice_jobs
from .plans import orders as order_jobs
from .plans import parties as party_jobs
from .session import build_session
from .streaming import requests as streams

# Jobs by command name; each takes (spark, tables folder, ...).
JOBS = {
    f.__name__: f for f in (
        parties.customer_rollup, parties.supplier_rollup, parties.customer_search,
        parties.supplier_search, parties.customers_newest, parties.suppliers_newest,
        parties.customer_lookup, parties.party_counts, parties.customer_page,
        parties.customer_rollup_keyset, parties.customer_rollup_approx,
        parties.customer_overview, parties.supplier_order_pages, parties.supplier_of_order,
        products.product_catalogue, products.product_detail, products.product_month_income,
        products.product_income_summary, products.product_search, products.recent_products,
        orders.order_list, orders.order_document, orders.orders_by_customer,
        orders.orders_by_supplier, orders.order_search_customer, orders.order_search_supplier,
        orders.uninvoiced_customer, orders.uninvoiced_supplier,
        invoices.invoice_list, invoices.invoice_total, invoices.invoice_search,
        invoices.invoice_document, invoices.statements,
        overview.dashboard_counts, overview.dashboard_counts_map, overview.company_profile,
        overview.company_logo_first, overview.product_code_lookup, overview.table_scan_by_id,
        audit.integrity_audit, audit.receipt_no_collisions, audit.invoice_link_anomalies,
        audit.order_party_consistency, audit.order_total_check, audit.request_lateness_report,
        reports.party_invoice_exposure, reports.monthly_gst_report, reports.reorder_report,
        reports.duplicate_entities, reports.order_line_facts, history.product_stock_history,
        trends.customer_retention, trends.products_bought_together, trends.stock_layers,
        trends.demand_forecast, archive.order_archive, merge.entity_merge,
        versions.entity_versions, companies.company_register,
        ingest.request_log_ingest, ingest.snapshot_ingest,
        order_jobs.order_create_batch, order_jobs.order_reprice_batch,
        order_jobs.order_cancel_batch, order_jobs.order_delete_batch,
        invoice_jobs.invoice_create_stock_batch, invoice_jobs.invoice_relink_batch,
        invoice_jobs.invoice_status_batch, invoice_jobs.invoice_delete_batch,
        invoice_jobs.orphan_invoice_cleanup,
        party_jobs.customer_cascade_delete, party_jobs.supplier_cascade_delete,
        party_jobs.cascade_impact_report,
        entities.product_soft_delete_batch, entities.entity_insert_batch,
        entities.entity_update_batch, entities.image_replace_batch, entities.logo_upsert_batch,
        entities.company_insert_batch, entities.company_update_batch, entities.surrogate_key_assignment,
        exports.order_documents_export, exports.invoice_documents_export,
        exports.statements_export, exports.read_model_refresh, replay.request_log_replay,
        changes.table_changes, rollups.rollup_refresh, cascade.cascade_delete,
        search_index.search_index)
}

# Streaming jobs: (spark, log folder, [tables folder], out).
STREAMS = {
    "request_route_counts_stream": (streams.request_route_counts_stream, False),
    "request_hourly_stream": (streams.request_hourly_stream, False),
    "invoice_status_stream": (streams.invoice_status_stream, True),
    "stock_level_stream": (streams.stock_level_stream, True),
    "request_stream_apply": (replay.request_stream_apply, True),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kontor", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--log", help="request-log folder for streaming jobs")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted([*JOBS, *STREAMS]):
            print(name)
        return 0
    if args.job not in JOBS and args.job not in STREAMS:
        parser.error(f"unknown job {args.job!r}")
    if not args.out:
        parser.error("--out is required")
    spark = build_session(master=args.master, app=f"kontor-{args.job}")
    if args.job in STREAMS:
        fn, needs_tables = STREAMS[args.job]
        if not args.log:
            parser.error("--log is required for streaming jobs")
        extra = [args.tables] if needs_tables else []
        result = fn(spark, args.log, *extra, out=args.out)
        # The same --out resumes the stream; each run's report is new.
        report = os.path.join(args.out, "reports", time.strftime("%Y%m%dT%H%M%S")
                              + "-" + uuid.uuid4().hex[:8])
    else:
        fn = JOBS[args.job]
        if "out" in inspect.signature(fn).parameters:
            result = fn(spark, args.tables, out=args.out)
            report = os.path.join(args.out, "report")
        else:
            result = fn(spark, args.tables)
            report = args.out
    result.write.mode("errorifexists").parquet(report)
    print(f"{args.job}: wrote {report}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
