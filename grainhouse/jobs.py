"""Registry of jobs by name. A job takes ``(spark, source)`` and optional settings, and returns a DataFrame."""

from grainhouse.incremental import inventory, items, onboarding, orders
from grainhouse.models import tables
from grainhouse.monitoring import (
    anomalies,
    baselines,
    drift,
    evaluation,
    features,
    labels,
    prices,
    validation,
    volume,
)
from grainhouse.plans import build, catalog, dictionary, gate, nightly, refresh
from grainhouse.quality import (
    audits,
    deduplication,
    differences,
    grain,
    plausibility,
    suites,
)
from grainhouse.reports import calendar, labour, overview, spend
from grainhouse.reports import orders as order_reports
from grainhouse.sources import landing
from grainhouse.streaming import alerts
from grainhouse.streaming import inventory as inventory_streams
from grainhouse.streaming import labour as labour_streams

JOBS_BY_AREA = {
    "Building": (
        refresh.full_refresh,
        nightly.nightly_refresh,
        landing.raw_landing,
        build.warehouse_build,
        gate.publish_gate,
        catalog.sql_catalog_publish,
        dictionary.data_dictionary,
        dictionary.table_dictionary,
    ),
    "Single models": (
        tables.stg_items,
        tables.stg_work_centres,
        tables.stg_inventory_cost_txn,
        tables.stg_time_entries_modern,
        tables.stg_time_entries_legacy,
        tables.stg_work_orders,
        tables.stg_production_operations,
        tables.int_time_entries_unioned,
        tables.dim_company,
        tables.dim_item,
        tables.dim_warehouse,
        tables.dim_cost_component,
        tables.fct_inventory_transaction_cost,
        tables.fct_labour_hours,
        tables.fct_work_order_lead_time,
        tables.fct_labour_hours_variance,
    ),
    "Checks": (
        suites.quality_suite,
        suites.source_checks,
        suites.dimension_checks,
        suites.inventory_fact_checks,
        suites.labour_fact_checks,
        suites.work_order_fact_checks,
        suites.plausibility_checks,
        suites.check_findings,
        plausibility.future_dated_transactions,
        plausibility.implausible_labour_days,
    ),
    "Grain and audits": (
        grain.prove_the_grain,
        grain.approx_grain_proof,
        grain.grain_key_search,
        grain.inventory_grain_duplicates,
        grain.date_grain_collisions,
        audits.layer_reconciliation,
        audits.staging_rejects,
        audits.unresolved_master_codes,
        audits.padded_code_profile,
        differences.build_diff,
        deduplication.inventory_deduplication,
    ),
    "Reports": (
        spend.monthly_stock_spend,
        spend.fiscal_spend_rollup,
        spend.warehouse_component_spend,
        spend.whole_unit_cost,
        spend.spend_against_standard_cost,
        spend.month_end_restatement,
        spend.timezone_month_shift,
        labour.labour_utilisation,
        labour.work_centre_weekly_load,
        labour.production_order_variance,
        labour.unplanned_bookings,
        labour.unit_overstatement_by_company,
        labour.bookings_by_source_system,
        order_reports.lead_time_by_module,
        order_reports.daily_order_backlog,
        order_reports.work_order_labour_cost,
        calendar.calendar_module_activity,
        overview.company_month_scorecard,
        overview.defect_impact_report,
    ),
    "Features and price rules": (
        features.contextual_features,
        features.item_baselines,
        baselines.approx_item_baselines,
        baselines.outlier_free_item_prices,
        labels.labelled_transactions,
        labels.label_match_audit,
        labels.defect_class_profile,
        labels.feature_leakage_audit,
        prices.rule_flags,
        prices.approx_price_threshold,
        prices.price_score_pr_curve,
        prices.price_threshold_holdout,
        prices.daily_price_alerts,
    ),
    "Isolation forest": (
        anomalies.anomaly_detection,
        anomalies.forest_alert_budget,
        evaluation.detection_evaluation,
        evaluation.forest_pr_curve,
        evaluation.forest_operating_points,
        evaluation.forest_score_histogram,
        drift.forest_score_drift,
        validation.forest_cross_validation,
    ),
    "Volume and freshness": (
        volume.volume_monitor,
        volume.volume_monitor_trailing,
        volume.labour_and_order_volume_monitor,
        volume.volume_alerts,
        volume.volume_incidents,
        volume.volume_summary,
        volume.volume_threshold_sensitivity,
        volume.source_freshness,
    ),
    "Incremental loads": (
        inventory.inventory_incremental_load,
        inventory.late_item_repair,
        onboarding.company_onboarding,
        orders.work_order_upsert,
        items.dim_item_upsert,
        items.dim_item_cost_history,
        items.inventory_at_historic_cost,
    ),
    "Streams": (
        inventory_streams.stream_inventory_fact,
        inventory_streams.stream_monthly_stock_spend,
        inventory_streams.stream_duplicate_watch,
        labour_streams.stream_labour_hours,
        labour_streams.stream_labour_variance,
        alerts.stream_volume_alerts,
        alerts.stream_price_alerts,
        alerts.stream_anomaly_scoring,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
