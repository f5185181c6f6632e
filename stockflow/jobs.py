"""Registry of jobs and reports by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockflow.plans import cycle
from stockflow.plans.catalogue import change_log, prices, updates
from stockflow.plans.clients import duplicates, erasure, registration, value
from stockflow.plans.load import daily, peaks, state, workload
from stockflow.plans.models import anomalies, forecasts, recommendations, volumes
from stockflow.plans.models import clients as client_models
from stockflow.plans.orders import (
    allocation,
    booking,
    carts,
    corrections,
    invoices,
    review,
    zones,
)
from stockflow.plans.sales import (
    affinity,
    demand,
    estimates,
    margins,
    retention,
    revenue,
    shifts,
    standing_orders,
)
from stockflow.plans.stock import (
    assortment,
    availability,
    average_cost,
    balances,
    bays,
    closing,
    counts,
    deliveries,
    fifo,
    history,
    ledger,
    refusals,
    restocking,
)
from stockflow.plans.tables import compaction, integrity, loading, monthly, sql_access
from stockflow.streaming import cross_dock, lulls, repairs, sessions, shelves, top_goods
from stockflow.streaming import clients as client_stream
from stockflow.streaming import load as load_streams
from stockflow.streaming import orders as order_stream
from stockflow.streaming import stock as stock_streams

Job = Callable[..., DataFrame]

_ALL_JOBS: list[Job] = [
    cycle.run_warehouse_cycle,
    integrity.check_integrity,
    loading.load_tables,
    monthly.write_table,
    compaction.compact_tables,
    sql_access.register_functions,
    duplicates.merge_duplicate_clients,
    duplicates.near_duplicate_names,
    registration.validate_clients,
    registration.new_clients,
    registration.assign_ids,
    registration.add_clients,
    erasure.erase_dormant_clients,
    value.client_value_scores,
    value.client_cohorts,
    allocation.allocate_stock,
    allocation.gate_orders_on_stock,
    booking.validate_orders,
    booking.price_lines,
    booking.create_orders,
    corrections.correct_orders,
    carts.plan_picking_carts,
    zones.zone_goods,
    invoices.export_invoices,
    review.double_submitted_orders,
    review.resubmitted_order_changes,
    prices.price_history,
    prices.price_requests_as_of,
    updates.merge_goods_updates,
    change_log.goods_change_log,
    average_cost.moving_average_cost,
    balances.dead_stock,
    balances.reorder_list,
    balances.sample_goods_for_count,
    counts.count_variance,
    deliveries.load_deliveries,
    fifo.fifo_cost_of_sales,
    fifo.backorder_waits,
    fifo.stock_aging,
    history.stock_history,
    history.stock_as_of,
    history.stockout_episodes,
    availability.stockouts_by_price,
    history.monthly_stock_sheet,
    history.stock_turnover,
    assortment.unbeaten_goods,
    ledger.stock_movements,
    refusals.gate_lines_on_stock,
    closing.close_year,
    bays.assign_bays,
    restocking.simulate_restocking,
    daily.daily_load,
    daily.utilisation,
    daily.physical_load,
    daily.daily_load_by_category,
    daily.load_restatement,
    peaks.overload_episodes,
    peaks.monthly_load_profile,
    peaks.peak_load_makeup,
    state.load_as_of,
    state.build_store_state,
    state.update_store,
    workload.daily_workload,
    workload.busiest_hour,
    affinity.goods_bought_together,
    affinity.frequent_baskets,
    affinity.approx_similar_goods,
    demand.demand_spikes,
    shifts.demand_shifts,
    demand.price_elasticity,
    estimates.approx_active_clients,
    estimates.approx_order_quantiles,
    estimates.approx_arrival_delays,
    retention.approx_buyer_overlap,
    standing_orders.top_client_goods,
    margins.gross_margin,
    revenue.revenue_rollup,
    revenue.abc_xyz_classes,
    anomalies.score_unusual_orders,
    client_models.segment_clients,
    client_models.predict_repeat_purchase,
    forecasts.forecast_demand,
    forecasts.forecast_load,
    recommendations.recommend_goods,
    volumes.estimate_unit_volume,
    client_stream.stream_add_clients,
    cross_dock.stream_cross_dock,
    load_streams.stream_store_state,
    load_streams.stream_workload,
    order_stream.stream_create_orders,
    sessions.stream_order_sessions,
    stock_streams.stream_stock_levels,
    stock_streams.stream_stockout_alerts,
    top_goods.stream_top_goods,
    repairs.stream_unrepaired_orders,
    shelves.stream_unfilled_shelves,
    lulls.stream_delivery_lulls,
]

JOBS = {job.__name__: job for job in _ALL_JOBS}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_tables(job: Job) -> bool:
    """Return whether the job writes tables to an output directory rather than only reporting."""
    return "output_dir" in inspect.signature(job).parameters
