"""Registry of the jobs available from the CLI, keyed by function name."""

from logwarden.plans import (
    address_model,
    anomalies,
    attacks,
    compaction,
    estimates,
    flags,
    forecast,
    hot_pages,
    ingest,
    late_data,
    login_fails,
    rule_alerts,
    rule_log,
    rule_tuning,
    traffic,
    visits,
)
from logwarden.streaming import hot_pages as live_pages
from logwarden.streaming import loads, publishing
from logwarden.streaming import login_fails as live_logins
from logwarden.streaming import rules as live_rules

STREAMING_JOBS = (
    live_pages.hot_pages_job,
    live_pages.hot_pages_watermarked,
    live_pages.hot_url_store_upsert,
    live_pages.page_minute_counts_stream,
    live_pages.approx_hot_pages_stream,
    live_logins.login_fail_job,
    live_logins.fails_then_success_stream,
    live_logins.open_fail_runs_stream,
    live_logins.flagged_requests_stream,
    live_rules.dynamic_rule_job,
    live_rules.rule_fanout_stream,
    live_rules.rule_table_upsert,
    publishing.store_publish_job,
    loads.request_log_load,
    loads.login_log_load,
    loads.login_dedup_stream,
)

BATCH_JOBS = (
    ingest.rejected_requests,
    ingest.login_log_strict_check,
    ingest.request_format_audit,
    ingest.request_files_load,
    compaction.request_table_compaction,
    hot_pages.hot_pages_backfill,
    hot_pages.sliding_page_counts,
    hot_pages.hot_pages_last_hour,
    hot_pages.top_pages_by_visitors,
    hot_pages.hot_page_streaks,
    hot_pages.rising_pages,
    traffic.page_traffic_rollup,
    traffic.address_request_peaks,
    traffic.page_traffic_spikes,
    traffic.request_sequences,
    traffic.page_importance,
    visits.visit_sessions,
    login_fails.login_fail_backfill,
    login_fails.fail_sequences_arrival_order,
    login_fails.fail_sequences_by_address,
    login_fails.fail_runs,
    login_fails.detector_comparison,
    login_fails.login_fail_share,
    flags.fail_flag_store_upsert,
    flags.store_expiry_sweep,
    flags.fail_alerts_with_cooldown,
    flags.flag_periods,
    flags.active_flags,
    flags.logins_while_flagged,
    rule_log.rule_log_validate,
    rule_log.active_rules,
    rule_log.rule_versions,
    rule_log.rule_fanout,
    rule_log.rule_version_load,
    rule_log.rule_key_field_profile,
    rule_alerts.dynamic_rule_backfill,
    rule_alerts.dynamic_rule_arrival_replay,
    rule_alerts.rule_alerts_per_run,
    rule_alerts.rule_backtest_alerts,
    rule_alerts.rule_rolling_fail_peaks,
    rule_tuning.rule_threshold_sweep,
    rule_tuning.rule_redundancy,
    rule_tuning.rule_tuning,
    late_data.page_counts_with_lateness,
    late_data.late_count_updates,
    late_data.hot_pages_arrival_replay,
    late_data.late_logins,
    late_data.disorder_bound_sweep,
    late_data.late_ranking_drift,
    late_data.late_warning_corrections,
    attacks.takeover_activity,
    attacks.spread_attack_windows,
    attacks.attack_groups,
    attacks.attack_address_hops,
    estimates.approx_page_visitors,
    estimates.approx_accounts_per_address,
    estimates.approx_delay_quantiles,
    address_model.attack_address_model,
    address_model.attack_address_scores,
    anomalies.login_anomaly_scores,
    forecast.page_traffic_forecast,
)

JOBS = {job.__name__: job for job in (*STREAMING_JOBS, *BATCH_JOBS)}
