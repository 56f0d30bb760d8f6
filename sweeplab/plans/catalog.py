"""Catalogue of the jobs over stored sweep tables, by name, for the command line."""

from __future__ import annotations

from sweeplab.plans import (comparison_jobs, evidence_jobs, files_jobs, grid_jobs, planning_jobs, quality_jobs,
                            runlog_jobs, sketch_jobs, stats_jobs, workload_jobs)
from sweeplab.streaming import jobs as streaming_jobs
from sweeplab.streaming import live_runs, stalls

JOBS = {
    "sweep_key_count_benchmark": workload_jobs.sweep_key_count_benchmark,
    "range_source": workload_jobs.range_source,
    "sliced_range": workload_jobs.sliced_range,
    "scale_column": workload_jobs.scale_column,
    "redistribute": workload_jobs.redistribute,
    "group_count": workload_jobs.group_count,
    "with_shuffle_width": workload_jobs.with_shuffle_width,
    "collect_key_counts": workload_jobs.collect_key_counts,
    "generated_key_count": workload_jobs.generated_key_count,
    "key_count_frequency": workload_jobs.key_count_frequency,
    "hot_workload_keys": workload_jobs.hot_workload_keys,
    "approx_distinct_keys": workload_jobs.approx_distinct_keys,
    "approx_heavy_keys": workload_jobs.approx_heavy_keys,
    "literal_preview": workload_jobs.literal_preview,
    "axis_values": grid_jobs.axis_values,
    "full_grid": grid_jobs.full_grid,
    "tied_grid": grid_jobs.tied_grid,
    "repeat_trials": grid_jobs.repeat_trials,
    "concat_sweeps": grid_jobs.concat_sweeps,
    "trial_plan": grid_jobs.trial_plan,
    "literal_axes_grid": grid_jobs.literal_axes_grid,
    "sweep_order": grid_jobs.sweep_order,
    "planned_trial_counts": grid_jobs.planned_trial_counts,
    "empty_grid_experiments": grid_jobs.empty_grid_experiments,
    "grid_coverage": grid_jobs.grid_coverage,
    "resume_pending_trials": grid_jobs.resume_pending_trials,
    "interrupted_experiments": grid_jobs.interrupted_experiments,
    "covering_grid": planning_jobs.covering_grid,
    "adaptive_trials": planning_jobs.adaptive_trials,
    "pending_trial_split": planning_jobs.pending_trial_split,
    "elapsed_time": runlog_jobs.elapsed_time,
    "resource_deltas": runlog_jobs.resource_deltas,
    "config_means": runlog_jobs.config_means,
    "compare_schedulers": runlog_jobs.compare_schedulers,
    "report_lines": runlog_jobs.report_lines,
    "stamp_names": runlog_jobs.stamp_names,
    "preview_run_log": runlog_jobs.preview_run_log,
    "memory_growth_summary": runlog_jobs.memory_growth_summary,
    "cpu_delta_histogram": runlog_jobs.cpu_delta_histogram,
    "one_sided_settings": runlog_jobs.one_sided_settings,
    "shared_configs": runlog_jobs.shared_configs,
    "setting_rollup": runlog_jobs.setting_rollup,
    "arch_scheduler_means": runlog_jobs.arch_scheduler_means,
    "throughput_per_config": runlog_jobs.throughput_per_config,
    "best_config_per_experiment": runlog_jobs.best_config_per_experiment,
    "top_configs_per_arch": runlog_jobs.top_configs_per_arch,
    "fair_wins_by_experiment": runlog_jobs.fair_wins_by_experiment,
    "pareto_configs": runlog_jobs.pareto_configs,
    "host_regressions": runlog_jobs.host_regressions,
    "first_run_penalty": runlog_jobs.first_run_penalty,
    "iteration_drift": runlog_jobs.iteration_drift,
    "soak_daily_trend": runlog_jobs.soak_daily_trend,
    "host_daily_activity": runlog_jobs.host_daily_activity,
    "experiment_overview": runlog_jobs.experiment_overview,
    "partition_scaling": runlog_jobs.partition_scaling,
    "config_stability": runlog_jobs.config_stability,
    "sweep_duration_estimate": runlog_jobs.sweep_duration_estimate,
    "crash_rate_by_setting": runlog_jobs.crash_rate_by_setting,
    "time_cpu_correlation": runlog_jobs.time_cpu_correlation,
    "driver_memory_effect": runlog_jobs.driver_memory_effect,
    "scheduler_order_effect": comparison_jobs.scheduler_order_effect,
    "host_arch_normalised_means": comparison_jobs.host_arch_normalised_means,
    "contended_runs": evidence_jobs.contended_runs,
    "settings_advice_backtest": evidence_jobs.settings_advice_backtest,
    "dedup_readings": quality_jobs.dedup_readings,
    "duplicate_deliveries": quality_jobs.duplicate_deliveries,
    "invalid_readings": quality_jobs.invalid_readings,
    "late_readings": quality_jobs.late_readings,
    "orphan_corrections": quality_jobs.orphan_corrections,
    "correction_conflicts": quality_jobs.correction_conflicts,
    "experiment_data_quality": quality_jobs.experiment_data_quality,
    "corrections_merge": quality_jobs.corrections_merge,
    "resumed_reruns": quality_jobs.resumed_reruns,
    "sweep_sessions": quality_jobs.sweep_sessions,
    "write_run_log": files_jobs.write_run_log,
    "write_summary": files_jobs.write_summary,
    "run_log_export": files_jobs.run_log_export,
    "experiment_summary_export": files_jobs.experiment_summary_export,
    "restated_summaries": files_jobs.restated_summaries,
    "result_file_ingest": files_jobs.result_file_ingest,
    "result_file_quarantine": files_jobs.result_file_quarantine,
    "summary_file_ingest": files_jobs.summary_file_ingest,
    "combined_experiment_means": files_jobs.combined_experiment_means,
    "stream_run_log": streaming_jobs.stream_run_log,
    "stream_config_means": streaming_jobs.stream_config_means,
    "stream_hourly_runs": streaming_jobs.stream_hourly_runs,
    "stream_soak_slow_runs": streaming_jobs.stream_soak_slow_runs,
    "stream_corrections_merge": streaming_jobs.stream_corrections_merge,
    "stream_result_file_ingest": streaming_jobs.stream_result_file_ingest,
    "stream_arrival_lag": streaming_jobs.stream_arrival_lag,
    "live_run_store": live_runs.live_run_store,
    "stalled_sweeps": stalls.stalled_sweeps,
    "config_time_stats": stats_jobs.config_time_stats,
    "approx_time_quantiles": stats_jobs.approx_time_quantiles,
    "stored_time_sketches": sketch_jobs.stored_time_sketches,
    "sigma_clipped_means": stats_jobs.sigma_clipped_means,
    "run_time_outliers": stats_jobs.run_time_outliers,
    "scheduler_significance": stats_jobs.scheduler_significance,
    "sample_runs_per_config": stats_jobs.sample_runs_per_config,
    "time_model_fit": stats_jobs.time_model_fit,
    "predicted_missing_trials": stats_jobs.predicted_missing_trials,
    "next_config_suggestion": stats_jobs.next_config_suggestion,
    "bootstrap_mean_ci": stats_jobs.bootstrap_mean_ci,
    "soak_change_points": stats_jobs.soak_change_points,
    "config_clusters": stats_jobs.config_clusters,
    "setting_variance_shares": stats_jobs.setting_variance_shares,
}
