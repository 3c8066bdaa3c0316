"""Registry of all jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripstats.plans import (
    age_study,
    bootstraps,
    demographics,
    durations,
    history,
    imports,
    inferred_ingest,
    ingest,
    quality,
    refresh,
    report,
    riders,
    route_study,
    slow_trips,
    speed_study,
    speeds,
    station_names,
    stations,
    usage,
)
from tripstats.streaming import jobs as streams

_ALL_JOBS = (
    report.full_report_run,
    refresh.report_refresh_run,
    route_study.route_study_run,
    speed_study.speed_study_run,
    age_study.age_study_run,
    imports.import_files,
    ingest.trip_csv_ingest,
    ingest.trip_csv_problems,
    ingest.trip_csv_line_counts,
    ingest.signup_files_ingest,
    ingest.csv_column_types,
    inferred_ingest.csv_inferred_ingest,
    ingest.holiday_calendar_ingest,
    ingest.route_distance_ingest,
    history.clean_trips,
    history.trip_delivery_merge,
    history.station_fix_backfill,
    quality.trip_log_preview,
    quality.missing_value_profile,
    quality.missing_patterns_around_repair,
    quality.missing_at_random_tests,
    quality.unidentified_station_names,
    quality.trip_summary_numbers,
    quality.trip_summary_times,
    quality.trip_summary_texts,
    quality.trip_summary_levels,
    quality.column_summary,
    quality.approx_trip_quartiles,
    quality.trip_consistency_audit,
    usage.daily_trip_counts,
    usage.monthly_trip_counts,
    usage.non_holiday_trips,
    usage.weekday_usage_intervals,
    usage.weekday_usage_intervals_no_holidays,
    usage.weekday_rider_intervals,
    usage.weekday_interval_overlap,
    usage.holiday_effect_by_weekday,
    durations.duration_histogram,
    durations.weekday_duration_boxplot,
    durations.trip_sample,
    durations.duration_outliers,
    durations.outlier_histogram,
    durations.duration_density_by_gender,
    durations.duration_histogram_by_gender,
    durations.route_duration_deciles,
    durations.route_outlier_rates,
    durations.iterated_outlier_fences,
    durations.approx_station_fences,
    riders.rider_age_pyramid,
    riders.monthly_signups,
    riders.unregistered_rider_audit,
    riders.conflicting_rider_ages,
    riders.usage_per_registered_rider,
    riders.rider_table_upsert,
    speeds.trip_speeds,
    speeds.rider_mean_speed,
    speeds.speed_by_gender_and_age,
    speeds.speed_density_by_gender,
    speeds.pending_route_requests,
    speeds.resolve_route_distances,
    slow_trips.route_slow_share_test,
    slow_trips.route_slow_share_two_sided,
    slow_trips.route_slow_share_discoveries,
    slow_trips.route_power_curve,
    slow_trips.slow_trip_model,
    stations.station_directory,
    station_names.station_name_reconciliation,
    stations.station_top_destinations,
    stations.station_daily_usage,
    stations.station_weekday_intervals,
    stations.station_before_after_test,
    stations.area_opening_effect,
    stations.station_share_before_after,
    stations.station_usage_model,
    stations.approx_station_riders,
    demographics.gender_duration_test,
    demographics.route_gender_duration_tests,
    demographics.trips_with_age_band,
    demographics.age_band_anova,
    demographics.age_band_tukey,
    demographics.station_age_anova,
    demographics.station_weekday_duration_tukey,
    demographics.duration_linear_model,
    bootstraps.route_age_correlation,
    bootstraps.route_bootstrap_interval,
    bootstraps.route_bootstrap_replicates,
    bootstraps.route_bootstrap_histogram,
    bootstraps.route_bootstrap_density,
    bootstraps.network_bootstrap_interval,
    bootstraps.bootstrap_custom_statistic,
    bootstraps.gender_speed_bootstrap,
    streams.stream_clean_trips,
    streams.stream_daily_trip_counts,
    streams.stream_missing_monitor,
    streams.stream_route_slow_share,
    streams.stream_rider_speed,
    streams.stream_unregistered_riders,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
