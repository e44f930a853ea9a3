"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables (`<folder>/<table>.parquet`) and returns the result DataFrame.

Reports run with the standard parameters in `STANDARD_RUN`: the window opens on
1 January 2022, the run date is 1 July 2023 and days are local to New York.
Library functions in `donorlens.plans` take any parameters.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from donorlens.functions.columns import ReportWindow
from donorlens.operators import relations as R
from donorlens.plans import (approx, blocks, daily, expected, finance, giving, identity, members, models, privacy, quality,
                             records, scheduled, subscriptions)
from donorlens.sources import store
from donorlens.streaming import streams
from donorlens.sources.tables import load_tables

STANDARD_RUN = ReportWindow(start=dt.date(2022, 1, 1), as_of=dt.date(2023, 7, 1), tz="America/New_York")


def valid_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.valid_charges(load_tables(spark, tables_dir))


def member_global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_global_stats(load_tables(spark, tables_dir), STANDARD_RUN.tz)


def member_recurring_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_recurring_stats(load_tables(spark, tables_dir), STANDARD_RUN.tz)


def member_one_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_one_time_stats(load_tables(spark, tables_dir), STANDARD_RUN.tz)


def member_subscription_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_subscription_stats(load_tables(spark, tables_dir))


def _stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish `df` as the new version of stored table `name` and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(store.publish(df, store.shared_root(spark), name, partition_by=partition_by))


def member_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the sorted overview as a stored table and returns it in identity order."""
    t = load_tables(spark, tables_dir)
    stored = _stored(members.member_overview(t, STANDARD_RUN.tz), "member_overview")
    return members.in_identity_order(stored, members.member_subscription_stats(t))


def member_overview_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_overview_legacy(load_tables(spark, tables_dir), STANDARD_RUN.tz)


def overview_legacy_vs_revised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.overview_legacy_vs_revised(load_tables(spark, tables_dir), STANDARD_RUN.tz)


def _standard(part):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return part(load_tables(spark, tables_dir), STANDARD_RUN)

    job.__name__ = part.__name__
    job.__doc__ = part.__doc__
    return job


daily_new_recurring = _standard(daily.daily_new_recurring)
daily_recurring_collected = _standard(daily.daily_recurring_collected)
daily_active_subscribers = _standard(daily.daily_active_subscribers)
daily_new_one_time = _standard(daily.daily_new_one_time)
daily_renewed_one_time = _standard(daily.daily_renewed_one_time)
daily_total_one_time = _standard(daily.daily_total_one_time)
daily_recurring_churn = _standard(daily.daily_recurring_churn)


def daily_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the long daily report as a stored table and returns it."""
    report = daily.daily_breakdown(load_tables(spark, tables_dir), STANDARD_RUN)
    return _stored(report, "daily_breakdown")


daily_breakdown_wide = _standard(daily.daily_breakdown_wide)
monthly_breakdown = _standard(daily.monthly_breakdown)
same_day_signup_matches = _standard(daily.same_day_signup_matches)


def rolling_7day_one_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.rolling_7day_one_time(spark, load_tables(spark, tables_dir), STANDARD_RUN)


def existing_donor_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.existing_donor_cohort(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz)


def _table_job(plan, stored_as: str | None = None):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        result = plan(load_tables(spark, tables_dir))
        return _stored(result, stored_as) if stored_as else result

    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


dedup_charges = _table_job(quality.dedup_charges, "dedup_charges")
orphan_charges = _table_job(quality.orphan_charges, "orphan_charges")
email_quality_issues = _table_job(quality.email_quality_issues)
email_identity_conflicts = _table_job(quality.email_identity_conflicts)
shared_provider_ids = _table_job(quality.shared_provider_ids)
cancellation_latest = _table_job(quality.cancellation_latest, "cancellation_latest")
unknown_subscription_cancellations = _table_job(quality.unknown_subscription_cancellations,
                                                "unknown_subscription_cancellations")
stale_subscription_status = _table_job(quality.stale_subscription_status)
refund_flag_mismatches = _table_job(quality.refund_flag_mismatches)
validate_source_tables = _table_job(quality.validate_source_tables, "source_table_violations")
top_donors = _table_job(giving.top_donors)
member_value_deciles = _table_job(giving.member_value_deciles)
gift_amount_distribution = _table_job(giving.gift_amount_distribution)
member_gift_intervals = _table_job(giving.member_gift_intervals)
donor_reactivation = _table_job(giving.donor_reactivation)
member_running_total = _table_job(giving.member_running_total)
recurring_amount_changes = _table_job(giving.recurring_amount_changes)
subscription_tenure = _table_job(subscriptions.subscription_tenure)
churn_after_failed_payment = _table_job(subscriptions.churn_after_failed_payment)
subscription_status_summary = _table_job(subscriptions.subscription_status_summary)
one_time_to_recurring_conversions = _table_job(subscriptions.one_time_to_recurring_conversions)


def _tz_job(plan):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(load_tables(spark, tables_dir), STANDARD_RUN.tz)

    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


monthly_giving_summary = _tz_job(giving.monthly_giving_summary)
donor_cohort_retention = _tz_job(giving.donor_cohort_retention)
gifts_by_hour_of_week = _tz_job(giving.gifts_by_hour_of_week)
year_end_campaign = _tz_job(giving.year_end_campaign)
failed_charge_rate_daily = _standard(giving.failed_charge_rate_daily)
refunds_daily = _standard(giving.refunds_daily)


report_reconciliation = _standard(finance.report_reconciliation)


def annual_donation_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the receipts of all ended years as a stored table and returns them."""
    return _stored(finance.annual_donation_receipts(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz),
                   "annual_donation_receipts")


def pseudonymised_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes a copy of all tables without personal details, and returns its customers.

    The secret comes from the setting spark.donorlens.secret; without it, each copy gets one of its own.
    """
    secret = spark.conf.get("spark.donorlens.secret", None) or secrets.token_hex(32)
    target = f"{store.shared_root(spark)}/pseudonymised/{uuid.uuid4().hex}"
    return privacy.pseudonymised_tables(load_tables(spark, tables_dir), target, secret)


def member_master_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the customer table with one name and gender per email and returns it."""
    return _stored(records.member_master_records(load_tables(spark, tables_dir)), "dim_customer_one_name_per_email")


def missing_email_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the customer table with recovered emails filled in and returns what was found."""
    t = load_tables(spark, tables_dir)
    recovered = store.kept(records.missing_email_recovery(t))
    _stored(records.with_recovered_emails(t, recovered), "dim_customer_recovered_emails")
    return recovered


def recurring_charge_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each subscription's payments as a stored table and returns the links they come from."""
    t = load_tables(spark, tables_dir)
    links = store.kept(subscriptions.recurring_charge_links(t))
    _stored(subscriptions.subscription_payments(t, links), "subscription_payments")
    return links


def recurring_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.recurring_revenue_movements(spark, load_tables(spark, tables_dir), STANDARD_RUN)


def subscription_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.subscription_lifetime_value(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz)


def expected_yearly_giving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expected.expected_yearly_giving(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz)


def daily_report_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the alerts as a stored table and returns them."""
    return _stored(daily.daily_report_alerts(spark, load_tables(spark, tables_dir), STANDARD_RUN), "daily_report_alerts")


def member_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return giving.member_rfm_scores(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz)


def lapsed_recurring_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.lapsed_recurring_donors(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz)


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.snapshot_gaps(spark, load_tables(spark, tables_dir), STANDARD_RUN)


def active_subscribers_recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.active_subscribers_recomputed(spark, load_tables(spark, tables_dir), STANDARD_RUN)


def monthly_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.monthly_churn_rate(spark, load_tables(spark, tables_dir), STANDARD_RUN)


def member_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.member_identity_resolution(load_tables(spark, tables_dir))


def person_giving_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.person_giving_summary(load_tables(spark, tables_dir), STANDARD_RUN.tz)


def approx_daily_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_donors(load_tables(spark, tables_dir), STANDARD_RUN)


def approx_monthly_gift_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_gift_quantiles(load_tables(spark, tables_dir), STANDARD_RUN.tz)


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_customers(load_tables(spark, tables_dir))


# Streams read the fact table's file in the tables folder; the window has no end.
STREAM_WINDOW = ReportWindow(start=STANDARD_RUN.start, as_of=None, tz=STANDARD_RUN.tz)


def stream_charge_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_charge_dedup(spark, streams.StreamSource.table_file(tables_dir, "fact_charge"))


def stream_recurring_collected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_recurring_collected(
        spark, streams.StreamSource.table_file(tables_dir, "fact_charge"), load_tables(spark, tables_dir), STREAM_WINDOW
    )


def stream_total_one_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_total_one_time(
        spark, streams.StreamSource.table_file(tables_dir, "fact_charge"), load_tables(spark, tables_dir), STREAM_WINDOW
    )


def stream_recurring_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_recurring_churn(
        spark, streams.StreamSource.table_file(tables_dir, "cancelled_subscription"), STREAM_WINDOW
    )


def stream_active_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_active_subscribers(
        spark, streams.StreamSource.table_file(tables_dir, "fact_history_subscription"), STREAM_WINDOW
    )


def stream_member_global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_member_global_stats(
        spark, streams.StreamSource.table_file(tables_dir, "fact_charge"), load_tables(spark, tables_dir),
        STANDARD_RUN.tz,
    )


def nightly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly run for the standard run date, writing under the shared folder."""
    return scheduled.nightly_reports(spark, tables_dir, store.shared_root(spark) + "/reports",
                                     as_of=STANDARD_RUN.as_of, start=STANDARD_RUN.start, tz=STANDARD_RUN.tz)


def daily_breakdown_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three consecutive daily runs ending on the standard run date."""
    last = STANDARD_RUN.as_of
    dates = [last - dt.timedelta(days=2), last - dt.timedelta(days=1), last]
    return scheduled.daily_breakdown_refresh(spark, tables_dir, store.shared_root(spark) + "/refresh", dates,
                                             start=STANDARD_RUN.start, tz=STANDARD_RUN.tz)


def donor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.donor_segments(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz)


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(load_tables(spark, tables_dir), STANDARD_RUN)


def donor_segments_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every member's moves between segments as a stored table and returns their number per month."""
    moves = _stored(models.segment_moves(load_tables(spark, tables_dir), STANDARD_RUN), "donor_segment_moves")
    return models.donor_segments_stability(moves)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the mean errors per metric and horizon as a stored table and returns all errors."""
    errors = store.kept(models.forecast_backtest(load_tables(spark, tables_dir), STANDARD_RUN))
    _stored(models.mean_forecast_errors(errors), "forecast_errors")
    return errors


def subscription_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.subscription_churn_model(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz)


def recurring_conversion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.recurring_conversion_propensity(load_tables(spark, tables_dir), STANDARD_RUN.as_of, STANDARD_RUN.tz)


# Building blocks of the reports, one small query each over whole tables.
scan_tables = _standard(blocks.scan_tables)
project_rename = _standard(blocks.project_rename)
project_metric_label = _standard(blocks.project_metric_label)
filter_successful_charges = _standard(blocks.filter_successful_charges)
filter_valid_email = _standard(blocks.filter_valid_email)
filter_contribution_type = _standard(blocks.filter_contribution_type)
filter_description_like = _standard(blocks.filter_description_like)
filter_report_window = _standard(blocks.filter_report_window)
case_subscription_type = _standard(blocks.case_subscription_type)
shared_base_relation = _standard(blocks.shared_base_relation)
join_star = _standard(blocks.join_star)
join_same_day = _standard(blocks.join_same_day)
join_left_enrich = _standard(blocks.join_left_enrich)
join_semi_existing_donors = _standard(blocks.join_semi_existing_donors)
join_anti_new_donors = _standard(blocks.join_anti_new_donors)
distinct_gifts = _standard(blocks.distinct_gifts)
agg_count = _standard(blocks.agg_count)
agg_sum = _standard(blocks.agg_sum)
agg_avg = _standard(blocks.agg_avg)
agg_first_last = _standard(blocks.agg_first_last)
agg_count_distinct = _standard(blocks.agg_count_distinct)
agg_status_list = _standard(blocks.agg_status_list)
agg_two_level_daily = _standard(blocks.agg_two_level_daily)
agg_pick_per_group = _standard(blocks.agg_pick_per_group)
sort_members = _standard(blocks.sort_members)
union_metrics = _standard(blocks.union_metrics)
fn_lower_email = _standard(blocks.fn_lower_email)
fn_trim_email = _standard(blocks.fn_trim_email)
fn_utc_day = _standard(blocks.fn_utc_day)
fn_local_time = _standard(blocks.fn_local_time)
fn_format_day = _standard(blocks.fn_format_day)
fn_year_start = _standard(blocks.fn_year_start)
fn_as_of_date = _standard(blocks.fn_as_of_date)
fn_round_money = _standard(blocks.fn_round_money)
fn_weighted_amount = _standard(blocks.fn_weighted_amount)
fn_date_bound = _standard(blocks.fn_date_bound)
