"""Data quality audits exposed as named reports over a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from priceloom.quality import clean, feed, raw, reconciliation
from priceloom.rules import CleaningRules
from priceloom.sources.datasets import (
    read_categories,
    read_extract_files,
    read_listings,
    read_pages,
    read_raw,
)

# Widen the price buckets, and match "new" last so that "Newly refurbished" no longer maps to New.
PROPOSED_RULES = CleaningRules(
    mid_from=Decimal(25),
    high_from=Decimal(150),
    conditions=(("refurb", "Refurbished"), ("used", "Used"), ("new", "New")),
)


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected and fetched pages for each run."""
    return feed.page_coverage(
        read_pages(spark, data_dir), read_categories(spark, data_dir)
    )


def pull_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the item count, running total and new items for each page of each pull."""
    return feed.pull_progress(read_pages(spark, data_dir))


def request_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily search API quota usage and the days without requests."""
    return feed.request_usage(read_pages(spark, data_dir))


def shipping_option_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the first shipping option is unknown or not the cheapest."""
    return feed.shipping_option_audit(read_pages(spark, data_dir))


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item fields returned by the search API, with their first and last seen dates."""
    return feed.response_field_drift(read_pages(spark, data_dir))


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files that are malformed, empty or duplicates of an earlier file."""
    return feed.extract_file_audit(read_extract_files(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the eleven record fields per load date."""
    return raw.profile_fields(read_raw(spark, data_dir))


def standardize_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw condition is standardized, and flag those that match no rule."""
    return raw.profile_conditions(read_raw(spark, data_dir))


def rule_change_impact(
    spark: SparkSession, data_dir: str, rules: CleaningRules = PROPOSED_RULES
) -> DataFrame:
    """Count the clean rows that the proposed cleaning rules would relabel."""
    return raw.rule_change_impact(read_raw(spark, data_dir), rules)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price and category conflicts hidden by deduplicating on item and date."""
    return raw.duplicate_conflicts(read_raw(spark, data_dir))


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw load delay for each snapshot date."""
    return raw.late_loads(read_raw(spark, data_dir))


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currencies that are averaged together in each category."""
    return raw.currency_mix(read_raw(spark, data_dir))


def raw_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw rows to the clean table on item and snapshot date."""
    listings = read_listings(spark, data_dir)
    return reconciliation.match_with_clean(read_raw(spark, data_dir), listings)


def audit_missing_in_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw rows whose item and snapshot date are missing from the clean table."""
    listings = read_listings(spark, data_dir)
    return reconciliation.find_missing_in_clean(read_raw(spark, data_dir), listings)


def audit_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and clean counts per snapshot date, in both directions."""
    return reconciliation.reconcile_daily_counts(
        read_raw(spark, data_dir), read_listings(spark, data_dir)
    )


def raw_clean_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored values that would change if raw were reprocessed."""
    listings = read_listings(spark, data_dir)
    return reconciliation.find_value_differences(read_raw(spark, data_dir), listings)


def clean_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every violation of the current cleaning rules in the clean table."""
    return clean.find_rule_violations(
        read_listings(spark, data_dir), read_categories(spark, data_dir)
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a tracked category has no snapshot."""
    return clean.snapshot_gaps(
        read_listings(spark, data_dir), read_categories(spark, data_dir)
    )


def snapshot_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily row count with its trailing average to detect partial pulls."""
    return clean.snapshot_volumes(read_listings(spark, data_dir))
