"""Entry points for batch jobs that run on a folder of tables.

Each job writes to ``store``, by default a new one in the shared folder, and returns a result that is
read back from there. A store deduplicates calls, review Start events and awards by id, so the jobs
that apply them can be rerun on the same folder, under any name, and apply only new records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators.ordering import get_max_id
from tallyworks.plans import (
    awards,
    campaign_reviews,
    derived_tables,
    ledger,
    retail_marts,
    retail_offers,
    review_batches,
    school_export,
    school_reports,
)
from tallyworks.retail import history, outreach
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.settings import RetailSettings
from tallyworks.school import experience, points
from tallyworks.school.records import School
from tallyworks.school.settings import SchoolSettings
from tallyworks.sources.store import Store
from tallyworks.sources.tables import parquet_tables


def retail_refresh_marts(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = RetailSettings(),
    store: Store | None = None,
) -> DataFrame:
    """Rebuild the history, periods and groups marts, and return control totals per product group."""
    store = store or Store.for_run(spark, "retail-marts")
    retail_marts.refresh_marts(
        store, Retail.open(spark, folder), settings.analysis_day, settings.margin
    )
    return retail_marts.compute_control_totals(store)


def offer_send_list(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = RetailSettings(),
    store: Store | None = None,
) -> DataFrame:
    """Enrich each offer with the cardholder's name and valid contact details, and withhold undeliverable offers."""
    source = Store(spark, folder)
    store = store or Store.for_run(spark, "send-lists")
    holders = (source.read if source.tables() else parquet_tables(spark, folder))(
        "card_holders"
    )
    offers = outreach.build_campaign_offers(
        history.with_materialized_lines(Retail.open(spark, folder)), settings
    )
    return retail_offers.write_send_lists(store, offers, holders)


def offer_scenarios(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = RetailSettings(),
    store: Store | None = None,
) -> DataFrame:
    """Refresh the SQL functions' marts, and report which offers a trial campaign adds, drops or changes."""
    store = store or Store.for_run(spark, "offer-marts")
    campaign_reviews.refresh_offer_marts(
        store, Retail.open(spark, folder), settings.analysis_time, settings.margin
    )
    campaigns = settings.campaign, settings.trial_campaign
    return campaign_reviews.compare_campaigns(
        store, *campaigns, settings.recent_margin_days
    )


def offer_conflicts(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = RetailSettings(),
    store: Store | None = None,
) -> DataFrame:
    """Find conflicting discounts per customer and product group, and write the offer lists with only the largest."""
    retail = history.with_materialized_lines(Retail.open(spark, folder))
    store = store or Store.for_run(spark, "settled")
    return campaign_reviews.write_resolved_lists(
        store, retail, outreach.build_campaign_offers(retail, settings)
    )


def peer_export_csv(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Export the school's ten sources as CSV, and return the exported records."""
    store = store or Store.for_run(spark, "school-export")
    school_export.export_csv(spark, School.open(spark, folder), store.root)
    return school_export.union_source_records(
        school_export.read_export(spark, store.root)
    )


def peer_report_run(
    spark: SparkSession,
    folder: str,
    settings: SchoolSettings = SchoolSettings(),
    store: Store | None = None,
) -> DataFrame:
    """Publish the school's seventeen standard reports together, and return the row count of each."""
    store = store or Store.for_run(spark, "school-reports")
    return school_reports.run_reports(store, School.open(spark, folder), settings)


def record_p2p_reviews(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Record the peer-review calls, and report whether each opened a check, closed one or was rejected."""
    store, calls = _load_store_and_calls(spark, folder, store)
    review_batches.record_peer_reviews(store, calls)
    return review_batches.read_decisions(store, "p2p")


def record_auto_reviews(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Record the calls of both review stages, and report which check each automated test was matched to."""
    store, calls = _load_store_and_calls(spark, folder, store)
    review_batches.record_reviews(store, calls)
    return review_batches.read_decisions(store, "auto")


def review_batch_close(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Apply all calls with their points and awards, and report on the affected checks."""
    store, calls = _load_store_and_calls(spark, folder, store)
    return review_batches.close_review_batch(store, calls)


def apply_point_transfers(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Credit a point for every Start event in the review log, and return each pair's balance change."""
    school = School.open(spark, folder)
    store = store or Store.for_run(spark, "ledger")
    ledger.initialize_balances(store, school)
    ledger.apply_point_transfers(store, school.uncredited_reviews(), school.checks)
    return points.ledger_changes(
        points.opening_balances(school), store.read(ledger.BALANCES)
    )


def append_with_ids(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Insert a zero-point ledger row for every reviewing pair without one, and flag the new rows."""
    school = School.open(spark, folder)
    store = store or Store.for_run(spark, "ledger")
    ledger.insert_missing_pairs(store, school)
    is_new = col("link_id") > get_max_id(school.table("peer_links"), "link_id")
    return store.read(ledger.LEDGER).withColumn("is_new", is_new)


def validate_xp(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Accept each award that is within its task's maximum and for a successful check; reject the rest."""
    school = School.open(spark, folder)
    store = store or Store.for_run(spark, "awards")
    awards.submit_awards(store, school.source("xp"), experience.award_limits(school))
    return awards.read_validated_awards(store)


def derive_transferred_points(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the points ledger from the review log, and return the points of each pair."""
    store = store or Store.for_run(spark, "ledger")
    return derived_tables.rebuild_ledger(store, School.open(spark, folder)).drop(
        "link_id"
    )


def derive_recommendations(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the recommendations table: a peer recommends each reviewer who passed them in a peer review."""
    store = store or Store.for_run(spark, "recommendations")
    return derived_tables.rebuild_recommendations(store, School.open(spark, folder))


def derive_xp(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the awards table: every successful check earns its task's maximum XP."""
    return derived_tables.rebuild_awards(
        store or Store.for_run(spark, "awards"), School.open(spark, folder)
    )


def _load_store_and_calls(
    spark: SparkSession, folder: str, store: Store | None
) -> tuple[Store, DataFrame]:
    store = store or Store.for_run(spark, "reviews")
    review_batches.initialize_store(store, folder)
    return store, parquet_tables(spark, folder)("review_calls")
