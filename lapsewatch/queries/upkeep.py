"""Data quality checks on the exports and incremental maintenance of the tables derived from them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators import exports, sketches
from lapsewatch.operators.calendar import list_observed_days
from lapsewatch.plans import erasure, ingest, refresh
from lapsewatch.plans.export_loads import apply_new_exports
from lapsewatch.queries.programme import Programme
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.schemas import FEATURE_TABLE, TABLES
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import SnapshotTable


def audit_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all exported rows by export day and validation verdict, and quarantine the invalid ones."""
    programme = Programme(spark, data_dir)
    submissions, steps, admins = map(
        programme.table, ("submissions", "course_structure", "course_admins")
    )
    quarantine_path = programme.new_path("quarantine")
    return ingest.audit_submissions(
        submissions, steps, programme.first_course_day, admins, quarantine_path
    )


def export_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of each day's submissions, which indicates when its features are reliable."""
    programme = Programme(spark, data_dir)
    return exports.export_lateness(
        programme.table("submissions"), programme.first_course_day
    )


def regrade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each step's submissions are re-exported with a different grade."""
    return exports.regrade_report(Programme(spark, data_dir).table("submissions"))


def approx_heavy_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or scripted accounts with an outsized share of a week's submissions."""
    programme = Programme(spark, data_dir)
    return sketches.heavy_submitters(
        programme.table("submissions"), programme.first_course_day
    )


def merge_submission_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all new exports into the stored table and return the latest version of each submission."""
    programme = Programme(spark, data_dir)
    current = refresh.CurrentSubmissions(spark, programme.state_path("submissions"))
    applied_ids = current.table.load_ids()
    apply_new_exports(
        programme.table("submissions"),
        programme.second_load_from,
        applied_ids,
        current.apply,
    )
    return current.read()


def refresh_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily counts and return the rows inserted or updated by the latest load."""
    programme = Programme(spark, data_dir)
    stats = refresh.DailyStatsTable(spark, programme.state_path("daily_stats"))
    return stats.changes(
        _apply_new_activity(programme, stats.table.load_ids(), stats.apply)
    )


def refresh_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored features and return the rows inserted or updated by the latest load."""
    programme = Programme(spark, data_dir)
    features = refresh.FeatureTable(spark, programme.state_path("churn_features"))
    return features.changes(
        _apply_new_activity(programme, features.daily.table.load_ids(), features.apply)
    )


def upsert_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scores one scoring day at a time and return each account's current and previous score."""
    programme = Programme(spark, data_dir)
    past_scores = programme.table("past_scores")
    risk = refresh.LatestRisk(spark, programme.state_path("latest_risk"))
    for day in list_observed_days(
        past_scores.select(col("checkpoint_day").alias("day"))
    ):
        risk.apply(day.isoformat(), past_scores.where(col("checkpoint_day") == day))
    return risk.read()


def erase_unenrolled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase unenrolled accounts from stored submissions, features, scores and outreach; return per-table counts."""
    programme = Programme(spark, data_dir)
    tables = _get_personal_data_tables(programme)
    enrolled = programme.table("gradebook")
    admins = programme.table("course_admins")
    accounts = materialize(
        erasure.find_unenrolled_accounts(
            (table.read() for table in tables.values()), enrolled, admins
        )
    )
    results = [
        (
            name,
            *erasure.erase_accounts(
                table,
                accounts,
                erasure.PERSONAL_LOG_COLUMNS if name == "submissions" else (),
            ),
        )
        for name, table in tables.items()
    ]
    return create_local_df(
        spark, results, f"table_name string, {erasure.ERASURE_SCHEMA}"
    )


def _get_personal_data_tables(programme: Programme) -> dict[str, SnapshotTable]:
    """Return the stored tables containing account IDs, initialising missing ones from the data directory."""
    schemas = {
        name: TABLES[name] for name in ("submissions", "past_scores", "outreach")
    }
    tables = {}
    for name, schema in (schemas | {"churn_features": FEATURE_TABLE}).items():
        tables[name] = table = SnapshotTable(
            programme.spark, programme.state_path(f"personal/{name}"), schema
        )
        if not table.exists():
            table.replace(
                programme.table(name) if name in schemas else programme.features()
            )
    return tables


def _apply_new_activity(
    programme: Programme, applied_ids: set[str], apply: Callable[[str, DataFrame], None]
) -> str:
    return apply_new_exports(
        programme.table("submissions"),
        programme.second_load_from,
        applied_ids,
        lambda load_id, batch: apply(load_id, programme.activity(submissions=batch)),
    )
