"""Incrementally maintained tables.

Every `apply` takes a load id, such as the export's name, and is idempotent: reapplying a completed load is a no-op,
and reapplying an interrupted load completes it.
"""

from collections.abc import Container, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from lapsewatch.functions.rules import HORIZON, RISK_CUTOFF, is_probability
from lapsewatch.operators.activity import (
    count_step_sets,
    daily_step_sets,
    drop_null_users,
)
from lapsewatch.operators.calendar import calendar_from_days, list_observed_days
from lapsewatch.operators.exports import newest_versions
from lapsewatch.operators.features import churn_features, incremental_churn_features
from lapsewatch.sources.schemas import FEATURE_TABLE, TABLES
from lapsewatch.sources.scratch import materialize, scratch_scope
from lapsewatch.sources.sieve import split_by_candidate_keys
from lapsewatch.sources.tables import KeyedTable


class CurrentSubmissions:
    """The latest exported version of each submission. A regrade replaces the earlier version."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{TABLES['submissions']}, first_exported_at timestamp"
        self.table = KeyedTable(spark, path, schema, ["submission_id"])

    @scratch_scope()
    def apply(self, load_id: str, batch: DataFrame) -> None:
        """Upsert exported rows. Loads may overlap or arrive out of order; an older version never replaces a newer one.

        The lookup reads only ids and timestamps. The reply text, which dominates the table's size, is read only in the
        rare case that an earlier export of a stored submission arrives. New submissions are inserted directly.
        """
        if self.table.has(load_id):
            return
        if not self.table.load_ids():
            self.table.upsert(load_id, newest_versions(batch))
            return
        existing = self.table.read(batch.select("submission_id")).select(
            "submission_id",
            col("exported_at").alias("known_last"),
            col("first_exported_at").alias("known_first"),
        )
        existing = materialize(existing)
        candidates, inserts = map(
            newest_versions, split_by_candidate_keys(batch, existing, ["submission_id"])
        )
        is_newer = coalesce(col("exported_at") > col("known_last"), lit(True))
        changes = materialize(
            candidates.join(existing, "submission_id", "left")
            .where(is_newer | (col("first_exported_at") < col("known_first")))
            .withColumn("first_exported_at", least("first_exported_at", "known_first"))
        )
        earlier_exports = materialize(
            changes.where(~is_newer).select("submission_id", "first_exported_at")
        )
        stale_rows = self.table.read(earlier_exports.select("submission_id"), wide=True)
        backdated = stale_rows.drop("first_exported_at").join(
            earlier_exports, "submission_id"
        )
        newer_rows = changes.where(is_newer).select(self.table.columns)
        self.table.upsert(
            load_id,
            newer_rows.unionByName(backdated).unionByName(
                inserts.select(self.table.columns)
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read(wide=True)


class DailyStatsTable:
    """Daily counts updated from new and late-arriving activity. Daily step sets are stored to avoid double counting."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "user_id bigint, day date, n_submits bigint, steps array<bigint>, solved_steps array<bigint>, "
            "change_type string"
        )
        self.table = KeyedTable(spark, path, schema, ["user_id", "day"], by_day=True)

    @scratch_scope()
    def apply(self, load_id: str, activity: DataFrame) -> None:
        """Merge a load of cleaned activity by learner and day, reading only the affected day partitions."""
        if self.table.has(load_id):
            return
        updates = daily_step_sets(activity).withColumn("change_type", lit("inserted"))
        if self.table.load_ids():
            updates = materialize(updates)
            existing = self.table.read(
                updates.select("user_id", "day"), set(list_observed_days(updates))
            )
            updates = (
                updates.unionByName(existing)
                .groupBy("user_id", "day")
                .agg(
                    F.sum("n_submits").alias("n_submits"),
                    _merge_arrays("steps").alias("steps"),
                    _merge_arrays("solved_steps").alias("solved_steps"),
                    _change_type(count("*") > 1),
                )
            )
        self.table.upsert(load_id, updates)

    def counts(self, days: Container[date] | None = None) -> DataFrame:
        """Return the table in `daily_counts` format, including null users, optionally filtered to `days`."""
        return count_step_sets(self.table.read(days=days))

    def read(self) -> DataFrame:
        """Return the table in `daily_stats` format."""
        return drop_null_users(self.counts())

    def touched_by(self, load_id: str) -> DataFrame:
        """Return the `counts` rows written by a load, with their `change_type`."""
        return count_step_sets(self.table.written_by(load_id), ["change_type"])

    def changes(self, load_id: str) -> DataFrame:
        """Return the learner-days inserted or updated by a load, with their new counts."""
        return drop_null_users(self.touched_by(load_id))


class FeatureTable:
    """An incrementally maintained feature table that matches a full rebuild without rereading earlier exports."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{FEATURE_TABLE}, change_type string"
        self.daily = DailyStatsTable(spark, f"{path}/daily")
        self.table = KeyedTable(
            spark, f"{path}/features", schema, ["user_id", "day"], by_day=True
        )

    @scratch_scope()
    def apply(self, load_id: str, activity: DataFrame) -> None:
        """Merge a load of cleaned activity and recompute all affected features and labels."""
        for interrupted_load_id in self.daily.table.load_ids() - self.table.load_ids():
            self._follow(interrupted_load_id)
        if not self.table.has(load_id):
            self.daily.apply(load_id, activity)
            self._follow(load_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("change_type")

    def changes(self, load_id: str) -> DataFrame:
        """Return the rows inserted or updated by a load, with their new values."""
        return self.table.written_by(load_id)

    def _follow(self, load_id: str) -> None:
        """Recompute the feature rows that the latest load of daily counts may have affected.

        A new observed day affects all learners' rows starting 14 days earlier, because it extends their label
        horizons. Late-arriving activity also affects earlier rows, but only for the learners it belongs to.
        """
        if not self.table.load_ids():
            features = churn_features(materialize(self.daily.counts()))
            self.table.upsert(
                load_id, features.withColumn("change_type", lit("inserted"))
            )
            return
        load_days = self.daily.table.days(lambda applied_id: applied_id == load_id)
        existing_days = self.daily.table.days(lambda applied_id: applied_id != load_id)
        days = sorted(load_days | existing_days)
        first_new_day = min(load_days - existing_days, default=date.max)
        late_user_ids = (
            self.daily.touched_by(load_id)
            .where(col("day") < first_new_day)
            .select("user_id")
        )
        changes = self.table.read(days=())
        if first_new_day in load_days:
            changes = changes.unionByName(
                self._changes_from(first_new_day, days, late_user_ids, "left_anti")
            )
        if min(load_days, default=date.max) < first_new_day:
            changes = changes.unionByName(
                self._changes_from(min(load_days), days, late_user_ids, "left_semi")
            )
        self.table.upsert(load_id, changes)

    def _changes_from(
        self, changed_day: date, days: Sequence[date], user_ids: DataFrame, how: str
    ) -> DataFrame:
        """Return changed feature rows for `user_ids` (left_semi) or for all other learners (left_anti).

        Assumes their activity before `changed_day` is unchanged.
        """
        recompute_start = max(days.index(changed_day) - HORIZON, 0)
        frame_start = max(recompute_start - HORIZON + 1, 0)
        counts, prior, existing = (
            df.join(user_ids, "user_id", how)
            for df in (
                self.daily.counts(set(days[frame_start:])),
                self.table.read(days=days[:frame_start][-1:]),
                self.table.read(days=set(days[recompute_start:])),
            )
        )
        features = incremental_churn_features(
            counts, prior, calendar_from_days(self.table.spark, days), recompute_start
        )
        return get_changed_rows(features, existing, self.table.key)


class LatestRisk:
    """The current and previous churn score per account and model."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id bigint, model_name string, scores array<struct<checkpoint_day: date, pred_proba: double>>"
        self.table = KeyedTable(spark, path, schema, ["user_id", "model_name"])

    def apply(self, load_id: str, batch: DataFrame) -> None:
        """Merge a batch of scores, ignoring invalid probabilities. Batches may arrive out of order.

        A batch covers nearly every account, so a full overwrite is cheaper than looking up the changed rows.
        """
        key = self.table.key
        existing = self.table.read().select(*key, inline("scores"))
        all_scores = existing.unionByName(
            batch.where(is_probability(col("pred_proba"))).select(existing.columns)
        )
        latest_first = sort_array(
            collect_set(struct("checkpoint_day", "pred_proba")), asc=False
        )
        self.table.replace(
            load_id,
            all_scores.groupBy(key).agg(F.slice(latest_first, 1, 2).alias("scores")),
        )

    def read(self) -> DataFrame:
        """Return the scores, flagging `newly_at_risk` where only the current score exceeds `RISK_CUTOFF`."""
        current = get("scores", 0)
        previous = get("scores", 1)
        was_at_risk = coalesce(previous["pred_proba"] > RISK_CUTOFF, lit(False))
        return self.table.read().select(
            *self.table.key,
            current["checkpoint_day"].alias("checkpoint_day"),
            current["pred_proba"].alias("pred_proba"),
            previous["checkpoint_day"].alias("previous_day"),
            previous["pred_proba"].alias("previous_proba"),
            ((current["pred_proba"] > RISK_CUTOFF) & ~was_at_risk).alias(
                "newly_at_risk"
            ),
        )


def get_changed_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `source` rows that are missing or different in `target`, with their `change_type`."""
    values = struct([name for name in source.columns if name not in key])
    old_values = col("before")
    return (
        source.join(target.select(*key, values.alias("before")), list(key), "left")
        .where(~values.eqNullSafe(old_values))
        .select(*source.columns, _change_type(old_values.isNotNull()))
    )


def _merge_arrays(column: str) -> Column:
    """Aggregate a key's existing and incoming arrays into one deduplicated array."""
    return array_distinct(flatten(collect_list(column)))


def _change_type(is_update: Column) -> Column:
    return when(is_update, "updated").otherwise("inserted").alias("change_type")
