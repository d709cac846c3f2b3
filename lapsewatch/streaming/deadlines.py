"""Streaming jobs driven by a 14-day deadline: inactivity alerts and the outcomes of issued scores.

State holds one row per account with its active days, so the array is bounded by the number of calendar days. After
each micro-batch, the jobs re-evaluate updated accounts and those whose deadline the latest day has just reached.
"""

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    date_add,
    exists,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.dates import EPOCH
from lapsewatch.functions.rules import HORIZON, is_probability
from lapsewatch.operators.activity import drop_null_users
from lapsewatch.sources.tables import KeyedTable
from lapsewatch.streaming.base import (
    AVAILABLE_NOW_TRIGGER,
    AggregatingStream,
    ObservedWindowTracker,
    Trigger,
)


class _DeadlineStream(AggregatingStream):
    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, KeyedTable(spark, f"{path}/accounts", schema, ["user_id"])
        )
        self._frames = ObservedWindowTracker(spark, f"{path}/frames")

    @abstractmethod
    def _waiting_since(self) -> Column:
        """Return an array column with the start dates of an account's 14-day deadline periods."""

    @abstractmethod
    def _revisit(self, load_id: str, accounts: DataFrame, as_of_day: date) -> None:
        """Recompute and write the results for the given accounts as of the latest observed day."""

    def _follow(self, load_id: str) -> None:
        accounts = self.state.written_by(load_id)
        transition = self._frames.advance(
            load_id, accounts.select(explode("active_days").alias("day"))
        )
        previous_day, as_of_day = (max(window, default=EPOCH) for window in transition)
        if as_of_day > previous_day:
            is_newly_due = exists(
                self._waiting_since(),
                lambda day: (date_add(day, HORIZON) > previous_day)
                & (date_add(day, HORIZON) <= as_of_day),
            )
            accounts = accounts.unionByName(
                self.state.read()
                .where(is_newly_due)
                .join(accounts, "user_id", "left_anti")
            )
        self._revisit(load_id, drop_null_users(accounts), as_of_day)


class InactivityAlertsStream(_DeadlineStream):
    """Raises an alert when a learner is inactive for 14 calendar days, and closes it with `returned_day` on return.

    A late-arriving row within the inactive period withdraws or moves the alert. `alerts.written_by` returns the
    alerts a batch raised, closed or withdrew, so that a notifier sees each change once.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "user_id bigint, active_days array<date>")
        schema = "user_id bigint, last_active_day date, alert_day date, returned_day date, withdrawn boolean"
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", schema, ["user_id", "last_active_day"]
        )

    def start(
        self, activity: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return self._start(activity.groupBy("user_id").agg(_active_days()), trigger)

    def read(self) -> DataFrame:
        return self.alerts.read().where(~col("withdrawn")).drop("withdrawn")

    def _waiting_since(self) -> Column:
        return array(array_max("active_days"))

    def _revisit(self, load_id: str, accounts: DataFrame, as_of_day: date) -> None:
        key = self.alerts.key
        alert_day = date_add("last_active_day", HORIZON)
        due_alerts = (
            accounts.select(
                "*", posexplode("active_days").alias("place", "last_active_day")
            )
            .select(
                *key,
                get("active_days", col("place") + 1).alias("returned_day"),
                lit(True).alias("due"),
            )
            .where(coalesce(col("returned_day") > alert_day, alert_day <= as_of_day))
        )
        existing_alerts = (
            self.alerts.read(accounts.select("user_id"))
            .where(~col("withdrawn"))
            .select(
                *key,
                col("returned_day").alias("known_return"),
                lit(True).alias("standing"),
            )
        )
        unchanged = col("due").eqNullSafe(col("standing")) & col(
            "returned_day"
        ).eqNullSafe(col("known_return"))
        changes = due_alerts.join(existing_alerts, key, "full").where(~unchanged)
        self.alerts.upsert(
            load_id,
            changes.withColumns(
                {"alert_day": alert_day, "withdrawn": col("due").isNull()}
            ),
        )


class ScoreOutcomesStream(_DeadlineStream):
    """Labels each score `stayed`, `churned` or `pending` by whether the account returned within 14 calendar days.

    A stream-stream outer join would require watermarks and drop late rows. Instead, the streams are unioned and
    aggregated by account, so the result does not depend on which side arrives first.
    """

    def __init__(self, spark: SparkSession, path: str):
        score_ddl = "checkpoint_day date, model_name string, pred_proba double"
        super().__init__(
            spark,
            path,
            f"user_id bigint, active_days array<date>, scores array<struct<{score_ddl}>>",
        )
        schema = f"user_id bigint, {score_ddl}, return_day date, outcome string"
        self.outcomes = KeyedTable(
            spark,
            f"{path}/outcomes",
            schema,
            ["user_id", "checkpoint_day", "model_name"],
        )

    def start(
        self,
        past_scores: DataFrame,
        activity: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        scores = past_scores.where(is_probability(col("pred_proba"))).select(
            "user_id",
            struct("checkpoint_day", "model_name", "pred_proba").alias("score"),
        )
        events = scores.unionByName(
            activity.select("user_id", "day"), allowMissingColumns=True
        )
        return self._start(
            events.groupBy("user_id").agg(
                _active_days(), collect_set("score").alias("scores")
            ),
            trigger,
        )

    def read(self) -> DataFrame:
        return self.outcomes.read()

    def _waiting_since(self) -> Column:
        return col("scores.checkpoint_day")

    def _revisit(self, load_id: str, accounts: DataFrame, as_of_day: date) -> None:
        checkpoint_day = col("checkpoint_day")
        deadline = date_add(checkpoint_day, HORIZON)
        outcome = when(col("return_day").isNotNull(), "stayed").when(
            deadline <= as_of_day, "churned"
        )
        return_day = array_min(
            F.filter(
                "active_days", lambda day: (day > checkpoint_day) & (day <= deadline)
            )
        )
        scores = accounts.select("user_id", "active_days", inline("scores")).withColumn(
            "return_day", return_day
        )
        self.outcomes.upsert(
            load_id, scores.withColumn("outcome", outcome.otherwise("pending"))
        )


def _active_days() -> Column:
    return sort_array(collect_set("day")).alias("active_days")
