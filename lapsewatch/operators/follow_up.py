"""Measure the lead time of churn warnings and the effect of outreach on learner return rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    lit,
    nullif,
    struct,
    translate,
    trim,
    when,
)

from lapsewatch.functions.numbers import safe_divide
from lapsewatch.functions.rules import HORIZON, RISK_CUTOFF
from lapsewatch.operators.monitoring import score_band

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def outreach_effect(
    labelled_scores: DataFrame,
    outreach: DataFrame,
    contact_days: int = 7,
    n_bands: int = 10,
) -> DataFrame:
    """Compare the return rates of contacted and uncontacted at-risk learners per scoring day and channel.

    `labelled_scores` holds one model's scores with final labels. Each learner is attributed to the channel of their
    first contact within `contact_days` starting on the scoring day. Outreach is not randomized, so `expected_rate`
    gives a baseline: the uncontacted return rate per score band, weighted by the contacted learners in each band.
    """
    checkpoint = col("checkpoint_day")
    channel = col("channel")
    normalized_channel = nullif(
        translate(trim(channel), _UPPER_CASE, _UPPER_CASE.lower()), lit("")
    )
    # Deduplicate to one contact per learner and day, which bounds each array by the calendar length.
    contacts = (
        outreach.where(col("contacted_on").isNotNull())
        .groupBy("user_id", "contacted_on")
        .agg(F.min(coalesce(normalized_channel, lit("unknown"))).alias("channel"))
        .groupBy("user_id")
        .agg(collect_list(struct("contacted_on", "channel")).alias("contacts"))
    )
    contacts_in_window = F.filter(
        "contacts",
        lambda contact: datediff(contact.contacted_on, checkpoint).between(
            0, contact_days - 1
        ),
    )
    at_risk_counts = (
        labelled_scores.where(col("pred_proba") > RISK_CUTOFF)
        .join(contacts, "user_id", "left")
        .withColumns(
            {
                "channel": array_min(contacts_in_window)["channel"],
                "band": score_band(n_bands),
            }
        )
        .groupBy(checkpoint, channel, "band")
        .agg(count("*").alias("n"), count_if(col("label") == 0).alias("n_back"))
    )

    def sum_uncontacted(count_col: str, *partition_cols: str) -> Column:
        return F.sum(when(channel.isNull(), col(count_col)).otherwise(0)).over(
            Window.partitionBy(checkpoint, *partition_cols)
        )

    with_baseline = at_risk_counts.withColumns(
        {
            "n_uncontacted": sum_uncontacted("n"),
            "uncontacted_rate": safe_divide(
                sum_uncontacted("n_back"), sum_uncontacted("n")
            ),
            "n_expected": col("n")
            * safe_divide(
                sum_uncontacted("n_back", "band"), sum_uncontacted("n", "band")
            ),
        }
    )
    is_comparable = count("n_expected") == count("*")
    return (
        with_baseline.where(channel.isNotNull())
        .groupBy(checkpoint, channel)
        .agg(
            F.sum("n").alias("n_contacted"),
            F.max("n_uncontacted").alias("n_uncontacted"),
            safe_divide(F.sum("n_back"), F.sum("n")).alias("contacted_rate"),
            F.max("uncontacted_rate").alias("uncontacted_rate"),
            when(is_comparable, safe_divide(F.sum("n_expected"), F.sum("n"))).alias(
                "expected_rate"
            ),
        )
    )


def warning_lead_time(scores: DataFrame, spells: DataFrame) -> DataFrame:
    """Find the first warning after the last low-risk score, if any, for each model and completed spell.

    `scores` is the output of `get_valid_scores`. A 14-day inactivity rule would also detect the churn, so only scores
    from before that rule would trigger are used. `lead_days` is the number of days gained over that rule.
    """
    day = col("checkpoint_day")
    warned_on = col("warned_on")
    inactivity_alert_day = date_add("last_day", HORIZON)
    is_at_risk = col("pred_proba") > RISK_CUTOFF
    last_low_risk_day = col("last_all_clear")
    active_warnings = F.filter(
        "warnings",
        lambda warning_day: last_low_risk_day.isNull()
        | (warning_day > last_low_risk_day),
    )
    warning_status = (
        when(warned_on.isNull(), "missed")
        .when(warned_on <= col("last_day"), "while_active")
        .otherwise("while_silent")
    )
    return (
        spells.where(col("outcome") != "open")
        .join(scores, "user_id")
        .where((day >= col("first_day")) & (day < inactivity_alert_day))
        .groupBy("model_name", "user_id", "spell_no", "last_day")
        .agg(
            count("*").alias("n_scores"),
            collect_set(when(is_at_risk, day)).alias("warnings"),
            F.max(when(~is_at_risk, day)).alias("last_all_clear"),
        )
        .withColumn("warned_on", array_min(active_warnings))
        .withColumns(
            {
                "lead_days": datediff(inactivity_alert_day, warned_on),
                "verdict": warning_status,
            }
        )
        .drop("warnings", "last_all_clear")
    )
