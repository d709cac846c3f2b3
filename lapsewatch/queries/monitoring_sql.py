"""Reference SQL for the queries in `monitoring`."""

from lapsewatch.queries.engagement_sql import ACTIVITY_SPELLS
from lapsewatch.queries.programme_sql import (
    ACTIVITY,
    FEATURES,
    LABELLED,
    SCORED_TOTALS,
    SCORES,
    evaluation,
    mean_rank,
)

_BATCH_KEYS = "checkpoint_day, model_name"
_MODEL_PAIR_KEYS = "checkpoint_day, model_a, model_b"

EVALUATE_PREDICTIONS = (
    f"WITH {LABELLED} {evaluation('labelled', _BATCH_KEYS, 'pred_proba', 'label', 0.5)}"
)

RECENCY_BASELINE_BACKTEST = (
    f"WITH {FEATURES} {evaluation('features', 'day', 'days_offline', 'target_14d', 3)}"
)

THRESHOLD_SWEEP = f"""WITH {LABELLED}
SELECT DISTINCT model_name, pred_proba AS threshold,
       sum(label) OVER flagged::BIGINT AS true_positive, sum(1 - label) OVER flagged::BIGINT AS false_positive,
       sum(label) OVER flagged / count(*) OVER flagged AS churn_precision,
       sum(label) OVER flagged / nullif(sum(label) OVER whole, 0) AS churn_recall,
       sum(1 - label) OVER flagged / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate
FROM labelled
WINDOW whole AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY pred_proba DESC)"""

CALIBRATION_TABLE = f"""WITH {LABELLED}
SELECT {_BATCH_KEYS}, least(floor(pred_proba * 10), 9)::INTEGER AS band, count(*) AS n_scores,
       avg(pred_proba) AS mean_proba, avg(label) AS churn_rate, avg((pred_proba - label) ** 2) AS brier
FROM labelled GROUP BY 1, 2, 3"""

SCORE_DRIFT = f"""WITH {SCORES},
    shares AS (
        SELECT {_BATCH_KEYS}, band, count(*) AS n_scores, avg(pred_proba) AS mean_proba,
               (count(*) FILTER (least(floor(pred_proba * 10), 9) = band) + 0.5) / (count(*) + 5) AS part
        FROM (SELECT *, unnest(range(10)) AS band FROM scores) GROUP BY 1, 2, 3)
SELECT model_name, checkpoint_day, max(n_scores) AS n_scores, max(mean_proba) AS mean_proba, previous_day,
       sum((part - previous_part) * ln(part / previous_part)) AS stability_index
FROM (SELECT *, lag(checkpoint_day) OVER earlier AS previous_day, lag(part) OVER earlier AS previous_part
      FROM shares WINDOW earlier AS (PARTITION BY model_name, band ORDER BY checkpoint_day))
GROUP BY model_name, checkpoint_day, previous_day"""

LIFT_DECILES = f"""WITH {LABELLED},
    placed AS (
        SELECT *, avg(label) OVER batch AS batch_rate, sum(label) OVER batch AS batch_churned,
               10 * (row_number() OVER (batch ORDER BY pred_proba DESC, user_id) - 1) // count(*) OVER batch AS tenth
        FROM labelled WINDOW batch AS (PARTITION BY {_BATCH_KEYS}))
SELECT {_BATCH_KEYS}, (tenth + 1)::INTEGER AS decile, count(*) AS n_scores, sum(label)::BIGINT AS n_churned,
       avg(label) / nullif(max(batch_rate), 0) AS lift,
       sum(sum(label)) OVER (PARTITION BY {_BATCH_KEYS} ORDER BY tenth) / nullif(max(batch_churned), 0) AS captured
FROM placed GROUP BY {_BATCH_KEYS}, tenth"""


def _opposite_label_share_below(score_col: str) -> str:
    """Return SQL for the fraction of opposite-label rows with a lower score, counting ties as half."""
    overall_rank = mean_rank(score_col, f"PARTITION BY {_MODEL_PAIR_KEYS}")
    class_rank = mean_rank(score_col, f"PARTITION BY {_MODEL_PAIR_KEYS}, label")
    opposite_count = f"count(*) OVER (PARTITION BY {_MODEL_PAIR_KEYS}) - count(*) OVER (PARTITION BY {_MODEL_PAIR_KEYS}, label)"
    return f"({overall_rank} - {class_rank}) / nullif({opposite_count}, 0)"


PAIRED_AUC_COMPARISON = f"""WITH {LABELLED},
    shared AS (
        SELECT checkpoint_day, a.model_name AS model_a, b.model_name AS model_b, label,
               a.pred_proba AS score_a, b.pred_proba AS score_b
        FROM labelled a JOIN labelled b USING (checkpoint_day, user_id, label) WHERE a.model_name < b.model_name),
    placed AS (SELECT *, {_opposite_label_share_below("score_a")} AS below_a, {_opposite_label_share_below("score_b")} AS below_b FROM shared)
SELECT {_MODEL_PAIR_KEYS}, count(*) FILTER (label = 1) AS n_churned, count(*) FILTER (label = 0) AS n_stayed,
       avg(below_a) FILTER (label = 1) AS auc_a, avg(below_b) FILTER (label = 1) AS auc_b,
       sqrt(var_samp(below_a - below_b) FILTER (label = 1) / n_churned
            + var_samp(below_a - below_b) FILTER (label = 0) / n_stayed) AS std_error
FROM placed GROUP BY {_MODEL_PAIR_KEYS} HAVING n_churned >= 2 AND n_stayed >= 2"""

RISK_REPORT_FROM_SCORES = f"""WITH {SCORED_TOTALS}
SELECT row_number() OVER (ORDER BY total DESC, pred_proba DESC NULLS LAST, t.user_id) - 1 AS row_index,
       t.user_id::VARCHAR AS user_id, total AS points, coalesce(pred_proba, 0) AS churn_probability
FROM scored_totals t WHERE total < 80 AND t.user_id NOT IN (SELECT user_id FROM course_admins) ORDER BY row_index"""

OUTREACH_SHORTLIST = f"""WITH {ACTIVITY}, {SCORES},
    candidates AS (
        SELECT checkpoint_day, course_id, user_id, pred_proba, max(day) AS last_active_day
        FROM scores JOIN learner_activity USING (user_id)
        WHERE model_name = 'boosted_trees' AND day BETWEEN checkpoint_day - 13 AND checkpoint_day GROUP BY ALL)
SELECT checkpoint_day, course_id,
       row_number() OVER (PARTITION BY checkpoint_day, course_id ORDER BY pred_proba DESC, user_id)::INTEGER AS place,
       user_id, pred_proba, last_active_day
FROM candidates QUALIFY place <= 50"""

OUTREACH_EFFECT = f"""WITH {LABELLED},
    contacts AS (
        SELECT user_id, contacted_on, coalesce(nullif(
            translate(trim(channel, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown')
            AS channel
        FROM outreach),
    cases AS (
        SELECT checkpoint_day, channel, 1 - label AS came_back, least(floor(pred_proba * 10), 9) AS band
        FROM labelled l JOIN calendar ON day = checkpoint_day
        LEFT JOIN contacts c ON c.user_id = l.user_id AND contacted_on BETWEEN checkpoint_day AND checkpoint_day + 6
        WHERE model_name = 'boosted_trees' AND pred_proba > 0.5 AND days_after >= 14
        QUALIFY row_number() OVER (PARTITION BY l.user_id, checkpoint_day ORDER BY contacted_on, channel) = 1),
    compared AS (
        SELECT *, count(*) FILTER (channel IS NULL) OVER (PARTITION BY checkpoint_day) AS n_others,
               avg(came_back) FILTER (channel IS NULL) OVER (PARTITION BY checkpoint_day) AS others_rate,
               avg(came_back) FILTER (channel IS NULL) OVER (PARTITION BY checkpoint_day, band) AS peers_rate
        FROM cases)
SELECT checkpoint_day, channel, count(*) AS n_contacted, max(n_others) AS n_uncontacted,
       avg(came_back) AS contacted_rate, max(others_rate) AS uncontacted_rate,
       CASE WHEN count(peers_rate) = count(*) THEN avg(peers_rate) END AS expected_rate
FROM compared WHERE channel IS NOT NULL GROUP BY checkpoint_day, channel"""

WARNING_LEAD_TIME = f"""WITH {SCORES},
    scored AS (
        SELECT *, min(pred_proba) OVER (
            PARTITION BY model_name, user_id, spell_no ORDER BY checkpoint_day DESC) > 0.5 AS stands
        FROM ({ACTIVITY_SPELLS}) JOIN scores USING (user_id)
        WHERE outcome <> 'open' AND checkpoint_day BETWEEN first_day AND last_day + 13)
SELECT *, (last_day + 14 - warned_on)::INTEGER AS lead_days,
       CASE WHEN warned_on IS NULL THEN 'missed' WHEN warned_on <= last_day THEN 'while_active'
            ELSE 'while_silent' END AS verdict
FROM (SELECT model_name, user_id, spell_no, last_day, count(*) AS n_scores,
             min(checkpoint_day) FILTER (stands) AS warned_on
      FROM scored GROUP BY 1, 2, 3, 4)"""
