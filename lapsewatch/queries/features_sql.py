"""Reference SQL for the queries in `features`."""

from itertools import combinations

from lapsewatch.queries.programme_sql import (
    ACTIVITY,
    CHECKPOINT,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    FEATURES,
    feature_ctes,
    mean_rank,
    panel_and_feature_ctes,
    round2,
)

_FEATURE_VALUES = "feature_values AS ({})".format(
    " UNION ALL ".join(
        f"SELECT user_id, day, target_14d, '{name}' AS feature, {name}::DOUBLE AS value FROM features"
        for name in FEATURE_NAMES
    )
)

DAILY_STATS = f"WITH {FEATURES} SELECT user_id, day, n_submits, n_tasks, n_solved_tasks FROM daily"

USER_DAY_PANEL = f"""WITH {FEATURES}
SELECT user_id, day, n_submits, n_tasks, n_solved_tasks FROM panel ORDER BY user_id, day"""

FEATURE_TABLE = (
    f"WITH {FEATURES} SELECT user_id, day, {FEATURE_COLUMNS}, target_14d FROM features"
)

CHURN_FEATURES_BY_COURSE = f"""WITH {ACTIVITY}, {feature_ctes("SELECT *, course_id AS part FROM activity")}
SELECT part AS course_id, user_id, day, {FEATURE_COLUMNS}, target_14d FROM features"""

CHURN_FEATURES_CALENDAR_DAYS = f"""WITH {FEATURES},
    all_dates AS (
        SELECT 0 AS part, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM calendar),
    {panel_and_feature_ctes("daily", "all_dates", "dated_")}
SELECT user_id, day, {FEATURE_COLUMNS},
       CASE WHEN day + 14 <= (SELECT max(day) FROM calendar) THEN target_14d END AS target_14d
FROM dated_features"""


def _horizon_columns(days: int) -> str:
    frame = f"OVER (history ROWS {days - 1} PRECEDING)"
    return f"""{round2(f"sum(n_submits) {frame} / {days}")} AS avg_submits_{days}d,
        {round2(f"coalesce(sum(n_solved_tasks) {frame} / nullif(sum(n_tasks) {frame}, 0), 0)")} AS success_rate_{days}d,
        CASE WHEN sum(n_submits) OVER (history ROWS BETWEEN 1 FOLLOWING AND {days} FOLLOWING) = 0
             THEN 1 ELSE 0 END AS target_{days}d"""


CHURN_FEATURES_MULTI_HORIZON = f"""WITH {FEATURES}
SELECT user_id, day, {_horizon_columns(7)}, {_horizon_columns(14)}, {_horizon_columns(28)}
FROM panel WINDOW history AS (PARTITION BY user_id ORDER BY day)"""

_KNOWN_AT_CHECKPOINTS = """SELECT activity.*, checkpoint_day AS part
    FROM activity JOIN (SELECT DISTINCT checkpoint_day FROM past_scores)
    ON epoch_us(exported_at) <= epoch_us((checkpoint_day + 1)::TIMESTAMP)"""

POINT_IN_TIME_FEATURES = f"""WITH {FEATURES}, {feature_ctes(_KNOWN_AT_CHECKPOINTS, "known_")}
SELECT day AS checkpoint_day, user_id, k.solved_total, k.days_offline, k.success_rate_14d, k.avg_submits_14d,
       {" OR ".join(f"k.{name} <> f.{name}" for name in FEATURE_NAMES)} AS restated
FROM known_features k JOIN features f USING (user_id, day) WHERE day = k.part"""

SPLIT_AT_CHECKPOINT = f"""WITH {FEATURES}
SELECT user_id, day, CASE WHEN day < {CHECKPOINT} THEN 'train' ELSE 'test' END AS subset,
       [{", ".join(FEATURE_NAMES)}]::DOUBLE[] AS feature_values, target_14d AS label
FROM features WHERE day <= {CHECKPOINT}"""

LABEL_LEAKAGE_AUDIT = f"""WITH {FEATURES},
    {feature_ctes(f"SELECT *, 0 AS part FROM activity WHERE day <= {CHECKPOINT}", "cut_")}
SELECT day, count(*) AS n_rows, least(max(days_after), 14)::INTEGER AS horizon_days,
       sum(f.target_14d)::BIGINT AS n_churned, sum(c.target_14d)::BIGINT AS n_churned_cut,
       count(*) FILTER (f.target_14d <> c.target_14d) AS n_flipped
FROM features f JOIN cut_features c USING (user_id, day) JOIN cut_calendar USING (day)
WHERE day < {CHECKPOINT} GROUP BY day"""

_CORRELATION_COLUMNS = (*FEATURE_NAMES, "target_14d")


def _correlations(col_a: str, col_b: str) -> str:
    both_nonconstant = f"min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b})"
    return f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n_rows,
        CASE WHEN {both_nonconstant} THEN corr({col_a}, {col_b}) END AS pearson,
        CASE WHEN {both_nonconstant} THEN corr({col_a}_rank, {col_b}_rank) END AS spearman FROM ranked"""


FEATURE_CORRELATIONS = f"""WITH {FEATURES},
    ranked AS MATERIALIZED (
        SELECT *, {", ".join(f"{mean_rank(name)} AS {name}_rank" for name in _CORRELATION_COLUMNS)}
        FROM features WHERE day < {CHECKPOINT})
{" UNION ALL ".join(_correlations(col_a, col_b) for col_a, col_b in combinations(_CORRELATION_COLUMNS, 2))}"""

FEATURE_DRIFT = f"""WITH {FEATURES}, {_FEATURE_VALUES},
    train AS (SELECT feature, value, count(*) AS n_train FROM feature_values WHERE day < {CHECKPOINT} GROUP BY ALL),
    later AS (SELECT day, feature, value, count(*) AS n FROM feature_values WHERE day >= {CHECKPOINT} GROUP BY ALL),
    curves AS (
        SELECT *, sum(coalesce(n, 0)) OVER upward / sum(n) OVER whole
                  - sum(coalesce(n_train, 0)) OVER upward / sum(n_train) OVER whole AS gap
        FROM (SELECT DISTINCT day, feature FROM later)
        JOIN (SELECT DISTINCT feature, value FROM feature_values) USING (feature)
        LEFT JOIN later USING (day, feature, value) LEFT JOIN train USING (feature, value)
        WINDOW whole AS (PARTITION BY day, feature), upward AS (PARTITION BY day, feature ORDER BY value))
SELECT day, feature, sum(n)::BIGINT AS n_rows, sum(n * value) / sum(n) AS day_mean,
       sum(n_train * value) / sum(n_train) AS train_mean, max(abs(gap)) AS ks_distance
FROM curves GROUP BY ALL"""

CHURN_RATE_BY_FEATURE = f"""WITH {FEATURES}, {_FEATURE_VALUES}
SELECT feature, round(value * 100)::BIGINT AS value_hundredths, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_learners, sum(target_14d)::BIGINT AS n_churned, avg(target_14d) AS churn_rate
FROM feature_values JOIN calendar USING (day) WHERE days_after >= 14 GROUP BY 1, 2"""

APPROX_FEATURE_QUANTILES = f"""WITH {FEATURES}, {_FEATURE_VALUES},
    sorted AS (SELECT day, feature, list(value ORDER BY value) AS upward FROM feature_values GROUP BY ALL)
SELECT day, feature, "percent", len(upward) AS n_rows, upward[("percent" * len(upward) + 99) // 100] AS estimate
FROM (SELECT *, unnest([10, 25, 50, 75, 90, 99]) AS "percent" FROM sorted)"""
