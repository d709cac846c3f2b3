"""Shared common table expressions (CTEs) for the other SQL modules, using the programme's default settings."""

FIRST_DAY = "DATE '2024-01-02'"
CHECKPOINT = "DATE '2024-03-15'"
INITIAL_LOAD_FILTER = "epoch_us(exported_at) < epoch_us(TIMESTAMP '2024-04-01')"
FEATURE_NAMES = ("days_offline", "solved_total", "success_rate_14d", "avg_submits_14d")
FEATURE_COLUMNS = "solved_total, days_offline, success_rate_14d, avg_submits_14d"


def epoch_to_date(seconds: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({seconds}) / 86400) AS INTEGER))"


def round2(value: str) -> str:
    return f"round_even(({value}) * 100, 0) / 100"


def not_nan(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def activity(name: str = "activity", where: str = "true") -> str:
    return f"""{name} AS (
        SELECT *, coalesce(status = 'correct' AND score = step_cost, false) AS solved FROM (
            SELECT submission_id, step_id, user_id, {epoch_to_date("submission_time")} AS day, nullif(status, '') AS status,
                   {not_nan("score * step_cost")} AS score, {not_nan("step_cost")} AS step_cost,
                   submission_time, exported_at, course_id
            FROM submissions JOIN course_structure USING (step_id)
            WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM course_admins))
        WHERE {where})"""


def feature_ctes(
    source: str = "SELECT *, 0 AS part FROM activity", prefix: str = ""
) -> str:
    """Build the calendar, daily count, panel and feature CTEs for the activity in `source`, partitioned by `part`."""
    return f"""{prefix}source AS ({source}),
    {prefix}calendar AS (
        SELECT part, day, row_number() OVER (PARTITION BY part ORDER BY day) AS day_no,
               count(*) OVER (PARTITION BY part ORDER BY day DESC) - 1 AS days_after
        FROM (SELECT DISTINCT part, day FROM {prefix}source)),
    {prefix}daily AS (
        SELECT part, user_id, day, count(*) AS n_submits, count(DISTINCT step_id) AS n_tasks,
               count(DISTINCT step_id) FILTER (solved) AS n_solved_tasks
        FROM {prefix}source WHERE user_id IS NOT NULL GROUP BY ALL),
    {panel_and_feature_ctes(f"{prefix}daily", f"{prefix}calendar", prefix)}"""


def panel_and_feature_ctes(daily: str, calendar: str, prefix: str) -> str:
    return f"""{prefix}panel AS (
        SELECT part, user_id, day, coalesce(n_submits, 0) AS n_submits, coalesce(n_tasks, 0) AS n_tasks,
               coalesce(n_solved_tasks, 0) AS n_solved_tasks
        FROM (SELECT part, user_id, min(day) AS first_day FROM {daily} GROUP BY ALL)
        JOIN {calendar} USING (part) LEFT JOIN {daily} USING (part, user_id, day)
        WHERE day >= first_day),
    {prefix}features AS (
        SELECT *, CAST(day - last_active_day AS INTEGER) AS days_offline,
               {round2("coalesce(sum_solved_14d / nullif(sum_tasks_14d, 0), 0)")} AS success_rate_14d,
               {round2("sum_submits_14d / 14")} AS avg_submits_14d,
               CASE WHEN sum_submits_future14d = 0 THEN 1 ELSE 0 END AS target_14d
        FROM (
            SELECT part, user_id, day,
                   sum(n_submits) OVER (history ROWS 13 PRECEDING)::BIGINT AS sum_submits_14d,
                   sum(n_solved_tasks) OVER (history ROWS 13 PRECEDING)::BIGINT AS sum_solved_14d,
                   sum(n_tasks) OVER (history ROWS 13 PRECEDING)::BIGINT AS sum_tasks_14d,
                   sum(n_submits) OVER (history ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING)::BIGINT
                       AS sum_submits_future14d,
                   max(CASE WHEN n_submits > 0 THEN day END) OVER history AS last_active_day,
                   sum(n_solved_tasks) OVER history::BIGINT AS solved_total
            FROM {prefix}panel WINDOW history AS (PARTITION BY part, user_id ORDER BY day)))"""


def evaluation(
    table: str, group_by: str, score: str, label: str, threshold: float
) -> str:
    """Build a query for ROC AUC (rank-sum formula) and confusion matrix counts per group."""
    return f"""SELECT {group_by},
        (sum(mean_rank * {label}) - sum({label}) * (sum({label}) + 1) / 2)
            / nullif(sum({label}) * sum(1 - {label}), 0) AS roc_auc,
        count(*) FILTER ({score} > {threshold} AND {label} = 1) AS true_positive,
        count(*) FILTER ({score} <= {threshold} AND {label} = 0) AS true_negative,
        count(*) FILTER ({score} > {threshold} AND {label} = 0) AS false_positive,
        count(*) FILTER ({score} <= {threshold} AND {label} = 1) AS false_negative
    FROM (SELECT *, {mean_rank(score, f"PARTITION BY {group_by}")} AS mean_rank FROM {table}) GROUP BY {group_by}"""


def mean_rank(value: str, partition: str = "") -> str:
    return f"(rank() OVER ({partition} ORDER BY {value}) + count(*) OVER ({partition} ORDER BY {value})) / 2"


ACTIVITY = f"""{activity(where=f"day >= {FIRST_DAY}")},
    learner_activity AS (SELECT * FROM activity WHERE user_id IS NOT NULL)"""

FEATURES = f"{ACTIVITY}, {feature_ctes()}"

SCORES = (
    "scores AS (SELECT DISTINCT * FROM past_scores WHERE pred_proba BETWEEN 0 AND 1)"
)

LABELLED = f"""{FEATURES}, {SCORES},
    labelled AS (
        SELECT s.*, target_14d AS label
        FROM scores s JOIN features f ON s.user_id = f.user_id AND checkpoint_day = day)"""

SCORED_TOTALS = f"""{SCORES},
    totals AS (SELECT user_id, {round2(not_nan("total"))} AS total FROM gradebook),
    scored_totals AS (
        SELECT user_id, total, pred_proba FROM totals LEFT JOIN (
            SELECT * FROM scores WHERE model_name = 'boosted_trees'
            AND checkpoint_day = (SELECT max(checkpoint_day) FROM past_scores WHERE model_name = 'boosted_trees')
        ) USING (user_id))"""
