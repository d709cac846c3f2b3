"""Plain SQL equivalents of the queries in `upkeep`."""

from lapsewatch.queries.programme_sql import (
    INITIAL_LOAD_FILTER,
    FEATURE_COLUMNS,
    FEATURES,
    FIRST_DAY,
    SCORES,
    epoch_to_date,
    feature_ctes,
    not_nan,
)

_EXPORT_SECOND = "floor(epoch_us(exported_at) / 1e6)::BIGINT"

AUDIT_SUBMISSIONS = f"""
SELECT {epoch_to_date(_EXPORT_SECOND)} AS export_day,
       CASE WHEN submission_time IS NULL THEN 'no_time'
            WHEN {epoch_to_date("submission_time")} < {FIRST_DAY} THEN 'before_start'
            WHEN step_id IS NULL OR step_id NOT IN (SELECT step_id FROM course_structure) THEN 'unknown_step'
            WHEN user_id IN (SELECT user_id FROM course_admins) THEN 'admin'
            WHEN user_id IS NULL THEN 'no_user' ELSE 'usable' END AS verdict,
       count(*) AS n_rows, count(DISTINCT submission_id) AS n_submissions,
       count(*) FILTER (score IS NULL OR isnan(score) OR score < 0 OR score > 1) AS n_bad_scores
FROM submissions GROUP BY 1, 2"""

EXPORT_LATENESS = f"""WITH
    firsts AS (
        SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY exported_at) = 1),
    delays AS (SELECT {epoch_to_date("submission_time")} AS day, {_EXPORT_SECOND} - submission_time AS delay FROM firsts),
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY day ORDER BY delay) AS within, count(*) OVER (PARTITION BY day) AS n
        FROM delays WHERE day >= {FIRST_DAY})
SELECT day, count(*) AS n_submissions, count(*) FILTER (delay > 86400) AS n_late,
       min(delay) FILTER (100 * ranked.within >= 50 * n) AS p50_seconds,
       min(delay) FILTER (100 * ranked.within >= 99 * n) AS p99_seconds, max(delay) AS max_seconds
FROM ranked GROUP BY day"""

REGRADE_REPORT = """
SELECT step_id, count(*) AS n_submissions, count(*) FILTER (len(grades) > 1) AS n_exported_again,
       count(*) FILTER (grades[1] < grades[-1]) AS n_upgraded, count(*) FILTER (grades[1] > grades[-1]) AS n_downgraded
FROM (SELECT step_id, list(coalesce(status = 'correct', false) ORDER BY exported_at) AS grades
      FROM (SELECT DISTINCT step_id, submission_id, exported_at, status FROM submissions)
      WHERE step_id IS NOT NULL GROUP BY step_id, submission_id)
GROUP BY step_id"""

MERGE_SUBMISSION_EXPORTS = f"""
SELECT submission_id, step_id, user_id, submission_time, status, {not_nan("score")} AS score, reply, exported_at,
       min(exported_at) OVER (PARTITION BY submission_id) AS first_exported_at
FROM (SELECT * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at) FROM submissions)
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY exported_at DESC) = 1"""


def _changes(table: str, columns: str) -> str:
    return f"""WITH {FEATURES}, {feature_ctes(f"SELECT *, 0 AS part FROM activity WHERE {INITIAL_LOAD_FILTER}", "old_")}
    SELECT changed.*, CASE WHEN o.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
    FROM (SELECT user_id, day, {columns} FROM {table} EXCEPT SELECT user_id, day, {columns} FROM old_{table}) changed
    LEFT JOIN old_{table} o ON o.user_id = changed.user_id AND o.day = changed.day"""


REFRESH_DAILY_STATS = _changes("daily", "n_submits, n_tasks, n_solved_tasks")

REFRESH_CHURN_FEATURES = _changes("features", f"{FEATURE_COLUMNS}, target_14d")

UPSERT_LATEST_RISK = f"""WITH {SCORES}
SELECT user_id, model_name, checkpoint_day, pred_proba, lead(checkpoint_day) OVER back AS previous_day,
       lead(pred_proba) OVER back AS previous_proba,
       pred_proba > 0.5 AND coalesce(lead(pred_proba) OVER back, 0) <= 0.5 AS newly_at_risk
FROM scores WINDOW back AS (PARTITION BY user_id, model_name ORDER BY checkpoint_day DESC)
QUALIFY row_number() OVER back = 1"""

ERASE_UNENROLLED_ACCOUNTS = f"""WITH {FEATURES},
    stored_rows AS (
        SELECT 'submissions' AS table_name, user_id FROM submissions
        UNION ALL SELECT 'churn_features', user_id FROM features
        UNION ALL SELECT 'past_scores', user_id FROM past_scores
        UNION ALL SELECT 'outreach', user_id FROM outreach),
    staying AS (SELECT user_id FROM gradebook UNION SELECT user_id FROM course_admins),
    judged AS (SELECT *, user_id IS NOT NULL AND user_id NOT IN (FROM staying) AS erased FROM stored_rows)
SELECT table_name, count(DISTINCT user_id) FILTER (erased) AS n_erased_accounts,
       count(*) FILTER (erased) AS n_erased_rows,
       count(erased) FILTER (NOT erased OR table_name = 'submissions') AS n_rows,
       count(DISTINCT user_id) FILTER (NOT erased) AS n_accounts
FROM (VALUES ('submissions'), ('churn_features'), ('past_scores'), ('outreach')) AS stored(table_name)
LEFT JOIN judged USING (table_name) GROUP BY 1"""
