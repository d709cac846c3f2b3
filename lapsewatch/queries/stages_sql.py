"""Plain SQL equivalents of the queries in `stages`."""

from lapsewatch.queries.programme_sql import (
    ACTIVITY,
    CHECKPOINT,
    FEATURE_NAMES,
    FEATURES,
    FIRST_DAY,
    LABELLED,
    SCORED_TOTALS,
    epoch_to_date,
    evaluation,
    not_nan,
)


def _select_by_learner_and_day(columns: str, table: str) -> str:
    return f"WITH {FEATURES} SELECT user_id, day, {columns} FROM {table}"


_DAY = epoch_to_date("submission_time")
_POOLED_METRICS = evaluation("labelled", "model_name", "pred_proba", "label", 0.5)

JOIN_STEP_COST = f"""SELECT submission_id, step_id, user_id, {not_nan("step_cost")} AS step_cost
FROM submissions JOIN course_structure USING (step_id)"""
EPOCH_TO_DAY = f"SELECT submission_id, submission_time, {_DAY} AS day FROM submissions"
FILTER_COURSE_START = f"SELECT submission_id, user_id, {_DAY} AS day FROM submissions WHERE {_DAY} >= {FIRST_DAY}"
EXCLUDE_ADMINS = "SELECT submission_id, user_id FROM submissions ANTI JOIN course_admins USING (user_id)"
PROJECT_ACTIVITY = f"""WITH {ACTIVITY}
SELECT submission_id, step_id, user_id, day, status, score, step_cost FROM activity"""
WEIGHTED_SCORE = f"WITH {ACTIVITY} SELECT submission_id, step_id, score FROM activity"
FLAG_SOLVED = f"WITH {ACTIVITY} SELECT submission_id, step_id, solved FROM activity"

DISTINCT_USERS = f"WITH {ACTIVITY} SELECT DISTINCT user_id FROM learner_activity"
DISTINCT_DAYS = f"WITH {ACTIVITY} SELECT DISTINCT day FROM activity"
USER_FIRST_DAY = f"WITH {ACTIVITY} SELECT user_id, min(day) AS first_day FROM learner_activity GROUP BY user_id"
DAILY_SUBMITS = _select_by_learner_and_day("n_submits", "daily")
DAILY_TASKS = _select_by_learner_and_day("n_tasks", "daily")
DAILY_SOLVED_TASKS = _select_by_learner_and_day("n_solved_tasks", "daily")

GRID_WITH_FIRST_DAY = _select_by_learner_and_day(
    "first_day",
    "(SELECT part, user_id, min(day) AS first_day FROM daily GROUP BY ALL) JOIN calendar USING (part)",
)
LEARNER_DAY_GRID = f"SELECT user_id, day FROM ({GRID_WITH_FIRST_DAY})"
TRIM_BEFORE_FIRST_DAY = f"{LEARNER_DAY_GRID} WHERE day >= first_day"
JOIN_DAILY_STATS = _select_by_learner_and_day(
    "d.n_submits, d.n_tasks, d.n_solved_tasks",
    "panel LEFT JOIN daily d USING (user_id, day)",
)
FILL_INACTIVE_DAYS = _select_by_learner_and_day(
    "n_submits, n_tasks, n_solved_tasks", "panel"
)

RUNNING_SOLVED_TOTAL = _select_by_learner_and_day("solved_total", "features")
TRAILING_SUBMITS = _select_by_learner_and_day("sum_submits_14d", "features")
TRAILING_SOLVED = _select_by_learner_and_day("sum_solved_14d", "features")
TRAILING_TASKS = _select_by_learner_and_day("sum_tasks_14d", "features")
FUTURE_SUBMITS = _select_by_learner_and_day("sum_submits_future14d", "features")
LAST_ACTIVE_DAY = _select_by_learner_and_day("last_active_day", "features")
DAYS_OFFLINE = _select_by_learner_and_day("days_offline", "features")
AVG_SUBMITS_14D = _select_by_learner_and_day("avg_submits_14d", "features")
SUCCESS_RATE_14D = _select_by_learner_and_day("success_rate_14d", "features")
CHURN_LABEL = _select_by_learner_and_day("target_14d", "features")

SELECT_MODEL_INPUTS = _select_by_learner_and_day(
    f"[{', '.join(FEATURE_NAMES)}]::DOUBLE[] AS feature_values, target_14d AS label",
    "features",
)
CHECKPOINT_LABELS = (
    f"WITH {FEATURES} SELECT user_id, target_14d FROM features WHERE day = {CHECKPOINT}"
)
ROC_AUC = f"WITH {LABELLED} SELECT model_name, roc_auc FROM ({_POOLED_METRICS})"
CONFUSION_COUNTS = (
    f"WITH {LABELLED} SELECT * EXCLUDE (roc_auc) FROM ({_POOLED_METRICS})"
)
LOGGED_CHECKPOINTS = """SELECT DISTINCT run_id,
    CASE WHEN try_cast(param_value AS DATE)::VARCHAR = param_value
         THEN try_cast(param_value AS DATE) END AS checkpoint_day
FROM run_params WHERE param = 'checkpoint'"""

PROJECT_GRADEBOOK = (
    f"SELECT user_id, last_name, first_name, {not_nan('total')} AS total FROM gradebook"
)
ROUND_TOTAL = f"WITH {SCORED_TOTALS} SELECT * FROM totals"
FILTER_BELOW_CERTIFICATE = f"{ROUND_TOTAL} WHERE total < 80"
JOIN_GRADEBOOK = f"WITH {SCORED_TOTALS} SELECT * FROM scored_totals"
SORT_BY_RISK = f"{JOIN_GRADEBOOK} ORDER BY total DESC NULLS LAST, pred_proba DESC NULLS LAST, user_id"
FILL_MISSING_PREDICTIONS = f"SELECT user_id, total, coalesce(pred_proba, 0) AS pred_proba FROM ({JOIN_GRADEBOOK})"
PROJECT_REPORT = f"""SELECT user_id::VARCHAR AS user_id, total AS points, pred_proba AS churn_probability
FROM ({FILL_MISSING_PREDICTIONS})"""
USER_ID_AS_TEXT = "SELECT user_id::VARCHAR AS user_id FROM gradebook"
