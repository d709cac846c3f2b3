"""Reference SQL for the queries in `experiments`."""

from lapsewatch.queries.programme_sql import FEATURE_NAMES, activity, feature_ctes


def _is_date(column: str) -> str:
    return f"coalesce(length({column}) = 10 AND try_cast({column} AS DATE)::VARCHAR = {column}, false)"


_ACTIVITY_BY_START_DAY = """SELECT activity.*, start AS part
    FROM activity JOIN (SELECT DISTINCT start FROM parsed WHERE fault IS NULL) ON day >= start"""

CHECK_TRAIN_CONFIGS = f"""WITH {activity()},
    parsed AS (
        SELECT config_id, try_cast(first_course_day AS DATE) AS start, try_cast(checkpoint_day AS DATE) AS test_day,
               CASE WHEN first_course_day IS NULL OR checkpoint_day IS NULL OR feature_names IS NULL
                         OR target_name IS NULL OR model_name IS NULL OR model_params IS NULL OR use_tracking IS NULL
                         THEN 'missing_field'
                    WHEN NOT ({_is_date("first_course_day")} AND {_is_date("checkpoint_day")}) THEN 'bad_date'
                    WHEN model_name NOT IN ('boosted_trees', 'logistic_regression', 'random_forest')
                         THEN 'unknown_model'
                    WHEN target_name <> 'target_14d' OR len(feature_names) = 0
                         OR len(list_filter(feature_names, lambda name: name IN {FEATURE_NAMES})) < len(feature_names)
                         THEN 'bad_columns' END AS fault
        FROM train_configs),
    {feature_ctes(_ACTIVITY_BY_START_DAY)},
    splits AS (
        SELECT config_id, count(*) FILTER (day < test_day) AS n_train, count(*) FILTER (day = test_day) AS n_test,
               least(count(DISTINCT target_14d) FILTER (day < test_day),
                     count(DISTINCT target_14d) FILTER (day = test_day)) AS n_classes
        FROM parsed LEFT JOIN features ON part = start WHERE fault IS NULL GROUP BY config_id)
SELECT config_id, coalesce(fault, ['empty_split', 'one_class', 'ok'][n_classes + 1]) AS verdict, n_train, n_test
FROM parsed LEFT JOIN splits USING (config_id)"""


def _metric(name: str) -> str:
    return f"""(SELECT max(metric_value) FROM run_metrics m
        WHERE m.run_id = r.run_id AND metric = '{name}' AND isfinite(metric_value)) AS {name}"""


def _param(name: str) -> str:
    return f"(SELECT max(param_value) FROM run_params p WHERE p.run_id = r.run_id AND param = '{name}')"


_RUNS = f"""runs AS (
    SELECT * FROM (
        SELECT run_id, {_param("checkpoint")} AS checkpoint_text, {_param("model_name")} AS model_name,
               {", ".join(map(_metric, ("roc_auc", "true_positive", "false_positive", "false_negative")))}
        FROM (SELECT DISTINCT run_id FROM run_metrics) r)
    WHERE roc_auc BETWEEN 0 AND 1 AND model_name IS NOT NULL)"""

RUN_LEADERBOARD = f"""WITH {_RUNS}
SELECT checkpoint_text, model_name, row_number() OVER (league ORDER BY roc_auc DESC, run_id)::INTEGER AS place,
       run_id, roc_auc, true_positive / nullif(true_positive + false_positive, 0) AS churn_precision,
       true_positive / nullif(true_positive + false_negative, 0) AS churn_recall, count(*) OVER league AS n_runs
FROM runs WHERE checkpoint_text IS NOT NULL WINDOW league AS (PARTITION BY checkpoint_text, model_name)
QUALIFY place <= 3"""

HYPERPARAMETER_EFFECTS = f"""WITH {_RUNS}
SELECT model_name, param, param_value, count(*) AS n_runs, avg(roc_auc) AS mean_auc, min(roc_auc) AS min_auc,
       max(roc_auc) AS max_auc, first(run_id ORDER BY roc_auc DESC, run_id) AS best_run_id
FROM runs JOIN (SELECT DISTINCT * FROM run_params) USING (run_id)
WHERE param_value IS NOT NULL AND param NOT IN ('checkpoint', 'model_name', 'features', 'target') GROUP BY ALL"""
