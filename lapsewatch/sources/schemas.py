"""Explicit schemas for the input tables, so that no job needs an extra pass for schema inference."""

from collections.abc import Mapping

# Required columns of each CSV export. Other columns may be present and are ignored.
SUBMISSION_COLUMNS = {
    "submission_id": "bigint",
    "step_id": "bigint",
    "user_id": "bigint",
    "submission_time": "bigint",
    "status": "string",
    "score": "double",
}
STEP_COLUMNS = {"step_id": "bigint", "step_cost": "double"}
GRADEBOOK_COLUMNS = {
    "user_id": "bigint",
    "last_name": "string",
    "first_name": "string",
    "total": "double",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Schemas of the Parquet tables in a programme's data folder.
TABLES = {
    "submissions": f"{to_ddl(SUBMISSION_COLUMNS)}, reply string, exported_at timestamp",
    "course_structure": (
        f"{to_ddl(STEP_COLUMNS)}, course_id bigint, module_position int, step_position int, "
        "step_type string, step_title string"
    ),
    "gradebook": to_ddl(GRADEBOOK_COLUMNS),
    "course_admins": "user_id bigint, staff_role string",
    "past_scores": "user_id bigint, checkpoint_day date, model_name string, pred_proba double",
    "train_configs": (
        "config_id bigint, first_course_day string, checkpoint_day string, feature_names array<string>, "
        "target_name string, model_name string, model_params array<struct<param: string, param_value: string>>, "
        "use_tracking boolean"
    ),
    "run_metrics": "run_id string, metric string, metric_value double",
    "run_params": "run_id string, param string, param_value string",
    "outreach": "user_id bigint, contacted_on date, channel string",
}

FEATURE_TABLE = (
    "user_id bigint, day date, solved_total bigint, days_offline int, success_rate_14d double, "
    "avg_submits_14d double, target_14d int"
)
