"""A small test programme covering edge cases and data quality issues in exports. All names and answers are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapsewatch.functions.dates import SECONDS_PER_DAY, day_start_epoch_seconds
from lapsewatch.functions.rules import FEATURES, MODEL_NAMES, TARGET

NAN = float("nan")
START = date(2024, 1, 2)
GUEST, ADMIN = 7, 9
LEARNER_IDS = [-12, -3, 0, 2**53 + 1, 2**63 - 1, *range(100, 160)]

_LONG = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_SCHEMAS = {
    "submissions": {
        **dict.fromkeys(
            ["submission_id", "step_id", "user_id", "submission_time"], _LONG
        ),
        "status": _TEXT,
        "score": _DOUBLE,
        "reply": _TEXT,
        "exported_at": pa.timestamp("us", "UTC"),
    },
    "course_structure": {
        "step_id": _LONG,
        "step_cost": _DOUBLE,
        "course_id": _LONG,
        "module_position": pa.int32(),
        "step_position": pa.int32(),
        "step_type": _TEXT,
        "step_title": _TEXT,
    },
    "gradebook": {
        "user_id": _LONG,
        "last_name": _TEXT,
        "first_name": _TEXT,
        "total": _DOUBLE,
    },
    "course_admins": {"user_id": _LONG, "staff_role": _TEXT},
    "past_scores": {
        "user_id": _LONG,
        "checkpoint_day": pa.date32(),
        "model_name": _TEXT,
        "pred_proba": _DOUBLE,
    },
    "train_configs": {
        "config_id": _LONG,
        "first_course_day": _TEXT,
        "checkpoint_day": _TEXT,
        "feature_names": pa.list_(_TEXT),
        "target_name": _TEXT,
        "model_name": _TEXT,
        "model_params": pa.list_(pa.struct({"param": _TEXT, "param_value": _TEXT})),
        "use_tracking": pa.bool_(),
    },
    "run_metrics": {"run_id": _TEXT, "metric": _TEXT, "metric_value": _DOUBLE},
    "run_params": {"run_id": _TEXT, "param": _TEXT, "param_value": _TEXT},
    "outreach": {"user_id": _LONG, "contacted_on": pa.date32(), "channel": _TEXT},
}

_TEXTS = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "back\\",
    "two\nlines",
    "three\r\nlines\r",
    "Привет 🙂",
    "NA",
]
_STEP_COSTS = {
    1: 2.0,
    2: 30.0,
    3: 0.0,
    4: None,
    5: NAN,
    6: 0.1,
    7: 50.0,
    8: -1.0,
    -9: 7.5,
    2**40: 1 / 3,
}
_NO_ACTIVITY_DAYS = {8, 9, 50}
_ANONYMOUS_DAYS = {20, 118}
_LATE_EXPORT_DAY = 30
# Churn boundary cases: learners whose last activity is followed by exactly 14 and 13 observed days.
_CHURN_BOUNDARY_ACTIVE_DAYS = {101: [103], 102: [104]}


def write_programme(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_programme(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    totals = [
        None,
        NAN,
        -1.0,
        -0.001,
        0.0,
        0.125,
        10.0,
        10.004,
        32.0,
        79.994,
        79.999,
        80.0,
        95.5,
    ]
    user_ids = [*LEARNER_IDS[:-5], GUEST, ADMIN, *range(900, 910)]
    run_metrics, run_params = _run_log(rng)
    return write_programme(
        data_dir,
        submissions=_submissions(rng),
        course_structure=_course_structure(),
        gradebook=[
            (user_id, *rng.choices(_TEXTS, k=2), rng.choice(totals))
            for user_id in user_ids
        ],
        course_admins=[(ADMIN, "owner"), (ADMIN, None), (999, "tester")],
        past_scores=_past_scores(rng, user_ids),
        train_configs=_train_configs(),
        run_metrics=run_metrics,
        run_params=run_params,
        outreach=_outreach(random.Random(seed)),
    )


def _course_structure() -> list[tuple]:
    rows = [
        (step_id, cost, 10 + i // 6, 1 + i % 3 * 2)
        for i, (step_id, cost) in enumerate(_STEP_COSTS.items())
    ]
    # Add an exact duplicate, a different cost in another course, steps in a second module, and a course with no activity.
    rows += [
        rows[0],
        (2, 25.0, 11, 1),
        (6, 0.1, 10, 7),
        (3, 0.0, 10, 9),
        (77, 1.0, 12, 1),
    ]
    return [
        (*row, i + 1, "code", _TEXTS[i % len(_TEXTS)]) for i, row in enumerate(rows)
    ]


def _active_days(rng: random.Random, user_id: int | None) -> list[int]:
    if user_id is None:
        return [3, 40, *_ANONYMOUS_DAYS]
    if user_id == ADMIN:
        return [5, *_NO_ACTIVITY_DAYS]
    if user_id in _CHURN_BOUNDARY_ACTIVE_DAYS:
        return [60, *_CHURN_BOUNDARY_ACTIVE_DAYS[user_id] * 3]
    days = list(range(-2, 117)) if user_id == GUEST else [rng.randrange(-3, 95)]
    while user_id != GUEST and rng.random() < 0.9:
        days.append(days[-1] + rng.choice([1, 1, 1, 2, 2, 3, 5, 13, 14, 15, 16]))
    return [
        day
        for day in days
        if day < 117 and day not in _NO_ACTIVITY_DAYS | _ANONYMOUS_DAYS
    ]


def _submissions(rng: random.Random) -> list[tuple]:
    def generate_result() -> tuple:
        status = rng.choice(
            ["correct"] * 6 + ["wrong"] * 3 + ["Correct", "correct ", "", None]
        )
        return (
            status,
            rng.choice([1.0] * 6 + [0.0, 0.5, 1.25, -0.5, None, NAN]),
            rng.choice(_TEXTS),
        )

    rows = []
    for user_id in [*LEARNER_IDS, GUEST, ADMIN, None]:
        for day in _active_days(rng, user_id):
            for _ in range(rng.randint(1, 9 if user_id == GUEST else 4)):
                second = rng.choice(
                    [0, 1, 1799, 1800, 3600, 3601, 5402, 84_600, 86_399]
                )
                timestamp = (
                    day_start_epoch_seconds(START) + day * SECONDS_PER_DAY + second
                )
                days_late = (
                    100
                    if day == _LATE_EXPORT_DAY
                    else rng.choice([-1, 0, 0, 0, 0, 0, 0, 1, 20])
                )
                end_of_day = datetime.fromtimestamp(
                    timestamp - second + (days_late + 1) * SECONDS_PER_DAY, UTC
                )
                exported_at = end_of_day + timedelta(
                    microseconds=rng.choice([0, 0, 0, -1, 1])
                )
                ids = (
                    rng.getrandbits(40),
                    rng.choice([*_STEP_COSTS, 404, None]),
                    user_id,
                )
                rows.append(
                    (
                        *ids,
                        rng.choice([timestamp] * 30 + [None, 0, -5]),
                        *generate_result(),
                        exported_at,
                    )
                )
                if rng.random() < 0.1:
                    new_timestamp = timestamp + rng.choice([0, 0, 1, -second])
                    rows.append(
                        (
                            *ids,
                            new_timestamp,
                            *generate_result(),
                            exported_at + timedelta(days=rng.choice([1, 60])),
                        )
                    )
    rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def _past_scores(rng: random.Random, user_ids: list[int]) -> list[tuple]:
    # Checkpoint days cover: pre-course, no activity, anonymous-only activity, late export, the last day and after it.
    days_by_model = {
        "boosted_trees": [-5, 8, 20, 30, 62],
        "random_forest": [20, 62, 110, 118, 130],
        "Zero": [62],
    }
    edge_case_values = [None, NAN, -0.1, 1.5, 0.0, 0.3, 0.5, 0.7, 1.0]
    rows = [
        (
            user_id,
            START + timedelta(day),
            model,
            rng.choice([rng.random(), rng.choice(edge_case_values)]),
        )
        for model, scoring_days in days_by_model.items()
        for day in scoring_days
        for user_id in rng.sample(user_ids, len(user_ids) - 5)
    ]
    return rows + rng.sample(rows, 40)


def _train_configs() -> list[tuple]:
    valid_config = {
        "start": "2024-01-02",
        "checkpoint": "2024-03-15",
        "features": list(FEATURES),
        "target": TARGET,
        "model": "logistic_regression",
        "params": [],
        "tracking": True,
    }
    overrides = [
        {"params": [("C", "-1"), ("C", "0.5"), ("max_iter", None)]},
        {
            "start": "2024-02-01",
            "features": ["solved_total", "days_offline", "days_offline"],
            "tracking": False,
        },
        {"params": [("C", "plenty")]},
        {"start": "1969-12-31", "checkpoint": "2024-04-29"},
        {"start": "2024-04-01"},
        {"checkpoint": "2024-01-10"},
        {"checkpoint": "2024-01-02"},
        *(
            {"checkpoint": text}
            for text in [
                "2024-02-30",
                "2024-3-15",
                "2024-03-15\n",
                " 2024-03-15",
                "0000-01-01",
            ]
        ),
        {"model": "Random_Forest"},
        {"target": "target_7d"},
        *(
            {"features": names}
            for names in [[], ["days_offline", None], ["days_offline "]]
        ),
        *({name: None} for name in valid_config),
    ]
    return [
        (config_id, *(valid_config | override).values())
        for config_id, override in enumerate(overrides, 1)
    ]


def _run_log(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    counts = [0.0, 0.0, 3.0, 8.0, None, NAN, float("inf")]
    metric_values = {
        "roc_auc": [0.0, 0.7, 0.8, 0.8, 0.8, 1.0, 1.2, None, NAN],
        **dict.fromkeys(["true_positive", "false_positive", "false_negative"], counts),
    }
    param_values = {
        "checkpoint": ["2023-05-01", "2023-05-01", "May", None],
        "model_name": [*MODEL_NAMES[:2], None],
        "target": [TARGET],
        "depth": ["1", "1.0", "", None],
    }
    run_ids = [f"{rng.getrandbits(128):032x}" for _ in range(150)]
    logs = []
    for choices in (metric_values, param_values):
        rows = [
            (run_id, name, rng.choice(values))
            for run_id in run_ids
            for name, values in choices.items()
        ]
        logs.append(rng.sample(rows, len(rows) * 9 // 10) + rng.sample(rows, 40))
    return logs[0], logs[1]


def _outreach(rng: random.Random) -> list[tuple]:
    days = [None, *(START + timedelta(offset) for offset in range(120))]
    channels = [None, "", " ", "email", " Email ", "PUSH", "Émail", "call\t"]
    user_ids = [*LEARNER_IDS * 8, *[GUEST] * 200, ADMIN, 905]
    contacts = [
        (user_id, rng.choice(days), rng.choice(channels)) for user_id in user_ids
    ]
    return contacts + contacts[::9]
