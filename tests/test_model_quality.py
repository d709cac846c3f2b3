"""Test that tree models beat the days_offline baseline AUC on a dataset with thousands of learners."""

import pytest

from lapsewatch.queries import features_sql, modelling
from tests.support import (
    baseline_auc,
    exact_auc,
    get_test_data_dir,
    split_train_test,
    run_sql_to_pandas,
)


@pytest.fixture(scope="module")
def test_rows():
    return split_train_test(
        run_sql_to_pandas(get_test_data_dir("sf0.1"), features_sql.FEATURE_TABLE)
    )[1]


@pytest.mark.parametrize(
    "query", [modelling.train_boosted_trees, modelling.train_random_forest]
)
def test_tree_models_beat_days_offline_baseline(spark, test_rows, query):
    scored = query(spark, get_test_data_dir("sf0.1")).toPandas()
    assert len(scored) == len(test_rows) >= 5000
    assert exact_auc(scored.label, scored.pred_proba) > baseline_auc(test_rows)
