"""Test metrics, running totals and the risk report against hand-computed or brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from lapsewatch.operators import metrics
from lapsewatch.operators.ordering import add_row_index, add_running_totals
from lapsewatch.operators.report import risk_report
from lapsewatch.sources.literals import create_local_df
from tests.support import collect_sorted_tuples


def compute_metrics(spark, rows):
    scored_df = create_local_df(spark, rows, "label int, pred_proba double")
    return tuple(metrics.evaluate(metrics.count_labels_by_score(scored_df)).first())


def test_auc_ties_get_half_credit_and_class_threshold_is_exclusive(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.2), (0, 0.1)]
    assert compute_metrics(spark, rows) == (pytest.approx(7.5 / 9), 2, 2, 1, 1)


def test_auc_is_null_for_single_class(spark):
    assert compute_metrics(spark, [(1, 0.9), (1, 0.2)]) == (None, 1, 0, 0, 1)


def test_auc_equals_fraction_of_concordant_pairs(spark, spread_out):
    rng = np.random.default_rng(3)
    scores = rng.random(600).round(2)
    labels = (rng.random(600) < scores).astype(int)
    pairwise_diffs = scores[labels == 1, None] - scores[None, labels == 0]
    auc, *_ = compute_metrics(spark, list(zip(labels.tolist(), scores.tolist())))
    assert auc == pytest.approx((np.sign(pairwise_diffs).mean() + 1) / 2, abs=1e-12)


def test_running_totals_for_group_spanning_range_partitions(spark, spread_out):
    rng = np.random.default_rng(4)
    teams = rng.choice([1] * 8 + [0, 2], 3000)
    input_pdf = pd.DataFrame(
        {"team": teams, "turn": rng.permutation(3000), "n": rng.integers(0, 9, 3000)}
    )
    totals_df = add_running_totals(
        spark.createDataFrame(input_pdf), ["team"], [desc("turn")], ["n"]
    )
    by_team = input_pdf.sort_values("turn", ascending=False).groupby("team").n
    expected = input_pdf.assign(
        n_through=by_team.cumsum(), n_total=by_team.transform("sum")
    )
    assert collect_sorted_tuples(totals_df) == sorted(
        expected.itertuples(index=False, name=None)
    )


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_rows_are_indexed_and_returned_in_sort_order(spark, spread_out, size):
    indexed_df = add_row_index(
        spark.range(size).withColumn("tie", lit(0)), ["tie", desc("id")], "place"
    )
    assert [(row.place, row.id) for row in indexed_df.collect()] == list(
        enumerate(reversed(range(size)))
    )


def test_report_rounds_totals_first_and_fills_nulls_last(spark):
    totals = [
        (1, 10.004),
        (2, 10.0),
        (3, 49.999),
        (4, 10.0),
        (5, None),
        (6, 0.125),
        (9, 1.0),
        (10, 10.0),
        (11, 10.0),
    ]
    gradebook = create_local_df(spark, totals, "user_id bigint, total double")
    predictions = create_local_df(
        spark,
        [(1, 0.2), (2, 0.8), (3, 0.9), (11, 0.0)],
        "user_id bigint, pred_proba double",
    )
    report = risk_report(
        gradebook,
        predictions,
        [9],
        50,
        {"total": "Punkte", "pred_proba": "Risiko in Prozent"},
    )
    assert report.columns == ["row_index", "user_id", "Punkte", "Risiko in Prozent"]
    assert report.collect() == [
        (0, "2", 10.0, 0.8),
        (1, "1", 10.0, 0.2),
        (2, "11", 10.0, 0.0),
        (3, "4", 10.0, 0.0),
        (4, "10", 10.0, 0.0),
        (5, "6", 0.12, 0.0),
    ]
