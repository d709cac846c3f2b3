import pytest
from pyspark.sql.functions import col, lit, nullif

from lapsewatch.sources import sieve


@pytest.mark.parametrize(
    ("n_words", "most_candidates"), [(sieve.SIEVE_WORDS, 110), (1, 1001)]
)
def test_filter_has_no_false_negatives_or_dropped_rows_at_any_size(
    spark, monkeypatch, n_words, most_candidates
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", n_words)
    df = spark.range(-500, 501).select(nullif("id", lit(500)).alias("key"))
    keys_df = df.where("key % 10 = 0 OR key IS NULL").select(col("key").cast("int"))
    candidates, non_candidates = (
        [row.key for row in split_df.collect()]
        for split_df in sieve.split_by_candidate_keys(df, keys_df, ["key"])
    )
    assert {None, *range(-500, 500, 10)} <= set(candidates) and len(
        candidates
    ) <= most_candidates
    assert sorted(candidates + non_candidates, key=str) == sorted(
        [None, *range(-500, 500)], key=str
    )
