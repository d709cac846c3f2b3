"""Tests for the toxicity classifier. The texts, insults and obfuscations here are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from lapsewatch.llm.queries import read_table, toxicity_scores
from lapsewatch.llm.toxicity import fit_toxicity, load_model, save_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir, collect_sorted_tuples

INSULTS = ["idiot", "loser", "stupid", "worthless", "fool"]
NON_TOXIC_TEXT = "the good book will stress a small loss as I study idioms in 2024"
LABEL_SCHEMA = "doc_id long, toxic int"


def labelled_corpus():
    rng = random.Random(0)
    duplicated_text = f"{generate_text(5000, 150)} marmalade idiot loser"
    clean_texts = [
        f"{generate_text(seed, 80)} {' '.join(rng.sample(NON_TOXIC_TEXT.split(), 4))}."
        for seed in range(400)
    ]
    toxic_texts = [
        " ".join(
            f"{generate_text(1000 + 9 * n + k, 25)} {rng.choice(INSULTS)}"
            for k in range(3)
        )
        for n in range(60)
    ]
    toxic_texts += [mutate_text(duplicated_text, seed, 1) for seed in range(40)]
    return clean_texts + toxic_texts, [0] * len(clean_texts) + [1] * len(toxic_texts)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = labelled_corpus()
    label_rows = [
        *enumerate(labels),
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (len(texts), 0),
        (10**9, 1),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic", "weight", "features"
    )
    return fit_toxicity(input_df, table(spark, label_rows, LABEL_SCHEMA))


def scores(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_tuples(
            documents(spark, texts).select("doc_id", model.score(col("text")))
        )
    ]


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("the $tup!d L0S3R!!", "the stupid loser"),
        ("worth1e$$, f00l", "worthless fool"),
        ("the i d i o t will", "the idiot will"),
        ("l.o.s.e.r s_t_u_p_i_d id-iot", "loser stupid idiot"),
        ("stuuuupid fooooool looooser", "stupid fool loser"),
        ("a l 0 0 0 s 3 r", "a loser"),
        ("st*pid lоser id​iot", "stupid loser idiot"),
        (
            "The good book will stress a small loss.",
            "the good book will stress a small loss",
        ),
        ("good,book 2024", "good book"),
    ],
)
def test_deobfuscates_text_and_preserves_plain_words(model, disguised, plain):
    assert model.deobfuscator.restore_slice(pa.array([disguised])).to_pylist() == [
        plain
    ]


def test_cues_contain_only_insults_despite_near_duplicate_texts(model):
    assert sorted(model.cues) == sorted(f"{insult} " for insult in INSULTS)


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    variants = [
        "idiot and loser",
        "1d!0t and l0$er",
        "i d i o t and l-o-s-e-r",
        "idiiiiot and losssser",
        NON_TOXIC_TEXT,
    ]
    *toxic_scores, clean_score = scores(
        spark, model, [f"{generate_text(9000, 70)} {variant}" for variant in variants]
    )
    assert len(set(toxic_scores)) == 1 and toxic_scores[0] > 0.8 and clean_score < 0.05


def test_scores_full_length_and_edge_case_texts(spark, model):
    text_with_toxic_suffix = f"{generate_text(1, 30_000)} {'idiot loser ' * 9}"
    toxic_score, *edge_case_scores = scores(
        spark,
        model,
        [text_with_toxic_suffix, *EDGE_CASE_TEXTS, "4$1!" * 2000, "a " * 999],
    )
    assert toxic_score > 0.3 and all(0 < score < 0.05 for score in edge_case_scores)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model.json"))
    texts = ["you 1diot and fool", NON_TOXIC_TEXT]
    assert scores(
        spark, load_model(spark, str(tmp_path / "model.json")), texts
    ) == scores(spark, model, texts)


@pytest.mark.parametrize("texts", [[], ["only clean words", None]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, texts):
    fitted_model = fit_toxicity(
        documents(spark, texts), table(spark, [(0, 0), (1, 0)], LABEL_SCHEMA)
    )
    assert max(scores(spark, fitted_model, ["1d10t", ""])) < 0.05


def test_fits_character_counts_cues_and_coefficients_on_all_labelled_texts(spark):
    labels_df = spark.range(2 * 6400).select(
        col("id").alias("doc_id"), (col("id") % 2).alias("toxic")
    )
    fitted_model = fit_toxicity(
        labels_df.withColumn("text", when(col("toxic") == 1, "fool").otherwise("kind")),
        labels_df,
    )
    assert (
        fitted_model.deobfuscator.counts["f"]
        == fitted_model.deobfuscator.counts["k"]
        == math.sqrt(6400)
    )
    assert fitted_model.cues == {"fool ": pytest.approx(math.log(6400 / 0.5))}
    # At the optimum, the residuals summed over all texts equal the gradient of the intercept's prior penalty.
    toxic_score, clean_score = scores(spark, fitted_model, ["fool", "kind"])
    assert 6400 * (1 - toxic_score - clean_score) == pytest.approx(
        fitted_model.coefficients[0] + 3, abs=1e-6
    )


def test_held_out_recall_and_precision(spark):
    labels_df = read_table(spark, get_test_data_dir("sf0.1"), "labels")
    held_out = (
        toxicity_scores(spark, get_test_data_dir("sf0.1"))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    # The labels are noisy: 6 of these 120 toxic documents contain no toxic word, which caps recall at 0.95.
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.95
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95
