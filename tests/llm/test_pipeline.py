"""Tests for each stage of the corpus pipeline. All texts and insults are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when, xxhash64

import corpus_pipeline
from lapsewatch.llm.bpe import BytePairCodec, read_ranks
from lapsewatch.llm.queries import VOCABULARY_FILE
from lapsewatch.llm.staging import store
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import checkpoint_root
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights reserved."


def corpus():
    texts = {doc_id: f"{generate_text(doc_id, 50)}\n{FOOTER}" for doc_id in range(240)}
    texts |= {
        300
        + index: f"{generate_text(300 + index, 20)} idiot {generate_text(400 + index, 20)} loser"
        for index in range(40)
    }
    texts |= {
        500: texts[0],
        501: texts[0].upper().replace(FOOTER.upper(), FOOTER),
        502: FOOTER,
    }
    texts |= {600 + index: text for index, text in enumerate(EDGE_CASE_TEXTS)}
    rows = [
        (doc_id, text, "en", f"site{doc_id % 12:02}", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return [
        *rows,
        rows[1],
        (None, "no id at all", None, None, None),
        (700, generate_text(700, 30), None, None, None),
    ]


def write_tables(spark, data_dir, rows):
    labels = [(row[0], int("idiot" in (row[1] or ""))) for row in rows]
    table(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), corpus())
    conflicting_columns = (
        "score",
        "toxic",
        "document",
        "n_lines_removed",
        "component_id",
        "copies",
        "unit",
        "token_ids",
    )
    results = {
        "input": with_conflicting_columns(
            spark.read.parquet(f"{data_dir}/documents.parquet"), *conflicting_columns
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = store(stage(spark, list(results.values())[-1], data_dir))
    return results


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_schema(outputs):
    assert [df.dtypes for df in outputs.values()][:-1] == [
        outputs["input"].dtypes
    ] * len(corpus_pipeline.STAGES)


def test_toxicity_stage_drops_exactly_the_toxic_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == Counter(range(300, 340))


def test_learns_rare_insult_from_large_labelled_corpus(spark, tmp_path):
    labels_df = spark.range(16_000).select(
        col("id").alias("doc_id"), (col("id") % 2).alias("toxic")
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rare_insult_ids = [
        row.doc_id
        for row in labels_df.where("toxic = 1")
        .orderBy(xxhash64("doc_id").desc())
        .take(30)
    ]
    text = (
        when(col("doc_id").isin(rare_insult_ids), "nitwit")
        .when(col("toxic") == 1, "stupid")
        .otherwise("gentle")
    )
    non_toxic_df = corpus_pipeline.drop_toxic(
        spark, labels_df.select("doc_id", text.alias("text")), str(tmp_path)
    )
    assert ids(non_toxic_df) == Counter(range(0, 16_000, 2))


def test_line_dedup_removes_footer_and_drops_footer_only_document(outputs):
    assert ids(outputs["toxicity"]) - ids(outputs["line_dedup"]) == Counter([502])
    row = outputs["line_dedup"].where("doc_id = 5").first()
    assert (row.text, row.n_chars, row.n_lines_removed) == (
        generate_text(5, 50),
        len(generate_text(5, 50)),
        "mine",
    )


def test_near_dedup_keeps_one_document_per_component(outputs):
    assert ids(outputs["line_dedup"]) - ids(outputs["simhash_near_dedup"]) == Counter(
        [1, 500, 501, 601, 602, None]
    )


def test_source_mix_matches_weights(outputs):
    before, after = Counter(), Counter()
    for word_counts, stage in ((before, "simhash_near_dedup"), (after, "source_mix")):
        for row in outputs[stage].collect():
            word_counts[row.source] += len(words_of(row.text))
    words_per_weight = (before.total() - 3 * before[None]) / 24
    assert after[None] == 3 * before[None]
    assert all(
        abs(after[f"site{index:02}"] - words_per_weight * (index % 3 + 1)) <= 200
        for index in range(12)
    )


def test_tokens_decode_to_source_mix_texts(outputs):
    text = (
        BytePairCodec(read_ranks(VOCABULARY_FILE))
        .decode(col("token_ids"))
        .cast("string")
    )
    decoded = outputs["byte_bpe"].select("doc_id", text).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        map(tuple, outputs["source_mix"].select("doc_id", "text").collect())
    )


@pytest.fixture
def calls(monkeypatch):
    """Patch in three stub stages that each append their name to the text. Return the list that records their calls."""
    called_stages = []

    def make_stub_stage(name):
        def stage(spark, docs_df, data_dir):
            called_stages.append(name)
            return store(docs_df).withColumn("text", concat("text", lit(name)))

        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stub_stage, "abc")))
    return called_stages


def test_run_leaves_only_final_result_in_checkpoint_dir(spark, tmp_path, calls):
    checkpoint_dir = Location(spark, checkpoint_root(spark))
    before = set(checkpoint_dir.names())
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(1, "-", "en", "site", 1)])
    )
    assert (
        len(set(checkpoint_dir.names()) - before) == 1
        and result_df.first().text == "-abc"
    )


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch, calls
):
    data_dir = write_tables(spark, tmp_path, [(1, "-", "en", "site", 1)])
    work_dir = str(tmp_path / "work")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="cluster is gone"
    ):
        failing_stage = "b", lambda spark, docs_df, data_dir: docs_df.where(
            raise_error("cluster is gone").isNull()
        )
        patch.setattr(
            corpus_pipeline, "STAGES", [corpus_pipeline.STAGES[0], failing_stage]
        )
        corpus_pipeline.run_with_checkpoints(spark, data_dir, work_dir)
    assert Location(spark, work_dir).names() == ["a", "input_version.txt"]
    for _ in range(2):
        assert [
            row.text
            for row in corpus_pipeline.run_with_checkpoints(
                spark, data_dir, work_dir
            ).collect()
        ] == ["-abc"]
    assert calls == ["a", "b", "c"]

    table(spark, [(2, "new", "en", "site", 3)], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other documents or labels"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, work_dir)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "source", "token_ids", "n_tokens"]
        and result_df.isEmpty()
    )
