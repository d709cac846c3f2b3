"""Compare the named corpus queries with SQL or brute-force reference implementations on the small dataset."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.__main__ import main
from lapsewatch.llm.warc_records import sha1_base32
from tests.llm.corpora import words_of
from tests.llm.test_bpe import BY_PIECES
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_simhash import reference_components, plain_simhash
from tests.support import assert_same_rows, get_test_data_dir, collect_sorted_tuples

DATA_DIR = get_test_data_dir("sf0.001")
DOCUMENTS = pq.read_table(f"{DATA_DIR}/documents.parquet").sort_by("doc_id")
IDS, TEXTS = (DOCUMENTS[name].to_pylist() for name in ("doc_id", "text"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["boilerplate_free_texts", "repeated_passages"])
def test_query_matches_reference_sql(spark, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{DATA_DIR}/documents.parquet'"
        )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, DATA_DIR), expected)


def test_simhash_near_duplicates(spark):
    codes = list(map(plain_simhash, TEXTS))
    expected = [
        (IDS[index], f"{codes[index]:016x}", IDS[root])
        for index, root in reference_components(codes).items()
    ]
    assert (
        collect_sorted_tuples(queries.simhash_near_duplicates(spark, DATA_DIR))
        == expected
    )


def test_token_round_trip(spark):
    expected = [
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in zip(IDS, TEXTS, map(BY_PIECES, TEXTS))
    ]
    assert collect_sorted_tuples(queries.token_round_trip(spark, DATA_DIR)) == expected


def test_language_model_scores(spark):
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in IDS]
    reference = ReferenceKatzModel(
        [text for text, is_held_out in zip(TEXTS, held_out) if not is_held_out], order=2
    )
    counts = reference.successors[()]
    actual = (
        queries.language_model_scores(spark, DATA_DIR).toPandas().sort_values("doc_id")
    )
    assert list(actual.held_out) == held_out and set(actual.train_tokens) == {
        counts.total()
    }
    for row, text in zip(actual.itertuples(), TEXTS, strict=True):
        token_counts = np.array(
            [counts[token] for token in [*words_of(text, lower=True), None]]
        )
        base_score = np.log10(
            (token_counts + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        ).sum()
        expected = (
            len(token_counts),
            np.count_nonzero(token_counts),
            base_score,
            reference.score(text),
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected
        )
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )


def test_warc_round_trip_via_cli(spark, tmp_path):
    main(["warc_round_trip", DATA_DIR, "--output", str(tmp_path / "out")])
    pages = pq.read_table(f"{DATA_DIR}/pages.parquet").sort_by("page_id").to_pylist()
    first_id_by_html = {}
    expected = []
    for page in pages:
        payload = page["html"].encode()
        first_id = first_id_by_html.setdefault(page["html"], page["page_id"])
        record_fields = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected.append(
            (page["page_id"], len(payload), sha1_base32(payload), *record_fields)
        )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == expected
