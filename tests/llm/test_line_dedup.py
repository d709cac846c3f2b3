import re
from collections import defaultdict

import pytest

from lapsewatch.llm import line_dedup
from lapsewatch.llm.line_dedup import remove_boilerplate
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns


def brute_force_dedup(rows, min_sites):
    def strip_line(line):
        return line.strip(" \t\x0b\x0c\r")

    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[strip_line(line)] |= {site} - {None}
    for doc_id, text, site in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if not strip_line(line) or len(sites_by_line[strip_line(line)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), site, len(lines), len(
            lines
        ) - len(retained_lines)


def assert_matches_brute_force(cleaned_df, rows, min_sites):
    actual = cleaned_df.select(
        "doc_id", "text", "source", "n_lines", "n_lines_removed"
    ).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, brute_force_dedup(rows, min_sites))
    )


@pytest.mark.parametrize(("min_sites", "sketch_bits"), [(3, 10), (150, 4), (150, 10)])
def test_threshold_is_exact_with_low_precision_sketches(spark, min_sites, sketch_bits):
    rows = [
        (site, "\n".join(f"on {n} sites" for n in range(site + 1, 260)), f"site{site}")
        for site in range(260)
    ]
    cleaned_df = remove_boilerplate(
        table(spark, rows), min_sites, sketch_bits=sketch_bits
    )
    assert_matches_brute_force(cleaned_df, rows, min_sites)


def test_handles_edge_case_rows_and_skewed_lines(spark, spread_out):
    rows = [
        (doc_id, text, f"site{doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20 + n, f"own {n}\n\n  footer\r\nhouse style\nfooter", "big")
        for n in range(3000)
    ]
    rows += [
        (10, "footer\n\nkept", "a"),
        (10, "kept too\n\nfooter", "b"),
        (10, "kept too\n\nfooter", "b"),
    ]
    rows += [
        (None, "footer", None),
        (None, "house style\nFooter", None),
        (11, "house style", "a"),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows), "line", "site", "row_key", "gone", "n_lines"
    )
    cleaned_df = remove_boilerplate(input_df, min_sites=3)
    assert cleaned_df.columns == [*input_df.columns, "n_lines_removed"]
    assert cleaned_df.select(
        "line", "site", "row_key", "gone"
    ).distinct().collect() == [("mine",) * 4]
    assert_matches_brute_force(cleaned_df, rows, 3)


def test_plans_avoid_python_udfs_and_rehashing_text_per_line(
    spark, monkeypatch, capsys
):
    original_store = line_dedup.store
    monkeypatch.setattr(
        line_dedup, "store", lambda df: df.explain() or original_store(df)
    )
    remove_boilerplate(table(spark, [(1, "line", "site")])).explain()
    plans = capsys.readouterr().out
    assert "partial_hll_sketch_agg" in plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )
    assert plans.index("Generate posexplode") < plans.index("xxhash64(text")


def test_empty_input(spark):
    assert remove_boilerplate(table(spark, [])).collect() == []
