import random

from pyspark.sql.functions import col

from lapsewatch.llm.bpe_edits import append_text, replace_text
from tests.llm.corpora import table
from tests.llm.test_bpe import BY_PIECES, CODEC, RANKS
from tests.support import collect_sorted_tuples

SCHEMA = "n long, ids array<int>, start int, stop int, new string"


def test_replace_and_append_match_full_reencoding(spark):
    rng = random.Random(0)

    def generate_random_text(parts_limit):
        parts = [
            " ",
            " ",
            "  ",
            "\n",
            "the",
            "re",
            "'",
            "s",
            "é",
            "\xa0",
            "日本",
            "12",
            ".",
        ]
        return "".join(rng.choices(parts, k=rng.randrange(parts_limit)))

    cases = [
        (
            generate_random_text(25),
            *sorted(rng.choices(range(30), k=2)),
            generate_random_text(4),
        )
        for _ in range(1000)
    ]
    df = table(
        spark,
        [(n, BY_PIECES(text), *edit) for n, (text, *edit) in enumerate(cases)],
        SCHEMA,
    )
    ids, start, stop, new = map(col, ("ids", "start", "stop", "new"))
    assert collect_sorted_tuples(
        df.select(
            "n",
            replace_text(CODEC, ids, start, stop, new),
            append_text(CODEC, ids, new),
        )
    ) == [
        (
            n,
            BY_PIECES(text[:start_index] + new_text + text[stop_index:]),
            BY_PIECES(text + new_text),
        )
        for n, (text, start_index, stop_index, new_text) in enumerate(cases)
    ]


def test_replace_returns_null_for_null_inputs_or_undecodable_ids(spark):
    edits = [
        (None, 0, 0, "a"),
        ([], None, 0, "a"),
        ([], 0, 0, None),
        ([-1], 0, 0, "a"),
        ([RANKS[b"\xff"]], 0, 0, "a"),
    ]
    df = table(spark, [(n, *edit) for n, edit in enumerate(edits)], SCHEMA)
    assert collect_sorted_tuples(
        df.select(replace_text(CODEC, *map(col, df.columns[1:])))
    ) == [(None,)] * len(edits)
