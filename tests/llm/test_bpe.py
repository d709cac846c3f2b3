import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lapsewatch.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks
from lapsewatch.llm.bpe_prefixes import PrefixTable, Vocabulary
from lapsewatch.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import collect_sorted_tuples

RANKS = read_ranks(VOCABULARY_FILE)
VOCABULARY = Vocabulary(RANKS)
CODEC = BytePairCodec(RANKS)


def build_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


BY_PIECES = build_tiktoken_encoder(RANKS)
IN_ONE_PIECE = build_tiktoken_encoder(RANKS, r"[\s\S]+")


def test_encoding_matches_tiktoken_and_round_trips(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  <|endoftext|> we'll 12345 ...\n\n  end ",
        generate_text(1, 20_000),
        "ab" * 5000 + "=" * 999,
    ]
    encoded_df = documents(spark, texts).withColumn("ids", CODEC.encode(col("text")))
    actual = collect_sorted_tuples(
        encoded_df.select("doc_id", "ids", CODEC.decode(col("ids")))
    )
    assert actual == [
        (doc_id, BY_PIECES(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("ae 'stlr\n\x1c\x85\xa0 　é1.日🙂"))
def test_encoding_matches_tiktoken_for_arbitrary_text(text):
    assert CODEC.encode_slice(pa.array([text])).to_pylist() == [BY_PIECES(text)]


def test_pretokenization_matches_tiktoken_across_unicode_characters():
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0xD800 or 0xDFFF < code < 0x40000
    ]
    texts = [
        "".join(f"{character}'s " for character in characters[i : i + 4096])
        for i in range(0, 0x40000, 4096)
    ]
    encoded = BytePairCodec(RANKS).encode_slice(pa.array(texts)).to_pylist()
    assert [ids == BY_PIECES(text) for ids, text in zip(encoded, texts)] == [
        True
    ] * len(texts)


@pytest.mark.parametrize("seed", range(20))
def test_vocabularies_with_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(200)]
    assert BytePairCodec(ranks).encode_slice(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


def test_append_encodes_every_prefix():
    text = generate_text(2, 60).replace(" ", "")
    prefixes = PrefixTable(VOCABULARY)
    for start in range(0, len(text), 7):
        prefixes.append(text[start : start + 7].encode())
    assert [prefixes.ids(length) for length in range(len(text) + 1)] == [
        IN_ONE_PIECE(text[:length]) for length in range(len(text) + 1)
    ]


def test_edit_recomputes_only_nearby_prefixes():
    rng = random.Random(0)
    prefixes = PrefixTable(VOCABULARY)
    prefixes.append(generate_text(3, 2000).encode())
    for seed in range(60):
        start = rng.choice([0, len(prefixes.data), rng.randrange(len(prefixes.data))])
        n_recomputed = prefixes.replace(
            start, start + rng.randrange(9), generate_text(seed, seed % 3).encode()
        )
        assert n_recomputed < 5 * VOCABULARY.longest
        assert prefixes.ids() == IN_ONE_PIECE(prefixes.data.decode())


def test_edit_in_repeated_characters_retokenizes_entire_run():
    prefixes = PrefixTable(VOCABULARY)
    prefixes.append(b"a" * 999 + b" end")
    prefixes.replace(0, 1, b"")
    assert prefixes.ids() == IN_ONE_PIECE("a" * 998 + " end")


def test_decode_returns_null_for_invalid_token_ids(spark):
    id_lists = [None, [], [RANKS[b"a"], None], [10**9], [RANKS[b"a"]]]
    df = table(spark, list(enumerate(id_lists)), "n long, ids array<int>")
    assert [
        data
        for _, data in collect_sorted_tuples(df.select("n", CODEC.decode(col("ids"))))
    ] == [None, b"", None, None, b"a"]


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(CODEC.encode(col("text"))).collect() == []
