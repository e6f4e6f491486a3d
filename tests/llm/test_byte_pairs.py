import os
from functools import cache
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyworks.llm import byte_pairs, queries
from tallyworks.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decoded,
    apply_text_edit,
    encode_documents,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose, run_corpus_sql
from tests.support import make_df, collect_sorted_rows

TEXTS = st.text() | st.text(" \n\t'sdtea0é-= \x1c", max_size=60)


@cache
def codecs(name="byte_bpe_50k"):
    codec = BytePairCodec.from_rank_file(
        Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    )
    ranks = {token: rank for rank, token in enumerate(codec.tokens)}
    return (
        codec,
        tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary,
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS))
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    codec, reference_encode = codecs(name)
    ids = codec.encode(texts)
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_pretokenization_matches_tiktoken():
    codec, reference_encode = codecs()
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    encoded = codec.encode(texts).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded, strict=True)
        if ids != reference_encode(text)
    ] == []


def test_full_caches_stay_bounded_without_changing_token_ids(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MEMO_BYTES", 2_000)
    monkeypatch.setattr(byte_pairs, "_MEMO_PAIRS", 10)
    codec = queries.load_standard_codec()
    reference_encode = codecs()[1]
    for text in [*map(prose, range(5)), *EDGE_CASE_TEXTS[1:], prose(0), ""]:
        assert codec.encode([text]).to_pylist() == [reference_encode(text)]
    assert 0 < len(codec._memo) < 13 and len(codec._verdicts) <= 10


def test_incremental_encoding_matches_tiktoken_for_every_prefix():
    (codec, reference_encode), word, prefix_table = (
        codecs(),
        "aaaaaaaaacounterrevolutionariesssssssss",
        [],
    )
    for end in range(1, len(word) + 1):
        codec.extend(prefix_table, word[:end].encode())
        assert codec.read_off(prefix_table) == reference_encode(word[:end])


@settings(deadline=None, database=None, max_examples=1000)
@given(TEXTS, st.integers(0, 40), st.integers(0, 5), TEXTS)
def test_edit_matches_full_reencoding(text, start, length, replacement):
    codec, reference_encode = codecs()
    edited_text = text[:start] + replacement + text[start + length :]
    assert codec.edit(
        reference_encode(text), start, start + length, replacement
    ) == reference_encode(edited_text)


def test_digests_match_tiktoken(spark, corpus):
    expected = []
    for doc_id, text in run_corpus_sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1", corpus
    ):
        ids = codecs()[1](text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.byte_pair_digests(spark, corpus)) == expected


def test_token_id_columns_support_append_and_decode(spark):
    codec, _ = codecs()
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(None, text) for text in EDGE_CASE_TEXTS * 2],
    ).coalesce(1)
    appended_ids = apply_text_edit("ids", lit(10**6), lit(10**6), lit("ing"), codec)
    result_df = encode_documents(docs_df, codec).select(
        decoded(appended_ids, codec).cast("string")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (f"{text or ''}ing",) for text in EDGE_CASE_TEXTS * 2
    )
    edge_case_df = make_df(
        spark, "ids array<int>", [(None,), ([None],), ([-1],), ([10**6],), ([],)]
    ).coalesce(1)
    assert [row[0] for row in edge_case_df.select(decoded("ids", codec)).collect()] == [
        None,
        None,
        None,
        None,
        b"",
    ]
    assert encode_documents(docs_df.limit(0), codec).count() == 0


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        BytePairCodec([bytes([byte]) for byte in range(256)] + [b"abc"])
