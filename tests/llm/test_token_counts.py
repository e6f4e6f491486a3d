import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallyworks.llm import queries
from tallyworks.llm.token_counts import SPACE_MARKER, UnigramCounter, count_tokens
from tests.llm.support import run_corpus_sql
from tests.support import make_df, collect_sorted_rows

# Use only a few distinct scores so that ties are common.
SCORES = st.sampled_from([-1.0, -2.0, -3.0])
VOCABULARIES = st.dictionaries(
    st.text(f"ab{SPACE_MARKER}", min_size=1, max_size=3), SCORES, min_size=1
)


@pytest.mark.parametrize("byte_fallback", [False, True])
@settings(deadline=None, database=None, max_examples=500)
@given(
    scores=VOCABULARIES,
    texts=st.lists(st.text(f"aabb{SPACE_MARKER}é", max_size=25), max_size=5),
)
def test_counts_match_tokenizers_library_for_ties_and_unknown_characters(
    byte_fallback, scores, texts
):
    pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        *scores.items(),
    ]
    model = Unigram(pieces, 0, byte_fallback)
    assert UnigramCounter(scores, byte_fallback).count(texts) == [
        len(model.tokenize(text)) for text in texts
    ]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count(["abcd"]) == [3]


def test_counts_match_tokenizers_library_with_same_vocabulary(spark, corpus):
    processor = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    model = Unigram(
        [
            (processor.id_to_piece(i), processor.get_score(i))
            for i in range(processor.get_piece_size())
        ],
        0,
        True,
    )
    rows = run_corpus_sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1", corpus
    )
    expected = [
        (doc_id, len(model.tokenize(processor.normalize(text))))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(queries.unigram_token_counts(spark, corpus)) == expected


@settings(deadline=None, database=None, max_examples=200)
@given(scores=VOCABULARIES, texts=st.lists(st.text("aabb é", max_size=25), max_size=5))
def test_counts_from_unigram_model_file_match_sentencepiece(
    tmp_path_factory, scores, texts
):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # A model file is a protocol buffer of pieces, each with a text, a score and a type (2: unknown).
    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    path = tmp_path_factory.getbasetemp() / "unigram.model"
    path.write_bytes(b"".join(encode_field(1, piece) for piece in pieces))
    model = SentencePieceProcessor(model_file=str(path))
    assert UnigramCounter.from_sentencepiece(path).count(texts) == [
        len(model.encode(text)) for text in texts
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = make_df(spark, "doc_id long, text string", [(None, "aa?")] * 2)
    counter = UnigramCounter({"a": -1.0}, False)
    assert collect_sorted_rows(count_tokens(docs, counter)) == [(None, 3)] * 2
    assert count_tokens(docs.limit(0), counter).count() == 0
