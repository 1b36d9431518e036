import struct
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm import queries
from claimbook.llm.pieces import PieceModel, decode_pieces, encode_pieces
from claimbook.llm.tokenizer_files import tokenizer_path
from claimbook.llm.trie import DoubleArrayTrie
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    make_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df, read_table_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "the",
    "ing",
    "un",
    "a",
    "é",
    "世",
    "🦜",
    "▁",
    "<s>",
    "1",
    "\x00",
    "...",
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL)
    )


@settings(max_examples=100, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.randoms())
def test_trie_finds_every_key_at_every_position(keys, rng):
    entries = {key: value for value, key in enumerate(keys)}
    data = b"".join(rng.sample(sorted(keys), len(keys))) + b"\xff\x00"
    starts = np.arange(len(data))
    limits = np.full(len(data), len(data))
    matches = DoubleArrayTrie.build(entries).prefixes(
        np.frombuffer(data, np.uint8), starts, limits
    )
    assert sorted(zip(*matches)) == sorted(
        (start, start + len(key), value)
        for start in starts
        for key, value in entries.items()
        if data.startswith(key, start)
    )


def test_encoding_uses_viterbi_path_and_round_trips(model, library):
    special_ids = range(library.piece_to_id("<0xFF>") + 1)
    scores = {
        library.id_to_piece(piece_id).replace("▁", " "): model.scores[piece_id]
        for piece_id in range(len(special_ids), library.get_piece_size())
    }
    unk_score = model.scores[model.unknown_id]

    def compute_best_score(text: str) -> float:
        best = [0.0]
        for end in range(1, len(text) + 1):
            candidates = (
                best[start] + scores.get(text[start:end], -np.inf)
                for start in range(end)
            )
            best.append(
                max(*candidates, best[-1] + scores.get(text[end - 1], unk_score))
            )
        return best[-1]

    def score_path(ids: list[int]) -> float:
        fallback_text = bytes(
            piece_id - model.byte_ids[0] for piece_id in ids if piece_id in special_ids
        ).decode()
        return sum(model.scores[ids]) + unk_score * len(fallback_text)

    text_strategy = st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=10
    ).map("".join)

    @settings(max_examples=150, deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def check_encoding(texts):
        encoded = model.encode(pa.array(texts))
        assert model.decode(encoded).to_pylist() == [text.encode() for text in texts]
        expected = [compute_best_score(text and f" {text}") for text in texts]
        assert list(map(score_path, encoded.to_pylist())) == pytest.approx(expected)

    check_encoding()


def serialize_unigram_model(
    processor, scores: np.ndarray, remove_extra_whitespaces: bool
) -> bytes:
    """Serialize the pieces and scores as a unigram model in protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece_id: int) -> bytes:
        type_checks = {
            2: processor.is_unknown,
            3: processor.is_control,
            6: processor.is_byte,
        }
        piece_type = next(
            (
                type_id
                for type_id, predicate in type_checks.items()
                if predicate(piece_id)
            ),
            1,
        )
        piece_field = encode_field(1, processor.id_to_piece(piece_id).encode())
        return encode_field(
            1,
            piece_field
            + struct.pack("<BfBB", 0x15, scores[piece_id], 0x18, piece_type),
        )

    trainer_spec = encode_field(2, bytes([0x18, 1, 0x98, 0x02, 1]))
    normalizer_spec = encode_field(
        3,
        encode_field(1, b"identity") + bytes([0x18, 1, 0x20, remove_extra_whitespaces]),
    )
    return (
        b"".join(map(serialize_piece, range(len(scores))))
        + trainer_spec
        + normalizer_spec
    )


@pytest.mark.parametrize("tidy_spaces", [False, True])
def test_unigram_encoding_matches_sentencepiece(model, library, tmp_path, tidy_spaces):
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(library, model.scores, tidy_spaces))
    texts = [
        *(generate_text(seed, 25) for seed in range(200)),
        "  Two  spaces,\ta 🦜 and 世界!\n",
        "",
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert PieceModel.load(str(path)).encode(pa.array(texts)).to_pylist() == expected


def test_encodes_with_normalizer_or_without_byte_fallback(model, library):
    texts = pa.array(["a▁b 🦜", ""])
    normalizing_model = replace(model, normalizer=library.serialized_model_proto())
    assert model.decode(normalizing_model.encode(texts)).to_pylist() == [
        "a b 🦜".encode(),
        b"",
    ]
    assert (
        replace(model, byte_ids=None).encode(texts).to_pylist()[0][-1]
        == library.unk_id()
    )


def test_edge_case_rows_round_trip(spark, model):
    docs_df = with_colliding_columns(
        make_corpus(spark, EDGE_CASE_DOCUMENTS), "token_ids", "decoded_text"
    )
    result_df = decode_pieces(encode_pieces(docs_df, model), model)
    rows = result_df.collect()
    assert_colliding_columns_preserved(result_df, rows)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(row.decoded_text == (row.text or "") for row in rows)
    assert all((row.n_tokens == 0) == (not row.text) for row in rows)
    assert (
        decode_pieces(encode_pieces(make_corpus(spark, []), model), model).collect()
        == []
    )


def test_decodes_edge_case_token_sequences(spark, model, library):
    hello_id = library.piece_to_id("▁Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        None,
        [],
        [1, hello_id, 2],
        [hello_id, None],
        [hello_id, -1],
        [hello_id, 10**6],
        [lead_byte_id],
    ]
    tokens_df = create_df(
        spark, "at int, token_ids array<int>", list(enumerate(sequences))
    )
    texts = [
        row.decoded_text
        for row in decode_pieces(tokens_df, model).orderBy("at").collect()
    ]
    assert texts == ["", "", "Hello", *["Hello ⁇ "] * 3, "�"]


def test_sentencepiece_decodes_query_output(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    texts = {
        doc_id: text for doc_id, text, *_ in read_table_rows(data_dir, "documents")
    }
    rows = queries.check_piece_round_trip(spark, data_dir).collect()
    assert all(row.round_trip for row in rows)
    assert {row.doc_id: library.decode(row.token_ids) for row in rows} == texts
    reference_token_count = sum(map(len, library.encode(list(texts.values()))))
    assert sum(row.n_tokens for row in rows) == pytest.approx(
        reference_token_count, rel=0.05
    )
