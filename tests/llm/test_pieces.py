import struct
from itertools import product
from random import Random

import numpy
import pyarrow
import pytest
from sentencepiece import SentencePieceProcessor

from millrace.llm import batches, piece_model, queries
from millrace.llm.piece_lattice import suffix_array
from millrace.llm.piece_model import read_piece_model
from millrace.llm.pieces import Decoder, Encoder, decode_pieces, encode_pieces
from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_text
from tests.support.rows import collect_tuples


@pytest.fixture(scope="module")
def model(tokenizers):
    return queries.piece_model(str(tokenizers))


def load_reference_processor(model):
    return SentencePieceProcessor(model_proto=model.content)


def write_model(path, algorithm, scores, piece_type=piece_model.NORMAL):
    """Write and load a SentencePiece model with the given pieces and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def serialize_piece(text, score, type_code):
        numeric_fields = b"\x15" + struct.pack("<f", score) + bytes([0x18, type_code])
        return encode_field(1, encode_field(1, text.encode()) + numeric_fields)

    pieces = [
        serialize_piece(text, score, piece_type) for text, score in scores.items()
    ]
    trainer_spec = encode_field(2, bytes([0x18, algorithm]))
    path.write_bytes(
        b"".join(
            [serialize_piece("<unk>", 0, piece_model.UNKNOWN), *pieces, trainer_spec]
        )
    )
    return read_piece_model(str(path))


@pytest.mark.parametrize("alphabet", [2, 5000])
def test_suffix_array_is_sorted_to_requested_depth(alphabet):
    symbols = numpy.tile(numpy.random.default_rng(0).integers(alphabet, size=700), 3)
    order = suffix_array(symbols, 40)
    padded = [*symbols.tolist(), *[0] * 40]
    prefixes = [padded[offset : offset + 40] for offset in range(len(symbols))]
    assert [prefixes[offset] for offset in order] == sorted(prefixes)
    assert sorted(order) == list(range(len(symbols)))


def test_encoder_matches_sentencepiece_on_random_piece_sequences(model):
    rng, vocab = Random(0), model.pieces[259:]
    texts = [
        "".join(rng.choices(vocab[: 3**n], k=12))
        for n in range(2, 11)
        for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, *(" " * count + "a" for count in range(40))]
    texts += ["a" * 50_000, " " * 9000, "".join(rng.choices("acgt", k=20_000))]
    assert Encoder(model).encode(
        pyarrow.array(texts)
    ).to_pylist() == load_reference_processor(model).encode(texts)


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize("seed", range(4))
def test_model_with_random_scores_matches_sentencepiece(tmp_path, algorithm, seed):
    rng = Random(seed)
    multi_char_pieces = [
        "".join(chars) for n in (1, 2, 3) for chars in product("▁abé", *["abé"] * n)
    ]
    scores = {
        text: -rng.randint(1, 12)
        for text in [*"▁abé", *rng.sample(multi_char_pieces, 90)]
    }
    small_model = write_model(tmp_path / "small.model", algorithm, scores)
    texts = ["".join(rng.choices("aaabbbéé ??", k=count % 60)) for count in range(600)]
    expected = load_reference_processor(small_model).encode(texts)
    encoded = Encoder(small_model).encode(pyarrow.array(texts))
    assert encoded.to_pylist() == expected
    assert Decoder(small_model).decode(encoded).to_pylist() == [
        *map(load_reference_processor(small_model).decode, expected)
    ]


def test_decoder_matches_sentencepiece_on_random_ids(model):
    rng = Random(0)
    id_lists = [
        rng.choices(range(id_limit), k=8)
        for id_limit in (4, 300, 32_000)
        for _ in range(300)
    ]
    id_lists += [[1, 2, 272, 272], [28705, 28705, 272]]
    assert Decoder(model).decode(
        pyarrow.array(id_lists)
    ).to_pylist() == load_reference_processor(model).decode(id_lists)


def test_corpus_encoding_matches_sentencepiece(spark, corpus, model):
    texts = dict(
        collect_tuples(queries.DOCUMENTS.read(spark, corpus), "doc_id", "text")
    )
    id_lists = load_reference_processor(model).encode(list(texts.values()))
    expected = [
        (doc_id, piece_ids, len(piece_ids), True)
        for doc_id, piece_ids in zip(texts, id_lists, strict=True)
    ]
    assert sorted(collect_tuples(queries.piece_encodings(spark, corpus))) == sorted(
        expected
    )


def test_edge_case_rows_round_trip(odd_documents, no_documents, model):
    decoded_df = decode_pieces(encode_pieces(odd_documents, model).drop("text"), model)
    assert collect_tuples(decoded_df, "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert decode_pieces(encode_pieces(no_documents, model), model).isEmpty()


def test_decodes_null_and_out_of_range_ids(spark, model):
    encoded_df = spark.sql(
        "VALUES (array(272, NULL, -1, 99999)), (NULL), (array()) AS t(piece_ids)"
    )
    assert collect_tuples(decode_pieces(encoded_df, model), "text") == [
        ("the" + " ⁇ " * 3,),
        ("",),
        ("",),
    ]


def test_rejects_unsupported_model_features(tmp_path):
    with pytest.raises(ValueError, match="no plain"):
        write_model(
            tmp_path / "own.model", piece_model.BPE, {"a": 0}, piece_model.USER_DEFINED
        )
    with pytest.raises(ValueError, match="one word into the next"):
        write_model(tmp_path / "phrases.model", piece_model.BPE, {"a▁b": 0})


def test_full_cache_does_not_change_encoding(model, monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 3000)
    encoder = Encoder(model)
    for seed in (0, 1, 2, 0, 2, 3):
        texts = [generate_text(seed, 100), ""]
        assert encoder.encode(
            pyarrow.array(texts)
        ).to_pylist() == load_reference_processor(model).encode(texts)
