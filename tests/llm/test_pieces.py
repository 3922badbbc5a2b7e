import random
from array import array

import pytest
from sentencepiece import SentencePieceProcessor

from tablelab.llm import pieces


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.piece_model_file())


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(pieces.piece_model_file())


# Made-up texts from parts that are hard to split, among them names of control pieces and odd white space.
PARTS = ["a", "the", "th", " ", "  ", "     ", "\n", "'", "r", "e", "ing", "23", "!", " !", "é", "ß", "漢字", "🙂", "\0",
         "\x1c", "\x85", "　", "<s>", "</s>", "<0x41>", "<unk>", "\t", "aaaa", "-", "--", "▁", "�", "́", "͸"]


def test_same_pieces_as_the_library(library, model):
    encoder, decoder = pieces.Encoder(model), pieces.Decoder(model)
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(50))) for _ in range(3000)]
    texts += ["x " + part * 900 + " y" for part in ("a", "ab", "the", "=", "    ", " ", "é", "ing", "0123456789", "字")]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert array("i", encoder.encode(text)).tolist() == ids, text
        assert decoder.decode(ids) == library.decode(ids), text


def test_any_pieces_decode_as_in_the_library(library, model):
    rng, decoder = random.Random(2), pieces.Decoder(model)
    for _ in range(3000):
        ids = [rng.choice((rng.randrange(300), rng.randrange(32_000))) for _ in range(8)]
        assert decoder.decode(ids) == library.decode(ids), ids


def test_documents_round_trip(spark):
    rows = [(1, "Some text.", 5), (1, "Some text.", 5), (2, None, 5), (3, "", 5), (None, "é\n" * 40_000, 5)]
    docs = spark.createDataFrame(rows, "`a.id` long, text string, tokens int")
    encoded = pieces.encode_pieces(docs, pieces.piece_model_file(), "a.id")
    got = pieces.decode_pieces(encoded, pieces.piece_model_file(), "a.id").collect()
    assert sorted(((r["a.id"] or 0), r.text) for r in got) == sorted(((i or 0), t or "") for i, t, _ in rows)
    assert [r.tokens for r in got if r["a.id"] == 3] == [[2]]
    assert pieces.encode_pieces(docs.limit(0), pieces.piece_model_file(), "a.id").count() == 0
