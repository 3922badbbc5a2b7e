import random
from array import array

import pytest
from tokenizers import Tokenizer

from tablelab.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.tokenizer_file())


# Made-up texts from parts that are hard to split, among them special tokens and their beginnings.
PARTS = ["\0", "a", "the", "th", " ", "  ", "\n", "'", "r", "e", "'re", "'ll", "23", "!", "?!", " !", "é", "ß", "漢字", "🙂",
         "\x1c", "\x85", "　", "<|endoftext|>", "<|endof", "\t", "aaaa", "-", "--"]


@pytest.mark.parametrize("block, long", [(11, 9), (1 << 16, 256)])
def test_same_tokens_as_the_library(library, vocabulary, monkeypatch, block, long):
    monkeypatch.setattr(bpe, "BLOCK", block)
    monkeypatch.setattr(bpe, "LONG", long)
    encoder, decoder = bpe.Encoder(vocabulary, bpe.sufficient_lookahead(vocabulary)), bpe.Decoder(vocabulary)
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["x " + part * 900 + " y" for part in ("a", "ab", "the", "=", "    ", "é", "ing", "0123456789")]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert array("i", encoder.encode(text)).tolist() == ids
        assert decoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_any_tokens_decode_as_in_the_library(library, vocabulary):
    rng, decoder = random.Random(2), bpe.Decoder(vocabulary)
    for _ in range(500):
        ids = [rng.randrange(50257) for _ in range(8)]
        assert decoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents_round_trip(spark):
    rows = [(1, "Some text.", 5), (1, "Some text.", 5), (2, None, 5), (3, "", 5), (None, "é\n" * 40_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    encoded = bpe.encode_documents(docs, bpe.tokenizer_file())
    got = bpe.decode_documents(encoded, bpe.tokenizer_file()).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in got) == sorted(((i or 0), t or "") for i, t, _ in rows)
    assert bpe.encode_documents(docs.limit(0), bpe.tokenizer_file()).count() == 0
