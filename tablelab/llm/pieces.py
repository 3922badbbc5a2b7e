"""SentencePiece BPE through a table of last tokens, and its inverse.

A token sequence is the encoding of a text exactly if each two neighbours are
the encoding of their own joined text: the first merge across a border is also
made when nothing else stands around it.  So a prefix of a text has one last
token only, the one that goes with the last token of what stands before it.
The encoder stores that token for each prefix, going through the text once
with an automaton of all tokens, and then reads the tokens off backwards.  Its
work grows with the length of the text, however long a word is.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.bpe import _slices
from tablelab.llm.frames import named

SPACE = "▁"  # stands for a space within pieces
LETTER = r"[\p{L}\p{M}]"
CACHED = 1_000_000  # words remembered per task
LONGEST_CACHED = 256  # characters


class PieceModel:
    """Pieces, scores and special ids of a model file; it goes to the tasks whole, being no larger than the file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as format

        with open(path, "rb") as file:
            spec = format.ModelProto.FromString(file.read())
        kinds = format.ModelProto.SentencePiece
        rules = spec.normalizer_spec
        if (spec.trainer_spec.model_type != format.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces)):
            raise ValueError(f"{path}: only BPE models with byte fallback and unchanged text are supported")
        self.dummy_prefix = rules.add_dummy_prefix
        self.end = next(i for i, p in enumerate(spec.pieces) if p.piece == spec.trainer_spec.eos_piece)
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.byte_ids = [i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE]
        places = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        # A piece that its own text isn't encoded to never occurs.
        self.ids = {p: i for p, i in places.items() if merge(p, self.scores) == [p]}
        self.characters = set("".join(places))
        if not self.characters <= set(places):
            raise ValueError(f"{path}: a character of a piece is no piece itself")
        # Where no piece crosses the border between words, or between letters and others, each part is encoded alone.
        inner = [p.lstrip(SPACE) for p in places]
        self.inner_space = any(SPACE in p for p in inner)
        self.mixes_letters = any(0 < len(regex.findall(LETTER, p)) < len(p) for p in inner)
        # What each id decodes to; control pieces leave nothing.
        self.texts = {i: p.replace(SPACE, " ").encode() for p, i in places.items()}
        self.texts |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        others = {kinds.UNKNOWN: spec.trainer_spec.unk_surface.encode(), kinds.CONTROL: b""}
        self.texts |= {i: others[p.type] for i, p in enumerate(spec.pieces) if p.type in others}


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Encode a short text by definition: join the best neighbours, leftmost first, while any form a piece."""
    parts, none = list(text), -float("inf")
    joined = [scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while joined and (best := max(joined)) > none:
        at = joined.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del joined[at]
        for i in (at - 1, at):
            if 0 <= i < len(joined):
                joined[i] = scores.get(parts[i] + parts[i + 1], none)
    return parts


class _Memory(dict):
    """Results of a function by argument, for those that it is to remember."""

    def __init__(self, function, remember=lambda key: True):
        super().__init__()
        self.function, self.remember = function, remember

    def __missing__(self, key):
        value = self.function(key)
        if self.remember(key):
            self[key] = value
        return value


class Encoder:
    """Turns text into piece ids, held as the bytes of 32-bit integers."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.name = {i: p for p, i in model.ids.items()}
        self.start = max(self.name) + 1  # stands before every text
        self.width = [0] * self.start
        self.automaton = ahocorasick.Automaton()
        for piece, i in model.ids.items():
            self.automaton.add_word(piece, i)
            self.width[i] = len(piece)
        self.automaton.make_automaton()
        self.known = re.compile("([^" + re.escape("".join(sorted(model.characters))) + "])").split
        self.at_spaces = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self.at_letters = regex.compile(rf"{SPACE}*(?:{LETTER}+|[^\p{{L}}\p{{M}}{SPACE}]+)|{SPACE}+").findall
        self.fits = _Memory(self.compatible)
        self.words = _Memory(self.word, lambda word: len(word) <= LONGEST_CACHED)
        self.end = array("i", [model.end]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text and the end id."""
        if text:
            text = (SPACE if self.model.dummy_prefix else "") + text.replace(" ", SPACE)
        if self.model.inner_space:
            words = [text]
        elif SPACE * 2 in text or "\0" in text:
            words = self.at_spaces(text)
        else:
            words = text.replace(SPACE, "\0" + SPACE).split("\0")
        ids = b"".join(map(self.words.__getitem__, words)) + self.end
        if len(self.words) > CACHED:
            self.words.clear()
        return ids

    def word(self, word: str) -> bytes:
        """Ids of a part of a text that no piece crosses the ends of."""
        if not self.model.mixes_letters and len(parts := self.at_letters(word)) > 1:
            return b"".join(map(self.words.__getitem__, parts))
        if self.model.characters.issuperset(word):
            return self.tokens(word)
        # Every other part is a character that no piece has; it becomes its bytes.
        return b"".join(array("i", [self.model.byte_ids[b] for b in part.encode()]).tobytes() if i % 2
                        else self.tokens(part) for i, part in enumerate(self.known(word)))

    def tokens(self, word: str) -> bytes:
        """Store the last token of each prefix, then read the tokens off backwards."""
        # A stored token is shifted, so that the next one can be added to it to name the pair.
        last, fits, width, done = [self.start << 32], self.fits, self.width, -1
        for end, token in self.automaton.iter(word):
            if end != done and fits[last[end + 1 - width[token]] | token]:
                last.append(token << 32)
                done = end
        ids, at = [], len(word)
        while at:
            token = last[at] >> 32
            ids.append(token)
            at -= width[token]
        ids.reverse()
        return array("i", ids).tobytes()

    def compatible(self, pair: int) -> bool:
        """Whether two tokens stay apart when their texts are encoded together."""
        if pair >> 32 == self.start:
            return True
        left, right = self.name[pair >> 32], self.name[pair & 0xFFFFFFFF]
        return merge(left + right, self.model.scores) == [left, right]


class Decoder:
    """Turns piece ids into text."""

    def __init__(self, model: PieceModel):
        self.table = model.texts
        self.prefixed = {i for p, i in model.ids.items() if p[0] == SPACE and model.dummy_prefix}
        codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))

    def decode(self, ids: list[int]) -> str:
        """Each byte that is not UTF-8 becomes U+FFFD; unknown ids are skipped."""
        table = self.table
        try:
            parts = b"".join(map(table.__getitem__, ids))
        except KeyError:
            ids = [i for i in ids if i in table]
            parts = b"".join(map(table.__getitem__, ids))
        first = next((i for i in ids if table[i]), None)
        text = parts.decode("utf-8", "each_byte")
        return text[1:] if first in self.prefixed else text


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text with an end id: the id column and ``tokens`` (array of int).

    ``model_file`` is a BPE model of the sentencepiece library.  A null or
    empty text has the end id only.  Rows are independent, so repeated ids are
    kept as they are; other columns are left out.
    """
    model = PieceModel(model_file)

    def encode(batches):
        encoder = Encoder(model)
        for batch in batches:
            for part in _slices(batch):
                ids, ends = [encoder.encode(t or "") for t in part.column(1).to_pylist()], [0]
                for x in ids:
                    ends.append(ends[-1] + len(x) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["key", "tokens"])

    rows = docs.select(named(id_col).alias("key"), named(text_col).alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, tokens array<int>").select(
        F.col("key").alias(id_col), "tokens")


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id",
                  tokens_col: str = "tokens") -> DataFrame:
    """Text of every list of piece ids: ``id_col``, ``tokens`` and ``text``; null tokens give an empty text."""
    model = PieceModel(model_file)

    def decode(batches):
        decoder = Decoder(model)
        for batch in batches:
            for part in _slices(batch):
                lengths = pc.list_value_length(part.column(1)).fill_null(0).to_pylist()
                ids, texts, end = part.column(1).flatten().to_numpy(zero_copy_only=False).tolist(), [], 0
                for length in lengths:
                    texts.append(decoder.decode(ids[end:end + length]))
                    end += length
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["key", "tokens", "text"])

    rows = encoded.select(named(id_col).alias("key"), named(tokens_col).alias("tokens"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, tokens array<int>, text string"
    return rows.mapInArrow(decode, schema).select(F.col("key").alias(id_col), "tokens", "text")


def piece_model_file(folder: str | None = None) -> str:
    """The BPE piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
