"""Byte-level BPE as a streaming transducer, and its inverse.

A merge at one place can change which tokens are formed to its left, but only
through a chain of merges of falling rank, and the merge list bounds how many
bytes such a chain spans.  ``sufficient_lookahead`` computes that bound.  The
encoder reads text in blocks and emits a token as soon as that many bytes
follow it, so its memory does not depend on the length of a text or a word.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import named

# The split pattern of byte-level BPE vocabularies; only its runs can be long.
RUNS = (r" ?\p{L}+", r" ?\p{N}+", r" ?[^\s\p{L}\p{N}]+", r"\s+")
PIECES = "|".join((r"'s|'t|'re|'ve|'m|'ll|'d", *RUNS[:3], r"\s+(?!\S)", RUNS[3]))
# Elsewhere a space always begins a piece.
ODD_SPACE = r" \s| $|\0"

BLOCK = 1 << 16  # characters read at a time
LONG = 256  # bytes; longer pieces go through the window
CACHED = 300_000  # words remembered per task


def byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a tokenizer file; it goes to the tasks whole, being no larger than the file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, to_byte = spec["model"]["vocab"], byte_characters()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(to_byte[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [ids[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Bytes after which a token can no longer change, whatever follows.

    Compare the merges of a text with those of a longer one.  A merge (a, b)
    done in only one of them moves the point up to which both agree back by
    the length of a.  The next such merge has a later rank, and its right
    part begins with a.  The longest chain of this kind is the bound.
    """
    reach: dict[int, int] = {}
    left: dict[int, int] = {}
    for a, b, ab in vocabulary.merges:
        best, part = 0, b
        while part is not None:
            best, part = max(best, reach.get(part, 0)), left.get(part)
        reach[a] = max(reach.get(a, 0), best + len(vocabulary.bytes_of[a]))
        left.setdefault(ab, a)
    return max(reach.values(), default=0)


class Encoder:
    """Turns text into token ids, held as the bytes of 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary, lookahead: int):
        self.ranks = {(a << 32) | b: rank for rank, (a, b, _) in enumerate(vocabulary.merges)}
        self.merged = [ab for _, _, ab in vocabulary.merges]
        self.byte_ids, self.special = vocabulary.byte_ids, vocabulary.special
        self.width = {i: len(b) for i, b in vocabulary.bytes_of.items()}
        self.lookahead = lookahead
        self.pieces = regex.compile(PIECES).findall
        self.odd_space = re.compile(ODD_SPACE).search
        self.runs = [regex.compile(r) for r in RUNS]
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache = _Cache(self.word)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; strings of special tokens become those tokens."""
        if self.specials is None or not any(s in text for s in self.special):
            return b"".join(self.stream(text))
        return b"".join(
            array("i", [self.special[part]]).tobytes() if part in self.special else b"".join(self.stream(part))
            for part in self.specials.split(text))

    def stream(self, text: str) -> Iterator[bytes]:
        """Read the text in blocks and emit what no later block can change."""
        lookup, start, rest = self.cache.__getitem__, 0, ""
        while start < len(text):
            rest += text[start:start + BLOCK]
            start += BLOCK
            if start >= len(text):
                yield b"".join(map(lookup, self.words(rest)))
                break
            found = self.settled(self.words(rest)) or self.settled(self.pieces(rest))
            rest = rest[sum(map(len, found)):]
            yield b"".join(map(lookup, found))
            if not found:
                start, parts = self.run(text, start - len(rest))
                yield from parts
                rest = ""
        self.cache.trim()

    @staticmethod
    def settled(found: list[str]) -> list[str]:
        """Without the last piece, which may go on, and an apostrophe that lacks its two letters."""
        held = 0
        while found and held < 3:
            held += len(found.pop())
        return found

    def words(self, block: str) -> list[str]:
        """Cut a block at its spaces, or where that would not do, into pieces."""
        return self.pieces(block) if self.odd_space(block) else block.replace(" ", "\0 ").split("\0")

    def word(self, word: str) -> bytes:
        """Ids of one or more whole pieces."""
        found = self.pieces(word)
        return b"".join(map(self.cache.__getitem__, found)) if len(found) > 1 else self.piece(word)

    def run(self, text: str, start: int) -> tuple[int, Iterator[bytes]]:
        """One piece longer than a block: where it ends, and its ids."""
        kind = next(r for r in self.runs if r.match(text, start))
        end = kind.match(text, start).end()
        if kind is self.runs[-1] and end < len(text):
            end -= 1  # the last white space belongs to what follows
        return end, self.window(text[i:min(end, i + BLOCK)] for i in range(start, end, BLOCK))

    def window(self, blocks: Iterator[str]) -> Iterator[bytes]:
        """Ids of one long piece, keeping only what may still change."""
        pending: list[int] = []
        for block in blocks:
            pending += [self.byte_ids[b] for b in block.encode()]
            # Tokens that end before the last `lookahead` bytes are stable.
            tokens = self.merge_long(pending)
            size, tail = 0, len(tokens)
            while tail and size < self.lookahead:
                tail -= 1
                size += self.width[tokens[tail]]
            yield array("i", tokens[:tail]).tobytes()
            pending = pending[len(pending) - size:]
        yield array("i", self.merge_long(pending)).tobytes()

    def piece(self, piece: str) -> bytes:
        """Ids of one piece."""
        ids = [self.byte_ids[b] for b in piece.encode()]
        return array("i", self.merge(ids) if len(ids) <= LONG else self.merge_long(ids)).tobytes()

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merge of lowest rank, leftmost first, until none is left."""
        get, merged, none = self.ranks.get, self.merged, len(self.merged)
        ranks = [get((a << 32) | b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            ids[at:at + 2] = [merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = get((ids[at - 1] << 32) | ids[at], none)
            if at < len(ranks):
                ranks[at] = get((ids[at] << 32) | ids[at + 1], none)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same as ``merge`` with a heap, for long pieces."""
        ids, n, get = list(ids), len(ids), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(n - 1)
                if (rank := get((ids[i] << 32) | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            best, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.merged[best], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (rank := get((ids[x] << 32) | ids[y])) is not None:
                    heapq.heappush(heap, (rank, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]


class _Cache(dict):
    """Ids of words seen before; emptied when it is full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        ids = self.make(word)
        if len(word) <= LONG:
            self[word] = ids
        return ids

    def trim(self) -> None:
        if len(self) > CACHED:
            self.clear()


class Decoder:
    """Turns token ids into text, a block of ids at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.table = vocabulary.bytes_of

    def decode(self, ids: list[int]) -> str:
        """Bytes that are not UTF-8 become U+FFFD; unknown ids are skipped."""
        state, table = codecs.getincrementaldecoder("utf-8")("replace"), self.table
        blocks = (ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK))
        text = [state.decode(b"".join([table.get(i, b"") for i in block])) for block in blocks]
        return "".join(text) + state.decode(b"", True)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a (key, text or tokens) batch of about a million values, so that long texts don't pile up."""
    column, start, size = batch.column(1), 0, 0
    lengths = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    for i, length in enumerate(lengths.fill_null(0).to_pylist(), 1):
        size += length
        if size >= 1_000_000 or i == batch.num_rows:
            yield batch.slice(start, i - start)
            start, size = i, 0


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column and ``tokens`` (array of int).

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library.  A
    null text is encoded as an empty one, to no tokens.  Rows are
    independent, so repeated ids are kept as they are.
    """
    vocabulary = Vocabulary(tokenizer_file)
    lookahead = sufficient_lookahead(vocabulary)

    def encode(batches):
        encoder = Encoder(vocabulary, lookahead)
        for batch in batches:
            for part in _slices(batch):
                ids = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
                ends = [0]
                for x in ids:
                    ends.append(ends[-1] + len(x) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["key", "tokens"])

    rows = docs.select(named(id_col).alias("key"), named(text_col).alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, tokens array<int>").select(
        F.col("key").alias(id_col), "tokens")


def decode_documents(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     tokens_col: str = "tokens") -> DataFrame:
    """Text of every token list: all of ``id_col``, ``tokens`` and ``text``; null tokens give an empty text."""
    vocabulary = Vocabulary(tokenizer_file)

    def decode(batches):
        decoder = Decoder(vocabulary)
        for batch in batches:
            for part in _slices(batch):
                lengths = pc.list_value_length(part.column(1)).fill_null(0).to_pylist()
                ids, texts, end = part.column(1).flatten().to_numpy().tolist(), [], 0
                for length in lengths:
                    texts.append(decoder.decode(ids[end:end + length]))
                    end += length
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["key", "tokens", "text"])

    rows = encoded.select(named(id_col).alias("key"), named(tokens_col).alias("tokens"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, tokens array<int>, text string"
    return rows.mapInArrow(decode, schema).select(F.col("key").alias(id_col), "tokens", "text")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
