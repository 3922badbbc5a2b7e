"""Finding benchmark items in documents, small edits included.

An item that occurs with at most ``e`` word edits has, among any ``e + 1``
pieces of it, one that occurs unchanged.  The pieces are looked up in each
text all at once; around each hit the edit distance is computed with Myers'
bit-parallel algorithm, over words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import named

BLOCK_BYTES = 16_000_000  # benchmark text held by a task at once
NOT_WORDS = re.compile(r"[\W_]+")


def normalised(text: str | None) -> str:
    """Lower-case words between single spaces, with a space at either end."""
    return f" {NOT_WORDS.sub(' ', (text or '').lower()).strip()} "


def best_match(item: list[str], words: list[str]) -> tuple[int, int]:
    """Least edit distance of the item to any run of ``words``, and the end of the first such run."""
    masks: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, word in enumerate(words, 1):
        equal = masks.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = (down | ~(diagonal | up)) & full, up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up, down = (right_down | ~(diagonal | right_up)) & full, right_up & diagonal
        best = min(best, (score, end))
    return best


class Matcher:
    """Looks up a set of benchmark items."""

    def __init__(self, items: Iterable[tuple[int, str]], edit_rate: float):
        self.items: dict[int, tuple[object, list[str], int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (key, text) in enumerate(items):
            words = normalised(text).split()
            if not words:
                continue
            edits = int(len(words) * edit_rate)
            self.items[number] = (key, words, edits)
            cuts = [len(words) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[f" {' '.join(words[a:b])} "].append((number, a))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[object, int]]:
        """(item key, edit distance) of every item in the text, each once, at its closest match."""
        if not self.items:
            return []
        line, found, text_words = normalised(text), {}, None
        for end, (length, where) in self.automaton.iter(line):
            if text_words is None:
                text_words = line.split()
                spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == ord(" "))
            at = int(np.searchsorted(spaces, end - length + 1))  # the piece's first word
            for number, offset in where:
                key, words, edits = self.items[number]
                if found.get(number, edits + 1) == 0:
                    continue
                # The match begins at most `offset + edits` words before the piece.
                near = text_words[max(0, at - offset - edits):at - offset + len(words) + edits]
                distance, _ = best_match(words, near)
                if distance <= edits:
                    found[number] = min(distance, found.get(number, edits))
        return [(self.items[n][0], d) for n, d in found.items()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", edit_rate: float = 0.1) -> DataFrame:
    """One row per document and benchmark item that it holds: ids and ``edits``.

    Texts are compared as lower-case words.  An item of n words matches a
    passage within ``edit_rate * n`` word insertions, deletions or changes, so a
    short one matches only as it is.  Items without words match nothing.  Null
    texts hold nothing; rows that repeat an id and text give equal rows once.

    The benchmark is read in blocks of bounded size; each block is held by every
    task and costs one pass over the documents.
    """
    items = benchmark.select(named(item_id_col).alias("item"), named(item_text_col).alias("text")).where(
        "text <> ''").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = docs.select(named(id_col).alias("doc"), named(text_col).alias("text"))
    schema = (f"doc {rows.schema['doc'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
              "edits int")
    found = None
    for block in range(blocks):
        held = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        part = rows.mapInArrow(_finder(held, edit_rate), schema)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "edits").distinct()


def _finder(items: list[tuple[int, str]], edit_rate: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, types = Matcher(items, edit_rate), None
        for batch in batches:
            types = types or batch.schema.field(0).type
            hits = [(i, *hit) for i, text in enumerate(batch.column(1)) for hit in matcher.find(text.as_py())]
            at, item, edits = zip(*hits) if hits else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, _arrow_type(items)),
                 pa.array(edits, pa.int32())], ["doc", "item", "edits"])

    return find


def _arrow_type(items: list[tuple[int, str]]) -> pa.DataType:
    return pa.string() if items and isinstance(items[0][0], str) else pa.int64()
