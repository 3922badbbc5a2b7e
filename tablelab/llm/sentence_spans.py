"""Removal of passages that repeat, found by hashing runs of words.

The runs are consecutive whole sentences and, for passages that start or end
within a sentence, stretches of a fixed number of words picked by their content.
Where a run occurs more than once in the collection, the words of all its
occurrences but the first are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import packed, unpacked
from tablelab.session import scratch_path

# A word with the marks and white space after it; the words of a text join to the text.
WORD = re.compile(r"[^.!?\s]+[.!?\s]*|[.!?\s]+")
MARK = re.compile(r"[.!?\n]")
LONG = 50  # words; repeated passages of this length are found wherever they start and end
STRETCH = 30  # words in a hashed stretch
REMEMBERED = 500_000  # words whose hash a task keeps
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
PLACE = np.uint64((1 << 31) - 1)


def words_of(text: str) -> list[str]:
    """Consecutive words of the text; white space before the first belongs to it."""
    bare = text.lstrip()
    words = WORD.findall(bare) or [""]
    words[0] = text[:len(text) - len(bare)] + words[0]
    return words if text else []


class WordHashes(dict):
    """Hash of each word without case and white space; its lowest bit tells whether the word ends a sentence."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = (xxhash.xxh64_intdigest("".join(word.lower().split())) >> 1 << 1
                              | bool(MARK.search(word.lstrip())))
        return value


def hashes_of(words: list[str], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word; and the position of each sentence's first word, with the number of words at the end."""
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    ends = hashes & np.uint64(1)
    ends[-1:] = 1
    return hashes >> np.uint64(1), np.concatenate([[0], np.flatnonzero(ends) + 1])


def sentences(text: str) -> list[str]:
    """Consecutive sentences of the text."""
    words = words_of(text)
    bounds = hashes_of(words, WordHashes())[1].tolist()
    return ["".join(words[a:b]) for a, b in zip(bounds, bounds[1:])]


def runs_of(words: list[str], span: int, min_words: int, known: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of each run that is compared, always in the same order."""
    hashes, bounds = hashes_of(words, known)
    # Sums weighted by powers of an odd number; the power of the first word is divided out.
    powers, inverse = (np.cumprod(np.full(len(words) + 1, x, np.uint64)) for x in (STEP, BACK))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    found = []
    for count in range(1, span + 1):
        first, end = bounds[:-count], bounds[count:]
        whole = count == len(bounds) - 1
        enough = (end - first >= LONG) | (count == span) | whole
        found.append((first[enough], end[enough]))
    # Of the stretches that start at any LONG - STRETCH + 1 words in a row, the one of least hash.
    starts = np.arange(len(words) - STRETCH + 1)
    window = LONG - STRETCH + 1
    if len(starts) >= window:
        stretches = (sums[STRETCH:] - sums[:-STRETCH]) * inverse[:len(starts)]
        # The place in the low bits makes the first of equal hashes the least.
        least, width = (stretches & ~PLACE) | starts.astype(np.uint64), 1
        while width < window:
            step = min(width, window - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        picked = (least & PLACE).astype(np.int64)
        picked = picked[np.diff(picked, prepend=-1) != 0]
        found.append((picked, picked + STRETCH))
    first, end = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    enough = (end - first >= min_words) | (end - first == len(words))
    first, end = first[enough], end[enough]
    return first, end, ((sums[end] - sums[first]) * inverse[first]).view(np.int64)


def dedup_sentence_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 3,
                         min_words: int = 15) -> DataFrame:
    """Remove passages that occurred before.

    "Before" means in a smaller document id, or earlier in the same text.  What
    is removed are repeated runs of ``span`` whole sentences, of fewer sentences
    that have 50 words together, and whole texts of fewer sentences.  Any other
    50 words that repeat are found too, but up to 20 words at either end of
    such a passage may stay.  Runs of fewer than ``min_words`` words are left
    alone unless they are a whole text.  Returns the columns of ``docs`` with the text rewritten, plus
    ``n_sentences`` (before removal) and ``n_removed``, the sentences that lost words.

    Null and empty texts have no sentences and come back empty.  Rows equal in
    both id and text are one document and treated alike.  Rows without an id
    are neither compared nor changed.
    """
    base = packed(docs, id_col, text_col).withColumns(
        {"text": F.coalesce("text", F.lit("")), "version": F.xxhash64(F.coalesce("text", F.lit("")))})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            runs = [runs_of(words_of(t.as_py()), span, min_words, known)[2] for t in batch.column(2)]
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            values = pa.array(np.concatenate([*runs, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, values)],
                ["doc_id", "version", "runs"])

    key = base.schema["doc_id"].dataType.simpleString()
    path = scratch_path(docs.sparkSession, "sentence-runs")
    (base.where("doc_id is not null").select("doc_id", "version", "text")
     .mapInArrow(hashed, f"doc_id {key}, version long, runs array<long>").write.parquet(path))
    runs = docs.sparkSession.read.parquet(path).select(
        "doc_id", "version", F.posexplode("runs").alias("pos", "run"))

    place = F.struct("doc_id", "version", "pos")
    repeated = (runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("run", "first"))
    later = (runs.join(repeated, "run").where(place != F.col("first"))
             .groupBy("doc_id", "version").agg(F.collect_set("pos").alias("repeats")))

    @F.pandas_udf("text string, n_sentences long, n_removed long")
    def without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows, known = [], WordHashes()
        for text, again in zip(texts, repeats):
            words = words_of(text)
            bounds, gone = hashes_of(words, known)[1], np.zeros(len(words) + 1, np.int64)
            if again is not None:
                first, end, _ = runs_of(words, span, min_words, known)
                np.add.at(gone, first[again], 1)
                np.add.at(gone, end[again], -1)
                gone = np.minimum(np.cumsum(gone), 1)
                text = "".join([w for w, g in zip(words, gone) if not g])
            lost = np.add.reduceat(gone, bounds[:-1]) if len(words) else gone[:0]
            rows.append((text, len(bounds) - 1, np.count_nonzero(lost)))
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])

    cleaned = base.join(later, ["doc_id", "version"], "left").select(
        "doc_id", "extra", without("text", "repeats").alias("new"))
    return unpacked(cleaned.select("doc_id", "extra", "new.*"), docs, id_col, text_col, ["n_sentences", "n_removed"])
