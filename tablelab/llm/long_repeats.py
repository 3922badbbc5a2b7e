"""Removal of long repeated strings, found with run-length compressed suffix indexes.

Every string of the wanted length is filed under the least hash of its short
grams, so that equal strings meet wherever they occur.  Strings filed in a row
under the same occurrence of a gram form a stretch of text.  Stretches whose gram occurs once are unique, and those
that occur twice as a whole are repeats.  For the others, an index is built:
the Burrows-Wheeler transform kept by its runs, with the suffix positions of
the run ends.  Match lengths are compared at the run ends only and
follow for all other positions by streaming over the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.frames import packed, store, unpacked
from tablelab.session import scratch_path

GRAM = 16  # bytes
SEPARATOR = b"\xff"  # in no UTF-8 text
DIGEST = 12  # bytes that tell rows apart
CHUNK = 4_000_000  # bytes of text filed together
INDEXED = 400_000  # bytes of text in one index, unless one gram has more
PLACE = np.uint64((1 << 31) - 1)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number that sorts like them."""
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = (x[:-width] << np.uint64(8 * width)) | x[width:]
    return x


def stretches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes that are filed under the same occurrence of a gram.

    ``starts`` has the positions, in order, at which a string may start.
    Returns each run's gram hash, first start and number of starts.
    """
    x = _eights(data)
    h = (x[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (x[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the leftmost of equal grams the least.
    least, width, wanted = (h & ~PLACE) | np.arange(len(h), dtype=np.uint64), 1, length - GRAM + 1
    while width * 2 <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    place = (least[starts] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return h[place[first]].view(np.int64), starts[first], np.diff(np.append(first, len(starts)))


def match_lengths(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each start the longest string from there, up to its end, that begins at another start too.

    ``starts`` is in text order, and a start and the next one are a byte apart
    unless a new stretch, with another end, begins.
    """
    cut = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    order = np.array(sorted(range(len(cut)), key=cut.__getitem__))

    # Inside a run of the transform a match is one byte shorter than that of the byte before, so it follows
    # from there.  Only matches across run ends are measured.
    codes = np.frombuffer(data, np.uint8)
    fresh = np.diff(starts, prepend=-2) != 1
    before = np.where(fresh, -1, codes[starts - 1].astype(np.int16))[order]
    at = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    upper, lower = order[at], order[at + 1]
    eights = _eights(np.concatenate([codes, np.zeros(8, np.uint8)]))
    most = np.minimum((ends - starts)[upper], (ends - starts)[lower])
    common, alive = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(alive):
        step = common[alive]
        differ = eights[starts[upper[alive]] + step] ^ eights[starts[lower[alive]] + step]
        same = sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(56, 0, -8)) + (differ == 0)
        common[alive] = np.minimum(step + same, most[alive])
        alive = alive[(same == 8) & (common[alive] < most[alive])]

    reach = np.zeros(len(starts), np.int64)
    np.maximum.at(reach, upper, common + starts[upper])
    np.maximum.at(reach, lower, common + starts[lower])
    return np.maximum(np.maximum.accumulate(reach) - starts, 0)


def remove_long_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are judged as UTF-8 bytes of the input; matches never cross rows.
    Returns the columns of ``docs`` with the text replaced by the remaining bytes (binary,
    as a cut may fall inside a character), plus ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of removed runs.

    Null texts are empty.  Repeated rows are repeats of each other.

    Rows are known by a digest of id and text, so that no numbered copy of the
    texts has to be stored; rows equal in both lose the same bytes.
    """
    spark = docs.sparkSession
    base = packed(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))

    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.unhex(F.md5(F.concat(key.cast("binary"), F.lit(b"\0"), F.col("text"))))
    rows = base.withColumn("row", F.substring(digest, 1, DIGEST))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, texts in _chunks(batches):
            data = SEPARATOR.join(texts) + SEPARATOR
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            begin = np.cumsum(sizes + 1) - sizes - 1
            count = np.maximum(sizes - length + 1, 0)
            starts = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
            if not len(starts):
                continue
            gram, start, size = stretches(np.frombuffer(data, np.uint8), starts, length)
            view = memoryview(data)
            whole = [xxhash.xxh64_intdigest(view[a:b]) for a, b in zip(start, start + size + length - 1)]
            of = np.searchsorted(begin, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(row, pa.binary()).take(pa.array(of)), pa.array((start - begin[of]).astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(gram), pa.array(np.array(whole, np.uint64).view(np.int64))],
                ["row", "start", "size", "gram", "whole"])

    # Of stretches that are equal as a whole, one stands for all in the comparison with the gram's other
    # stretches, which is needed only if some stretch of the gram has no copy.
    by_gram, by_whole = Window.partitionBy("gram"), Window.partitionBy("gram", "whole")
    filed_rows = rows.select("row", "text").mapInArrow(filed, "row binary, start int, size int, gram long, whole long")
    counted = filed_rows.withColumns({
        "first": F.row_number().over(by_whole.orderBy("row", "start", "size")) == 1,
        "copies": F.count("*").over(by_whole)}).withColumns({
            "kinds": F.count_if("first").over(by_gram), "fewest": F.min("copies").over(by_gram)})
    counted = counted.withColumn("compared", F.expr("first and kinds > 1 and fewest = 1"))
    stretch = store(counted.where("copies > 1 or compared").select(
        "row", "start", "size", "gram", "copies", "compared"), scratch_path(spark, "shared-stretches"))
    compared = stretch.where("compared").drop("compared")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            batch = batch.filter(batch.column("parts").is_valid())
            of = batch.column("parts").value_lengths().to_numpy(zero_copy_only=False)
            of = np.repeat(np.arange(len(of)), of)
            columns = dict(zip(["start", "size", "gram", "copies"], batch.column("parts").flatten().flatten()))
            whole = batch.column("text").to_pylist()
            places = zip(of.tolist(), columns["start"].to_pylist(), columns["size"].to_pylist())
            columns["text"] = pa.array([whole[i][a:a + n + length - 1] for i, a, n in places], pa.binary())
            yield pa.RecordBatch.from_pydict({"row": batch.column("row").take(pa.array(of)), **columns})

    # Both joins with the texts read the same columns and keep all rows, so Spark shuffles the texts once.
    parts = compared.groupBy("row").agg(F.collect_list(F.struct("start", "size", "gram", "copies")).alias("parts"))
    texts = (rows.drop("extra").join(parts, "row", "left")
             .mapInArrow(cut, "row binary, start int, size int, gram long, copies long, text binary")
             .repartition("gram").sortWithinPartitions("gram"))

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _whole_grams(batches):
            data, size = SEPARATOR.join(part["text"]), part["size"].to_numpy()
            begin = np.cumsum(size + length) - size - length
            of = np.repeat(np.arange(len(part)), size)
            inside = begin[of] + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            hit = match_lengths(data, inside, (begin + size + length - 1)[of]) >= length
            edge = np.ones(hit.sum() + 1, bool)
            at, own = inside[hit], of[hit]
            edge[1:-1] = (np.diff(at) != 1) | (np.diff(own) != 0)
            first, last = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
            found = own[first]
            start = part["start"].to_numpy()[found] + at[first] - begin[found]
            frame = pd.DataFrame({"row": part["row"].to_numpy()[found], "start": start,
                                  "size": at[last] - at[first] + 1})
            yield frame[part["copies"].to_numpy()[found] == 1]

    marks = stretch.where("copies > 1").select("row", "start", "size").unionByName(
        texts.mapInPandas(matched, "row binary, start int, size int"))
    marks = marks.groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("marks"))

    @F.pandas_udf("text binary, n_bytes long, n_removed long, n_spans long")
    def without(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, m, length) for t, m in zip(texts, marks)],
                            columns=["text", "n_bytes", "n_removed", "n_spans"])

    cleaned = rows.join(marks, "row", "left").select("doc_id", "extra", without("text", "marks").alias("new"))
    return unpacked(cleaned.select("doc_id", "extra", "new.*"), docs, id_col, text_col,
                    ["n_bytes", "n_removed", "n_spans"])


def _without(text: bytes, marks: list | None, length: int) -> tuple[bytes, int, int, int]:
    if marks is None:
        return text, len(text), 0, 0
    kept, end, spans = [], 0, 0
    for start, size in sorted((m["start"], m["size"]) for m in marks):
        spans += start > end or not spans
        if start > end:
            kept.append(text[end:start])
        end = max(end, start + size + length - 1)
    left = b"".join([*kept, text[end:]])
    return left, len(text), len(text) - len(left), spans


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """Rows and texts of about CHUNK bytes together."""
    rows, texts, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows.append(row)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= CHUNK:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def _whole_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a table sorted by gram, in parts of about INDEXED bytes that keep a gram together.

    A stretch that comes several times, from rows equal in id and text, is kept once.
    """
    held: list[pd.DataFrame] = []
    for batch in (b.iloc[i:i + 1_000] for b in batches for i in range(0, len(b), 1_000)):
        held.append(batch.drop_duplicates(["row", "start"]))
        if sum(int(b["size"].sum()) + 200 * len(b) for b in held) >= INDEXED:
            table = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(table["gram"].to_numpy(), table["gram"].iloc[-1]))
            if cut:
                yield table.iloc[:cut]
            held = [table.iloc[cut:]]
    if held and len(table := pd.concat(held, ignore_index=True)):
        yield table
