"""Removal of passages that repeat across documents, by blockwise sorting of suffixes.

The suffixes of a large corpus cannot be sorted in one place, so they are sorted in
buckets, one at a time. Which bucket a suffix belongs to, and how long ties end, is settled by a
sample of positions that covers every possible match: in each string of ``length`` bytes
the 8-byte window with the smallest hash is sampled, so equal strings have a sampled
window at the same offset, wherever they stand.

1. All suffixes with the same sampled window form a run; runs are dealt into buckets by
   their window and sorted there. Runs whose whole text ties need no further comparison:
   all their suffixes repeat the document with the smallest id. That settles the inside of long
   repeated passages at one comparison for dozens of bytes.
2. Where runs agree only on one side of their window (at the ends of repeated passages),
   their suffixes are sorted one by one on all their ``length`` bytes.

Tasks combine equal entries before the shuffle, so a passage in a third of all
documents sends one entry per task.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from spendlake.llm.tables import read
from spendlake.session import ship_by_value

WINDOW = 8
#: Text bytes hashed at once, and entries held before they are sent: they bound a task's memory.
BLOCK_BYTES = 400_000
HELD_ENTRIES = 300_000
#: Text bytes whose suffixes share a bucket, about; a task sorts one bucket at a time.
BUCKET_BYTES = 16_000_000
#: Rivals of a run in one task from which its suffixes are sorted one by one without asking other tasks.
MANY_RIVALS = 64
#: Suffixes in one span, as its size has 16 bits.
LONGEST_SPAN = 65535
#: Mean below which the bytes of a column count as small; random ones have twice that.
SMALL_BYTES = 64
#: Parts in which the texts of one id are numbered.
SPREAD = 256

_LAST = (1 << 63) - 1
#: Bits of a place that hold the offset in the text; the others hold the text's number.
_OFFSET = (1 << 31) - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 28) - 1)
_ENTRY = np.dtype([("key", "<i8"), ("place", "<i8"), ("text", "<u8"), ("window", "<u4"), ("size", "<u2"), ("back", "<u2"), ("open", "?")])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def gram_hashes(codes: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, the hash of the string of that many bytes at every offset where it fits."""
    level, span = _mixed(codes.astype(np.uint64) + np.uint64(1)), 1
    found: list[np.ndarray | None] = [None] * len(lengths)
    while True:
        for i, length in enumerate(lengths):
            if length & span:
                covered, n = length & (span - 1), len(codes) - (length & (2 * span - 1)) + 1
                found[i] = level if found[i] is None else _mixed(found[i][:n] * _STEP + level[covered : covered + n])
        if 2 * span > max(lengths):
            return found
        level, span = _mixed(level[:-span] * _STEP + level[span:]), 2 * span


def sampled_runs(texts: list[bytes], length: int, own: slice = slice(None)) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share a sampled window: text number, offset, size, window, hashes.

    With ``own``, only the suffixes of a single text that start there are looked at.

    The window is given by its distance from the run's start. The first hash is that of the window. The second joins those of all the run's bytes (32
    bits), of the window with the bytes before it, and of the window with the bytes after it
    (16 bits each). Different runs can only share a string if one of these sides agrees, as
    a string reaches beyond the window by half of what it is longer, on one side at least.
    """
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer(b"".join(texts), dtype=np.uint8)
    empty = np.zeros(0, dtype=np.int64)
    if len(codes) < length:
        return empty, empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    reach = (length - WINDOW + 1) // 2
    window, side, whole = gram_hashes(codes, WINDOW, WINDOW + reach, length)
    lowest = (window & ~_PLACE) | np.arange(len(window), dtype=np.uint64)
    wide, span = length - WINDOW + 1, 1
    while 2 * span <= wide:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if wide > span:
        lowest = np.minimum(lowest[: span - wide], lowest[wide - span :])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(whole)]
    fits = np.flatnonzero(np.arange(len(whole)) + length <= starts[owner + 1])
    if len(texts) == 1:
        first, last, _ = own.indices(sizes[0])
        fits = fits[(fits >= first) & (fits < last)]
    if not len(fits):
        return empty, empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    sample, owner = (lowest[fits] & _PLACE).astype(np.int64), owner[fits]
    first = np.flatnonzero(np.concatenate([[True], (sample[1:] != sample[:-1]) | (owner[1:] != owner[:-1])]))
    count = np.diff(np.concatenate([first, [len(fits)]]))
    begin = fits[first]
    text = _mixed(whole[begin] * _STEP + whole[begin + count - 1] + count.astype(np.uint64)) >> np.uint64(32)
    at = sample[first]
    before, after = side[np.maximum(at - reach, 0)], side[np.minimum(at, len(side) - 1)]
    text = (text << np.uint64(32)) | (before >> np.uint64(48) << np.uint64(16)) | (after >> np.uint64(48))
    return owner[first], begin - starts[owner[first]], count, at - begin, window[at], text


def _group_starts(*columns: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def _spread(values: np.ndarray, starts: np.ndarray, total: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.concatenate([starts, [total]])))


def settle(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort entries by window, text and document; say which repeat a smaller document."""
    entries = entries[np.lexsort((entries["place"], entries["key"], entries["text"], entries["window"]))]
    starts = _group_starts(entries["window"], entries["text"])
    return entries, entries["key"] > _spread(entries["key"][starts], starts, len(entries))


def contested(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted entries: which have rivals that agree before and after the window, and many of them.

    Rivals are runs of another document with the same window and the same bytes on one side
    of it, but another text. Told entries (``open``) make rivals of all with their window.
    """
    rivals, many = np.zeros((2, len(entries)), dtype=bool), np.zeros(len(entries), dtype=bool)
    starts = _group_starts(entries["window"])
    shared = np.flatnonzero(_spread(np.diff(np.concatenate([starts, [len(entries)]])) > 1, starts, len(entries)))
    if not len(shared):
        return rivals[0], rivals[1], many
    for row, shift in enumerate((16, 0)):
        side = (entries["window"][shared].astype(np.uint64) << np.uint64(16)) | ((entries["text"][shared] >> np.uint64(shift)) & np.uint64(0xFFFF))
        order = np.argsort(side, kind="stable")
        group, rows = _group_starts(side[order]), shared[order]
        text, key = entries["text"][rows], entries["key"][rows]
        differ = (np.minimum.reduceat(text, group) != np.maximum.reduceat(text, group)) & (
            np.minimum.reduceat(key, group) != np.maximum.reduceat(key, group))
        size = np.diff(np.concatenate([group, [len(rows)]]))
        rivals[row][rows] = _spread(differ, group, len(rows))
        many[rows] |= _spread(differ & (size >= MANY_RIVALS), group, len(rows))
    told = _spread(np.maximum.reduceat(entries["open"], starts), starts, len(entries))
    return rivals[0] | told, rivals[1] | told, many


def _packed(entries: np.ndarray, buckets: np.ndarray) -> pd.DataFrame:
    """One row for each bucket, with its entries in order of documents."""
    order = np.lexsort((entries["place"], entries["key"], buckets))
    entries, buckets = entries[order], buckets[order]
    starts = _group_starts(buckets)
    rows = [(int(bucket), _compressed(part)) for bucket, part in zip(buckets[starts], np.split(entries, starts[1:]))] if len(entries) else []
    return pd.DataFrame(rows, columns=["bucket", "entries"])


def _key_starts(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted entries, where those of its document start."""
    starts = _group_starts(keys)
    return _spread(starts, starts, len(keys))


def _compressed(entries: np.ndarray) -> bytes:
    """Entries in order of keys and places, as their number and two compressed parts.

    Keys become distances, and so do the places in a document. The first bytes of a column's values stand together, then the
    second ones and so on. Those that are mostly small are compressed apart from the others, which hardly shrink
    and would hide how often small ones occur.
    """
    columns = {name: np.ascontiguousarray(entries[name]) for name in _ENTRY.names}
    columns["key"] = np.diff(columns["key"], prepend=np.int64(0))
    columns["place"] = np.diff(columns["place"], prepend=np.int64(0))
    starts = _group_starts(entries["key"])
    columns["place"][starts] = entries["place"][starts]
    planes = np.concatenate([column.view(np.uint8).reshape(len(entries), -1).T for column in columns.values()])
    small = planes.mean(axis=1) < SMALL_BYTES
    parts = [pa.compress(planes[rows].tobytes(), codec="zstd", asbytes=True) for rows in (small, ~small)]
    return b"".join([len(entries).to_bytes(8, "little"), np.packbits(small).tobytes(), len(parts[0]).to_bytes(8, "little"), *parts])


def _unpacked(data: bytes) -> np.ndarray:
    size, at = int.from_bytes(data[:8], "little"), 8 + -(-_ENTRY.itemsize // 8)
    small = np.unpackbits(np.frombuffer(data[8:at], dtype=np.uint8), count=_ENTRY.itemsize).astype(bool)
    middle = at + 8 + int.from_bytes(data[at : at + 8], "little")
    planes = np.empty((_ENTRY.itemsize, size), dtype=np.uint8)
    for rows, part in ((small, data[at + 8 : middle]), (~small, data[middle:])):
        length = int(rows.sum()) * size
        planes[rows] = np.frombuffer(pa.decompress(part, decompressed_size=length, codec="zstd", asbytes=True), dtype=np.uint8).reshape(-1, size)
    entries, at = np.empty(size, dtype=_ENTRY), 0
    for name in _ENTRY.names:
        width = _ENTRY[name].itemsize
        entries[name] = np.ascontiguousarray(planes[at : at + width].T).view(_ENTRY[name]).ravel()
        at += width
    entries["key"] = np.cumsum(entries["key"])
    places, first = np.cumsum(entries["place"]), _key_starts(entries["key"])
    entries["place"] = places - places[first] + entries["place"][first]
    return entries


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The entries of one bucket at a time, from rows sorted by bucket."""
    bucket, held = None, []
    for batch in batches:
        for number, data in zip(batch["bucket"], batch["entries"]):
            if held and number != bucket:
                yield np.concatenate(held)
                held = []
            bucket = number
            held.append(_unpacked(data))
    if held:
        yield np.concatenate(held)


def _sent(entries: np.ndarray, n_buckets: int) -> pd.DataFrame:
    """Combine a task's entries and deal them out.

    Repeats of a smaller document in the same task are settled here (size kept, ``text`` 0,
    ``window`` 0) and only pass through. So do runs with many rivals, left open; one entry of
    each such window goes on to tell the other tasks.
    """
    entries, repeats = settle(entries)
    settled, entries = entries[repeats], entries[~repeats]
    many = contested(entries)[2]
    marks = entries[many][_group_starts(entries["window"][many])]
    marks["size"], marks["open"] = 0, True
    through = np.concatenate([settled, entries[many]])
    through["open"] = np.arange(len(through)) >= len(settled)
    through["window"], through["text"] = 0, 0
    rest = np.concatenate([entries[~many], marks])
    passing = n_buckets + np.arange(len(through)) * n_buckets // max(1, len(through))
    buckets = np.concatenate([rest["window"] % n_buckets, passing])
    rest["window"] //= n_buckets   # the bucket tells the remainder
    return _packed(np.concatenate([rest, through]), buckets)


_SPANS = "key long, place long, size int, open boolean"


def _span_rows(entries: np.ndarray, is_open: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"key": entries["key"], "place": entries["place"], "size": entries["size"].astype("int32"), "open": is_open})


def _sorted_buckets(entries: DataFrame, judge) -> DataFrame:
    """Sort every bucket on its own and return the spans that ``judge`` finds in it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in _buckets(batches):
            for start in range(0, 1 if not len(out := judge(bucket)) else len(out), 100_000):
                yield out.iloc[start : start + 100_000]

    return entries.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(run, _SPANS)


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, code, nth, text) and the other columns as other_0, other_1 and so on; and the distinct (key, code, nth).

    ``key`` is the id with NULL last and ``code`` a hash of the text. ``nth`` numbers the texts of one id,
    in parts, as any number of rows may share an id or have none. Rows equal in both repeat the same
    passages, so they share a number.
    """
    others = [F.col(f"`{name}`").alias(f"other_{i}") for i, name in enumerate(_others(docs))]
    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("key"), F.xxhash64("text").alias("code"), "text", *others)
    part = F.pmod("code", F.lit(SPREAD))
    order = Window.partitionBy("key", part).orderBy("code")
    numbers = rows.select("key", "code").distinct().withColumn("nth", (F.row_number().over(order).cast("long") - 1) * SPREAD + part)
    return rows.join(numbers, ["key", "code"]), numbers


def _others(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name not in ("doc_id", "text")]


def _by_text(spans: DataFrame, numbers: DataFrame, length: int) -> DataFrame:
    """(key, code, spans): the spans of each text in one array of numbers: offset, size and whether it is open."""
    packed = F.shiftleft(F.col("place").bitwiseAND(_OFFSET), 32) + F.col("size") * 2 + F.col("open").cast("long")
    spans = spans.select("key", F.shiftright("place", 31).alias("nth"), packed.alias("span"))
    # equal rows have the same spans, which count once
    spans = spans.groupBy("key", "nth").agg(F.collect_set("span").alias("spans")).withColumn("spans", merged_spans("spans", F.lit(length)))
    return spans.join(numbers, ["key", "nth"]).select("key", "code", "spans")


def _spans_of(packed) -> np.ndarray:
    """(offset, size, open) of each span."""
    if packed is None or not len(packed):
        return np.zeros((0, 3), dtype=np.int64)
    packed = np.asarray(packed, dtype=np.int64)
    return np.column_stack([packed >> 32, (packed >> 1) & _OFFSET, packed & 1])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Keys, row numbers and encoded texts, about BLOCK_BYTES at a time."""
    for batch in batches:
        keys, numbers = batch["key"].to_numpy(), batch["nth"].to_numpy(dtype=np.int64)
        first, texts, size = 0, [], 0
        for i, text in enumerate(batch["text"], 1):
            texts.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= BLOCK_BYTES or i == len(batch):
                yield keys[first:i], numbers[first:i], texts
                first, texts, size = i, [], 0


def _runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The sampled runs of a block of texts; a text that is longer than a block is looked at in parts with a margin."""
    if len(texts) > 1 or len(texts[0]) <= BLOCK_BYTES + 2 * length:
        yield sampled_runs(texts, length)
        return
    for at in range(0, len(texts[0]), BLOCK_BYTES):
        before = max(0, at - length)
        owner, offset, *rest = sampled_runs([texts[0][before : at + BLOCK_BYTES + 2 * length]], length, slice(at - before, at - before + BLOCK_BYTES))
        yield owner, offset + before, *rest


def repeated_spans(rows: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """First pass: runs of suffixes that repeat a smaller document, and runs left open."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n_held = [], 0
        for keys, numbers, texts in _blocks(batches):
            for owner, offset, size, back, window, whole in _runs(texts, length):
                found = np.zeros(len(owner), dtype=_ENTRY)
                found["key"], found["place"] = keys[owner], (numbers[owner] << 31) + offset
                found["size"], found["back"], found["window"], found["text"] = size, back, window >> np.uint64(32), whole
                held.append(found)
                n_held += len(found)
                if n_held >= HELD_ENTRIES:
                    yield _sent(np.concatenate(held), n_buckets)
                    held, n_held = [], 0
        if held:
            yield _sent(np.concatenate(held), n_buckets)

    def judge(entries: np.ndarray) -> pd.DataFrame:
        through = (entries["window"] == 0) & (entries["text"] == 0)
        passed, entries = entries[through], entries[~through]
        entries, repeats = settle(entries)
        before, after, _ = contested(entries)
        settled = entries[repeats & (entries["size"] > 0)]
        parts = [_span_rows(passed, passed["open"]), _span_rows(settled, np.zeros(len(settled), dtype=bool))]
        # strings that reach far beyond one side of the window are shared by rivals there only
        is_open = ~repeats & (entries["size"] > 0) & (before | after)
        own, before, after = entries[is_open], before[is_open], after[is_open]
        reach, back = (length - WINDOW + 1) // 2, own["back"].astype(np.int64)
        start = np.where(before, 0, np.maximum(0, back - (length - WINDOW - reach)))
        end = np.where(after, own["size"], np.minimum(own["size"], back - reach + 1))
        own["place"] += start
        own["size"] = np.maximum(0, end - start)
        own = own[own["size"] > 0]
        parts.append(_span_rows(own, np.ones(len(own), dtype=bool)))
        return pd.concat(parts)

    return _sorted_buckets(rows.mapInPandas(sample, "bucket long, entries binary"), judge)


def repeated_suffixes(rows: DataFrame, runs: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Second pass: sort the suffixes of open runs one by one on all their bytes."""

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n_held = [], 0
        for batch in batches:
            for key, nth, text, spans in zip(batch["key"], batch["nth"], batch["text"], batch["spans"]):
                spans = _spans_of(spans)
                spans = spans[spans[:, 2] == 1]
                if not len(spans):
                    continue
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
                spans = spans[np.argsort(spans[:, 0])]
                starts = np.repeat(spans[:, 0] - np.cumsum(spans[:, 1]) + spans[:, 1], spans[:, 1]) + np.arange(spans[:, 1].sum())
                for at in range(0, len(data) - length + 1, BLOCK_BYTES):
                    own = starts[(starts >= at) & (starts < at + BLOCK_BYTES)]
                    found = np.zeros(len(own), dtype=_ENTRY)
                    if len(own):
                        found["text"] = gram_hashes(data[at : at + BLOCK_BYTES + length - 1], length)[0][own - at]
                    found["key"], found["place"], found["size"] = key, (nth << 31) + own, 1
                    found["window"] = 1
                    held.append(found)
                    n_held += len(found)
                if n_held >= HELD_ENTRIES // 2:
                    yield combined(np.concatenate(held))
                    held, n_held = [], 0
        if held:
            yield combined(np.concatenate(held))

    def combined(entries: np.ndarray) -> pd.DataFrame:
        entries, repeats = settle(entries)
        settled, rest = entries[repeats], entries[~repeats]
        settled["window"], settled["text"] = 0, 0
        passing = n_buckets + np.arange(len(settled)) * n_buckets // max(1, len(settled))
        buckets = np.concatenate([(rest["text"] % np.uint64(n_buckets)).astype(np.int64), passing])
        rest["text"] //= np.uint64(n_buckets)   # the bucket tells the remainder
        return _packed(np.concatenate([rest, settled]), buckets)

    def judge(entries: np.ndarray) -> pd.DataFrame:
        through = (entries["window"] == 0) & (entries["text"] == 0)
        passed, (entries, repeats) = entries[through], settle(entries[~through])
        found = np.concatenate([passed, entries[repeats]])
        return _joined(found)

    # a condition on both sides is checked behind the join, so the spans are sent once for this join and the last one
    is_open = F.when(F.octet_length("text") >= length, F.exists("spans", lambda s: s % 2 == 1))
    both = rows.join(runs, ["key", "code"]).where(is_open)
    return _sorted_buckets(both.mapInPandas(suffixes, "bucket long, entries binary"), judge)


def _joined(entries: np.ndarray) -> pd.DataFrame:
    """Spans of single suffixes, neighbours joined up to LONGEST_SPAN."""
    entries = entries[np.lexsort((entries["place"], entries["key"]))]
    starts = _group_starts(entries["key"], entries["place"] - np.arange(len(entries)))
    sizes = np.diff(np.concatenate([starts, [len(entries)]]))
    parts = -(-sizes // LONGEST_SPAN)
    out = np.repeat(entries[starts], parts)
    before = LONGEST_SPAN * (np.arange(len(out)) - np.repeat(np.cumsum(parts) - parts, parts))
    out["place"] += before
    out["size"] = np.minimum(np.repeat(sizes, parts) - before, LONGEST_SPAN)
    return _span_rows(out, np.zeros(len(out), dtype=bool))


def covered(spans, more, length: int) -> np.ndarray:
    """Starts and ends of the maximal ranges that the found strings cover, in turn."""
    found = np.concatenate([_spans_of(spans), _spans_of(more)])
    found = found[found[:, 2] == 0]
    if not len(found):
        return np.zeros(0, dtype=np.int64)
    found = found[np.argsort(found[:, 0])]
    ends = np.maximum.accumulate(found[:, 0] + found[:, 1] - 1 + length)
    fresh = np.flatnonzero(np.concatenate([[True], found[1:, 0] > ends[:-1]]))
    last = np.concatenate([fresh[1:] - 1, [len(found) - 1]])
    return np.column_stack([found[fresh, 0], ends[last]]).ravel()


def merged(spans, length: int) -> np.ndarray:
    """Packed spans with as few settled ones as cover the same bytes; open ones stay as they are."""
    spans = np.asarray(spans, dtype=np.int64)
    start, end = covered(spans, None, length).reshape(-1, 2).T
    return np.concatenate([spans[spans & 1 == 1], (start << 32) + (end - start - length + 1) * 2])


@F.pandas_udf(ArrayType(LongType()))
def merged_spans(spans: pd.Series, length: pd.Series) -> pd.Series:
    """Column of what :func:`merged` leaves."""
    return pd.Series([merged(*row) for row in zip(spans, length)], dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def covered_ranges(spans: pd.Series, more: pd.Series, length: pd.Series) -> pd.Series:
    """Column of the ranges that :func:`covered` finds."""
    return pd.Series([covered(*row) for row in zip(spans, more, length)])


def _with_spans(docs: DataFrame, length: int) -> tuple[DataFrame, dict[str, Column]]:
    """The rows of ``docs`` with what was found in them (text, spans, more), and its columns as columns of these rows."""
    if not 2 * WINDOW <= length <= 4096:
        raise ValueError(f"length must lie between {2 * WINDOW} and 4096 bytes")
    rows, numbers = _numbered(docs)
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // BUCKET_BYTES)
    runs = _by_text(repeated_spans(rows, length, n_buckets), numbers, length)
    single = _by_text(repeated_suffixes(rows, runs, length, n_buckets), numbers, length).withColumnRenamed("spans", "more")
    found = rows.join(runs, ["key", "code"], "left").join(single, ["key", "code"], "left")
    names = {name: F.col(f"other_{i}").alias(name) for i, name in enumerate(_others(docs))}
    return found, names | {"doc_id": F.nullif("key", F.lit(_LAST)).alias("doc_id"), "text": F.col("text")}


def mark_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with a column ``removed``: the bytes that repeat documents with smaller ids.

    ``docs`` needs doc_id and text and keeps its other columns (one called ``removed`` is
    replaced). ``removed`` holds starts and ends, in turn, of the maximal byte ranges covered
    by strings of ``length`` UTF-8 bytes that also start in a document with a smaller id.
    Texts shorter than that, empty and NULL ones have none. Rows with the same id do not
    count against each other; NULL ids count as the largest. An empty table stays empty.
    """
    docs = docs.drop("removed")
    found, names = _with_spans(docs, length)
    found = found.withColumn("removed", covered_ranges("spans", "more", F.lit(length)))
    return found.select(*(names[name] for name in docs.columns), "removed")


def cut(data: bytes, removed) -> bytes:
    """``data`` without the removed ranges, given as starts and ends in turn."""
    kept, at = [], 0
    for start, end in zip(removed[::2], removed[1::2]):
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a byte range that holds complete UTF-8 characters."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


@F.pandas_udf(StringType())
def cut_text(texts: pd.Series, spans: pd.Series, more: pd.Series, length: pd.Series) -> pd.Series:
    """Texts without the complete characters of the ranges that the found strings cover."""
    out = []
    for text, *found in zip(texts, spans, more, length):
        if len(ranges := covered(*found)):
            data = text.encode("utf-8", "surrogatepass")
            whole = [i for start, end in zip(ranges[::2], ranges[1::2]) for i in whole_characters(data, start, end)]
            text = cut(data, whole).decode("utf-8", "surrogatepass")
        out.append(text)
    return pd.Series(out, dtype=object)


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from the texts, as :func:`mark_repeats` finds them.

    Documents of which nothing is left are dropped; those that were empty or NULL before stay.
    A column n_chars is brought up to date; all others are kept.
    """
    found, names = _with_spans(docs, length)
    left = found.withColumn("left", cut_text("text", "spans", "more", F.lit(length)))
    left = left.where("length(left) > 0 OR coalesce(length(text), 0) = 0")
    names["text"] = F.col("left").alias("text")
    if "n_chars" in docs.columns:
        names["n_chars"] = F.length("left").cast("long").alias("n_chars")
    return left.select(*(names[name] for name in docs.columns))


def measure_repeats(spark: SparkSession, tables_dir: str, length: int = 50) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what would be kept."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans, more in zip(batch["text"], batch["spans"], batch["more"]):
                data, removed = (text or "").encode("utf-8", "surrogatepass"), covered(spans, more, length)
                kept = cut(data, removed)
                rows.append((len(data), len(data) - len(kept), len(removed) // 2, hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    found, names = _with_spans(read(spark, tables_dir, "documents").select("doc_id", "text"), length)
    return found.select(names["doc_id"], "text", "spans", "more").mapInPandas(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


ship_by_value(sys.modules[__name__])
