"""Document fingerprints: a digest of byte-triplet statistics that changes little under edits.

Triplets taken from a sliding five-byte window are hashed into buckets. The digest
says for each bucket in which quartile of all buckets its count lies (two bits), after a
header with the text's length on a logarithmic scale. Digests are compared position by
position into a difference with a fixed upper bound, so likeness lies between 0 and 1.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.tables import read
from spendlake.session import ship_by_value

BUCKETS = 256
#: Offsets in the five-byte window of the three bytes of each triplet.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))
#: Two buckets in opposite quartiles count as much as this many neighbouring steps.
OPPOSITE = 6
#: Difference at which texts count as unrelated: what two independent digests show on average.
UNRELATED = BUCKETS * 1.625

_LAST = (1 << 63) - 1


def triplet_counts(data: bytes) -> np.ndarray:
    """Hashed counts of the byte triplets in every five-byte window (short texts are padded)."""
    codes = np.frombuffer(data.ljust(5, b"\0"), dtype=np.uint8).astype(np.uint32)
    size = len(codes) - 4
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for salt, (a, b, c) in enumerate(TRIPLETS, 1):
        mixed = (codes[a : a + size] << np.uint32(16)) | (codes[b : b + size] << np.uint32(8)) | codes[c : c + size]
        mixed = (mixed + np.uint32(salt << 24)) * np.uint32(0x9E3779B1)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    return counts


def fingerprint(text: str | None) -> str:
    """Hex digest: two digits for the length, then two bits for each bucket's quartile."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = triplet_counts(data)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = np.searchsorted(cuts, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = quartiles @ np.array([64, 16, 4, 1], dtype=np.uint8)
    size = min(255, round(8 * np.log2(1 + len(data))))
    return f"{size:02x}{packed.astype(np.uint8).tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """1 for equal digests, 0 at or beyond the difference of unrelated texts."""
    x, y = (np.frombuffer(bytes.fromhex(d[2:]), dtype=np.uint8) for d in (a, b))
    shifts = np.array([6, 4, 2, 0], dtype=np.uint8)
    steps = np.abs(((x[:, None] >> shifts) & 3).astype(int) - ((y[:, None] >> shifts) & 3))
    difference = np.where(steps == 3, OPPOSITE, steps).sum() + abs(int(a[:2], 16) - int(b[:2], 16))
    return float(max(0.0, 1 - difference / UNRELATED))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _order() -> tuple[Column, Column]:
    return F.coalesce(F.col("doc_id"), F.lit(_LAST)), F.xxhash64(F.coalesce("text", F.lit("")))


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal documents into id ranges, each range followed by the first row of the next one.

    Gives (part, ahead, doc_id, text), sorted within tasks by part and id, so that a task
    meets every document right before its successor; rows with ``ahead`` only serve as
    successors. The last range is followed by the very first document. Rows with equal ids
    are ordered by a hash of their text, and NULL ids come last.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, tie = _order()
    rows = docs.select(key.alias("key"), tie.alias("tie"), "doc_id", "text")
    bounds = sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.25 / parts)))
    part = F.size(F.filter(F.array(*(F.lit(min(int(b), _LAST)) for b in bounds)), lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    rows = rows.withColumn("part", part)
    firsts = sorted((r["part"], *r["first"]) for r in rows.groupBy("part").agg(F.min(F.struct("key", "tie")).alias("first")).collect())
    ahead = {(key, tie): firsts[i - 1][0] for i, (_, key, tie) in enumerate(firsts)}
    if not ahead:
        return rows.select("part", F.lit(False).alias("ahead"), "doc_id", "text")
    before = F.create_map(*(F.lit(x) for (key, tie), part in ahead.items() for x in (f"{key}:{tie}", part)))
    places = F.array(F.struct("part", F.lit(False).alias("ahead")), F.struct(F.element_at(before, F.concat_ws(":", "key", "tie")).alias("part"), F.lit(True).alias("ahead")))
    placed = rows.select("key", "tie", "doc_id", "text", F.explode(places).alias("place"))
    placed = placed.select("place.part", "place.ahead", "key", "tie", "doc_id", "text").where("part IS NOT NULL")
    return placed.repartition("part").sortWithinPartitions("part", "ahead", "key", "tie").drop("key", "tie")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, a half-replaced edit of it, and compare with its successor.

    ``docs`` needs (doc_id, text); other columns are ignored. A NULL text is empty. One row
    comes out for each row that goes in, also for repeated ids. With a single document,
    its successor is itself.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the row before, with its fingerprint, waiting for its successor
        for batch in batches:
            out = []
            for part, ahead, doc_id, text in zip(batch["part"], batch["ahead"], batch["doc_id"], batch["text"]):
                text = text or ""
                own = fingerprint(text)
                if held is not None and held[0] == part:
                    out.append(_compare(*held[1:], text, own))
                held = None if ahead else (part, doc_id, text, own)
            frame = pd.DataFrame(out, columns=_COLUMNS)
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return beside_next(docs).mapInPandas(digest, _SCHEMA)


def _compare(doc_id, text: str, own: str, following: str, following_print: str) -> tuple:
    edited = edited_text(text, following)
    edited_print = fingerprint(edited)
    sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), sha, own, edited_print, likeness(own, edited_print), likeness(own, following_print)


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_COLUMNS = [field.split()[0] for field in _SCHEMA.split(", ")]


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and test how well the digest recognises a heavy edit."""
    return fingerprint_edits(read(spark, tables_dir, "documents"))


ship_by_value(sys.modules[__name__])
