"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix and put in another order.

Cuts lie between lines. To find the n-th line of a long text, it is split into chunks where a rolling hash of
its bytes says so, which depends on the content only: passages that many texts share give the same chunks
everywhere. A task keeps the counts of the chunks it has seen, with the bytes at their ends, so a shared
chunk is counted once. Added up, the counts lead to the chunk with the cut, and only that one is searched.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendlake.llm.tables import read
from spendlake.session import ship_by_value

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 7
#: Bytes that decide on a chunk's end, bits of their hash that must be zero, least and largest size of a chunk.
WINDOW, ZEROS, SHORTEST, LONGEST = 16, 9, 128, 1 << 16
#: Bytes of chunks that a task remembers.
REMEMBERED = 32_000_000

_FACTOR = 0x9E3779B1
_INNER = bytes(range(0x80, 0xC0))


@dataclass
class Counts:
    """Lines that end in a chunk, characters that begin in it, its first and last two bytes, and whether it holds a marker."""

    lines: int
    chars: int
    head: bytes
    tail: bytes
    marked: bool


def _marked(data: bytes) -> bool:
    return PREFIX in data or SUFFIX in data or MIDDLE in data


def characters(data: bytes) -> int:
    """UTF-8 characters that begin in ``data``."""
    return len(data.translate(None, _INNER))


def chunks(data: bytes) -> list[bytes]:
    """``data`` in chunks that end where the hash of the last WINDOW bytes ends in zeros."""
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    span = 1
    while span < WINDOW and span < len(codes):
        codes = codes[:-span] * np.uint32(pow(_FACTOR, span, 1 << 32)) + codes[span:]
        span *= 2
    ends = np.flatnonzero(codes >> np.uint32(32 - ZEROS) == 0) + WINDOW if len(data) >= WINDOW else np.zeros(0, dtype=int)
    parts, at = [], 0
    for end in [*ends.tolist(), len(data)]:
        if end - at < SHORTEST and end < len(data):
            continue
        while end - at > LONGEST:
            parts.append(data[at : at + LONGEST])
            at += LONGEST
        if end > at:
            parts.append(data[at:end])
        at = end
    return parts


class Chunks:
    """Counts of the chunks seen so far. Chunks are looked up by their whole content."""

    def __init__(self) -> None:
        self.known: dict[bytes, Counts] = {}
        self.size = 0

    def counts(self, chunk: bytes) -> Counts:
        found = self.known.get(chunk)
        if found is None:
            found = Counts(chunk.count(b"\n"), characters(chunk), chunk[:2], chunk[-2:], _marked(chunk))
            if self.size + len(chunk) > REMEMBERED:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


class Text:
    """A text with the running counts of its chunks."""

    def __init__(self, data: bytes, memory: Chunks) -> None:
        self.parts = chunks(data)
        counts = [memory.counts(part) for part in self.parts]
        self.lines = np.cumsum([0, *(c.lines for c in counts)])
        self.chars = np.cumsum([0, *(c.chars for c in counts)])
        self.bytes = np.cumsum([0, *map(len, self.parts)])
        self.n_lines = int(self.lines[-1]) + (data[-1:] not in (b"", b"\n"))
        self.marked, tail = False, b""
        for count in counts:
            self.marked |= count.marked or _marked(tail + count.head)
            tail = (tail + count.tail)[-2:]

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if lines > self.lines[-1]:
            return int(self.bytes[-1]), int(self.chars[-1])
        if not lines:
            return 0, 0
        i = int(np.searchsorted(self.lines, lines)) - 1
        part, at = self.parts[i], 0
        for _ in range(lines - int(self.lines[i])):
            at = part.index(b"\n", at) + 1
        return int(self.bytes[i]) + at, int(self.chars[i]) + characters(part[:at])


def numbers_of(doc_id, data: bytes, seed: int) -> list[int]:
    """Four random numbers of a document, from its id, or from its text if it has none."""
    digest = hashlib.sha256(f"{seed}:".encode() + (data if pd.isna(doc_id) else str(doc_id).encode())).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(doc_id, data: bytes, memory: Chunks, percent: int, suffix_first: int, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Lines, form, characters of prefix and middle, and the text in its new order."""
    text = Text(data, memory)
    first, second, chosen, form = numbers_of(doc_id, data, seed)
    if not data or text.marked or chosen % 100 >= percent:
        return text.n_lines, "plain", None, None, data
    cuts = sorted((first % (text.n_lines + 1), second % (text.n_lines + 1)))
    (a, a_chars), (b, b_chars) = map(text.after, cuts)
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if form % 100 < suffix_first:
        return text.n_lines, "spm", a_chars, b_chars - a_chars, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return text.n_lines, "psm", a_chars, b_chars - a_chars, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = SEED) -> DataFrame:
    """Rearrange the texts of ``docs`` (doc_id, text) for training on missing middles.

    Gives (doc_id, n, form, prefix_chars, middle_chars, output): ``n`` is the number of lines, and ``form`` is psm or spm by the
    order of prefix, suffix and middle, or plain for a text left as it is. Those are texts that are NULL or empty,
    that hold a marker themselves, or that are not among the ``percent`` chosen ones. ``suffix_first`` is the percentage of
    spm among the others. Rows with the same id and text give the same output; an empty table gives none. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = Chunks()
        for batch in batches:
            doc_ids = batch["doc_id"].astype("Int64")
            rows = [rearrange(i, (text or "").encode("utf-8", "surrogatepass"), memory, percent, suffix_first, seed) for i, text in zip(doc_ids, batch["text"])]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            out["output"] = [data.decode("utf-8", "surrogatepass") for data in out["output"]]
            yield out.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"}).assign(doc_id=doc_ids.to_numpy(dtype=object))[_COLUMNS].astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, _SCHEMA)


_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
_COLUMNS = [field.split()[0] for field in _SCHEMA.split(", ")]


def restored(output: str, form: str) -> str:
    """The text from which ``output`` was made. Markers separate the parts, as no part holds one."""
    if form == "plain":
        return output
    outer, middle = output.split(MIDDLE.decode())
    if form == "psm":
        prefix, suffix = outer[len(PREFIX) :].split(SUFFIX.decode())
    else:
        suffix, prefix = outer[len(SUFFIX) :].split(PREFIX.decode())
    return prefix + middle + suffix


@F.pandas_udf(StringType())
def restored_text(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    """Column of the texts from which rearranged ones were made."""
    return pd.Series([restored(output, form) for output, form in zip(outputs, forms)], dtype=object)


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document around a missing middle, with proof that the text can be restored."""
    made = fill_in_middle(read(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))


ship_by_value(sys.modules[__name__])
