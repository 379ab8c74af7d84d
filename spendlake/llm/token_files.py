"""Token ids of a corpus in binary files that trainers can map into memory.

A file starts with the ids of its documents, one after the other in 16 or 32 bits each. Behind
them stand the document boundaries and the document ids, both Elias-Fano coded, which takes a
few bits a document and still finds the n-th document directly. A fixed trailer says how long the parts are.

The corpus is sorted by document id across all files. Every task writes files of its own under new
names; a table beside them lists those that count, so what a lost executor leaves behind
is never read.

Texts are encoded word by word, each distinct word once: a tokenizer that drops white space
gives a text the ids of its words.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import elias_fano
from spendlake.llm.tables import read
from spendlake.session import run_dir, ship_by_value

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: A file is closed once it holds so many ids or documents.
FILE_IDS, FILE_DOCS = 1 << 28, 1 << 20
#: Characters of text encoded at once, ids read at once, and words whose ids a task remembers.
BLOCK_CHARS, BLOCK_IDS, REMEMBERED = 2_000_000, 2_000_000, 500_000

_MAGIC = b"IDSFILE1"
_TRAILER = "<8sBQQQqQQ"
_SPACE = re.compile("[ \t\n\v\f\r]")
#: Signs behind a letter or digit have ids of their own. Left out are those that may end a contraction or special token.
_CLOSED = re.compile(r"(.*[^\W_])([!-&(-/:-=?@\[-`{}~]+)", re.DOTALL)
#: Letters below this one are a single character each in composed text.
_COMPOSED = "\u0250"
_FILES = "part int, number int, name string, documents long, ids long"
_WRITTEN = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])
#: Subfolder with the table of files.
LISTED = "files"


class Encoder:
    """Encodes texts with a tokenizer, given as JSON, and remembers the words it has seen."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, tuple[int, ...]] = {}
        if self._whole("Some Wörds,\n of  text.") != [i for word in ("some", "wörds", ",", "of", "text", ".") for i in self.ids_of(word)]:
            raise ValueError("the tokenizer must drop white space and letter case")

    def _coded(self, word: str) -> str:
        return word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids_of(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            if word.isalpha() and max(word) < _COMPOSED:
                low = word.lower()
                found = self.ids_of(low) if low != word else tuple([token.id for token in self.tokenizer.model.tokenize(self._coded(word))])
            elif closed := _CLOSED.fullmatch(word):
                found = self.ids_of(closed[1]) + self.ids_of(closed[2])
            else:
                found = tuple(self._whole(word))
            self.known[word] = found
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if len(texts) == 1 and len(texts[0]) > BLOCK_CHARS:
            ids = np.concatenate([self._encode([part])[0] for part in _parts(texts[0])])
            return ids, np.array([len(ids)])
        return self._encode(texts)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = words.flatten().dictionary_encode()
        ids = list(map(self.ids_of, coded.dictionary.to_pylist()))
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        pool = np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(sizes.sum()))
        word = coded.indices.to_numpy()
        before = np.concatenate([[0], np.cumsum(sizes[word])])
        places = np.repeat((np.cumsum(sizes) - sizes)[word] - before[:-1], sizes[word]) + np.arange(before[-1])
        return pool[places], np.diff(before[words.offsets.to_numpy()])


def _blocks(texts: list[str]) -> Iterator[slice]:
    """Ranges of texts with about BLOCK_CHARS characters together."""
    first, size = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= BLOCK_CHARS or i == len(texts):
            yield slice(first, i)
            first, size = i, 0


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about BLOCK_CHARS characters, parted at white space."""
    at = 0
    while len(text) - at > BLOCK_CHARS and (gap := _SPACE.search(text, at + BLOCK_CHARS)):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


def storage(folder: str):
    """The file system of a folder and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", folder))


class Writer:
    """Writes the documents of one task, in order, into as many files as they need."""

    def __init__(self, folder: str, part: int, width: int) -> None:
        self.files, self.path = storage(folder)
        self.part, self.dtype, self.written, self.out = part, f"<u{width}", [], None

    def add(self, doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append documents with the given numbers of ids."""
        if self.out is None:
            self.name = f"{self.part:06d}-{len(self.written):06d}-{uuid.uuid4().hex}.ids"
            self.out, self.doc_ids, self.sizes, self.n_ids = self.files.open_output_stream(f"{self.path}/{self.name}"), [], [], 0
        self.out.write(ids.astype(self.dtype).tobytes())
        self.doc_ids += doc_ids
        self.sizes.append(sizes)
        self.n_ids += len(ids)
        if self.n_ids >= FILE_IDS or len(self.doc_ids) >= FILE_DOCS:
            self.close()

    def close(self) -> None:
        if self.out is None:
            return
        named = np.array([i for i in self.doc_ids if i is not None], dtype=np.int64)
        first = int(named[0]) if len(named) else 0
        ends = elias_fano.encode(np.cumsum(np.concatenate(self.sizes)))
        names = elias_fano.encode(named.astype(np.uint64) - np.uint64(first % (1 << 64)))
        trailer = struct.pack(_TRAILER, _MAGIC, int(self.dtype[-1]), self.n_ids, len(self.doc_ids), len(named), first, len(ends), len(names))
        self.out.write(b"".join([ends, names, trailer]))
        self.out.close()
        self.written.append((self.part, len(self.written), self.name, len(self.doc_ids), self.n_ids))
        self.out = None


class TokenFile:
    """One file of token ids; reads single documents or all of them."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = storage(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        end = self.file.size() - struct.calcsize(_TRAILER)
        magic, width, self.n_ids, self.n_docs, self.n_named, self.first, n_ends, n_names = struct.unpack(_TRAILER, self.file.read_at(struct.calcsize(_TRAILER), end))
        if magic != _MAGIC:
            raise ValueError(f"{name} is no file of token ids")
        self.dtype = np.dtype(f"<u{width}")
        self.names = elias_fano.Numbers(self.file.read_at(n_names, end - n_names))
        self.ends = elias_fano.Numbers(self.file.read_at(n_ends, end - n_names - n_ends))

    def _ids(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at((end - start) * self.dtype.itemsize, start * self.dtype.itemsize), self.dtype)

    def document(self, i: int) -> tuple[int | None, np.ndarray]:
        """Document id and token ids of the file's ``i``-th document, read alone."""
        name = self.first + self.names[i] if i < self.n_named else None
        return name, self._ids(self.ends[i - 1] if i else 0, self.ends[i])

    def documents(self) -> Iterator[tuple[list[int | None], np.ndarray, list[np.ndarray]]]:
        """(document ids, starts, token ids) of all documents, about BLOCK_IDS ids at a time."""
        ends = self.ends.all().astype(np.int64)
        names = (self.names.all() + np.uint64(self.first % (1 << 64))).astype(np.int64).tolist() + [None] * (self.n_docs - self.n_named)
        starts, at = np.concatenate([[0], ends[:-1]]), 0
        while at < self.n_docs:
            until = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_IDS, side="right")))
            ids = self._ids(int(starts[at]), int(ends[until - 1]))
            yield names[at:until], starts[at:until], np.split(ids, starts[at + 1 : until] - starts[at])
            at = until


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to ``folder`` in order of their ids.

    ``tokenizer`` is the JSON of a tokenizer that drops white space and letter case. Every document ends with
    ``end_id``, so a NULL or empty text has that id only. Rows without an id come last; rows
    that share an id are ordered by a hash of their text. An empty table gives no documents. Other columns are ignored.
    """
    from tokenizers import Tokenizer

    width = 2 if max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16 else 4
    files, path = storage(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = Encoder(tokenizer), Writer(folder, TaskContext.get().partitionId(), width)
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), [text or "" for text in batch["text"].to_pylist()]
            for block in _blocks(texts):
                ids, sizes = encoder.encode(texts[block])
                writer.add(doc_ids[block], np.insert(ids, np.cumsum(sizes), end_id), sizes + 1)
        writer.close()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*writer.written)] or [[]] * 5, schema=_WRITTEN)

    # the last two keys spread rows that share an id, or have none, over all tasks
    order = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.monotonically_increasing_id())
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order[:2])
    rows.mapInArrow(write, _FILES).write.parquet(f"{folder}/{LISTED}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of all documents in the token files of ``folder``.

    ``start`` is the number of ids of all documents before, and ``ids`` holds the document's token ids as
    unsigned 32-bit numbers, lowest byte first.
    """
    listed = spark.read.parquet(f"{folder}/{LISTED}").orderBy("part", "number").collect()  # one row for each file
    firsts = np.cumsum([0, *(row["ids"] for row in listed)]).tolist()
    names = spark.createDataFrame([(row["name"], first) for row, first in zip(listed, firsts)], "name string, first long")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch["name"].to_pylist(), batch["first"].to_pylist()):
                for doc_ids, starts, ids in TokenFile(folder, name).documents():
                    data = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts + first), data], ["doc_id", "start", "ids"])

    return names.repartition(max(1, len(listed))).mapInArrow(scan, "doc_id long, start long, ids binary")


def write_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files; say where each one lies, with a checksum of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = run_dir(spark, "token-ids")
    write_tokens(read(spark, tables_dir, "documents"), folder, tokenizer)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_tokens(spark, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


ship_by_value(sys.modules[__name__])
