"""Text quality: base counts with fixed limits, then line labels from a conditional random field.

A linear-chain conditional random field labels every line of a text as content or
boilerplate from the line's shape (length, signs, capitals, repetition); Viterbi decoding
picks the best label sequence, so single odd lines follow their surroundings. A text is
kept if enough of its words stand in content lines.

The field learns from lines, not from whole texts: a line of a good text that stands in many
different documents (a menu, a notice) is boilerplate, too, so labels change within a text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.tables import hash_sample, read
from spendlake.session import ship_by_value

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
N_FEATURES = 9
#: Longest run of lines that one training sequence holds, and how many runs, evenly spread, a text gives at most.
TRAINING_RUN, MOST_RUNS = 64, 4
#: A line that stands in this many different documents counts as boilerplate in training.
COMMON = 5

_KINDS = np.zeros((256, 4))
_KINDS[list(SYMBOLS), 0] = 1
_KINDS[ord("A") : ord("Z") + 1, 1] = 1
_KINDS[ord("0") : ord("9") + 1, 2] = 1
_KINDS[list(b"!?\"'()-/:;=@[]^_{}~+"), 3] = 1


@dataclass(frozen=True)
class LineModel:
    """Content score of a line's features, and the score of keeping or changing the label."""

    weights: np.ndarray
    moves: np.ndarray  # [from, to], 0 boilerplate, 1 content


def repeated_words(ids: np.ndarray, window: int = 8) -> int:
    """Words inside windows of ``window`` words that occur at least twice, exactly.

    Windows are compared by ranks of pairs, pairs of pairs and so on, so no hash is used;
    ``window`` is a power of two.
    """
    if len(ids) <= window:
        return 0
    ranks, span = ids, 1
    while span < window:
        pairs = ranks[:-span].astype(np.int64) * (int(ranks.max()) + 1) + ranks[span:]
        ranks, span = np.unique(pairs, return_inverse=True)[1], 2 * span
    again = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def describe(text: str | None) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Base counts of a text, and of its lines with a word: features and numbers of words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    seen: set[bytes] = set()
    index: dict[bytes, int] = {}
    ids: list[int] = []
    features, sizes, repeats = [], [], 0
    for line in data.split(b"\n"):
        words = line.split()
        if not words:
            continue
        again = line in seen
        repeats += again
        seen.add(line)
        own = [index.setdefault(word, len(index)) for word in words]
        ids += own
        kinds = _KINDS[np.frombuffer(line, dtype=np.uint8)].sum(axis=0) / len(line)
        distinct = len(set(own)) / len(own)
        features.append((1.0, np.log1p(len(words)) / 4, *np.minimum(1.0, 4 * kinds), distinct, float(again),
                         min(2.0, len(line) / len(words) / 10)))
        sizes.append(len(words))
    n_words = len(ids)
    base = {
        "n_words": n_words,
        "word_chars": len(text or "") - (len(data) - len(data.translate(None, SPACES))),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": repeats,
        "n_repeat_words": repeated_words(np.array(ids, dtype=np.int64)),
    }
    return base, np.array(features).reshape(-1, N_FEATURES), np.array(sizes, dtype=np.int64)


def best_labels(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi: the label sequence with the highest sum of line and transition scores."""
    stay0, up, down, stay1 = (float(x) for x in moves.ravel())
    zero, one, back = 0.0, float(scores[0]), []
    for score in scores[1:].tolist():
        from0, from1 = one + down > zero + stay0, one + stay1 >= zero + up
        back.append((from0, from1))
        zero, one = (one + down if from0 else zero + stay0), (one + stay1 if from1 else zero + up) + score
    labels = np.empty(len(scores), dtype=np.int64)
    labels[-1] = one >= zero
    for i in range(len(back) - 1, -1, -1):
        labels[i] = back[i][labels[i + 1]]
    return labels


def judge_quality(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text); other columns are ignored.

    ``base_failed`` marks texts of under 20 words or with more than 30% repeated words; they
    are never kept. Others are kept if at least ``least_content`` of their words are in
    content lines. A NULL or empty text has no words and fails.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, features, sizes = describe(text)
                share = 0.0
                if len(sizes):
                    labels = best_labels(features @ model.weights, model.moves)
                    share = float(sizes @ labels / sizes.sum())
                failed = base["n_words"] < 20 or 100 * base["n_repeat_words"] > 30 * base["n_words"]
                rows.append((*base.values(), failed, not failed and share >= least_content, share))
            out = pd.DataFrame(rows, columns=_COLUMNS[1:])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(judge, _SCHEMA)


_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)
_COLUMNS = [field.split()[0] for field in _SCHEMA.split(", ")]


def fit_lines(features: np.ndarray, mask: np.ndarray, labels: np.ndarray, steps: int = 80) -> LineModel:
    """Maximise the conditional likelihood of the label sequences by gradient ascent (Adam).

    ``features`` is (runs, lines, features), ``mask`` marks real lines and ``labels`` those with
    content. Expected counts come from a forward-backward pass over all runs at once.
    """
    n, length, width = features.shape
    weights, moves = np.zeros(width), np.zeros((2, 2))
    state = np.zeros((2, width + 4))
    pairs = mask[:, 1:]
    sides = np.stack([1 - labels, labels], axis=-1)
    truth = np.concatenate([
        (features * (mask * labels)[..., None]).sum((0, 1)),
        np.einsum("nti,ntj,nt->ij", sides[:, :-1], sides[:, 1:], pairs).ravel(),
    ])
    for step in range(1, steps + 1):
        emit = np.stack([np.zeros((n, length)), features @ weights], axis=-1) * mask[..., None]
        ahead, behind = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            new = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + emit[:, t]
            ahead[:, t] = np.where(mask[:, t, None] > 0, new, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            after = emit[:, t + 1] + behind[:, t + 1]
            new = np.logaddexp(moves[:, 0] + after[:, :1], moves[:, 1] + after[:, 1:])
            behind[:, t] = np.where(mask[:, t + 1, None] > 0, new, behind[:, t + 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        content = np.exp(np.minimum(0, ahead[..., 1] + behind[..., 1] - total)) * mask
        after = (emit + behind)[:, 1:]
        both = ahead[:, :-1, :, None] + moves + after[:, :, None, :] - total[..., None, None]
        moved = (np.exp(np.minimum(0, both)) * pairs[..., None, None]).sum((0, 1))
        expected = np.concatenate([(features * content[..., None]).sum((0, 1)), moved.ravel()])
        gradient = (truth - expected) / mask.sum() - 1e-4 * np.concatenate([weights, moves.ravel()])
        state[0] += 0.1 * (gradient - state[0])
        state[1] += 0.001 * (gradient**2 - state[1])
        change = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-8)
        weights, moves = weights + change[:width], moves + change[width:].reshape(2, 2)
    return LineModel(weights, moves)


def line_hashes(text: str | None) -> list[int]:
    """64-bit hashes of a text's lines with a word, in order."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    return [int.from_bytes(blake2b(line, digest_size=8).digest(), "big", signed=True) for line in lines if line.strip(SPACES)]


def common_lines(docs: DataFrame, among: set[int], least: int = COMMON) -> set[int]:
    """Those hashes of ``among`` whose lines stand in at least ``least`` different documents of ``docs`` (text).

    Documents count as different if the smallest hash of their other lines differs, so that copies of one document do
    not make its lines common.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = set(line_hashes(text))
                known = own & among
                if known:
                    first = min(own)
                    second = min(own - {first}, default=0)
                    rows += [(line, second if line == first else first) for line in known]
            yield pd.DataFrame(rows, columns=["line", "other"], dtype="int64")

    found = docs.select("text").mapInPandas(find, "line long, other long")
    counts = found.groupBy("line").agg(F.count_distinct("other").alias("n")).where(F.col("n") >= least)
    return {row["line"] for row in counts.collect()}


def learn_lines(labelled: DataFrame, docs: DataFrame | None = None, sample_rows: int = 1_500) -> LineModel:
    """Fit the line model on about ``sample_rows`` rows of ``labelled`` (doc_id, text, quality).

    Lines of bad texts count as boilerplate, and so do those of good ones that are common in ``docs`` (all of
    ``labelled`` by default); other lines are content. Rows without a text or label are left out. If one
    kind is missing, every line counts as content.
    """

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, quality in zip(batch["text"], batch["quality"]):
                lines, hashes = describe(text)[1], line_hashes(text)
                starts = range(0, len(lines), TRAINING_RUN)
                for i in starts[:: -(-len(starts) // MOST_RUNS) or 1]:
                    rows.append((lines[i : i + TRAINING_RUN].ravel().tolist(), hashes[i : i + TRAINING_RUN], int(quality)))
            yield pd.DataFrame(rows, columns=["features", "lines", "quality"])

    known = labelled.where("text IS NOT NULL AND quality IS NOT NULL").select("doc_id", "text", "quality")
    runs = hash_sample(known, F.col("doc_id"), sample_rows).mapInPandas(
        collect, "features array<double>, lines array<long>, quality int").toPandas()
    good = {int(line) for lines in runs["lines"][runs["quality"] > 0] for line in lines}
    common = common_lines(labelled if docs is None else docs, good) if good else set()
    shape = len(runs), TRAINING_RUN
    features, mask, labels = np.zeros((*shape, N_FEATURES)), np.zeros(shape), np.zeros(shape)
    for i, (values, lines, quality) in enumerate(runs.itertuples(index=False)):
        features[i, : len(lines)], mask[i, : len(lines)] = np.asarray(values).reshape(-1, N_FEATURES), 1
        labels[i, : len(lines)] = [quality > 0 and int(line) not in common for line in lines]
    if len(np.unique(labels[mask > 0])) < 2:
        return LineModel(np.eye(N_FEATURES)[0], np.zeros((2, 2)))
    return fit_lines(features, mask, labels)


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping for training."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality")
    return judge_quality(docs, learn_lines(docs.select("doc_id", "text").join(labels, "doc_id"), docs))


ship_by_value(sys.modules[__name__])
