"""Toxicity scores from a weighted lexicon, robust to disguised spelling.

Texts are folded first (case, look-alike letters, digits used as letters), then an
Aho-Corasick automaton finds lexicon terms at word starts. Matches inside an exception
phrase ("trash can") do not count. The summed weight is normalised by the text's length
in a two-feature logistic curve, which turns it into a probability.

The lexicon is learned from labelled documents: a term is a word beginning that is far
more frequent in toxic than in clean ones.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.tables import fold_of, hash_sample, read
from spendlake.session import ship_by_value

#: Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
LOOKALIKES = str.maketrans("авеѕіјкмнорстухԁԛԝαεικνορτυχ", "abesijkmhopctyxdqwaeiknoptux")
#: Characters that stand for letters inside a word.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
#: Phrases in which a lexicon term is harmless.
EXCEPTIONS = ("clown fish", "pond scum", "trash bag", "trash can")

#: Matches start at a sign or where a run starts, as trying every letter of a long run takes forever.
_MIXED = re.compile(
    r"(?:(?=[@$])|(?<![^\W_]))[^\W_]*[a-z@$][0-9@$]+[^\W_]*|(?:(?=[@$])|(?<![0-9@$]))[0-9@$]+[^\W\d_][^\s]*")
_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST, _LONGEST = 4, 10


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, and the coefficients of log(1 + weight), log(1 + words) and the constant."""

    weights: dict[str, float]
    curve: tuple[float, float, float]
    exceptions: tuple[str, ...] = EXCEPTIONS


def fold_text(text: str | None) -> str:
    """Lower case, look-alikes as Latin letters, and digits or signs inside words as letters."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(LOOKALIKES)
    return _MIXED.sub(lambda m: m[0].translate(SUBSTITUTES), text)


def build_automaton(model: ToxicityModel):
    """Automaton over terms (with their weight) and exception phrases (with None); None if empty."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in model.exceptions:
        automaton.add_word(fold_text(phrase), (len(fold_text(phrase)), None))
    for term, weight in model.weights.items():
        automaton.add_word(term, (len(term), weight))
    automaton.make_automaton()
    return automaton if len(automaton) else None


def measure(text: str | None, automaton) -> tuple[float, int, int]:
    """Summed weight of the terms found, their number, and the number of words."""
    folded = fold_text(text)
    terms, harmless = [], []
    for last, (size, weight) in automaton.iter(folded) if automaton else ():
        first = last - size + 1
        if first and folded[first - 1].isalpha():
            continue
        if weight is None:
            harmless.append((first, last))
        else:
            terms.append((first, last, weight))
    counted = [w for a, b, w in terms if not any(x <= a and b <= y for x, y in harmless)]
    return sum(counted), len(counted), len(folded.split())


def probability(weight: float, words: int, curve: tuple[float, float, float]) -> float:
    a, b, c = curve
    z = a * math.log1p(weight) + b * math.log1p(words) + c
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, score, predicted, n_terms.

    The whole text is scored. NULL and empty texts hold no term and get the score of an
    empty text. Repeated rows give repeated results; other columns are ignored.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(model)
        for batch in batches:
            found = [measure(text, automaton) for text in batch["text"]]
            scores = np.array([probability(w, words, model.curve) for w, _, words in found], dtype=float)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "score": scores,
                "predicted": (scores >= threshold).astype("int32"),
                "n_terms": np.array([n for _, n, _ in found], dtype="int64"),
            })

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, predicted int, n_terms long")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``, with all their columns."""

    @F.pandas_udf("boolean")
    def is_fine(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton(model)
        for texts in batches:
            found = [measure(text, automaton) for text in texts]
            yield pd.Series([probability(w, words, model.curve) < threshold for w, _, words in found], dtype=bool)

    return docs.where(is_fine("text"))


def term_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and clean documents holding each word beginning, from (text, toxic)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(_WORD.findall(fold_text(text)))
                counts[int(toxic)].update({w[:n] for w in words for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({
            "term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms],
        }).astype({"toxic": "int64", "clean": "int64"})

    parts = labelled.mapInPandas(count, "term string, toxic long, clean long")
    return parts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_terms(rows: list[tuple[str, int, int]], toxic_docs: int, clean_docs: int, least: float) -> dict[str, float]:
    """Log-odds weight of each telling word beginning, of at least ``least``.

    Of nested beginnings the shortest telling one is taken, then lengthened for as long as
    nearly all of its toxic documents agree on the next letter (``path`` to ``pathetic``).
    """
    counts = {term: (toxic, clean) for term, toxic, clean in rows}
    longer: dict[str, str] = {}
    for term in sorted(counts):
        if term[:-1] in counts and counts[term][0] >= 0.95 * counts[term[:-1]][0]:
            longer[term[:-1]] = term
    weights: dict[str, float] = {}
    found: set[str] = set()
    for term in sorted(counts, key=lambda t: (len(t), t)):
        toxic, clean = counts[term]
        weight = math.log((toxic + 0.5) / (toxic_docs + 1)) - math.log((clean + 0.5) / (clean_docs + 1))
        if weight >= least and not any(term[:n] in found for n in range(_SHORTEST, len(term))):
            found.add(term)
            while term in longer:
                term = longer[term]
            weights[term] = round(weight, 4)
    return weights


def fit_curve(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Ridge-penalised logistic regression by Newton's method."""
    x = np.column_stack([np.log1p(weight), np.log1p(words), np.ones(len(weight))])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def learn_toxicity(
    labelled: DataFrame, sample_rows: int = 12_000, least_docs: int = 8, least_weight: float = 3.0
) -> ToxicityModel:
    """Fit lexicon and curve on about ``sample_rows`` rows of ``labelled`` (doc_id, text, toxic).

    Copies would make every word of a copied text look toxic, so texts that share their
    two smallest word hashes count once. A term needs ``least_docs`` toxic documents and a
    log-odds of ``least_weight``. Rows without a text or label are left out; without
    toxic rows the lexicon is empty and every score is the share of toxic rows, 0.
    """
    known = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "text", "toxic")
    hashes = F.array_sort(F.array_distinct(F.transform(F.split("text", r"\s+"), lambda w: F.xxhash64(w))))
    sample = (
        hash_sample(known, F.col("doc_id"), sample_rows)
        .withColumn("likeness", F.slice(hashes, 1, 2)).dropDuplicates(["likeness"]).select("text", "toxic")
    )
    sizes = {int(r["toxic"]): r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel({}, (0.0, 0.0, 30.0 if sizes.get(1) else -30.0))
    counts = term_counts(sample).where((F.col("toxic") >= least_docs) & (F.col("toxic") > F.col("clean") * sizes[1] / sizes[0]))
    weights = choose_terms([tuple(r) for r in counts.collect()], sizes[1], sizes[0], least_weight)
    bare = ToxicityModel(weights, (0.0, 0.0, 0.0))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(bare)
        for batch in batches:
            found = [measure(text, automaton) for text in batch["text"]]
            yield pd.DataFrame({"weight": [float(w) for w, _, _ in found], "words": [n for _, _, n in found], "toxic": batch["toxic"]})

    seen = sample.mapInPandas(features, "weight double, words long, toxic int").toPandas()
    curve = fit_curve(seen["weight"].to_numpy(), seen["words"].to_numpy(float), seen["toxic"].to_numpy(float))
    return ToxicityModel(weights, curve)


def learn_from_labels(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Fit the model on labelled documents, leaving the held-out quarter of the ids unseen."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text").where(fold_of("doc_id", 4) != 2)
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic")
    return learn_toxicity(docs.join(labels, "doc_id"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a mark on those whose labels the model never saw."""
    scored = score_toxicity(read(spark, tables_dir, "documents"), learn_from_labels(spark, tables_dir))
    return scored.withColumn("held_out", fold_of("doc_id", 4) == 2)


ship_by_value(sys.modules[__name__])
