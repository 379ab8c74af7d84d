"""Language identification: multinomial naive Bayes over hashed character n-grams.

Words are cut into 1-, 2- and 3-letter grams (with the word's edges), hashed into a fixed
number of buckets. The log-probability matrix (buckets x languages) travels with the
tasks; a text's score is the sum of the rows its grams pick, computed in NumPy.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.tables import fold_of, hash_sample, read
from spendlake.session import ship_by_value

BUCKETS = 1 << 14
UNKNOWN = "und"
#: Grams that count as independent evidence; longer texts are averaged down to this many.
EVIDENCE = 60

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probs: np.ndarray  # BUCKETS x languages
    priors: np.ndarray


def hashed_grams(text: str | None) -> np.ndarray:
    """Bucket of every 1-, 2- and 3-gram of the text's lower-case words; empty without letters."""
    words = _LETTERS.findall((text or "").lower())
    if not any(any(map(str.isalpha, word)) for word in words):  # signs such as ½ are no letters
        return np.zeros(0, dtype=np.int64)
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    one = points * np.uint64(0x9E3779B97F4A7C15)
    two = (one[:-1] ^ (one[:-1] >> np.uint64(31))) * np.uint64(5) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint64(29))) * np.uint64(7) + one[2:]
    mixed = np.concatenate([one, two + np.uint64(1), three + np.uint64(2)]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(50)).astype(np.int64)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    The whole text counts. A NULL text, or one without letters, is ``und`` with score 0,
    as is every text when the model knows no language. The score is the posterior after
    averaging the evidence, since neighbouring grams are not independent. Equal scores go
    to the language that sorts first. Other columns are ignored.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = [], []
            for text in batch["text"]:
                grams = hashed_grams(text)
                if not len(grams) or not model.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                counts = np.bincount(grams, minlength=BUCKETS)
                used = np.flatnonzero(counts)
                total = counts[used] @ model.log_probs[used]
                logit = total * min(1.0, EVIDENCE / len(grams)) + model.priors
                odds = np.exp(logit - logit.max())
                names.append(model.languages[int(logit.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def learn_languages(labelled: DataFrame, sample_rows: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Count grams per language on about ``sample_rows`` rows of ``labelled`` (doc_id, text, lang).

    Rows with a NULL text or language are left out; an empty table gives a model that
    knows no language.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                row = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                row += np.bincount(hashed_grams(text), minlength=BUCKETS)
        for lang, row in totals.items():
            used = np.flatnonzero(row)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": row[used]})

    parts = hash_sample(known, F.col("doc_id"), sample_rows).mapInPandas(count, "lang string, bucket long, n long")
    seen = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(seen["lang"].unique()))
    counts = np.full((BUCKETS, len(languages)), smoothing)
    if languages:
        counts[seen["bucket"], seen["lang"].map({name: i for i, name in enumerate(languages)})] += seen["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.zeros(len(languages)))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds of the ids."""
    docs = read(spark, tables_dir, "documents")
    model = learn_languages(docs.where(fold_of("doc_id", 3) != 1))
    return identify_languages(docs, model).withColumn("held_out", fold_of("doc_id", 3) == 1)


ship_by_value(sys.modules[__name__])
