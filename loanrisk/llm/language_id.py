"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit of the codewords a linear
classifier over hashed letter trigrams learns to tell the languages with a 1
from those with a 0. A text's language is the one whose codeword fits the
classifiers' outputs best, each bit's loss weighted by how well that bit works
for that language. If a second codeword fits nearly as well, the result is
flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.arrow_rows import with_columns_from

#: Labelled rows used for training, all languages together; the driver holds them as 16 kB of features each.
TRAINING_ROWS = 3000
BUCKETS = 4096
UNKNOWN = "und"
#: Ambiguous below this lead of the best language's score over the next one.
MIN_LEAD = 0.05
STEPS = 150

#: ASCII letters stay, in lower case; other ASCII is a blank; bytes of other characters stay.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(128)).lower() + bytes(range(128, 256))
ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str | None) -> bool:
    """Whether the text has a letter of any script."""
    return bool(text) and bool(ASCII_LETTER.search(text) or any(c.isalpha() for c in text))


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed byte trigrams around letters, scaled to length 1."""
    b = np.frombuffer(b"  " + (text or "").lower().encode().translate(LETTERS) + b"  ", np.uint8).astype(np.uint32)
    around = b[1:-1] != 32
    code = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:])[around] * np.uint32(2654435761)
    counts = np.sqrt(np.bincount(code >> np.uint32(20), minlength=BUCKETS).astype(np.float32))
    return counts / max(1e-9, float(np.linalg.norm(counts)))


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """A row of -1 and 1 for each language: every split of the languages if few, else random ones far apart."""
    if n <= 5:
        splits = [[1] + [1 if s >> i & 1 else -1 for i in range(n - 1)] for s in range(2 ** (n - 1) - 1)]
        return np.array(splits, np.int8).reshape(-1, n).T
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    best, least = None, -1
    for _ in range(50):
        code = rng.choice(np.array([-1, 1], np.int8), (n, bits))
        apart = (bits - code.astype(int) @ code.T.astype(int)) // 2 + bits * np.eye(n, dtype=int)
        split = (np.abs(code.sum(0)) < n).all()
        if split and apart.min() > least:
            best, least = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, a weight vector for each bit and the bits' weights by language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of each language, adding up to 1, for each row of features."""
        outputs = np.c_[features, np.ones(len(features), np.float32)] @ self.weights
        losses = np.logaddexp(0, -outputs[:, None, :] * self.code[None])
        fit = -(losses * self.trust[None]).sum(2)
        shares = np.exp(4 * (fit - fit.max(1, keepdims=True)))
        return shares / shares.sum(1, keepdims=True)


def train(features: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit one logistic classifier for each bit; a fifth of the rows measures how far to trust it."""
    names = sorted(set(languages))
    code = codewords(len(names)).astype(np.float32) if names else np.zeros((0, 0), np.float32)
    label = np.array([names.index(x) for x in languages], int)
    x, y = np.c_[features, np.ones(len(features), np.float32)].astype(np.float32), code[label]
    share = 1 / np.maximum(1, np.bincount(label, minlength=len(names)))[label]
    fit = (np.arange(len(x)) % 5 > 0) | (np.bincount(label, minlength=len(names))[label] < 10)
    w = ahead = np.zeros((x.shape[1], code.shape[1]), np.float32)
    part, goal, mass = x[fit], y[fit], (share[fit] / share[fit].sum()).astype(np.float32)[:, None]
    for step in range(STEPS):
        slope = part.T @ (-goal * mass / (1 + np.exp(np.clip(goal * (part @ ahead), -30, 30)))) + 1e-5 * ahead
        w, old = ahead - 8 * slope, w
        ahead = w + step / (step + 3) * (w - old)
    right = (x @ w * y > 0).astype(float)
    test = ~fit if (~fit).any() else fit
    trust = np.array([right[test & (label == i)].mean(0) if (test & (label == i)).any() else right[label == i].mean(0)
                      for i in range(len(names))]).reshape(code.shape) + 1e-3
    return LanguageModel(names, code, w, (trust / trust.sum(1, keepdims=True)).astype(np.float32))


def fit_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``rows`` rows of ``doc_id, text, lang``, the same number of each language where there are enough.

    Rows with null text, no letter or null language teach nothing. Without any
    labelled row the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train(np.zeros((0, BUCKETS), np.float32), [])
    share = F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, rows / len(counts) / n)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(place < F.element_at(share, F.col("lang"))).select("text", "lang")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, trigram_counts(t).tobytes()) for t, lang in zip(*(c.to_pylist() for c in batch.columns))
                     if has_letter(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.binary())],
                ["lang", "features"])

    found = sorted((r.lang, bytes(r.features)) for r in sample.mapInArrow(features, "lang string, features binary").collect())
    x = np.frombuffer(b"".join(f for _, f in found), np.float32).reshape(-1, BUCKETS)
    return train(x, [lang for lang, _ in found])


def identify(docs: DataFrame, model: LanguageModel, min_lead: float = MIN_LEAD) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole text alone.

    Null text, text without a letter, and any text if the model knows no
    language get ``und``, score 0 and ``ambiguous`` false. Columns called like
    the new ones are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("ambiguous", T.BooleanType())]

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
        names, scores, close = [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        rows = [i for i, t in enumerate(texts) if has_letter(t)] if known.value.languages else []
        for at in range(0, len(rows), 256):
            part = rows[at:at + 256]
            found = known.value.scores(np.array([trigram_counts(texts[i]) for i in part]))
            order = np.sort(np.c_[np.zeros(len(part)), found], axis=1)
            for i, best, top, lead in zip(part, found.argmax(1), order[:, -1], order[:, -1] - order[:, -2]):
                names[i], scores[i], close[i] = known.value.languages[best], float(min(1, top)), bool(lead < min_lead)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(close, pa.bool_())]

    return with_columns_from(docs.drop(*(f.name for f in fields)), "text", fields, run)


def held_out() -> Column:
    """True for the third of the documents, by a checksum of the id, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every text of ``documents``, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def known_language_only(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text has no letter or fits two languages equally well; columns unchanged."""
    found = identify(docs, fit_language_model(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select(docs.columns)
