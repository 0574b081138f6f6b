"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenureflow.session import ship_package

BUCKETS = 1 << 14
# A-Z become a-z; digits, punctuation and control characters become spaces; bytes of other scripts stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def grams(text: bytes) -> np.ndarray:
    """Bucket of each three-byte gram that holds a letter."""
    b = np.frombuffer(b" " + text.translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    whole = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    whole = whole[whole != 0x202020]
    return ((whole * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)


def codewords(n: int) -> np.ndarray:
    """One codeword of +1 and -1 per language; any two differ in half of their bits."""
    width = 1 << max(1, int(n).bit_length())
    rows, columns = np.arange(1, n + 1)[:, None], np.arange(1, width)[None, :]
    return 1.0 - 2.0 * (np.bitwise_count(rows & columns) % 2)


class LanguageCodes:
    """Binary n-gram classifiers, one per codeword bit, with their reliability.

    ``counts`` holds gram counts, one row per language. Each classifier scores a
    text by the mean log-odds of its grams under the languages with the bit set and
    those without it, scaled so that a typical text of either side scores near 1.
    """

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        share = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
        self.code = codewords(len(languages))
        self.code = self.code[:, np.abs(self.code.sum(0)) < len(languages)]
        on, off = (self.code > 0).astype(float), (self.code < 0).astype(float)
        odds = np.log(on.T @ share / on.sum(0)[:, None]) - np.log(off.T @ share / off.sum(0)[:, None])
        margins = (share @ odds.T) * self.code
        scale = np.maximum(margins.mean(0), 1e-9)
        self.odds = (odds / scale[:, None]).T.astype(np.float32)
        self.reliability = np.clip(margins.min(0) / scale, 0.05, None)
        self.reliability /= max(self.reliability.sum(), 1e-9) / max(len(scale), 1)

    def decode(self, text: bytes) -> tuple[str, float, float]:
        """Nearest language, its score in 0..1 and its lead over the second."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0, 1.0
        found = np.bincount(grams(text), minlength=BUCKETS).astype(np.float32)
        margin = (found @ self.odds) / max(float(found.sum()), 1.0)
        loss = np.log1p(np.exp(np.clip(-4.0 * self.code * margin, -50, 50))) @ self.reliability
        score = np.exp(loss.min() - loss)
        score /= score.sum()
        best = int(loss.argmin())
        return self.languages[best], float(score[best]), float(score[best] - np.delete(score, best).max())


def learn_languages(labelled: DataFrame, per_language: int = 5000) -> LanguageCodes | None:
    """Fit the classifiers on about ``per_language`` labelled texts of each language.

    Rows (text, lang) are chosen by a hash of their text, so a rerun learns the same.
    Only gram counts, at most one row per language and bucket, reach the driver.
    Returns None when no row has both text and language.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select("text", "lang").filter(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.filter("lang is not null").groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chosen = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(grams(text.as_py()), minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "gram": at, "n": total[at]})

    rows = (chosen.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[rows["lang"].map({x: i for i, x in enumerate(languages)}), rows["gram"]] = rows["n"]
    return LanguageCodes(languages, counts)


def identify(docs: DataFrame, model: LanguageCodes | None, unsure: float = 0.2) -> DataFrame:
    """Predict the language of every text from the text alone.

    Returns the given columns except the text, plus ``lang_pred``, ``score`` (0 to
    1) and ``ambiguous``, true when the lead over the second language is under
    ``unsure``. A text that is NULL or has no letter gets ``und`` and score 0, and
    so does every text when there is no model.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.decode(t.as_py()) if t.is_valid else ("und", 0.0, 0.0)
                     for t in batch.column(len(kept)).cast(pa.binary())]
            labels, scores, leads = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(labels, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([x < unsure for x in leads], pa.bool_())],
                names=[*kept, "lang_pred", "score", "ambiguous"])

    legible: Column = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    if model is None:
        return docs.select(*kept, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.select(*kept, legible.alias("text")).mapInArrow(
        predict, ", ".join([*fields, "lang_pred string", "score double", "ambiguous boolean"]))
