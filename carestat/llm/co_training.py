"""A document quality classifier trained from two views that label documents for each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm import text_arrays as ta
from carestat.llm.perplexity import text_counts
from carestat.storage import stored


@dataclass(frozen=True)
class CoTraining:
    """Rounds of exchange, how sure a view must be to label for the other, and when a document is kept.

    ``sample`` bounds the documents with known labels and, separately, those with
    exchanged ones that a fit uses in each round.
    """

    rounds: int = 3
    sure: float = 0.98
    sample: int = 50_000
    keep: float = 0.5


_MARKS, _DIGITS, _UPPER = (np.isin(np.arange(256), list(x)) for x in (b".,;:!?", b"0123456789", bytes(range(65, 91))))


def _text_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, shares that describe how it is written; none grows with its length but the first."""
    words, chars, symbols, lines, repeated = (x.astype(np.float64) for x in text_counts(data, offsets))
    some, size = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
    share = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / size
    breaks = np.diff(np.concatenate([[0], np.cumsum(data == 10)])[offsets])
    return np.stack([
        np.log1p(words), chars / some, np.minimum(symbols / some, 2), np.sqrt(symbols / size), lines / (breaks + 1),
        repeated / some, share(_MARKS), share(_DIGITS), share(_UPPER), (words < 20).astype(float), (words < 50).astype(float),
    ], axis=1)


def _views(docs: DataFrame) -> DataFrame:
    """doc_id, the text's features, and the metadata that came with the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_text_view(data, offsets) for _, data, offsets in ta.groups(batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([r.tolist() for part in rows for r in part], pa.list_(pa.float64()))],
                names=["doc_id", "lang", "source", "content"],
            )

    sized = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    return sized.mapInArrow(run, "doc_id long, lang string, source string, content array<double>").join(
        docs.groupBy("doc_id").agg(F.max("n_chars").alias("n_chars")), "doc_id"
    ).withColumn("size_class", F.coalesce(F.floor(2 * F.log2(F.col("n_chars") + 1)), F.lit(-1)).cast("string"))


def _log_odds(probability: str) -> F.Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), vector_to_array(probability)[1]))
    return F.log(p / (1 - p))


def quality_scores(docs: DataFrame, labels: DataFrame, how: CoTraining = CoTraining()) -> DataFrame:
    """Per document: ``doc_id``, ``content_score``, ``metadata_score``, their joint ``score`` and ``kept``.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) starts both views: how the text is
    written, and the metadata it came with (language, source, stated length). In each
    round, documents without a label that one view is sure of are added, with that
    label, to what the other learns from. One labelled document in five is set aside
    to calibrate each view; the joint score adds the calibrated log-odds of both and
    takes the base rate off once. Every document is scored. Null texts count as empty
    and null metadata as a value of its own; without labels of both kinds every score
    is 0.5 and everything is kept. Other columns are ignored.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = _views(docs).join(known, "doc_id", "left").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(5)))
    hasher = FeatureHasher(inputCols=["lang", "source", "size_class"], outputCol="metadata", numFeatures=1 << 12)
    scaler = StandardScaler(inputCol="raw", outputCol="text_content", withMean=True)
    rows = stored(rows.withColumn("raw", array_to_vector("content")).drop("content"))
    if rows.where("label is not null and fold > 0").select("label").distinct().count() < 2:
        return docs.select("doc_id", *[F.lit(0.5).alias(c) for c in ("content_score", "metadata_score", "score")], F.lit(True).alias("kept"))
    rows = stored(Pipeline(stages=[hasher, scaler]).fit(rows).transform(rows).select("doc_id", "label", "fold", "text_content", "metadata"))

    taught = stored(rows.where("label is not null and fold > 0").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(how.sample))
    fit = lambda view, more: LogisticRegression(
        featuresCol=view, labelCol="label", probabilityCol=f"p_{view}", rawPredictionCol=f"r_{view}", predictionCol=f"y_{view}", regParam=1e-3, maxIter=50
    ).fit(taught.unionByName(more) if more is not None else taught)
    views = ("text_content", "metadata")
    models = {v: fit(v, None) for v in views}
    for _ in range(how.rounds):
        lent = {}
        for view, other in (views, views[::-1]):
            p = vector_to_array(f"p_{view}")[1]
            sure = models[view].transform(rows.where("label is null")).withColumn("label", (p > 0.5).cast("double")).where(
                F.greatest(p, 1 - p) >= how.sure
            )
            lent[other] = stored(sure.select("doc_id", "label", "fold", *views))
        models = {v: fit(v, lent[v]) for v in views}

    scored = rows
    for view in views:
        scored = models[view].transform(scored).withColumn(view + "_odds", _log_odds(f"p_{view}")).drop(f"p_{view}", f"r_{view}", f"y_{view}")
    scored = stored(scored.select("doc_id", "label", "fold", *[v + "_odds" for v in views]))
    aside = scored.where("label is not null and fold = 0")
    rate = taught.agg(F.avg("label")).first()[0]
    prior = float(np.log(rate / (1 - rate)))
    odds = {}
    for view in views:
        slope, shift = 1.0, 0.0
        held = aside.select("label", array_to_vector(F.array(view + "_odds")).alias("features"))
        if held.select("label").distinct().count() == 2:
            line = LogisticRegression(labelCol="label", regParam=1e-3).fit(held)
            slope, shift = float(line.coefficients[0]), float(line.intercept)
        odds[view] = F.lit(slope) * F.col(view + "_odds") + F.lit(shift)
    chance = lambda x: 1 / (1 + F.exp(-x))
    joint = chance(odds["text_content"] + odds["metadata"] - F.lit(prior))
    return scored.select(
        "doc_id", chance(odds["text_content"]).alias("content_score"), chance(odds["metadata"]).alias("metadata_score"),
        joint.alias("score"), (joint >= how.keep).alias("kept"),
    )
