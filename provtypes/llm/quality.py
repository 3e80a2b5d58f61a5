"""A quality score for documents, learnt from preference pairs.

Bradley-Terry model: document *a* is preferred to *b* with probability
``sigmoid(u(a) - u(b))``, where the utility *u* is linear in features of the
text.  So fitting it is a logistic regression without intercept on the
differences of features of a good and a poor document.  A quantile of the
utilities of labelled documents sets the threshold, and the published score is
a document's chance against one at that threshold, moved so that the threshold
has the score :data:`ACCEPT`.

Features are shares and counts of the text alone; the language, source and
identifier are not used.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provtypes.llm.text import byte_text, pieces
from provtypes.operators.lineage import materialise

#: Score from which a document is accepted.
ACCEPT = 0.7
#: Labelled rows of each label that the model is fitted on, and pairs for each.
SAMPLE_ROWS, PARTNERS = 6000, 6
#: Words among which repeated ones are counted.
WINDOW = 1 << 16

_ASCII = np.arange(128)
_GROUPS = np.stack([
    (_ASCII >= 65) & (_ASCII <= 90),  # capitals
    (_ASCII >= 48) & (_ASCII <= 57),  # digits
    np.isin(_ASCII, list(b".,;:'\"()-?")),  # marks of ordinary sentences
    _ASCII == ord("!"),
    np.isin(_ASCII, list(b"|<>{}[]\\/=_~^")),  # tables and markup
    np.isin(_ASCII, list(b"#$%&*+@`")),  # signs rare in prose
    _ASCII == 10,
]).astype(np.float64)
#: Shares at which a saturating feature reaches one half.
_SCALES = (0.01, 0.1)
N_FEATURES = (len(_GROUPS) + 3) * (1 + len(_SCALES)) + 3


def features(data: bytes) -> np.ndarray:
    """Features of one text given as UTF-8 bytes; empty texts have them too.

    Distinct words and the commonest word are counted in windows of
    :data:`WINDOW` words, so texts of any length take the same memory."""
    letters, n, size, repeats, length = np.zeros(128), 0, 0, 0, 0
    distinct = commonest = inside = 0
    seen: Counter[bytes] = Counter()
    last: list[bytes] = []
    for piece in pieces(data):
        letters += np.bincount(np.frombuffer(piece, np.uint8), minlength=256)[:128]
        words = piece.split()
        n += len(words)
        size += len(piece)
        length += sum(map(len, words))
        repeats += sum(map(eq, last + words[:-1], words)) if last else sum(map(eq, words, words[1:]))
        last = words[-1:] or last
        while words:
            own, words = words[: WINDOW - inside], words[WINDOW - inside :]
            seen.update(own)
            inside += len(own)
            if inside == WINDOW:
                distinct, commonest, inside = distinct + len(seen), commonest + max(seen.values()), 0
                seen.clear()
    distinct, commonest = distinct + len(seen), commonest + max(seen.values(), default=0)
    shares = np.append(_GROUPS @ letters / max(size, 1), [repeats / max(n, 1), commonest / max(n, 1), 1 - distinct / max(n, 1)])
    bent = [shares / (shares + s) for s in _SCALES]
    return np.concatenate([shares, *bent, [math.log1p(n), length / max(n, 1) / 10, float(n == 0)]])


def with_features(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``x``, the features of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = np.stack([features(t.as_py()) for t in b.column(len(keep))]) if b.num_rows else np.empty((0, N_FEATURES))
            x = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, N_FEATURES, dtype=np.int32), rows.ravel())
            yield pa.RecordBatch.from_arrays([*b.columns[: len(keep)], x], [*keep, "x"])

    rows = docs.select(*keep, byte_text(F.col(text)).alias("_text"))
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"{types}, x array<double>")


@dataclass
class QualityModel:
    """Weights of the features, and the utility at the threshold."""

    weights: np.ndarray
    threshold: float


def preference_pairs(rows: DataFrame, label: str = "label") -> DataFrame:
    """``label, x``: differences of the features of a good (label 1) and a poor
    (label 0) document, each in both directions.

    ``rows`` has ``_key``, ``label`` and ``x``.  At most :data:`SAMPLE_ROWS`
    rows of each label are used, chosen by a hash of the key."""
    order = Window.partitionBy(label).orderBy(F.xxhash64("_key"), "_key")
    chosen = rows.withColumn("_n", F.row_number().over(order) - 1).where(F.col("_n") < SAMPLE_ROWS)
    poor = chosen.where(f"{label} = 0").select(F.col("_n").alias("_m"), F.col("x").alias("y"))
    n_poor = poor.count()
    good = chosen.where(f"{label} = 1").withColumn("_try", F.explode(F.sequence(F.lit(0), F.lit(PARTNERS - 1))))
    # strides through the poor documents, so that each meets many good ones
    pairs = good.withColumn("_m", ((F.col("_n") * PARTNERS + F.col("_try")) * 7919 % max(n_poor, 1)).cast("int")).join(poor, "_m")
    way = pairs.select("x", "y", F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("way"))
    return way.select((F.col("way") > 0).cast("double").alias("label"), F.expr("zip_with(x, y, (a, b) -> (a - b) * way)").alias("x"))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text") -> QualityModel:
    """Fits the model on the documents that ``labels`` (``key``, ``label`` 0 or
    1) names.  Rows without a label are ignored.  Without both labels there is
    nothing to prefer: every document then has the score :data:`ACCEPT`."""
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).dropDuplicates(["_key"])
    bound = marked.groupBy("label").count().collect()  # two rows
    counts = {r["label"]: r["count"] for r in bound}
    if len(counts) < 2:
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    share = {k: min(1.0, 1.2 * SAMPLE_ROWS / n) for k, n in counts.items()}
    part = F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) / (1 << 20)
    picked = marked.where(part < F.when(F.col("label") == 1, share[1]).otherwise(share[0]))
    # the picked keys are bounded by SAMPLE_ROWS, so they go to the texts
    own = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(picked), "_key")
    rows = materialise(with_features(own, ["_key", "label"], "_text"), "quality-features")
    if rows.select("label").distinct().count() < 2:
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    pairs = preference_pairs(rows).select("label", array_to_vector("x").alias("features"))
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs.cache())
    pairs.unpersist()
    weights = fitted.coefficients.toArray()
    return QualityModel(weights, _threshold(utilities(docs, weights, key, text).join(marked, F.col(key) == F.col("_key")), counts))


def _threshold(rows: DataFrame, counts: dict[int, int]) -> float:
    """The utility below which lies the share of poor documents among all labelled
    ones; between the quantiles just below and above it, so that it stands in a gap
    if there is one."""
    poor = counts[0] / sum(counts.values())
    shares = F.array(F.lit(poor * 0.98), F.lit(min(1.0, poor * 1.02)))
    return float(np.mean(rows.agg(F.percentile_approx("utility", shares, 100_000)).first()[0]))


def utilities(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, utility`` of every row of ``docs``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.stack([features(t.as_py()) for t in b.column(1)]) if b.num_rows else np.empty((0, N_FEATURES))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(x @ weights)], ["key", "utility"])

    rows = docs.select(F.col(key).alias("key"), byte_text(F.col(text)).alias("text"))
    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, utility double").withColumnRenamed("key", key)


def quality_scores(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` of every row of ``docs``, repeated rows each; null texts
    count as empty.  Scores lie between 0 and 1, :data:`ACCEPT` at the threshold."""
    lift = math.log(ACCEPT / (1 - ACCEPT)) - model.threshold
    at = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("utility") + lift))
    return utilities(docs, model.weights, key, text).select(key, (1 / (1 + F.exp(-at))).alias("score"))
