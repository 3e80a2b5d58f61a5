"""Assessment of classifier results: best classifier per dataset and variant,
the NP versus P comparison list, and accuracy matrices.

Results arrive as a long table ``(result_id, run_name, dataset, variant,
metric, classifier, classifier_seq, value, ...)``; rows sharing a
``result_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = {"NP": "PK-NP", "P": "PK-P"}


def distinct_results(results: DataFrame) -> DataFrame:
    """Result rows with copies removed."""
    return results.dropDuplicates(["result_id"])


def best_classifier(results: DataFrame, metric: str = "Accuracy") -> DataFrame:
    """Per (run_name, dataset, variant) the classifier with the highest value.

    Candidates have exactly ``metric`` and a non-null value.  Ties go to the
    smallest ``classifier_seq``, then the smallest classifier name.  The
    winner is one ``min`` over a struct, so the aggregate combines map-side.
    """
    c = distinct_results(results).where((F.col("metric") == metric) & F.col("value").isNotNull())
    best = c.groupBy("run_name", "dataset", "variant").agg(
        F.min(F.struct((-F.col("value")).alias("neg"), "classifier_seq", "classifier", "value")).alias("b")
    )
    return best.select(
        "run_name", "dataset", "variant", "b.classifier", "b.classifier_seq", "b.value"
    )


def comparison(best: DataFrame) -> DataFrame:
    """The NP / P comparison list of each run.

    Datasets with a best NP result are numbered ``i`` in byte order per run;
    the NP entry gets ``pos = 2i`` and the P entry ``2i + 1``.  P results of
    datasets without an NP result are left out.
    """
    np_rows = best.where(F.col("variant") == "NP").select("run_name", "dataset")
    w = Window.partitionBy("run_name").orderBy("dataset")
    numbered = np_rows.withColumn("i", F.row_number().over(w) - 1)
    b = best.where(F.col("variant").isin("NP", "P")).join(numbered, ["run_name", "dataset"], "inner")
    pos = F.when(F.col("variant") == "NP", 2 * F.col("i")).otherwise(2 * F.col("i") + 1)
    series = F.when(F.col("variant") == "NP", F.lit(SERIES["NP"])).otherwise(F.lit(SERIES["P"]))
    return b.select(
        "run_name",
        pos.cast("int").alias("pos"),
        series.alias("series"),
        F.concat("dataset", "variant", F.lit(".orc")).alias("name"),
        "dataset",
        "value",
    )


def first_rows_rounded(comp: DataFrame, n: int = 10, digits: int = 4) -> DataFrame:
    """The first ``n`` entries by position of each run's comparison list with
    values rounded half away from zero; the cut is the report itself."""
    w = Window.partitionBy("run_name").orderBy("pos")
    return (
        comp.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .select("run_name", "pos", "name", F.round("value", digits).alias("value_4"))
    )


def _cells(results: DataFrame, variant: str, metric: str) -> DataFrame:
    c = distinct_results(results).where((F.col("variant") == variant) & (F.col("metric") == metric))
    return c.groupBy("run_name", "dataset", "classifier").agg(
        F.max_by("value", "result_id").alias("value")
    )


def accuracy_matrix(results: DataFrame, variant: str = "NP", metric: str = "Accuracy") -> DataFrame:
    """One row per (run_name, dataset): MAP classifier -> value; among several
    rows of one cell the largest result_id wins, nulls are kept."""
    return _cells(results, variant, metric).groupBy("run_name", "dataset").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("classifier", "value")))).alias("accuracy")
    )


def results_transpose(results: DataFrame, variant: str = "NP", metric: str = "Accuracy") -> DataFrame:
    """The accuracy matrix the other way: one row per (run_name, classifier)
    with MAP dataset -> value."""
    return _cells(results, variant, metric).groupBy("run_name", "classifier").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("dataset", "value")))).alias("by_dataset")
    )


def assessment(best: DataFrame, comp: DataFrame) -> DataFrame:
    """Best classifier rows with their series and position in the comparison list."""
    c = comp.select("run_name", "dataset", F.col("series"), "pos", F.col("name"))
    b = best.withColumn("name", F.concat("dataset", "variant", F.lit(".orc")))
    return b.join(c, ["run_name", "dataset", "name"], "left").select(
        "run_name",
        "dataset",
        "variant",
        "classifier",
        "value",
        F.when(F.col("pos").isNotNull(), F.col("series")).alias("series"),
        "pos",
    )


def output_names(datasets: DataFrame) -> DataFrame:
    """Matrix names per dataset folder, one per variant: ``<dataset><variant>.orc``."""
    return datasets.select("dataset").distinct().select(
        "dataset", F.explode(F.array(F.lit("NP"), F.lit("P"))).alias("variant")
    ).select("dataset", "variant", F.concat("dataset", "variant", F.lit(".orc")).alias("name"))
