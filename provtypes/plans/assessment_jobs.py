"""Assessment jobs over the classifier score table ``clf_results``.

Each job function takes a Spark session and the folder holding the tables;
:func:`write_assessment` is the batch job that writes the report tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provtypes.operators import evaluate
from provtypes.sources.tables import read_table


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clf_results")


def best_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Best accuracy classifier per run, dataset and variant."""
    return evaluate.best_classifier(_results(spark, folder))


def p_np_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Best NP and P accuracy per dataset, interleaved by position."""
    return evaluate.comparison(best_classifier(spark, folder))


def first10_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """First ten comparison entries per run with values rounded to 4 places."""
    return evaluate.first_rows_rounded(p_np_comparison(spark, folder), 10, 4)


def accuracy_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """NP accuracy per run and dataset as a classifier -> value map."""
    return evaluate.accuracy_matrix(_results(spark, folder))


def results_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """NP accuracy per run and classifier as a dataset -> value map."""
    return evaluate.results_transpose(_results(spark, folder))


def assessment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Best classifier rows with their place in the NP / P comparison list."""
    best = best_classifier(spark, folder)
    return evaluate.assessment(best, evaluate.comparison(best))


def write_assessment(spark: SparkSession, folder: str, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the assessment tables as Parquet under ``out_dir``.

    Writes ``best_NP`` and ``best_P`` (best classifier per dataset of each
    variant), ``comparison`` (the interleaved list) and ``comparison_first10``.
    Returns the written paths by table name.
    """
    best = best_classifier(spark, folder)
    comp = evaluate.comparison(best)
    out = {}
    for variant in ("NP", "P"):
        path = f"{out_dir.rstrip('/')}/best_{variant}"
        best.where(best["variant"] == variant).write.mode(mode).parquet(path)
        out[f"best_{variant}"] = path
    for name, df in (("comparison", comp), ("comparison_first10", evaluate.first_rows_rounded(comp))):
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode(mode).parquet(path)
        out[name] = path
    return out


def dataset_output_names(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix names of every dataset folder of the document deliveries."""
    return evaluate.output_names(read_table(spark, folder, "prov_docs"))
