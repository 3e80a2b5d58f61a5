"""Independent SQL statements of the assessment jobs (DuckDB dialect), one statement each
over the table ``clf_results`` (and ``prov_docs`` for the output names)."""

_BEST = """
r AS (SELECT DISTINCT ON (result_id) * FROM clf_results),
best AS (SELECT run_name, dataset, variant, classifier, classifier_seq, value FROM (
           SELECT *, row_number() OVER (PARTITION BY run_name, dataset, variant
                                        ORDER BY value DESC, classifier_seq, classifier) AS rn
           FROM r WHERE metric = 'Accuracy' AND value IS NOT NULL) WHERE rn = 1)
"""

_COMP = """
nums AS (SELECT run_name, dataset, row_number() OVER (PARTITION BY run_name ORDER BY dataset) - 1 AS i
         FROM best WHERE variant = 'NP'),
comp AS (SELECT b.run_name, CAST(CASE WHEN b.variant = 'NP' THEN 2 * n.i ELSE 2 * n.i + 1 END AS INTEGER) AS pos,
                CASE WHEN b.variant = 'NP' THEN 'PK-NP' ELSE 'PK-P' END AS series,
                b.dataset || b.variant || '.orc' AS name, b.dataset, b.value
         FROM best b JOIN nums n ON n.run_name = b.run_name AND n.dataset = b.dataset
         WHERE b.variant IN ('NP', 'P'))
"""

BEST_CLASSIFIER = f"WITH {_BEST} SELECT * FROM best"

P_NP_COMPARISON = f"WITH {_BEST}, {_COMP} SELECT * FROM comp"

FIRST10_ROUNDED = f"""WITH {_BEST}, {_COMP}
SELECT run_name, pos, name, round(value, 4) AS value_4 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY pos) AS rn FROM comp) WHERE rn <= 10"""

_CELLS = """
r AS (SELECT DISTINCT ON (result_id) * FROM clf_results),
cells AS (SELECT run_name, dataset, classifier, arg_max(value, result_id) AS value FROM (
            SELECT run_name, dataset, classifier, result_id, value FROM r
            WHERE variant = 'NP' AND metric = 'Accuracy') GROUP BY ALL)
"""

ACCURACY_MATRIX = f"""WITH {_CELLS}
SELECT run_name, dataset, map(list(classifier ORDER BY classifier), list(value ORDER BY classifier)) AS accuracy
FROM cells GROUP BY ALL"""

RESULTS_TRANSPOSE = f"""WITH {_CELLS}
SELECT run_name, classifier, map(list(dataset ORDER BY dataset), list(value ORDER BY dataset)) AS by_dataset
FROM cells GROUP BY ALL"""

ASSESSMENT_REPORT = f"""WITH {_BEST}, {_COMP}
SELECT b.run_name, b.dataset, b.variant, b.classifier, b.value, c.series, c.pos
FROM best b LEFT JOIN comp c ON c.run_name = b.run_name AND c.dataset = b.dataset
  AND c.name = b.dataset || b.variant || '.orc'"""

DATASET_OUTPUT_NAMES = """SELECT d.dataset, v.variant, d.dataset || v.variant || '.orc' AS name
FROM (SELECT DISTINCT dataset FROM prov_docs) d, (VALUES ('NP'), ('P')) v(variant)"""
