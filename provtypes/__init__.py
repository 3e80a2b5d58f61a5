"""Structural feature engine for large corpora of small provenance graphs.

The package turns PROV documents, or delivered vertex and edge tables, into
per-vertex structural types at several levels, counts them per graph, and
delivers labelled feature tables plus classifier assessment reports.  Every
step is a lazy Spark DataFrame plan over the whole corpus at once.

Layout:

* ``sources``   -- table readers, PROV-N / PROV-JSON ingest, CSV matrices
* ``functions`` -- column expressions: key rendering, file names, codes
* ``operators`` -- cleaning, look-ups, walks, k-types, features, checks
* ``plans``     -- batch jobs built from the operators, one per use case
* ``streaming`` -- Structured Streaming versions of the ingest jobs
"""

from provtypes.operators.graph import GraphTables

__all__ = ["GraphTables"]
