"""PROV-N export of graphs delivered as vertex and edge tables.

Every graph becomes one PROV-N document: ``document``, a ``default``
namespace, one ``prefix`` line per prefix used by its application types,
one element record per distinct vertex row (``v_seq`` order), one relation
record per distinct edge row (``edge_seq`` order), and ``endDocument``.

Lines are produced in long form with an order key ``(part, seq)``, so no
graph has to be gathered into one row: :func:`write_documents` range
partitions the lines by graph and order key and writes each graph's lines
to its own folder, part files in order.  A graph larger than one task's
share is split across several consecutive part files instead of being
funnelled through one task.  :func:`store_documents` writes the same documents
into one table, for corpora of so many graphs that creating and listing their
folders would take longer than everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provtypes.functions import provn
from provtypes.operators.graph import GRAPH
from provtypes.operators.lineage import materialise
from provtypes.sources import folders, provdocs
from provtypes.sources.provdocs import ELEMENT_CODES, OTHER_EDGE, OTHER_VERTEX, RELATION_CODES

# short code -> PROV-N keyword
RELATION_KEYWORDS = {code: keyword for keyword, code in RELATION_CODES.items()}
ELEMENT_KEYWORDS = {code: keyword for keyword, code in ELEMENT_CODES.items()}

# order of the sections of a document
HEAD, PREFIX, ELEMENT, RELATION, TAIL = 0, 1, 2, 3, 4

LINE_COLUMNS = [*GRAPH, "file_name", "part", "seq", "tie", "line"]


def _tie(rows: DataFrame, row_id: str) -> Column:
    """The order of rows with one sequence number: their row id, if they have one."""
    return (F.col(row_id) if row_id in rows.columns else F.lit(0)).cast("bigint").alias("tie")


def _lookup(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def _time(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def _attrs(*parts: Column) -> Column:
    """Attribute list of the non-null ``k = v`` parts, or null when none."""
    joined = F.concat_ws(", ", *parts)
    return F.when(joined != "", F.concat(F.lit("["), joined, F.lit("]")))


def element_lines(vertices: DataFrame) -> DataFrame:
    """One record per vertex row.  PROV-N has no element without a kind or of
    another kind; such rows become ``vertex(id,kind)``, with ``-`` for none."""
    kw = _lookup(ELEMENT_KEYWORDS)[F.col("type")]
    attrs = _attrs(
        provn.type_attribute(F.col("primitive_type")),
        F.when(F.col("vote_value").isNotNull(), F.concat(F.lit('prov:value = "'), F.col("vote_value").cast("string"), F.lit('" %% xsd:int'))),
    )
    args = F.when(
        F.col("type") == "act",
        F.concat_ws(
            ",",
            provn.name(F.col("vertex_id")),
            F.coalesce(_time(F.col("started_at")), F.lit("-")),
            F.coalesce(_time(F.col("ended_at")), F.lit("-")),
            attrs,
        ),
    ).otherwise(F.concat_ws(",", provn.name(F.col("vertex_id")), F.when(kw.isNull(), provn.name(F.col("type"))), attrs))
    return vertices.select(
        *GRAPH,
        F.lit(ELEMENT).alias("part"),
        F.col("v_seq").alias("seq"),
        _tie(vertices, "vrow_id"),
        F.concat(F.coalesce(kw, F.lit(OTHER_VERTEX)), F.lit("("), args, F.lit(")")).alias("line"),
    )


def relation_lines(edges: DataFrame) -> DataFrame:
    """One record per edge row: ``keyword(src,dst[,time][,[prov:type = ...]])``.
    A missing end is ``-``.  Rows without a relation or with another one become
    ``edge(src,dst,relation[,time])``, with ``-`` for none."""
    kw = _lookup(RELATION_KEYWORDS)[F.col("rel")]
    args = F.concat_ws(
        ",",
        provn.name(F.col("src")),
        provn.name(F.col("dst")),
        F.when(kw.isNull(), provn.name(F.col("rel"))),
        _time(F.col("at")),
        _attrs(provn.type_attribute(F.col("prov_type"))),
    )
    return edges.select(
        *GRAPH,
        F.lit(RELATION).alias("part"),
        F.col("edge_seq").alias("seq"),
        _tie(edges, "erow_id"),
        F.concat(F.coalesce(kw, F.lit(OTHER_EDGE)), F.lit("("), args, F.lit(")")).alias("line"),
    )


def prefix_lines(vertices: DataFrame, edges: DataFrame, namespace: str) -> DataFrame:
    """One ``prefix`` line per distinct prefix of the graph's application types."""
    pfx = r"^\s*([A-Za-z_][\w.-]*):"
    used = vertices.select(*GRAPH, F.regexp_extract("primitive_type", pfx, 1).alias("p")).unionByName(
        edges.select(*GRAPH, F.regexp_extract("prov_type", pfx, 1).alias("p"))
    ).where((F.col("p") != "") & (F.col("p") != "prov")).distinct()
    return used.select(
        *GRAPH,
        F.lit(PREFIX).alias("part"),
        F.xxhash64("p").alias("seq"),
        F.concat(F.lit("prefix "), F.col("p"), F.lit(f" <{namespace}ns/"), F.col("p"), F.lit("#>")).alias("line"),
    )


def provn_lines(vertices: DataFrame, edges: DataFrame, namespace: str = "urn:provtypes:") -> DataFrame:
    """All lines of every graph's document: ``(dataset, graph_id, file_name, part, seq, tie, line)``.

    ``vertices`` needs dataset, graph_id, v_seq, vertex_id, type,
    primitive_type, started_at, ended_at, vote_value; ``edges`` needs
    dataset, graph_id, edge_seq, src, dst, rel, prov_type, at.  Rows are
    taken as given, so deduplicate delivered copies first.
    """
    graphs = vertices.select(*GRAPH).unionByName(edges.select(*GRAPH)).distinct()
    head = graphs.select(
        *GRAPH,
        F.lit(HEAD).alias("part"),
        F.lit(0).cast("bigint").alias("seq"),
        F.lit("document").alias("line"),
    ).unionByName(
        graphs.select(
            *GRAPH,
            F.lit(HEAD).alias("part"),
            F.lit(1).cast("bigint").alias("seq"),
            F.concat(F.lit(f"default <{namespace}"), F.url_encode("dataset"), F.lit("/"), F.url_encode("graph_id"), F.lit("/>")).alias("line"),
        )
    )
    tail = graphs.select(*GRAPH, F.lit(TAIL).alias("part"), F.lit(0).cast("bigint").alias("seq"), F.lit("endDocument").alias("line"))
    lines = (
        head.unionByName(prefix_lines(vertices, edges, namespace))
        .unionByName(element_lines(vertices), allowMissingColumns=True)
        .unionByName(relation_lines(edges), allowMissingColumns=True)
        .unionByName(tail, allowMissingColumns=True)
    )
    return lines.select(*GRAPH, F.concat("graph_id", F.lit(".provn")).alias("file_name"), "part", "seq", "tie", "line")


def write_documents(lines: DataFrame, out_dir: str, partitions: int | None = None, mode: str = "errorifexists") -> str:
    """Write the lines of :func:`provn_lines` as ``<out_dir>/dataset=<d>/graph_id=<g>/part-*``.

    The part files of one graph folder, read in name order, form its
    document.  Range partitioning on (graph, part, seq) keeps each graph's
    lines in order and splits a very large graph over several tasks.
    """
    _ordered(lines, partitions).write.mode(mode).partitionBy(*GRAPH).text(out_dir)
    return out_dir


def store_documents(lines: DataFrame, out_dir: str, partitions: int | None = None, mode: str = "errorifexists") -> str:
    """Write the documents of :func:`provn_lines` as a Parquet table of their lines,
    ``dataset, graph_id, line``.  The lines of a graph, in file and row order, form
    its document."""
    _ordered(lines, partitions).write.mode(mode).parquet(out_dir)
    return out_dir


def _ordered(lines: DataFrame, partitions: int | None) -> DataFrame:
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*GRAPH, "part", "seq", "tie"]
    return lines.repartitionByRange(n, *order).sortWithinPartitions(*order).select(*GRAPH, "line")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The vertices and edges of the documents that :func:`write_documents` wrote:
    dataset, graph_id, part (``vertex`` or ``edge``), pos, id, type,
    primitive_type, src, dst, rel.  ``pos`` numbers each part of a graph from 1.

    Documents are read line by line, so one of any size is split over tasks."""
    return _ingested(folders.read_lines(spark, folder, {"dataset": "string", "graph_id": "string"}))


def read_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`read_documents` for the table that :func:`store_documents` wrote."""
    return _ingested(spark.read.parquet(folder).select(*GRAPH, "line", *folders.place()))


def _ingested(lines: DataFrame) -> DataFrame:
    lines = lines.na.fill("", GRAPH)
    parsed = lines.withColumn("record", provn.parsed(F.col("line"))).select(*GRAPH, "file", "block", "row", "record.*")
    records = provdocs.accepted_records(materialise(parsed, "lines"))
    part = F.when(F.col("kind").isin(*ELEMENT_CODES, OTHER_VERTEX), "vertex").otherwise("edge")
    numbered = folders.with_positions(records.withColumn("part", part), [*GRAPH, "part"], "rec_seq")
    vertices = provdocs.document_vertices(numbered, exported=True).withColumnRenamed("v_seq", "pos").withColumn("part", F.lit("vertex"))
    edges = provdocs.document_edges(numbered, exported=True).withColumnRenamed("edge_seq", "pos").withColumn("part", F.lit("edge"))
    return vertices.unionByName(edges, allowMissingColumns=True).select(
        *GRAPH, "part", "pos", "id", "type", "primitive_type", "src", "dst", "rel"
    )
