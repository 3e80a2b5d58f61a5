"""The graph data model: vertex and edge tables of a whole corpus.

All graphs of a corpus live together in two DataFrames, and every key carries
``(dataset, graph_id)``:

    vertices(dataset, graph_id, v_seq, vertex_id, type, primitive_type)
    edges   (dataset, graph_id, edge_seq, src, dst, rel)

Deliveries may repeat rows; a row id column (``vrow_id`` / ``erow_id``) says
which rows are copies.  :class:`GraphTables` removes the copies, resolves each
vertex id to one type (the row with the largest ``v_seq`` wins), drops edges
whose ends have no vertex row and exposes the derived tables every feature
job reads.  Nothing is computed until an action runs; derived tables are
built once per instance and shared, so Spark can reuse their exchanges.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provtypes.operators.lineage import materialise as materialise_table

GRAPH = ["dataset", "graph_id"]
VERTEX_COLUMNS = ["dataset", "graph_id", "v_seq", "vertex_id", "type", "primitive_type"]
EDGE_COLUMNS = ["dataset", "graph_id", "edge_seq", "src", "dst", "rel"]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class GraphTables:
    """Vertex and edge rows of a corpus plus the cleaned tables derived from them.

    ``vertex_row_id`` / ``edge_row_id`` name the delivery row id columns; rows
    sharing an id are copies and count once.  Pass ``None`` when the rows are
    known to be unique (for example graphs built from parsed documents).

    The distinct vertex rows, the typed clean edges and the hops are read by
    most later steps; with ``materialise`` (the default) each is computed
    once, when first asked for, and written to the checkpoint folder (see
    :func:`provtypes.operators.lineage.materialise`).
    """

    raw_vertices: DataFrame
    raw_edges: DataFrame
    vertex_row_id: str | None = "vrow_id"
    edge_row_id: str | None = "erow_id"
    materialise: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "GraphTables":
        """Read ``graph_vertices`` and ``graph_edges`` Parquet tables of a folder."""
        return cls(_read(spark, folder, "graph_vertices"), _read(spark, folder, "graph_edges"))

    def _joined(self, graphs: DataFrame, how: str) -> "GraphTables":
        rows = [t.join(graphs, GRAPH, how) for t in (self.raw_vertices, self.raw_edges)]
        return GraphTables(*rows, self.vertex_row_id, self.edge_row_id, self.materialise)

    def only(self, graphs: DataFrame) -> "GraphTables":
        """The rows of the given graphs (``dataset, graph_id``)."""
        return self._joined(graphs, "left_semi")

    def without(self, graphs: DataFrame) -> "GraphTables":
        """The rows of all other graphs."""
        return self._joined(graphs, "left_anti")

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # ------------------------------------------------------------------ rows

    def vertices(self) -> DataFrame:
        """Distinct vertex rows: copies of a delivered row count once."""

        def build():
            cols = VERTEX_COLUMNS + ([self.vertex_row_id] if self.vertex_row_id else [])
            v = self.raw_vertices.select(*cols)
            if self.vertex_row_id:
                v = v.dropDuplicates([self.vertex_row_id])
            return materialise_table(v, "vertices") if self.materialise else v

        return self._memo("vertices", build)

    def edges(self) -> DataFrame:
        """Distinct edge rows (dangling ones included)."""

        def build():
            cols = EDGE_COLUMNS + ([self.edge_row_id] if self.edge_row_id else [])
            e = self.raw_edges.select(*cols)
            if self.edge_row_id:
                e = e.dropDuplicates([self.edge_row_id])
            return e

        return self._memo("edges", build)

    # --------------------------------------------------------------- look-ups

    def vertex_lookup(self) -> DataFrame:
        """One row per (dataset, graph_id, vertex_id): the type and application
        type of its row with the largest ``v_seq``, and ``n_rows``, how many
        distinct rows carry the id."""

        def build():
            order = F.struct("v_seq", *([self.vertex_row_id] if self.vertex_row_id else []))
            return self.vertices().groupBy(*GRAPH, "vertex_id").agg(
                F.max_by(F.struct("type", "primitive_type"), order).alias("t"),
                F.count(F.lit(1)).alias("n_rows"),
            ).select(*GRAPH, "vertex_id", "t.type", "t.primitive_type", "n_rows")

        return self._memo("vertex_lookup", build)

    def typed_edges(self) -> DataFrame:
        """Clean edges with the looked-up type of their target.

        Columns: the edge columns, the row id when there is one, and
        ``dst_type``, ``dst_primitive``.  An edge is clean when both its ends
        are vertex ids of some vertex row of its graph.  The inner join on
        the target drops edges with a missing target and attaches its type in
        one pass; a semi join on the source drops the rest.
        """

        def build():
            lk = self.vertex_lookup()
            dst_side = lk.select(
                *GRAPH,
                F.col("vertex_id").alias("dst"),
                F.col("type").alias("dst_type"),
                F.col("primitive_type").alias("dst_primitive"),
            )
            src_side = lk.select(*GRAPH, F.col("vertex_id").alias("src"))
            typed = self.edges().join(dst_side, [*GRAPH, "dst"], "inner").join(
                src_side, [*GRAPH, "src"], "left_semi"
            )
            return materialise_table(typed, "typed_edges") if self.materialise else typed

        return self._memo("typed_edges", build)

    def clean_edges(self) -> DataFrame:
        """Edge rows every feature job reads: copies once, dangling edges dropped."""
        cols = ([self.edge_row_id] if self.edge_row_id else []) + EDGE_COLUMNS
        return self.typed_edges().select(*cols)

    def dangling_edges(self) -> DataFrame:
        """Distinct edge rows with a src or dst that is no vertex id of the graph;
        ``missing`` is ``src``, ``dst`` or ``both``."""
        ids = self.vertices().select(*GRAPH, "vertex_id").distinct()
        e = self.edges()
        e = e.join(
            ids.select(*GRAPH, F.col("vertex_id").alias("src"), F.lit(True).alias("src_ok")),
            [*GRAPH, "src"],
            "left",
        ).join(
            ids.select(*GRAPH, F.col("vertex_id").alias("dst"), F.lit(True).alias("dst_ok")),
            [*GRAPH, "dst"],
            "left",
        )
        missing = (
            F.when(F.col("src_ok").isNull() & F.col("dst_ok").isNull(), "both")
            .when(F.col("src_ok").isNull(), "src")
            .when(F.col("dst_ok").isNull(), "dst")
        )
        cols = ([self.edge_row_id] if self.edge_row_id else []) + [*GRAPH, "src", "dst"]
        return e.withColumn("missing", missing).where(F.col("missing").isNotNull()).select(
            *cols, "missing"
        )

    def last_relation(self) -> DataFrame:
        """One row per (dataset, graph_id, src, dst) of clean edges: ``rel`` of
        the edge with the largest ``edge_seq`` and ``n_edges`` parallel rows."""

        def build():
            return self.clean_edges().groupBy(*GRAPH, "src", "dst").agg(
                F.max_by("rel", "edge_seq").alias("rel"),
                F.count(F.lit(1)).alias("n_edges"),
            )

        return self._memo("last_relation", build)

    def sources(self) -> DataFrame:
        """Vertices with at least one clean outgoing edge: (dataset, graph_id, src)."""
        return self._memo(
            "sources", lambda: self.clean_edges().select(*GRAPH, "src").distinct()
        )

    def hops(self) -> DataFrame:
        """Clean edges with their last-wins relation ``hop_rel`` and end types.

        Every walk hop reads its relation from the last edge of its
        source-target pair, so parallel edges share one relation here.
        """

        def build():
            last = self.last_relation().select(*GRAPH, "src", "dst", F.col("rel").alias("hop_rel"))
            hops = self.typed_edges().join(last, [*GRAPH, "src", "dst"], "inner")
            return materialise_table(hops, "hops") if self.materialise else hops

        return self._memo("hops", build)

    def sink_hops(self) -> DataFrame:
        """Hops whose target has no clean outgoing edge (the last hop of a sink walk)."""

        def build():
            srcs = self.sources().select(*GRAPH, F.col("src").alias("dst"))
            return self.hops().join(srcs, [*GRAPH, "dst"], "left_anti")

        return self._memo("sink_hops", build)
