"""Independent SQL for the graph-table jobs: statements of what
each job returns.

Each constant is one SQL statement over the tables ``graph_vertices``,
``graph_edges`` and ``graph_labels`` (registered under those names).  The
statements use a different route from the Spark plans (explicit walk
enumeration, window functions, ordered string aggregation), so a match is
strong evidence that both are right.  The dialect is DuckDB's.
"""

# q(s): the Python literal of a string s, 'None' for null.  {x} is the column.
_Q = (
    "(CASE WHEN {x} IS NULL THEN 'None' "
    "WHEN contains({x}, '''') AND NOT contains({x}, '\"') THEN "
    "'\"' || replace(replace(replace(replace({x}, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r') || '\"' "
    "ELSE '''' || replace(replace(replace(replace(replace({x}, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r'), '''', '\\''') || '''' END)"
)


def _q(x: str) -> str:
    return _Q.format(x=x)


# distinct rows, type look-up, clean edges, last-wins relations, sinks
_BASE = f"""
v AS (SELECT DISTINCT ON (vrow_id) vrow_id, dataset, graph_id, v_seq, vertex_id, type, primitive_type
      FROM graph_vertices),
e AS (SELECT DISTINCT ON (erow_id) erow_id, dataset, graph_id, edge_seq, src, dst, rel FROM graph_edges),
lk AS (SELECT dataset, graph_id, vertex_id, type, primitive_type,
              {_q('type')} AS q_np,
              '(' || {_q('type')} || ', ' || {_q('primitive_type')} || ')' AS q_p
       FROM (SELECT *, row_number() OVER (PARTITION BY dataset, graph_id, vertex_id
                                          ORDER BY v_seq DESC, vrow_id DESC) AS rn FROM v) WHERE rn = 1),
ce AS (SELECT e.* FROM e
       WHERE EXISTS (SELECT 1 FROM lk WHERE lk.dataset = e.dataset AND lk.graph_id = e.graph_id AND lk.vertex_id = e.src)
         AND EXISTS (SELECT 1 FROM lk WHERE lk.dataset = e.dataset AND lk.graph_id = e.graph_id AND lk.vertex_id = e.dst)),
lastrel AS (SELECT dataset, graph_id, src, dst, arg_max(rel, edge_seq) AS rel, count(*) AS n_edges
            FROM ce GROUP BY dataset, graph_id, src, dst),
srcs AS (SELECT DISTINCT dataset, graph_id, src FROM ce)
"""

_PAIRS = """
pairs AS (SELECT e1.dataset, e1.graph_id, e1.edge_seq AS seq1, e2.edge_seq AS seq2, e1.src AS a, e1.dst AS b, e2.dst AS c
          FROM ce e1 JOIN ce e2 ON e1.dataset = e2.dataset AND e1.graph_id = e2.graph_id AND e1.dst = e2.src),
sw2 AS (SELECT p.*, l1.rel AS r1, l2.rel AS r2 FROM pairs p
        JOIN lastrel l1 ON l1.dataset = p.dataset AND l1.graph_id = p.graph_id AND l1.src = p.a AND l1.dst = p.b
        JOIN lastrel l2 ON l2.dataset = p.dataset AND l2.graph_id = p.graph_id AND l2.src = p.b AND l2.dst = p.c
        WHERE NOT EXISTS (SELECT 1 FROM srcs s WHERE s.dataset = p.dataset AND s.graph_id = p.graph_id AND s.src = p.c))
"""

CLEAN_GRAPH_TABLES = f"""WITH {_BASE}
SELECT erow_id, dataset, graph_id, edge_seq, src, dst, rel FROM ce"""

VERTEX_TYPE_LOOKUP = f"""WITH {_BASE}
SELECT lk.dataset, lk.graph_id, lk.vertex_id, lk.type, lk.primitive_type, c.n_rows
FROM lk JOIN (SELECT dataset, graph_id, vertex_id, count(*) AS n_rows FROM v GROUP BY ALL) c
  USING (dataset, graph_id, vertex_id)"""

EDGE_TYPE_LAST = f"""WITH {_BASE}
SELECT dataset, graph_id, src, dst, rel, n_edges FROM lastrel"""

DANGLING_EDGE_CHECK = f"""WITH {_BASE},
ids AS (SELECT DISTINCT dataset, graph_id, vertex_id FROM v),
m AS (SELECT e.erow_id, e.dataset, e.graph_id, e.src, e.dst,
             EXISTS (SELECT 1 FROM ids WHERE ids.dataset = e.dataset AND ids.graph_id = e.graph_id AND ids.vertex_id = e.src) AS s_ok,
             EXISTS (SELECT 1 FROM ids WHERE ids.dataset = e.dataset AND ids.graph_id = e.graph_id AND ids.vertex_id = e.dst) AS d_ok
      FROM e)
SELECT erow_id, dataset, graph_id, src, dst,
       CASE WHEN NOT s_ok AND NOT d_ok THEN 'both' WHEN NOT s_ok THEN 'src' ELSE 'dst' END AS missing
FROM m WHERE NOT s_ok OR NOT d_ok"""

ZERO_TYPES_NP = f"""WITH {_BASE}
SELECT dataset, graph_id, coalesce(type, 'None') AS feature, count(*) AS n FROM v GROUP BY ALL"""

ZERO_TYPES_P = f"""WITH {_BASE}
SELECT dataset, graph_id, '(' || {_q('type')} || ', ' || {_q('primitive_type')} || ')' AS feature, count(*) AS n
FROM v GROUP BY ALL"""

_ONE = """
one_{variant} AS (
  SELECT ce.dataset, ce.graph_id, ce.src AS vertex,
         '[' || string_agg('[' || {qrel} || ', ' || lk.q_{variant} || ']', ', ' ORDER BY {order}) || ']' AS feature
  FROM ce JOIN lk ON lk.dataset = ce.dataset AND lk.graph_id = ce.graph_id AND lk.vertex_id = ce.dst
  GROUP BY ce.dataset, ce.graph_id, ce.src)
"""


def _one(variant: str, canonical: bool = False) -> str:
    qrel = _q("ce.rel")
    order = f"'[' || {qrel} || ', ' || lk.q_{variant} || ']'" if canonical else "ce.edge_seq"
    return _ONE.format(variant=variant, qrel=qrel, order=order)


ONE_TYPES_NP = f"""WITH {_BASE}, {_one('np')}
SELECT dataset, graph_id, vertex, feature FROM one_np"""

ONE_TYPES_P = f"""WITH {_BASE}, {_one('p')}
SELECT dataset, graph_id, vertex, feature FROM one_p"""

ONE_TYPES_DISTINCT = f"""WITH {_BASE}, {_one('np')}, {_one('p')}
SELECT DISTINCT dataset, graph_id, 'NP' AS variant, feature FROM one_np
UNION ALL
SELECT DISTINCT dataset, graph_id, 'P' AS variant, feature FROM one_p"""

EDGE_PAIRS = f"""WITH {_BASE}, {_PAIRS}
SELECT dataset, graph_id, seq1, seq2, a, b, c FROM pairs"""

SINK_WALKS_K2 = f"""WITH {_BASE}, {_PAIRS}
SELECT dataset, graph_id, seq1, seq2, a, b, c, r1, r2 FROM sw2"""

SINK_WALKS_K3 = f"""WITH {_BASE},
w AS (SELECT h1.dataset, h1.graph_id, h1.edge_seq AS seq1, h2.edge_seq AS seq2, h3.edge_seq AS seq3,
             h1.src AS a, h1.dst AS b, h2.dst AS c, h3.dst AS d
      FROM ce h1
      JOIN ce h2 ON h2.dataset = h1.dataset AND h2.graph_id = h1.graph_id AND h2.src = h1.dst
      JOIN ce h3 ON h3.dataset = h1.dataset AND h3.graph_id = h1.graph_id AND h3.src = h2.dst
      WHERE NOT EXISTS (SELECT 1 FROM srcs s WHERE s.dataset = h1.dataset AND s.graph_id = h1.graph_id AND s.src = h3.dst))
SELECT w.*, l1.rel AS r1, l2.rel AS r2, l3.rel AS r3 FROM w
JOIN lastrel l1 ON l1.dataset = w.dataset AND l1.graph_id = w.graph_id AND l1.src = w.a AND l1.dst = w.b
JOIN lastrel l2 ON l2.dataset = w.dataset AND l2.graph_id = w.graph_id AND l2.src = w.b AND l2.dst = w.c
JOIN lastrel l3 ON l3.dataset = w.dataset AND l3.graph_id = w.graph_id AND l3.src = w.c AND l3.dst = w.d"""

_TWO = """
tw_{variant} AS (
  SELECT sw2.dataset, sw2.graph_id, sw2.a, {qr1} AS p1, {qr2} AS p2, lk.q_{variant} AS p3,
         min([sw2.seq1, sw2.seq2]) AS o
  FROM sw2 JOIN lk ON lk.dataset = sw2.dataset AND lk.graph_id = sw2.graph_id AND lk.vertex_id = sw2.c
  GROUP BY ALL),
two_{variant} AS (
  SELECT dataset, graph_id, a AS vertex,
         CASE WHEN count(*) = 1 THEN '[[' || min(p1) || ', ' || min(p2) || ', ' || min(p3) || ']]'
              ELSE '[(' || string_agg(p1, ', ' ORDER BY {order}) || '), ('
                        || string_agg(p2, ', ' ORDER BY {order}) || '), ('
                        || string_agg(p3, ', ' ORDER BY {order}) || ')]' END AS feature
  FROM tw_{variant} GROUP BY dataset, graph_id, a)
"""


def _two(variant: str, canonical: bool = False) -> str:
    order = "p1, p2, p3" if canonical else "o"
    return _TWO.format(variant=variant, qr1=_q("sw2.r1"), qr2=_q("sw2.r2"), order=order)


TWO_TYPES_NP = f"""WITH {_BASE}, {_PAIRS}, {_two('np')}
SELECT dataset, graph_id, vertex, feature FROM two_np"""

TWO_TYPES_P = f"""WITH {_BASE}, {_PAIRS}, {_two('p')}
SELECT dataset, graph_id, vertex, feature FROM two_p"""


def _features(variant: str, canonical: bool = False) -> str:
    zero = "coalesce(type, 'None')" if variant == "np" else f"'(' || {_q('type')} || ', ' || {_q('primitive_type')} || ')'"
    return f"""WITH {_BASE}, {_PAIRS}, {_one(variant, canonical)}, {_two(variant, canonical)}
SELECT dataset, graph_id, 0 AS level, {zero} AS feature, count(*) AS n FROM v GROUP BY ALL
UNION ALL
SELECT dataset, graph_id, 1, feature, count(*) FROM one_{variant} GROUP BY ALL
UNION ALL
SELECT dataset, graph_id, 2, feature, count(*) FROM two_{variant} GROUP BY ALL"""


GRAPH_FEATURES_NP = _features("np")
GRAPH_FEATURES_P = _features("p")
GRAPH_FEATURES_CANONICAL = _features("np", canonical=True)

MOTIF_FORMATTER = f"""WITH {_BASE}, {_PAIRS},
t AS (SELECT sw2.dataset, sw2.graph_id, sw2.a, sw2.r1, sw2.r2, coalesce(lk.type, 'None') AS et,
             min([sw2.seq1, sw2.seq2]) AS o
      FROM sw2 JOIN lk ON lk.dataset = sw2.dataset AND lk.graph_id = sw2.graph_id AND lk.vertex_id = sw2.c
      GROUP BY ALL),
pos AS (SELECT dataset, graph_id, a, 0 AS i, r1 AS x, min(o) AS o FROM t GROUP BY ALL
        UNION ALL SELECT dataset, graph_id, a, 1, r2, min(o) FROM t GROUP BY ALL
        UNION ALL SELECT dataset, graph_id, a, 2, et, min(o) FROM t GROUP BY ALL),
parts AS (SELECT dataset, graph_id, a, i, '[' || string_agg(x, '|' ORDER BY o) || ']' AS part FROM pos GROUP BY ALL)
SELECT dataset, graph_id, a AS vertex, string_agg(part, '→' ORDER BY i) AS motif FROM parts GROUP BY ALL"""

_BOTH = f"""WITH {_BASE}, {_PAIRS}, {_one('np')}, {_two('np')}, {_one('p')}, {_two('p')},
f AS (
  SELECT dataset, graph_id, 'NP' AS variant, 0 AS level, coalesce(type, 'None') AS feature, count(*) AS n FROM v GROUP BY ALL
  UNION ALL SELECT dataset, graph_id, 'NP', 1, feature, count(*) FROM one_np GROUP BY ALL
  UNION ALL SELECT dataset, graph_id, 'NP', 2, feature, count(*) FROM two_np GROUP BY ALL
  UNION ALL SELECT dataset, graph_id, 'P', 0, '(' || {_q('type')} || ', ' || {_q('primitive_type')} || ')', count(*) FROM v GROUP BY ALL
  UNION ALL SELECT dataset, graph_id, 'P', 1, feature, count(*) FROM one_p GROUP BY ALL
  UNION ALL SELECT dataset, graph_id, 'P', 2, feature, count(*) FROM two_p GROUP BY ALL)
"""

FEATURE_VOCAB = f"""{_BOTH}
SELECT dataset, variant, level, feature, count(*) AS graphs, sum(n)::BIGINT AS total FROM f GROUP BY ALL"""

FEATURE_LEVEL_SUMMARY = f"""{_BOTH}
SELECT dataset, variant, level, count(DISTINCT feature) AS distinct_features, sum(n)::BIGINT AS total_n,
       count(DISTINCT graph_id) AS graphs
FROM f GROUP BY ALL"""

FEATURE_MAP = f"""{_BOTH}
SELECT dataset, graph_id, variant, map(list(feature ORDER BY feature), list(n ORDER BY feature)) AS features
FROM f GROUP BY ALL"""

_LATEST = """
lab AS (SELECT dataset, graph_file, regexp_replace(graph_file, '\\.json$', '') AS graph_id,
               arg_max(label, (listed_at, label)) AS label,
               count(DISTINCT (label, listed_at)) AS versions
        FROM graph_labels GROUP BY dataset, graph_file)
"""

LABELLED_FEATURE_MATRIX = f"""{_BOTH}, {_LATEST},
fm AS (SELECT dataset, graph_id, variant, map(list(feature ORDER BY feature), list(n ORDER BY feature)) AS features
       FROM f GROUP BY ALL)
SELECT fm.dataset, fm.graph_id, fm.variant,
       regexp_replace(replace(lab.graph_file, '.json', ''), '[.\\-]', '_', 'g') || '.json' AS graph_file,
       lab.label, fm.features
FROM fm JOIN lab ON lab.dataset = fm.dataset AND lab.graph_id = fm.graph_id"""

FEATURE_LABEL_COUNTS = f"""{_BOTH}, {_LATEST},
lf AS (SELECT f.*, lab.label FROM f JOIN lab ON lab.dataset = f.dataset AND lab.graph_id = f.graph_id),
lg AS (SELECT dataset, variant, label, count(DISTINCT graph_id) AS label_graphs FROM lf GROUP BY ALL)
SELECT lf.dataset, lf.variant, lf.label, lf.feature, count(*) AS graphs, sum(lf.n)::BIGINT AS total, lg.label_graphs
FROM lf JOIN lg USING (dataset, variant, label) GROUP BY lf.dataset, lf.variant, lf.label, lf.feature, lg.label_graphs"""

LEVEL_ACCURACY_CEILING = f"""{_BOTH}, {_LATEST},
g AS (SELECT f.dataset, f.graph_id, f.variant, lab.label, m.max_level,
             coalesce(list((f.feature, f.n) ORDER BY f.feature, f.n) FILTER (WHERE f.level <= m.max_level), []) AS structure
      FROM f JOIN lab ON lab.dataset = f.dataset AND lab.graph_id = f.graph_id, (VALUES (0), (1), (2)) m(max_level) GROUP BY ALL),
s AS (SELECT dataset, variant, max_level, structure, sum(n) AS n, max(n) AS best
      FROM (SELECT dataset, variant, max_level, structure, label, count(*) AS n FROM g GROUP BY ALL) GROUP BY ALL)
SELECT dataset, variant, max_level, sum(n)::BIGINT AS graphs, count(*) AS structures, count(*) FILTER (WHERE n = 1) AS alone,
       sum(best)::BIGINT AS best_right, sum(best) / sum(n) AS ceiling
FROM s GROUP BY ALL"""

LABEL_MANIFEST_LATEST = f"""WITH {_LATEST}
SELECT dataset, graph_file, graph_id, label, versions FROM lab"""

FILENAME_NORMALISE = """SELECT DISTINCT graph_file,
       regexp_replace(replace(graph_file, '.json', ''), '[.\\-]', '_', 'g') || '.json' AS normalised,
       regexp_replace(graph_file, '\\.json$', '') AS graph_id
FROM graph_labels"""

LABEL_COVERAGE_CHECK = f"""WITH {_LATEST},
g AS (SELECT DISTINCT dataset, graph_id FROM graph_vertices)
SELECT dataset, graph_id, 'unlabelled' AS problem FROM g
WHERE NOT EXISTS (SELECT 1 FROM lab WHERE lab.dataset = g.dataset AND lab.graph_id = g.graph_id)
UNION ALL
SELECT DISTINCT dataset, graph_id, 'orphan_label' FROM lab
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.dataset = lab.dataset AND g.graph_id = lab.graph_id)"""

ROOT_SINK_CHECK = f"""WITH {_BASE},
g AS (SELECT dataset, graph_id FROM v UNION SELECT dataset, graph_id FROM e),
r AS (SELECT g.dataset, g.graph_id,
             EXISTS (SELECT 1 FROM v WHERE v.dataset = g.dataset AND v.graph_id = g.graph_id AND v.vertex_id = g.graph_id) AS present,
             (SELECT count(*) FROM e WHERE e.dataset = g.dataset AND e.graph_id = g.graph_id AND e.src = g.graph_id) AS out_edges
      FROM g)
SELECT dataset, graph_id, CASE WHEN NOT present THEN 'missing' ELSE 'not_sink' END AS problem, out_edges
FROM r WHERE NOT present OR out_edges > 0"""

DUPLICATE_VERTEX_REPORT = f"""WITH {_BASE}
SELECT dataset, graph_id, vertex_id, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT type) FILTER (WHERE type IS NOT NULL)), []) AS types,
       arg_max(type, (v_seq, vrow_id)) AS kept_type
FROM v GROUP BY ALL HAVING count(*) >= 2"""

CORPUS_SUMMARY = f"""WITH {_BASE},
g AS (SELECT dataset, count(*) AS graphs FROM (SELECT dataset, graph_id FROM v UNION SELECT dataset, graph_id FROM e) GROUP BY ALL),
pv AS (SELECT dataset, graph_id, count(*) AS nv FROM v GROUP BY ALL),
pe AS (SELECT dataset, graph_id, count(*) AS ne FROM e GROUP BY ALL),
vs AS (SELECT dataset, sum(nv)::BIGINT AS vertices, max(nv) AS max_vertices FROM pv GROUP BY ALL),
es AS (SELECT dataset, sum(ne)::BIGINT AS edges, max(ne) AS max_edges FROM pe GROUP BY ALL),
bt AS (SELECT dataset, map(list(k ORDER BY k), list(n ORDER BY k)) AS by_type
       FROM (SELECT dataset, coalesce(type, 'None') AS k, count(*) AS n FROM v GROUP BY ALL) GROUP BY ALL),
br AS (SELECT dataset, map(list(k ORDER BY k), list(n ORDER BY k)) AS by_rel
       FROM (SELECT dataset, rel AS k, count(*) AS n FROM e GROUP BY ALL) GROUP BY ALL)
SELECT g.dataset, g.graphs, coalesce(vs.vertices, 0) AS vertices, coalesce(es.edges, 0) AS edges,
       coalesce(bt.by_type, MAP {{}}) AS by_type, coalesce(br.by_rel, MAP {{}}) AS by_rel,
       coalesce(es.max_edges, 0) AS max_edges, coalesce(vs.max_vertices, 0) AS max_vertices
FROM g LEFT JOIN vs USING (dataset) LEFT JOIN es USING (dataset) LEFT JOIN bt USING (dataset) LEFT JOIN br USING (dataset)"""

WALK_FANOUT_REPORT = f"""WITH {_BASE}, {_PAIRS},
c AS (SELECT sw2.dataset, sw2.graph_id, sw2.a AS vertex, count(*) AS walks,
             count(DISTINCT (sw2.r1, sw2.r2, coalesce(lk.type, 'None'))) AS distinct_types
      FROM sw2 JOIN lk ON lk.dataset = sw2.dataset AND lk.graph_id = sw2.graph_id AND lk.vertex_id = sw2.c
      GROUP BY ALL)
SELECT * FROM c WHERE walks > 10000"""
