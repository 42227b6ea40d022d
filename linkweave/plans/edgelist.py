"""Component queries over a generic edge list (the ``link_edges`` table).

Each function takes ``(spark, root)`` and reads ``link_edges`` under ``root``.
Edges are undirected; rows with a null end are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave.operators import components as cc
from linkweave.operators import edges as ed
from linkweave.operators import stats
from linkweave.session import run_folder
from linkweave.sources.tables import load_edges

CAPPED_ROUNDS = 5

EDGE_CTES = """
clean AS (SELECT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
edge AS (SELECT src, dst FROM clean UNION SELECT dst, src FROM clean),
vert AS (SELECT DISTINCT src AS vertex FROM edge),
nbr AS (SELECT src, dst FROM edge WHERE src <> dst UNION SELECT vertex, vertex FROM vert)"""

SYMMETRIC_EDGES_SQL = "WITH" + EDGE_CTES + "\nSELECT src, dst FROM edge"
VERTEX_SET_SQL = "WITH" + EDGE_CTES + "\nSELECT vertex FROM vert"
INITIAL_LABELS_SQL = "WITH" + EDGE_CTES + "\nSELECT vertex, vertex AS component FROM vert"
PROPAGATE_ONCE_SQL = "WITH" + EDGE_CTES + "\nSELECT src AS vertex, min(dst) AS component FROM nbr GROUP BY src"
LABEL_CHANGES_SQL = "WITH" + EDGE_CTES + """
SELECT count(*) AS n_changed FROM (SELECT src, min(dst) AS m FROM nbr GROUP BY src) WHERE m <> src"""


def _rounds_sql(k: int) -> str:
    # label_i(v) = min over v and its neighbours of label_(i-1), unrolled k times.
    steps = ["l0 AS (SELECT vertex, vertex AS component FROM vert)"]
    for i in range(1, k + 1):
        steps.append(
            f"l{i} AS (SELECT n.src AS vertex, min(l.component) AS component "
            f"FROM nbr n JOIN l{i - 1} l ON l.vertex = n.dst GROUP BY n.src)"
        )
    return "WITH" + EDGE_CTES + ",\n" + ",\n".join(steps) + f"\nSELECT vertex, component FROM l{k}"


COMPONENTS_CAPPED_SQL = _rounds_sql(CAPPED_ROUNDS)

EDGE_LABEL_CTES = EDGE_CTES + """,
reach(vertex, seen) AS (
  SELECT vertex, vertex FROM vert
  UNION
  SELECT e.dst, r.seen FROM reach r JOIN edge e ON e.src = r.vertex WHERE r.seen < e.dst),
label AS (SELECT vertex, min(seen) AS component FROM reach GROUP BY vertex),
sizes AS (SELECT component, count(*) AS size FROM label GROUP BY component)"""

EDGE_LIST_COMPONENTS_SQL = "WITH RECURSIVE" + EDGE_LABEL_CTES + "\nSELECT vertex, component FROM label"
EDGE_LIST_COMPONENT_SIZES_SQL = "WITH RECURSIVE" + EDGE_LABEL_CTES + "\nSELECT component, size FROM sizes"
EDGE_LIST_SUMMARY_SQL = "WITH RECURSIVE" + EDGE_LABEL_CTES + """
SELECT count(*) AS n_components, coalesce(sum(size), 0) AS n_vertices, coalesce(max(size), 0) AS largest
FROM sizes"""


def symmetric_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every edge in both orientations, without repeats."""
    return ed.symmetric_edges(load_edges(spark, root))


def vertex_set(spark: SparkSession, root: str) -> DataFrame:
    """The distinct vertices of the edge list."""
    return ed.vertex_set(load_edges(spark, root))


def initial_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex labelled with its own id."""
    return cc.initial_labels(load_edges(spark, root))


def propagate_once(spark: SparkSession, root: str) -> DataFrame:
    """Labels after one round: the smallest of each vertex's own and neighbours' ids."""
    return cc.propagate_once(load_edges(spark, root))


def label_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many labels the first round moves."""
    return cc.first_round_changes(load_edges(spark, root))


def label_changes_per_round(spark: SparkSession, root: str) -> DataFrame:
    """Labels changed in each plain round, up to the first round without change."""
    run = cc.label_components(spark, load_edges(spark, root), shortcut_labels=False)
    return run.trace(spark)


def label_rounds_fast(spark: SparkSession, root: str) -> DataFrame:
    """Labels changed in each round of the default labelling, to watch its rounds as data grows."""
    return cc.label_components(spark, load_edges(spark, root)).trace(spark)


def components_capped(spark: SparkSession, root: str, rounds: int = CAPPED_ROUNDS) -> DataFrame:
    """Plain propagation stopped after ``rounds`` rounds (warns if unsettled)."""
    run = cc.label_components(spark, load_edges(spark, root), shortcut_labels=False, max_rounds=rounds)
    return run.labels


def edge_list_components(spark: SparkSession, root: str) -> DataFrame:
    """Each vertex labelled with the smallest id of its connected component."""
    return cc.connected_components(spark, load_edges(spark, root))


def components_checkpointed(spark: SparkSession, root: str, every: int = 3) -> DataFrame:
    """Components with labels written to ``iteration_<n>`` every ``every`` rounds."""
    folder = run_folder(spark, "checkpointed")
    run = cc.label_components(spark, load_edges(spark, root), checkpoint_every=every, checkpoint_dir=folder)
    return run.labels


def edge_list_component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Vertices per component of the edge list."""
    return stats.component_sizes(edge_list_components(spark, root))


def edge_list_summary(spark: SparkSession, root: str) -> DataFrame:
    """Components, vertices and the giant component's size."""
    return stats.totals(edge_list_component_sizes(spark, root))
