"""Component labels by minimum-label propagation, round by round.

``connected_components`` finds the same labels by contracting edges and is the faster
way for large graphs. Propagation is for callers that need the rounds themselves:
labels within a number of hops, their changes, depths, or direction.

Every vertex starts labelled with its own id. In each round a vertex takes the
smallest label among its own and its neighbours' labels; at the fixpoint every
vertex carries the smallest id of its component.

Scale notes:

* **Delta messages.** Labels only decrease, so a vertex whose label did not
  change last round cannot lower any neighbour; only vertices that moved send
  messages. Late rounds touch a small fraction of the edges, and adaptive
  execution can broadcast the small set of senders instead of shuffling edges.
* **Hooking and pointer jumping.** With ``shortcut_labels=True`` a vertex
  whose label moved also offers its new label to the vertex its old label
  named, and each label is lowered to the label its vertex held in the
  previous round. Labels stay ids of the same component and never increase,
  so the fixpoint is unchanged, but long chains settle in a few rounds instead
  of one round per hop. Both steps read only materialised tables, so each
  round runs its message join once. ``shortcut_labels=False`` gives the plain rule, whose round ``k`` labels
  are the smallest id within ``k`` hops.
* **Edges stay put.** The edge list is dealt out by ``src`` once and kept so, and
  only labels travel. Plain rounds store just the labels that fell. They are looked up in
  the last complete table, which is kept dealt out by vertex in the same way. Without a
  ``checkpoint_dir`` a new complete table is stored only when one label in ``FEW`` has fallen.
* **Hot vertices.** The edges of the few vertices that more than one in ``HOT_SHARE``
  edges leave are not dealt out by ``src``; their labels are broadcast. The per-vertex
  minimum combines map-side before its shuffle. No component is ever gathered
  into one task.
* **Lineage and failures.** The symmetric edge list is written once per run
  and every round's labels are stored on shared storage and read back, so
  plans never grow across rounds. What is cached can be read
  again, so a lost executor costs at most the current round. Every ``checkpoint_every``
  rounds the labels go to ``<checkpoint_dir>/iteration_<n>`` (other rounds to
  ``rounds/round_<n>``); a small manifest records each checkpoint only after
  it is fully written, so a restarted job resumes from the latest complete
  one. A round's changed-label count is observed while it is written, so each
  round is a single job.
"""

from __future__ import annotations

import logging
import warnings
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.operators.checkpoints import edges_key, latest_checkpoint, record_checkpoint
from linkweave.operators.contraction import HOT_SHARE, connected_components
from linkweave.operators.edges import both_ways, clean_edges, symmetric_edges, vertex_set
from linkweave.session import run_folder

log = logging.getLogger(__name__)

FEW = 8  # labels are stored anew once one in so many has fallen


class RoundLimitWarning(UserWarning):
    """Propagation stopped at its round limit before the labels settled."""


def initial_labels(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` with every vertex labelled by its own id."""
    return vertex_set(edges).select("vertex", F.col("vertex").alias("component"))


class Neighbours:
    """Directed ``(src, dst)`` pairs, dealt out by ``src`` once so that a round moves labels only.

    Further columns of ``edges`` go with each message.
    """

    def __init__(self, edges: DataFrame):
        self.carried = [c for c in edges.columns if c not in ("src", "dst")]
        self.parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        degree = edges.groupBy("src").agg(F.count("*").alias("n"))
        often = degree.where(F.col("n") > max(edges.count() // HOT_SHARE, HOT_SHARE))
        self.hot = [r["src"] for r in often.collect()]
        self.of_hot = edges.where(F.col("src").isin(self.hot))
        self.dealt = edges.where(~F.col("src").isin(self.hot)).repartition(self.parts, "src").persist(StorageLevel.MEMORY_AND_DISK)

    def dealt_out(self, labels: DataFrame) -> DataFrame:
        """``labels`` dealt out by vertex as the edges are by ``src``, and kept so."""
        return labels.repartition(self.parts, "vertex").persist(StorageLevel.MEMORY_AND_DISK)

    def messages(self, senders: DataFrame, *sends: str) -> DataFrame:
        """``(vertex, component)``: the labels of ``senders``, or what ``sends`` names, as their neighbours receive them."""
        sends = sends or ("component",)
        sent = senders.select(F.col("vertex").alias("src"), *sends)
        received = self.dealt.join(sent, "src")
        if self.hot:
            few = F.broadcast(sent.where(F.col("src").isin(self.hot)))
            received = received.unionByName(self.of_hot.join(few, "src"))
        return received.select(F.col("dst").alias("vertex"), *sends, *self.carried)


def propagate(messages: DataFrame, labels: DataFrame, senders: DataFrame, hook: bool = False) -> DataFrame:
    """One round: ``(vertex, component, prev, settled)`` with the new and previous label.

    ``labels`` holds every vertex's label and the round in which it last changed,
    ``messages`` the labels that vertices receive. With ``hook`` a sender that moved
    from label ``p`` to ``c`` also offers ``c`` to vertex ``p``: both name
    vertices of one component, so ``p`` may adopt the smaller id.
    """
    own = labels.select("vertex", "component", F.col("component").alias("prev"), "settled")
    candidates = own.unionByName(messages, allowMissingColumns=True)
    if hook and "prev" in senders.columns:
        offers = senders.where(F.col("component") < F.col("prev")).select(F.col("prev").alias("vertex"), "component")
        candidates = candidates.unionByName(offers, allowMissingColumns=True)
    return candidates.groupBy("vertex").agg(
        F.min("component").alias("component"), F.min("prev").alias("prev"), F.max("settled").alias("settled")
    )


def lowered(messages: DataFrame, labels: DataFrame, since: DataFrame | None) -> DataFrame:
    """``(vertex, component, prev)`` of the vertices whose label falls in a plain round.

    Labels are those of ``labels``, or the smallest in ``since`` where that has the vertex.
    """
    if since is not None:
        messages = messages.unionByName(since.select("vertex", "component", F.col("component").alias("prev")), allowMissingColumns=True)
    else:
        messages = messages.withColumn("prev", F.lit(None).cast("bigint"))
    best = messages.groupBy("vertex").agg(F.min("component").alias("component"), F.min("prev").alias("prev"))
    known = best.join(labels.select("vertex", F.col("component").alias("_label")), "vertex")
    return known.select("vertex", "component", F.least("prev", "_label").alias("prev")).where(F.col("component") < F.col("prev"))


def shortcut(state: DataFrame, named: DataFrame) -> DataFrame:
    """Lower each label to the label its vertex held in ``named`` (pointer jumping).

    ``named`` is a ``(vertex, component)`` table of earlier labels, already
    materialised, so the round's new state is read only once.
    """
    n = named.select(F.col("vertex").alias("_named"), F.col("component").alias("_named_label"))
    rest = [c for c in state.columns if c not in ("vertex", "component")]
    return state.join(n, F.col("component") == F.col("_named"), "left").select(
        "vertex",
        F.least(F.col("component"), F.coalesce(F.col("_named_label"), F.col("component"))).alias("component"),
        *rest,
    )


def latest(since: DataFrame) -> DataFrame:
    """``(vertex, component, settled)`` with the last of the labels that each vertex fell to."""
    return since.groupBy("vertex").agg(F.min("component").alias("component"), F.max("settled").alias("settled"))


def updated(labels: DataFrame, since: DataFrame) -> DataFrame:
    """``(vertex, component, settled)``: ``labels`` with those that fell ``since``."""
    last = latest(since).toDF("vertex", "_component", "_settled")
    new = [F.coalesce(f"_{c}", c).alias(c) for c in ("component", "settled")]
    return labels.join(last, "vertex", "left").select("vertex", *new)


def propagate_once(edges: DataFrame) -> DataFrame:
    """Labels after one plain round from the initial labels."""
    # Each label is still the vertex itself, so the neighbours' ids are what a vertex receives.
    received = both_ways(clean_edges(edges)).groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("component"))
    return received.select("vertex", F.least("vertex", "component").alias("component"))


def first_round_changes(edges: DataFrame) -> DataFrame:
    """One row: how many labels the first round moves (vertices with a smaller neighbour)."""
    return propagate_once(edges).agg(F.count_if(F.col("component") != F.col("vertex")).alias("n_changed"))


@dataclass
class LabelRun:
    """Outcome of a propagation run."""

    state: DataFrame
    rounds: int
    converged: bool
    changes: list[int] = field(default_factory=list)
    first_round: int = 1
    checkpoints: list[str] = field(default_factory=list)

    @property
    def labels(self) -> DataFrame:
        """``(vertex, component)`` as reached by the run."""
        return self.state.select("vertex", "component")

    def trace(self, spark: SparkSession) -> DataFrame:
        """``(round, n_changed)`` for each round this run executed."""
        rows = [(self.first_round + i, n) for i, n in enumerate(self.changes)]
        schema = T.StructType([
            T.StructField("round", T.IntegerType(), False),
            T.StructField("n_changed", T.LongType(), False),
        ])
        return spark.createDataFrame(rows, schema)


def _write_checkpoint(spark: SparkSession, state: DataFrame, folder: str, round_no: int, key: str) -> DataFrame:
    path = f"{folder}/iteration_{round_no}"
    state.write.mode("overwrite").parquet(path)
    record_checkpoint(spark, folder, round_no, path, key)
    return spark.read.parquet(path)


def label_components(
    spark: SparkSession,
    edges: DataFrame,
    *,
    shortcut_labels: bool = True,
    max_rounds: int | None = None,
    checkpoint_every: int = 3,
    checkpoint_dir: str | None = None,
    resume: bool = False,
    directed: bool = False,
) -> LabelRun:
    """Propagate labels over ``edges`` until they settle, or for ``max_rounds`` rounds if that is given.

    ``edges`` is any ``(src, dst)`` list; direction, repeats and rows with a
    null end do not matter, and a self-loop makes a component of one. With
    ``resume`` the run continues from the latest complete checkpoint of the same
    edges under ``checkpoint_dir`` (if there is one) instead of round 0; the
    final labels are the same. Reaching the round limit first returns the labels so far
    with a ``RoundLimitWarning``. With ``directed`` labels pass from ``src`` to
    ``dst`` only, and each vertex ends with the smallest id that leads to it.
    """
    if max_rounds is not None and max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    if checkpoint_every < 1:
        raise ValueError("checkpoint_every must be at least 1")
    folder = checkpoint_dir or run_folder(spark, "components")

    # The edge list is written once, so every round plans against a
    # plain file scan rather than the (possibly long) plan that produced it.
    edge_path = f"{folder}/edges"
    (clean_edges(edges).distinct() if directed else symmetric_edges(edges)).write.mode("overwrite").parquet(edge_path)
    stored = spark.read.parquet(edge_path)
    neighbours = Neighbours(stored.where("src != dst"))
    key = edges_key(stored)
    start = latest_checkpoint(spark, folder, key) if resume else None
    if start:
        round_no, path = start
        log.info("resuming components from %s (round %d)", path, round_no)
        labels = spark.read.parquet(path).select("vertex", "component", "settled")
    else:
        round_no = 0
        vertices = vertex_set(stored) if directed else stored.select(F.col("src").alias("vertex")).distinct()
        labels = vertices.select("vertex", F.col("vertex").alias("component"), F.lit(0).alias("settled"))
    n_vertices = n_since = 0
    if not shortcut_labels:
        labels = neighbours.dealt_out(labels)
        n_vertices = labels.count()
    senders, since = labels, None
    first_round = round_no + 1
    changes: list[int] = []
    checkpoints: list[str] = []
    converged = False

    while True:
        round_no += 1
        due = round_no % checkpoint_every == 0
        received = neighbours.messages(senders)
        if shortcut_labels:
            state = shortcut(propagate(received, labels, senders, hook=not directed), labels)
            moved = F.col("component") != F.col("prev")
            settled = F.when(moved, F.lit(round_no)).otherwise(F.col("settled")).alias("settled")
            state = state.select("vertex", "component", "prev", moved.alias("moved"), settled)
        else:
            state = lowered(received, labels, since).select("*", F.lit(True).alias("moved"), F.lit(round_no).alias("settled"))
        # One job per round computes the labels, stores them and counts the
        # moved ones; the next round plans against the stored copy only.
        seen = Observation(f"components_round_{round_no}")
        state = state.observe(seen, F.count_if(F.col("moved")).alias("n_changed"))
        if due and shortcut_labels:
            state = _write_checkpoint(spark, state, folder, round_no, key)
        else:
            path = f"{folder}/rounds/round_{round_no}"
            state.write.mode("overwrite").parquet(path)
            state = spark.read.parquet(path)
        n_changed = int(seen.get["n_changed"])
        changes.append(n_changed)
        log.info("components round %d: %d labels changed", round_no, n_changed)
        senders = state.where("moved").select("vertex", "component", "prev")
        if shortcut_labels:
            labels = state.select("vertex", "component", "settled")
        else:
            fallen = state.select("vertex", "component", "settled")
            since = fallen if since is None else since.unionByName(fallen)
            n_since += n_changed
        if due and not shortcut_labels and not checkpoint_dir and n_since * FEW < n_vertices:
            # Nobody resumes this run, so the few labels that fell are kept apart from the rest.
            path = f"{folder}/rounds/since_{round_no}"
            latest(since).write.mode("overwrite").parquet(path)
            since = spark.read.parquet(path)
        elif due:
            n_since = 0
            if not shortcut_labels:
                state, before = _write_checkpoint(spark, updated(labels, since), folder, round_no, key), labels
                labels, since = neighbours.dealt_out(state), None
                before.unpersist()
            checkpoints.append(f"{folder}/iteration_{round_no}")
        if n_changed == 0:
            converged = True
            break
        if max_rounds is not None and round_no >= max_rounds:
            message = f"round limit {max_rounds} reached before the labels settled"
            log.warning(message)
            warnings.warn(message, RoundLimitWarning, stacklevel=2)
            break

    if since is not None:
        updated(labels, since).write.mode("overwrite").parquet(f"{folder}/rounds/last")
        state = spark.read.parquet(f"{folder}/rounds/last")
    labels.unpersist()
    neighbours.dealt.unpersist()
    return LabelRun(state, round_no, converged, changes, first_round, checkpoints)


def component_depths(run: LabelRun) -> DataFrame:
    """``(component, depth, size)`` from a plain (non-shortcut) converged run.

    Under the plain rule a vertex's label last changes in the round equal to
    its hop distance from its component's smallest vertex, so the greatest
    such round over a component is its depth.
    """
    return run.state.groupBy("component").agg(
        F.max("settled").cast("int").alias("depth"), F.count(F.lit(1)).alias("size")
    )


def merge_edges(spark: SparkSession, labels: DataFrame, edges: DataFrame) -> DataFrame:
    """The rows ``(vertex, component)`` that ``labels`` needs when ``edges`` join its graph.

    New edges are lifted to the current labels of their ends (a new vertex is
    its own label). The components of that small graph of labels say which
    labels fall; the old edges are not read again.
    """
    edges = clean_edges(edges)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    lifted_ends = ends.join(labels, "vertex", "left").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")
    )
    lab = lifted_ends.select(F.col("vertex").alias("_v"), F.col("component").alias("_c"))
    label_edges = (
        edges.join(lab, F.col("src") == F.col("_v"))
        .select(F.col("_c").alias("src"), "dst")
        .join(lab, F.col("dst") == F.col("_v"))
        .select("src", F.col("_c").alias("dst"))
    )
    merged = connected_components(spark, label_edges).select(F.col("vertex").alias("old"), F.col("component").alias("new"))
    lowered = merged.where(F.col("new") < F.col("old"))
    # Every stored vertex whose label was merged away, plus every end of the new edges.
    moved = labels.join(lowered, F.col("component") == F.col("old")).select("vertex", F.col("new").alias("component"))
    touched = lifted_ends.join(merged, F.col("component") == F.col("old"), "left").select(
        "vertex", F.coalesce(F.col("new"), F.col("component")).alias("component")
    )
    return moved.unionByName(touched).groupBy("vertex").agg(F.min("component").alias("component"))
