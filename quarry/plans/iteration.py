"""Driver loops for PageRank: fixed steps, durable history, resume and convergence.

Every step's vector is materialised before the next step reads it, either as a
reliable checkpoint or as a written table in a shared folder. That keeps the
plan small at step 30 as at step 1, and a lost executor costs at most a few
steps of recomputation.

The collapsed edge table is hash-partitioned by source and cached once (hub
sources split over several partitions). The cache keeps that partitioning, so
the join of every step finds the edges already in place and shuffles only the
rank vector and the per-target partial sums, never the edges. If an executor
and its cached blocks are lost, Spark rebuilds those blocks from the input.

Rank vectors are cut from their lineage every ``checkpoint_interval`` steps
(and after the last step): a short chain of steps is cheaper to run as one job
than step by step, while a long chain makes planning slower with every step.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import DAMPING, damped, l1_change
from quarry.runtime import FileSystem, cut_lineage

CHECKPOINT_INTERVAL = 3


class SourcePartitionedEdges:
    """Collapsed edges ``src, dst, w`` cached by source, with hub sources split.

    The edges are hash-partitioned by source and cached; the cache keeps that
    partitioning, so a step's join finds them in place and shuffles only the
    rank vector. A hub source, holding more than one partition's share of all
    edges, would make one partition hold all of its edges; when the graph has
    hubs the edges are partitioned by ``(src, salt)`` instead, a hub's edges
    spread over several salts by a hash of the target and its rank row repeated
    once per salt. At most one source per partition can exceed that share, so
    the hub list is bounded by the partition count and is broadcast.
    """

    def __init__(self, weights: DataFrame, partitions: int | None = None):
        spark = weights.sparkSession
        parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        weights = weights.select("src", "dst", "w").persist(StorageLevel.MEMORY_AND_DISK)
        per_source = weights.groupBy("src").agg(F.count("*").alias("edges"))
        total = per_source.agg(F.sum("edges")).first()[0] or 0
        share = max(1, -(-total // parts))
        self.hubs = (
            per_source.filter(F.col("edges") > share)
            .select("src", F.ceil(F.col("edges") / share).cast("int").alias("salts"))
            .persist()
        )
        self.hub_count = self.hubs.count()
        if self.hub_count:
            salt = F.when(F.col("salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("salts")))
            salted = weights.join(F.broadcast(self.hubs), "src", "left").select(
                "src", salt.cast("int").alias("salt"), "dst", "w"
            )
            self.edges = salted.repartition(parts, "src", "salt")
        else:
            self.edges = weights.select("src", "dst", "w").repartition(parts, "src")
        self.edges = self.edges.persist(StorageLevel.MEMORY_AND_DISK)
        self.edges.count()
        weights.unpersist()

    def uniform_start(self) -> tuple[DataFrame, int]:
        """Every distinct edge target at ``1 / N``, N being the number of targets."""
        targets = self.edges.select(F.col("dst").alias("node_id")).distinct()
        n = targets.count()
        return targets.select("node_id", F.lit(1.0 / n if n else 0.0).alias("rank")), n

    def step(self, ranks: DataFrame, n, damping: float = DAMPING) -> DataFrame:
        """One damped step; see :func:`quarry.operators.graph.rank_step`."""
        r = ranks.select(F.col("node_id").alias("src"), "rank")
        keys = ["src"]
        if self.hub_count:
            r = r.join(F.broadcast(self.hubs), "src", "left").select(
                "src",
                "rank",
                F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)).alias("salt"),
            )
            keys = ["src", "salt"]
        mass = (
            self.edges.join(r, keys)
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.sum(F.col("w") * F.col("rank")).alias("mass"))
        )
        return mass.select("node_id", damped(F.col("mass"), n, damping).alias("rank"))

    def unpersist(self) -> None:
        self.edges.unpersist()
        self.hubs.unpersist()


def prepare_weights(weights: DataFrame, partitions: int | None = None) -> SourcePartitionedEdges:
    """Cache collapsed edges for repeated ranking steps.

    Call ``unpersist()`` on the result once the ranks computed from it have
    been materialised.
    """
    return SourcePartitionedEdges(weights, partitions)


def pagerank(
    weights: SourcePartitionedEdges,
    start: DataFrame,
    n: int | None,
    iterations: int = 30,
    damping: float = DAMPING,
    store: RankSnapshots | None = None,
    first_step: int = 1,
    checkpoint_interval: int = CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Run ``iterations`` damped steps from ``start`` (``node_id, rank``).

    ``n`` fixes the teleport denominator; ``None`` recounts it from the current
    vector before every step, which needs that vector materialised, so every
    step is then cut. With a ``store`` each step's vector is written there under
    its step number (``first_step`` onwards) and read back; otherwise vectors
    are checkpointed every ``checkpoint_interval`` steps and after the last.
    """
    ranks = start
    last = first_step + iterations - 1
    for step_no in range(first_step, last + 1):
        size = n if n is not None else ranks.count()
        ranks = weights.step(ranks, size, damping)
        if store is not None:
            ranks = store.write(step_no, ranks)
        elif n is None or step_no == last or (step_no - first_step + 1) % checkpoint_interval == 0:
            ranks = cut_lineage(ranks)
    return ranks


class RankSnapshots:
    """Rank vectors of successive steps, one Parquet folder per step.

    ``<root>/<column>=<k>/`` holds the vector after step ``k``; Spark writes a
    ``_SUCCESS`` marker when the folder is complete, so a folder without one
    (a step interrupted mid-write) is never read. Readers that load ``root``
    get every step with ``<column>`` as a partition column.
    """

    def __init__(self, spark: SparkSession, root: str, column: str = "step", offset: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = column
        self.offset = offset
        self.fs = FileSystem(spark, self.root)

    def folder(self, step_no: int) -> str:
        return f"{self.root}/{self.column}={step_no + self.offset}"

    def write(self, step_no: int, ranks: DataFrame) -> DataFrame:
        """Write a step; an earlier run's folder in its place is kept under a name that Spark doesn't read."""
        folder = self.folder(step_no)
        if self.fs.exists(folder):
            self.fs.rename(folder, f"{self.root}/_earlier-{self.column}-{step_no + self.offset}-{uuid.uuid4().hex[:8]}")
        ranks.select("node_id", "rank").write.parquet(folder)
        return self.read(step_no)

    def read(self, step_no: int) -> DataFrame:
        return self.spark.read.schema("node_id bigint, rank double").parquet(self.folder(step_no))

    def complete(self, step_no: int) -> bool:
        return self.fs.exists(f"{self.folder(step_no)}/_SUCCESS")

    def latest_complete(self, last: int) -> int:
        """Highest step ``k <= last`` whose folder is complete; 0 if none."""
        done = 0
        for step_no in range(1, last + 1):
            if not self.complete(step_no):
                break
            done = step_no
        return done

    def steps(self, last: int) -> DataFrame:
        """Steps 1 to ``last``; older runs may have left more in the same folder."""
        schema = f"node_id bigint, rank double, {self.column} int"
        if last < 1:
            return self.spark.createDataFrame([], schema)
        folders = [self.folder(step_no) for step_no in range(1, last + 1)]
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)


def pagerank_from(
    weights: SourcePartitionedEdges,
    ranks: DataFrame,
    iterations: int,
    damping: float = DAMPING,
    on_step=None,
) -> DataFrame:
    """Run ``iterations`` steps from a supplied vector, recounting N every step.

    The vector is used as given (not normalised) and N is the number of ranked
    nodes before each step, so a run can start or resume from any stored
    vector. ``on_step(i, vector)`` may persist each step (``i`` from 0) and
    return the vector to continue from; by default each step is checkpointed.
    """
    for i in range(iterations):
        nxt = weights.step(ranks, ranks.count(), damping)
        ranks = on_step(i, nxt) if on_step is not None else cut_lineage(nxt)
    return ranks


def resumable_pagerank(
    weights: SourcePartitionedEdges,
    start: DataFrame,
    n: int,
    store: RankSnapshots,
    iterations: int = 30,
    damping: float = DAMPING,
    stop_after: int | None = None,
) -> DataFrame:
    """PageRank that resumes from the latest complete step found in ``store``.

    Running it again after a stop continues from the last complete step (a
    half-written step is redone); running it after completion reads the final
    vector and changes nothing. ``stop_after`` ends the run early after that
    many steps in total, which is how a stop is exercised.
    """
    done = store.latest_complete(iterations)
    ranks = store.read(done) if done else start
    target = iterations if stop_after is None else min(iterations, stop_after)
    if target > done:
        ranks = pagerank(weights, ranks, n, target - done, damping, store=store, first_step=done + 1)
    return ranks


def pagerank_to_convergence(
    weights: SourcePartitionedEdges,
    start: DataFrame,
    n: int,
    tolerance: float = 1e-10,
    max_steps: int = 500,
    damping: float = DAMPING,
    check_every: int = 5,
) -> tuple[DataFrame, int]:
    """Step until the L1 change of a step falls below ``tolerance``.

    The change is measured on every ``check_every``-th step (one join of two
    consecutive vectors), so the run may take up to ``check_every - 1`` steps
    more than strictly needed; the extra steps only move the ranks closer to
    the limit. Returns the final vector and the number of steps taken.
    """
    ranks = start
    steps = 0
    while steps < max_steps:
        lazy = min(check_every - 1, max_steps - steps - 1)
        if lazy > 0:
            ranks = pagerank(weights, ranks, n, lazy, damping, checkpoint_interval=lazy)
            steps += lazy
        nxt = cut_lineage(weights.step(ranks, n, damping))
        steps += 1
        change = l1_change(ranks, nxt).first()["l1_change"] or 0.0
        ranks = nxt
        if change < tolerance:
            break
    return ranks.select("node_id", "rank", F.lit(steps).alias("steps")), steps
