"""Bisecting k-means jobs over the LIBSVM points (``svm_lines``).

The model is Spark MLlib's divisive (bisecting) k-means: Euclidean distance,
20 iterations per split, minimum divisible cluster size 1, seed 1. Fitting is
distributed (every iteration is an aggregation over the points); only the
cluster centres, ``k`` vectors, reach the driver. Assignment uses the model's
own rule, descending the split tree, which need not pick the nearest leaf.

Costs and distances join the assignments to the ``k`` centres; that table is
broadcast because its size is bounded by ``k``.
"""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k
from quarry.runtime import FileSystem, ensure_parallelism, output_folder, output_path, read_table, work_path
from quarry.sources.libsvm import ParsedPoints, parse_libsvm

K = 2
SEED = 1
MAX_ITER = 20
MIN_DIVISIBLE = 1.0
SWEEP = range(2, 7)
#: Marks a model folder whose writing ended.
SAVED = "_saved"


# --- points and model -------------------------------------------------------------

def svm_points(spark: SparkSession, data_dir: str) -> ParsedPoints:
    """Valid LIBSVM points as dense arrays, plus the rejected lines and the dimension."""
    return parse_libsvm(ensure_parallelism(read_table(spark, data_dir, "svm_lines")))


def _with_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("vector", array_to_vector("features"))


def fit_bisecting(points: DataFrame, k: int = K, seed: int = SEED) -> BisectingKMeansModel:
    """Fit bisecting k-means to ``features``; the points are cached for the fit."""
    vec = _with_vector(points).persist()
    model = BisectingKMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITER,
        minDivisibleClusterSize=MIN_DIVISIBLE,
        distanceMeasure="euclidean",
        featuresCol="vector",
        predictionCol="cluster",
    ).fit(vec)
    vec.unpersist()
    return model


def assign(model: BisectingKMeansModel, points: DataFrame) -> DataFrame:
    """``points`` plus ``cluster int`` from the model's own tree descent."""
    out = model.transform(_with_vector(points)).drop("vector")
    return out.withColumn("cluster", F.col("cluster").cast("int"))


def centers(spark: SparkSession, model: BisectingKMeansModel) -> DataFrame:
    """Leaf centres ``cluster int, center array<double>``, numbered as the model assigns."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, center array<double>")


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance between two equal-length arrays."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def with_center(assigned: DataFrame, centre_table: DataFrame) -> DataFrame:
    return assigned.join(F.broadcast(centre_table), "cluster")


def wssse(assigned: DataFrame, centre_table: DataFrame) -> DataFrame:
    """Within-cluster sum of squared distances to the assigned centres: ``wssse``."""
    joined = with_center(assigned, centre_table)
    return joined.agg(F.coalesce(F.sum(squared_distance("features", "center")), F.lit(0.0)).alias("wssse"))


def _fitted(spark: SparkSession, data_dir: str, k: int = K):
    pts = svm_points(spark, data_dir)
    model = fit_bisecting(pts.rows, k)
    return pts, model


# --- jobs -------------------------------------------------------------------------

def libsvm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points ``line_id, label, features``; malformed lines written aside."""
    pts = svm_points(spark, data_dir)
    pts.rejected.write.parquet(output_path(spark, "libsvm-rejected"))
    return pts.rows


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point with its k = 2 cluster: ``line_id, label, cluster``."""
    pts, model = _fitted(spark, data_dir)
    return assign(model, pts.rows).select("line_id", "label", "cluster")


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf centres, one row per cluster and 0-based dimension: ``cluster, dim, value``."""
    _pts, model = _fitted(spark, data_dir)
    table = centers(spark, model)
    return table.select("cluster", F.posexplode("center").alias("dim", "value")).select(
        "cluster", F.col("dim").cast("int"), "value"
    )


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared errors of the k = 2 fit: ``wssse``."""
    pts, model = _fitted(spark, data_dir)
    return wssse(assign(model, pts.rows), centers(spark, model))


def mean_silhouette(assigned: DataFrame) -> float | None:
    """Mean silhouette of clustered points by squared Euclidean distance.

    A point's mean distance to a cluster follows from the cluster's sums and
    squared norms, so no two points are compared. Null unless there are two clusters.
    """
    if assigned.select("cluster").distinct().limit(2).count() < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol="vector", predictionCol="cluster", metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    # Distances don't change with the origin; near the points they lose no digits to large norms.
    origin = F.array(*map(F.lit, assigned.first().features))
    near = assigned.withColumn("features", F.zip_with("features", origin, lambda x, o: x - o))
    return evaluator.evaluate(_with_vector(near))


def clustering_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well separated the clusters of the k = 2 fit are, in one row: ``silhouette``."""
    pts, model = _fitted(spark, data_dir)
    return spark.createDataFrame([(mean_silhouette(assign(model, pts.rows)),)], "silhouette double")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per cluster: ``cluster, points``."""
    return cluster_assignments(spark, data_dir).groupBy("cluster").agg(F.count("*").alias("points"))


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of clusters and labels: ``cluster, label, points``."""
    assigned = cluster_assignments(spark, data_dir)
    return assigned.groupBy("cluster", "label").agg(F.count("*").alias("points"))


def farthest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty points farthest from their centre: ``line_id, cluster, distance``."""
    pts, model = _fitted(spark, data_dir)
    joined = with_center(assign(model, pts.rows), centers(spark, model))
    dist = joined.select("line_id", "cluster", F.sqrt(squared_distance("features", "center")).alias("distance"))
    return top_k(dist, 20, [F.col("distance").desc(), F.col("line_id").asc()])


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: lines with a non-zero value, mean and sample standard deviation."""
    pts = svm_points(spark, data_dir).rows
    cells = pts.select(F.posexplode("features").alias("dim", "value"))
    return cells.groupBy(F.col("dim").cast("int").alias("dim")).agg(
        F.count_if(F.col("value") != 0).alias("present"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def bisecting_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of the fit for k = 2..6, for choosing k: ``k, clusters, wssse``."""
    pts = svm_points(spark, data_dir)
    points = pts.rows.persist()
    parts = []
    for k in SWEEP:
        model = fit_bisecting(points, k)
        cost = wssse(assign(model, points), centers(spark, model))
        parts.append(cost.select(F.lit(k).alias("k"), F.lit(len(model.clusterCenters())).alias("clusters"), "wssse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_cluster_model_job(spark: SparkSession, points: DataFrame, model_path: str, k: int = K) -> DataFrame:
    """Fit the model, save it to ``model_path`` and describe its leaves.

    Fails if ``model_path`` exists. Returns ``cluster, size, center`` where ``size`` counts the points the
    model assigns to the leaf.
    """
    model = fit_bisecting(points, k)
    model.save(model_path)
    sizes = assign(model, points).groupBy("cluster").agg(F.count("*").alias("size"))
    return centers(spark, model).join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "center"
    )


def _models_of(spark: SparkSession, data_dir: str) -> str:
    """Name of the output that holds the models fitted on the present files of ``svm_lines``."""
    files = read_table(spark, data_dir, "svm_lines").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    version = files.distinct().agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
    return f"bisecting-models/{version or 'empty'}"


def fit_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the k = 2 model and save it in the output folder; one row per leaf: ``cluster, size, center``.

    :func:`saved_cluster_model` finds it again.
    """
    path = output_path(spark, _models_of(spark, data_dir))
    leaves = fit_cluster_model_job(spark, svm_points(spark, data_dir).rows, path)
    FileSystem(spark, path).write_text_atomically(f"{path}/{SAVED}", "")
    return leaves


def saved_cluster_model(spark: SparkSession, data_dir: str) -> str | None:
    """Path of the newest model that :func:`fit_cluster_model` saved for this table, if there is one."""
    folder = f"{output_folder(spark)}/{_models_of(spark, data_dir)}"
    fs = FileSystem(spark, folder)
    complete = [name for name in fs.list_names(folder) if fs.exists(f"{folder}/{name}/{SAVED}")]
    return f"{folder}/{max(complete)}" if complete else None


def score_with_saved_model(model_path: str, points: ParsedPoints) -> DataFrame:
    """Assign clusters with a saved model, without refitting: ``line_id, cluster``.

    Fails when the points' dimension differs from the model's.
    """
    model = BisectingKMeansModel.load(model_path)
    model_dim = len(model.clusterCenters()[0])
    if model_dim != points.dimension:
        raise ValueError(
            f"points have dimension {points.dimension} but the saved model expects {model_dim}"
        )
    return assign(model, points.rows).select("line_id", "cluster")


def score_points_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid point with the saved model; only if there is none yet, one is fitted first."""
    if not saved_cluster_model(spark, data_dir):
        fit_cluster_model(spark, data_dir)
    return score_with_saved_model(saved_cluster_model(spark, data_dir), svm_points(spark, data_dir))


def cluster_tree(spark: SparkSession, model_path: str) -> DataFrame:
    """Every node of a saved bisecting model's split tree.

    Spark's model writer stores the tree as a table of nodes: leaves carry
    their cluster number as index, internal nodes negative indices. Returns
    ``node, parent, is_leaf, cluster, size, cost, height, children, center``.
    """
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/data/data").select(
        F.col("index").alias("node"),
        "size",
        "cost",
        "height",
        "children",
        vector_to_array("center").alias("center"),
    )
    links = nodes.select(F.explode("children").alias("node"), F.col("node").alias("parent"))
    leaf = F.size("children") == 0
    return nodes.join(links, "node", "left").select(
        "node",
        "parent",
        leaf.alias("is_leaf"),
        F.when(leaf, F.col("node")).alias("cluster"),
        "size",
        "cost",
        "height",
        "children",
        "center",
    )


def bisecting_cluster_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split hierarchy of the k = 2 fit: internal nodes, leaves, children and sizes."""
    path = work_path(spark, "bisecting-model")
    fit_cluster_model_job(spark, svm_points(spark, data_dir).rows, path)
    return cluster_tree(spark, path)


# --- DuckDB reference SQL -----------------------------------------------------------

# DuckDB: valid LIBSVM points as dense arrays (``pts``) and the dimension (``dim``).
LIBSVM_CTE = r"""
st AS (SELECT line_id, regexp_extract_all(line, '[^ \t\r]+') AS t FROM svm_lines),
sc AS (SELECT line_id, t,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[1] AS DOUBLE) END AS label,
         list_transform(t[2:], lambda x: CASE WHEN regexp_full_match(x, '[0-9]+:[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(split_part(x, ':', 1) AS BIGINT) END) AS idx,
         list_transform(t[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS val
       FROM st WHERE len(t) > 0 AND NOT starts_with(t[1], '#')),
sv AS (SELECT * FROM sc WHERE label IS NOT NULL AND isfinite(label)
         AND len(list_filter(idx, lambda i: i IS NULL OR i < 1)) = 0
         AND len(list_filter(val, lambda v: v IS NULL OR NOT isfinite(v))) = 0
         AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)),
dim AS (SELECT max(list_max(idx)) AS d FROM sv),
pts AS (SELECT line_id, label,
          list_transform(range(1, (SELECT d FROM dim) + 1),
                         lambda i: coalesce(val[list_position(idx, i)], 0e0)) AS features FROM sv)
"""

LIBSVM_PARSE_SQL = "WITH " + LIBSVM_CTE.strip() + "\nSELECT line_id, label, features FROM pts"

FEATURE_STATS_SQL = "WITH " + LIBSVM_CTE.strip() + """,
cells AS (SELECT CAST(unnest(range(len(features))) AS INTEGER) AS dim, unnest(features) AS value FROM pts)
SELECT dim, CAST(count(*) FILTER (WHERE value <> 0) AS BIGINT) AS present, avg(value) AS mean,
       stddev_samp(value) AS stddev
FROM cells GROUP BY dim"""
