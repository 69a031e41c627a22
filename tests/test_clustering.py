"""Bisecting k-means on two built blobs: recovery, cost, saved models and the tree."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import clustering as C
from quarry.sources.libsvm import parse_libsvm


def blob_lines(n=200, seed=7):
    # Two labelled point clouds in LIBSVM text, made up for the test.
    rnd = random.Random(seed)
    lines = []
    for i in range(n):
        label, centre = (1, (1.0, 2.0)) if i < n // 2 else (2, (2.0, 1.0))
        x, y = (c + rnd.gauss(0, 0.1) for c in centre)
        lines.append(f"{label} 1:{x:.4f} 2:{y:.4f}")
    return lines


def points(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    return parse_libsvm(df)


def test_libsvm_reader_rules(spark):
    pts = points(
        spark,
        ["1 1:0.5 3:2", "2.0\t2:1e-1 ", "", "# comment", "1 0:1", "1 2:1 1:1", "1 1:abc", "x 1:1", "1 1:1 1:2", "2"],
    )
    assert pts.dimension == 3
    rows = {r.line_id: (r.label, list(r.features)) for r in pts.rows.collect()}
    assert rows == {0: (1.0, [0.5, 0.0, 2.0]), 1: (2.0, [0.0, 0.1, 0.0]), 9: (2.0, [0.0, 0.0, 0.0])}
    assert sorted(r.line_id for r in pts.rejected.collect()) == [4, 5, 6, 7, 8]


def test_two_blobs_are_recovered(spark):
    pts = points(spark, blob_lines())
    model = C.fit_bisecting(pts.rows)
    assigned = C.assign(model, pts.rows)
    agreement = assigned.groupBy("label", "cluster").count().collect()
    per_label = {}
    for r in agreement:
        per_label.setdefault(r.label, []).append(r["count"])
    assert all(max(v) == sum(v) for v in per_label.values())
    assert assigned.select("cluster").distinct().count() == 2


def test_cost_equals_a_brute_force_sum(spark):
    pts = points(spark, blob_lines())
    model = C.fit_bisecting(pts.rows)
    assigned = C.assign(model, pts.rows).collect()
    centres = [list(c) for c in model.clusterCenters()]
    brute = sum(sum((a - b) ** 2 for a, b in zip(r.features, centres[r.cluster])) for r in assigned)
    got = C.wssse(C.assign(model, pts.rows), C.centers(spark, model)).first().wssse
    assert got == pytest.approx(brute, rel=1e-12)


def test_saved_model_scores_like_the_fitted_one(spark, tmp_out):
    pts = points(spark, blob_lines())
    path = f"{tmp_out}/model"
    leaves = C.fit_cluster_model_job(spark, pts.rows, path).collect()
    assert sum(r.size for r in leaves) == 200
    scored = {r.line_id: r.cluster for r in C.score_with_saved_model(path, pts).collect()}
    again = {r.line_id: r.cluster for r in C.score_with_saved_model(path, pts).collect()}
    assert scored == again and len(scored) == 200
    tree = C.cluster_tree(spark, path).collect()
    root = [r for r in tree if r.parent is None]
    assert len(root) == 1 and root[0].size == 200 and not root[0].is_leaf
    assert sorted(r.cluster for r in tree if r.is_leaf) == [0, 1]


def test_scoring_loads_the_model_that_the_fit_saved(spark, tmp_out, monkeypatch):
    lines = spark.createDataFrame(list(enumerate(blob_lines())), "line_id bigint, line string")
    lines.write.parquet(f"{tmp_out}/svm_lines.parquet")
    assert C.saved_cluster_model(spark, tmp_out) is None
    sizes = {r.cluster: r.size for r in C.fit_cluster_model(spark, tmp_out).collect()}

    def no_fit(*_args, **_named):
        raise AssertionError("scoring must not fit")

    monkeypatch.setattr(C, "fit_bisecting", no_fit)
    scored = C.score_points_with_saved_model(spark, tmp_out).groupBy("cluster").count().collect()
    assert {r["cluster"]: r["count"] for r in scored} == sizes


def test_a_saved_model_is_never_overwritten(spark, tmp_out):
    pts = points(spark, blob_lines())
    C.fit_cluster_model_job(spark, pts.rows, f"{tmp_out}/model")
    with pytest.raises(Exception, match="exist"):
        C.fit_cluster_model_job(spark, pts.rows, f"{tmp_out}/model")


def test_scoring_rejects_points_of_another_dimension(spark, tmp_out):
    pts = points(spark, blob_lines())
    path = f"{tmp_out}/model"
    C.fit_cluster_model_job(spark, pts.rows, path)
    wider = points(spark, [line + " 3:1.0" for line in blob_lines()])
    with pytest.raises(ValueError, match="dimension 3"):
        C.score_with_saved_model(path, wider)


def test_feature_means_match_python(spark):
    lines = blob_lines(20)
    pts = points(spark, lines)
    cells = pts.rows.select(F.posexplode("features").alias("dim", "v"))
    means = {r.dim: r.m for r in cells.groupBy("dim").agg(F.avg("v").alias("m")).collect()}
    xs = [float(line.split()[1].split(":")[1]) for line in lines]
    assert means[0] == pytest.approx(sum(xs) / len(xs))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_clusters_agree_with_the_labels(spark, request, folder):
    """The labels mark two compact clouds, so clusters, sizes, centres and cost follow from them."""
    data = request.getfixturevalue(folder)
    rows = C.cluster_assignments(spark, data).collect()
    pts = {r.line_id: (r.label, r.features) for r in C.libsvm_parse(spark, data).collect()}
    agree = sum((r.label == 1) == (r.cluster == rows[0].cluster) for r in rows) / len(rows)
    assert max(agree, 1 - agree) >= 0.99
    by_label = {}
    for label, features in pts.values():
        by_label.setdefault(label, []).append(features)
    means = {label: [sum(d) / len(d) for d in zip(*own)] for label, own in by_label.items()}
    cost = sum((x - m) ** 2 for label, own in by_label.items() for f in own for x, m in zip(f, means[label]))
    assert C.clustering_cost(spark, data).first().wssse == pytest.approx(cost, rel=0.02)
    centres = {}
    for r in C.cluster_centers(spark, data).collect():
        centres.setdefault(r.cluster, {})[r.dim] = r.value
    for mean in means.values():
        assert any(all(abs(c[d] - m) <= 0.05 for d, m in enumerate(mean)) for c in centres.values())


def test_silhouette_equals_the_all_pairs_value(spark):
    rng = random.Random(1)
    points = [(i, 1.0, int(i > 17), [1e6 + 3.0 * (i > 17) + rng.random(), rng.random()]) for i in range(30)]
    points.append((99, 1.0, 2, [1e6 + 5.0, 5.0]))
    distance = lambda p, q: sum((a - b) ** 2 for a, b in zip(p[3], q[3], strict=True))

    def silhouette(rows):
        total = 0.0
        for p in rows:
            means = {c: [distance(p, q) for q in rows if q is not p and q[2] == c] for c in {q[2] for q in rows}}
            own = means.pop(p[2])
            if own:
                a, b = sum(own) / len(own), min(sum(d) / len(d) for d in means.values())
                total += (b - a) / max(a, b)
        return total / len(rows)

    for rows in (points[:-1], points):
        frame = spark.createDataFrame(rows, "line_id long, label double, cluster int, features array<double>")
        assert C.mean_silhouette(frame) == pytest.approx(silhouette(rows), abs=1e-6)
    assert C.mean_silhouette(frame.where("cluster = 0")) is None
