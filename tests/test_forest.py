import numpy as np
from pyspark.sql import functions as F

from tickerpulse.operators.forest import _count_cells, fit_forest, reach
from tickerpulse.operators.models import Classifier, fit_classifier


def _rows(spark, n=600):
    """Made-up rows: the class depends on two features, a third one is constant."""
    draw = np.random.default_rng(6)
    rows = [(float(a), float(b), 1.0, 0 if a < 0.3 else 1 if b > 0.5 else 2) for a, b in draw.random((n, 2))]
    return spark.createDataFrame(rows, "a double, b double, c double, y int")


def test_single_split_by_hand(spark):
    rows = spark.createDataFrame([(float(x), int(x > 20)) for x in range(1, 41)], "x double, y int")
    model = fit_forest(rows, "y", ["x"], 2, trees=5)
    for tree in model.trees:
        # one feature and two classes that a threshold parts: a root and two pure leaves
        assert len(tree.left) == 3 and sorted(map(tuple, tree.shares.tolist())) == [(0.0, 1.0), (1.0, 0.0)]
    found = [row[0] for row in rows.orderBy("x").select(model.probabilities(F.array("x"))).collect()]
    assert found[0] == [1.0, 0.0] and found[-1] == [0.0, 1.0]


def test_large_nodes_are_split_across_tasks(spark):
    """Whether a node is grown in one task or by sums over all of them, the trees part the classes."""
    rows = _rows(spark)
    values = F.array("a", "b", "c")
    for size in (10_000, 100):
        model = fit_forest(rows, "y", ["a", "b", "c"], 3, trees=20, group_rows=size)
        right = [np.argmax(row[0]) == row[1] for row in rows.select(model.probabilities(values), "y").collect()]
        assert np.mean(right) > 0.97
        for tree in model.trees:
            inner = tree.left[tree.left > 0]
            # every node but the root is the child of exactly one other, and none is left open
            assert sorted([*inner, *(inner + 1)]) == list(range(1, len(tree.left))) and (tree.left != 0).all()
            assert len(tree.shares) == np.count_nonzero(tree.left < 0)


def test_depth_is_kept(spark):
    rows, bins = _rows(spark), np.arange(32, dtype=np.uint8)[None].repeat(3, axis=0)
    for size in (10_000, 100):
        model = fit_forest(rows, "y", ["a", "b", "c"], 3, trees=4, depth=1, group_rows=size)
        assert all(len(tree.left) <= 3 and (reach(tree, bins) < 3).all() for tree in model.trees)


def test_forest_survives_saving(spark, tmp_path):
    rows = _rows(spark).withColumn("label", F.concat(F.lit("class "), "y"))
    model = fit_classifier("forest", rows, "label", ("a", "b", "c"))
    answers = model.predict(rows).collect()
    model.save(f"{tmp_path}/model")
    assert Classifier.load(spark, f"{tmp_path}/model").predict(rows).collect() == answers
    assert model.predict(rows.where("false")).count() == 0


def test_rows_drawn_very_often_are_counted_in_full():
    """Merged rows can be drawn more often than a byte holds."""
    key, label = np.array([900, 5, 900, 5]), np.array([0, 1, 0, 0])
    found, counts = _count_cells(key, label, np.array([300, 2, 70_000, 1]), 1000, 2)
    assert found.tolist() == [5, 900] and counts.tolist() == [[1, 2], [70_300, 0]]
