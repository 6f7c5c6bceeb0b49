import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.operators import boosting
from tickerpulse.operators.boosting import fit_boosted_trees
from tickerpulse.operators.models import Classifier, fit_classifier


def _rows(spark, n=600):
    """Made-up rows: the class depends on two features, a third one is constant."""
    draw = np.random.default_rng(6)
    rows = [(float(a), float(b), 1.0, "low" if a < 0.3 else "high" if b > 0.5 else "mid") for a, b in draw.random((n, 2))]
    return spark.createDataFrame(rows, "a double, b double, c double, label string")


def test_first_tree_by_hand(spark):
    rows = spark.createDataFrame([(float(x), int(x > 2)) for x in (1, 2, 3, 4, 5)], "x double, y int")
    model = fit_boosted_trees(rows, "y", ["x"], 2, rounds=1, rate=0.5, depth=1)
    # starting shares are 3/7 and 4/7; each class's own leaf gets rate * gradient / (slope + 1)
    slope = 3 / 7 * 4 / 7
    left, right = 0.5 * 2 * (4 / 7) / (2 * slope + 1), -0.5 * 3 * (3 / 7) / (3 * slope + 1)
    assert model.edges[0][model.rounds[0].split[0, 0]] == 2.0
    assert model.rounds[0].value == pytest.approx(np.array([[left, right], [-left, -right]]), abs=1e-5)
    shares = [row[0] for row in rows.select(model.probabilities(F.array("x"))).collect()]
    expected = 1 / (1 + np.exp(np.log(4 / 3) - 2 * np.array([left, right])))
    assert [share[0] for share in shares] == pytest.approx([expected[0]] * 2 + [expected[1]] * 3, abs=1e-5)


def test_model_does_not_depend_on_partitions_and_survives_saving(spark, tmp_path):
    rows, fields = _rows(spark), ("a", "b", "c")
    one, many = (fit_classifier("boosted", rows.repartition(parts), "label", fields, boost_rounds=12) for parts in (1, 7))
    assert one.models[0].as_dict() == many.models[0].as_dict()
    answers = one.predict(rows).collect()
    assert np.mean([row.prediction == row.label for row in answers]) > 0.98
    one.save(f"{tmp_path}/model")
    again = Classifier.load(spark, f"{tmp_path}/model")
    assert again.predict(rows).collect() == answers and again.labels == ["high", "low", "mid"]
    assert one.predict(rows.where("false")).count() == 0


def test_one_task_and_many_grow_the_same_trees(spark):
    rows = _rows(spark, 300).withColumn("y", F.length("label") % 4)  # 0 for high, 3 for low and mid
    rows = rows.withColumn("y", F.when(F.col("y") == 3, 1).otherwise(0))
    alone, spread = (fit_boosted_trees(rows, "y", ["a", "b"], 2, rounds=12, partition_rows=size) for size in (1000, 60))
    assert alone.as_dict() == spread.as_dict() and len(alone.rounds) == 12


def test_only_the_smaller_child_is_added_up(spark):
    """A sibling's sums follow from the parent's, and features of few values are counted together."""
    draw = np.random.default_rng(3)
    bins = np.stack([draw.integers(0, size, 5000) for size in (2, 3, 100, 2)]).astype(np.uint8)
    rows = boosting.Rows(bins, draw.integers(0, 2, 5000).astype(np.uint8), draw.normal(size=(2, 5000)))
    growing = boosting._new_round(2, 2)
    root = boosting._gradients(rows, [], growing, 0, None)
    fewer = boosting._grow(growing, root, 0, 0.1)
    counted = boosting._gradients(rows, [], growing, 1, fewer)
    found = boosting._with_siblings(counted, root, fewer)
    assert counted.shape[2] == 1 and found.shape[2] == 2 and len(boosting._counted_together(bins)) == 2
    shares = boosting.as_shares(rows.scores)
    for at in range(2):
        units = np.rint(((rows.label == at) - shares[at]) * boosting.UNIT)
        right = bins[growing.feature[at, 0]] > growing.split[at, 0]
        for node, side in enumerate((~right, right)):
            for feature in range(4):
                assert (found[at, 0, node, feature] == np.bincount(bins[feature][side], units[side], minlength=128)).all()


def test_equal_rows_are_merged_without_changing_the_sums():
    draw = np.random.default_rng(4)
    bins = draw.integers(0, 3, (9, 4000)).astype(np.uint8)
    bins[2:] = bins[:1]
    label, start = draw.integers(0, 3, 4000).astype(np.uint8), np.array([[0.1], [0.5], [-0.2]])
    merged, place = boosting.merge_equal(bins)
    assert merged.shape == (9, 9) and (merged[:, place] == bins).all()
    counts = np.bincount(label * np.int64(9) + place, minlength=27).reshape(3, 9)
    growing, fewer = boosting._new_round(3, 2), None
    for level in range(2):
        single, together = (boosting._gradients(boosting.Rows(own, classes, start.repeat(own.shape[1], axis=1)), [], growing, level, fewer)
                            for own, classes in ((bins, label), (merged, counts)))
        assert (single == together).all() and single.any()
        fewer = boosting._grow(growing, single, level, 0.1)
