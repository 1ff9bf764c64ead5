"""Classification metrics and confusion grids on the worked example."""

import pytest

from strata.operators.metrics import class_scores, full_grid, message_accuracy, message_confusion, quality

Y_TEST = [0, 0, 0, 1, 1, 2]
Y_PRED = [0, 0, 1, 1, 0, 1]


@pytest.fixture
def example(spark):
    return spark.createDataFrame([("k", Y_TEST, Y_PRED)], "key string, y_test array<int>, y_pred array<int>")


def test_quality_example(example):
    q = quality(message_confusion(example, []), []).first()
    assert q["n_records"] == 6
    assert q["accuracy"] == pytest.approx(0.5) and q["f1_micro"] == pytest.approx(0.5)
    assert q["f1_weighted"] == pytest.approx(7 / 15)


def test_per_message_accuracy(example):
    assert example.select(message_accuracy()).first()[0] == pytest.approx(0.5)


def test_class_scores_zero_denominators(example):
    scores = {r["code"]: r for r in class_scores(message_confusion(example, []), []).collect()}
    assert scores[2]["support"] == 1 and scores[2]["predicted"] == 0
    assert scores[2]["precision"] == 0.0 and scores[2]["f1"] == 0.0


def test_confusion_grid_example(example):
    grid = full_grid(message_confusion(example, []), [], (0, 1, 2))
    cells = {(r["true_code"], r["pred_code"]): r["n"] for r in grid.collect()}
    assert [cells[(0, p)] for p in range(3)] == [2, 1, 0]
    assert [cells[(1, p)] for p in range(3)] == [1, 1, 0]
    assert [cells[(2, p)] for p in range(3)] == [0, 1, 0]
    assert sum(cells.values()) == 6


def test_class_scores_cover_classes_seen_on_one_side_only(spark):
    # class 2 is only ever true, class 3 only ever predicted
    cells = spark.createDataFrame(
        [("a", 0, 0, 4), ("a", 2, 0, 1), ("a", 1, 3, 2), ("b", 1, 1, 5)], "k string, true_code int, pred_code int, n long"
    )
    got = {(r["k"], r["code"]): (r["support"], r["predicted"], r["tp"], r["f1"]) for r in class_scores(cells, ["k"]).collect()}
    assert got == {
        ("a", 0): (4, 5, 4, pytest.approx(8 / 9)),
        ("a", 1): (2, 0, 0, 0.0),
        ("a", 2): (1, 0, 0, 0.0),
        ("a", 3): (0, 2, 0, 0.0),
        ("b", 1): (5, 5, 5, 1.0),
    }
