"""Grid search over support vector classifiers."""

from quarry.plans.svm_grid import grid_search


def test_grid_search_brings_one_array_per_step_to_the_driver(spark, monkeypatch):
    rows = [(i, [float(i % 2 * 4 - 2), i % 7 / 7], i % 2) for i in range(80)]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, label int")
    received, collect = [], type(df).collect

    def counted(frame):
        got = collect(frame)
        if "g" in frame.columns:
            received.append(sum(len(row["g"]) for row in got))
        return got

    monkeypatch.setattr(type(df), "collect", counted)
    found = grid_search(df, cs=(1.0,), gammas=(0.5,), folds=4, iterations=5, n_features=8).collect()
    assert [(r["kernel"], r["is_best"]) for r in found] == [("linear", True), ("rbf", False)]
    assert found[0]["mean_accuracy"] == 1.0
    # Weights of both kernels with their constants: one setting, four folds, two classes, eight bytes each.
    assert received[:5] == [4 * 2 * 8 * (3 + 9)] * 5
