import numpy as np

from quarry.operators.clustering import lloyd


def test_lloyd_takes_one_pass_an_iteration(spark):
    points = np.random.default_rng(1).normal(size=(400, 3))
    df = spark.createDataFrame([(p.tolist(),) for p in points], "v array<double>").repartition(7).checkpoint()
    spark.sparkContext.setJobGroup("lloyd", "k-means")
    try:
        cents, cost, iterations = lloyd(df, "v", points[:4].tolist())
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("lloyd")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert iterations < 100 and len(jobs) == iterations + 1
    distance = ((points[:, None] - np.array(cents)) ** 2).sum(2)
    assert np.isclose(cost, distance.min(1).sum())
    for c in range(4):
        assert np.allclose(cents[c], points[distance.argmin(1) == c].mean(0))


def test_silhouette_copies_rows_equally_often_in_larger_tables():
    from quarry.operators.clustering import block_count
    assert block_count(60_000, 10, 100_000) == block_count(600_000, 10, 100_000) == 12
    assert block_count(6_000_000, 10, 100_000) == 60
    assert block_count(600_000, 1_000, 100_000) == 120
