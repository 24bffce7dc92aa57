import numpy as np

from quarry.plans.trips import taxi_tip_model, taxi_training_rows


def test_tips_are_one_linear_function_of_the_trip(spark, sf001):
    got = taxi_tip_model(spark, sf001).toPandas()
    rows = taxi_training_rows(spark, sf001).toPandas()
    assert sorted(got["trip_id"]) == sorted(rows["trip_id"])
    trips = got.drop_duplicates("trip_id").merge(rows.drop_duplicates("trip_id"), on="trip_id")
    x = np.column_stack([np.array(trips["features"].tolist()), np.ones(len(trips))])
    weights, *_ = np.linalg.lstsq(x, trips["predicted"], rcond=None)
    assert np.allclose(x @ weights, trips["predicted"], atol=1e-6)

    assert got.groupby("trip_id")["part"].nunique().max() == 1
    test = (trips["part"] == "test").to_numpy()
    assert 0.2 < test.mean() < 0.3
    best, *_ = np.linalg.lstsq(x, trips["tip"], rcond=None)
    error = lambda predicted: np.sqrt(np.mean((predicted - trips["tip"])[test] ** 2))
    assert error(trips["predicted"]) < 1.05 * error(x @ best)
