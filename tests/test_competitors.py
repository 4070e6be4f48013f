"""Competitors nearby, on made-up businesses."""

from revmine.plans import ratings

from .conftest import write_tables


def test_neighbouring_cubes_are_not_sent_to_every_task(spark, workdir):
    """A small directory has many times its rows once they stand for the cubes around them."""
    places = [(f"b{i}", 1, 36.0 + i / 200, -115.0, "Food, Bars" if i % 2 else "Bars, Shops, Food") for i in range(20)]
    write_tables(spark, workdir,
                 businesses=spark.createDataFrame(places, "business_id string, is_open int, latitude double, longitude double, categories string"),
                 reviews=spark.createDataFrame([("b1", 4.0), ("b3", 2.0)], "business_id string, stars double"))
    found = ratings.nearby_competitors(spark, workdir)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert any("SortMergeJoin [x" in line for line in plan.splitlines())
    got = {r.business_id: r for r in found.collect()}
    # 0.005 degrees are 556 m, so three businesses on each side are near
    assert [got[f"b{i}"].n_competitors for i in range(5)] == [3, 4, 5, 6, 6]
    assert (got["b2"].competitor_avg_stars, got["b1"].competitor_avg_stars, got["b19"].competitor_avg_stars) == (3.0, 2.0, None)
