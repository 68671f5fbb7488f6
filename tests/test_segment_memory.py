"""Segment fitting evaluates every branch for every initialization without holding those rows in memory."""

from tests.support.traffic import measuring_traffic
from tillmart.estimates.segments import fit_centroids


def test_fit_memory_does_not_grow_with_branch_count(spark):
    def measure_memory(branch_count):
        profiles_df = spark.range(0, branch_count, 1, 1).selectExpr(
            "string(id) as branch_code",
            "array(double(id % 2), double(1 - id % 2)) as profile",
        )
        with measuring_traffic(spark) as metrics:
            assert sorted(fit_centroids(profiles_df, 2)) == [[0, 1], [1, 0]]
        return metrics.memory

    assert measure_memory(30_000) <= 1.1 * measure_memory(100)
