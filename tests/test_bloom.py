import pytest

from staylift.operators.bloom import bloom_filter, certain_misses, possible_hits


@pytest.mark.parametrize("n_listed", [0, 300])
def test_bloom_filter_splits_rows_without_false_negatives(spark, n_listed):
    df = spark.range(2000)
    bloom = bloom_filter(spark.range(n_listed), "xxhash64(id)", 4)
    hits, misses = (
        [row.id for row in filter_fn(df, "xxhash64(id)", bloom, 4).collect()]
        for filter_fn in (possible_hits, certain_misses)
    )
    assert sorted(hits + misses) == list(range(2000))
    assert min(misses) >= n_listed
