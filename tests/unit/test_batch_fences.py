"""Test that outlier fences are per batch and are only looked up for rows outside the range all batches accept."""

from forecourt.operators.outliers import SequentialFences
from tests.support import make_df, collect_tuples


def test_rows_within_all_batch_fences_skip_per_batch_lookup(spark, any_size):
    # The IQR fences are [-1, 7] for batch "a" and [1, 9] for "b". Batch "c" is all null, so it has none.
    fit_rows = [
        (day, float(start + n)) for day, start in (("a", 1), ("b", 3)) for n in range(5)
    ]
    schema = "day STRING, value DOUBLE"
    fences = SequentialFences(
        make_df(spark, [*fit_rows, ("c", None)], schema), ["value"], "day"
    )
    candidates = make_df(
        spark, [(day, float(value)) for day in "abc" for value in range(-3, 12)], schema
    )
    inliers = {"a": range(-1, 8), "b": range(1, 10), "c": range(-3, 12)}
    assert collect_tuples(candidates.filter(fences.passes)) == [
        (day, value) for day in "abc" for value in inliers[day]
    ]

    failing_day_expr = "string(raise_error('the batch was looked up')) AS day"
    common_inliers = spark.range(1, 8).selectExpr(
        failing_day_expr, "double(id) AS value"
    )
    assert common_inliers.filter(fences.passes).count() == 7
