"""The distributed quantile equals interpolation over the sorted values."""

import numpy as np
import pytest

from actuaria.operators.operations import interpolated_quantile


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 1.0, 9.5, None, 2.25, 2.25], [0.1 * i for i in range(41)]])
def test_quantile_interpolates_between_neighbours(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "hours double")
    expected = np.percentile([v for v in values if v is not None], 90)
    assert interpolated_quantile(frame, "hours", 0.9).first()["quantile"] == pytest.approx(expected)


def test_quantile_of_nothing_is_null(spark):
    assert interpolated_quantile(spark.createDataFrame([(None,)], "hours double"), "hours", 0.9).first()["quantile"] is None
