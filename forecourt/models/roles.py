"""Split rows into a training set, a test set, and rows with missing values to impute."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAINING = "training"
TEST = "test"
MISSING = "missing"

_TEST_DAYS = (5, 10, 15, 20, 25, 30)


def row_role(is_missing: Column, date_col: str) -> Column:
    """Assign each row to a split. Whole days are held out so that duplicates of a test row can't leak into training."""
    return (
        F.when(is_missing, MISSING)
        .when(F.dayofmonth(date_col).isin(*_TEST_DAYS), TEST)
        .otherwise(TRAINING)
    )
