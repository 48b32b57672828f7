"""Min-by and max-by aggregates with deterministic tie-breaking, independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def min_by_score(col_name: str, score: Column) -> Column:
    """Return the non-null value with the lowest score, breaking ties by smallest value."""
    candidate = struct(score.alias("score"), col(col_name).alias("value"))
    return F.min(when(col(col_name).isNotNull(), candidate))["value"]


def max_by_score(col_name: str, score: Column) -> Column:
    """Return the non-null value with the highest score, breaking ties by smallest value."""
    return min_by_score(col_name, -score)
