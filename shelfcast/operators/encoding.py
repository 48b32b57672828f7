"""One-hot encode categorical columns (`labels`) and assemble the feature vector.

The vector holds the measures, then one indicator per training value of each categorical column
in code point order, then the codes. Null and unseen values are encoded as all zeros.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    concat_ws,
    count,
    lit,
    size,
    unwrap_udt,
    zip_with,
)

from shelfcast.config import DEFAULT_FEATURES, FeatureSpec
from shelfcast.functions.vectors import build_sparse_vector_struct
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.operators.summaries import create_literal_df


def label_counts(train: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count training rows for each non-null `value` of each categorical column (`label`)."""
    return (
        train.unpivot([], list(labels), "label", "value")
        .filter(col("value").isNotNull())
        .groupBy("label", "value")
        .agg(count("*").alias("n_train_rows"))
    )


def indicator_name() -> Column:
    """Return the `feature` name for a row of `label_counts`, such as "store=North"."""
    return concat_ws("=", "label", "value").alias("feature")


@dataclass(frozen=True)
class OneHotEncoding:
    """A fitted one-hot encoding. Indicators stay in a DataFrame because cardinality can grow."""

    spec: FeatureSpec
    indicators: DataFrame
    n_indicators: int

    def slots(self) -> DataFrame:
        """Return the feature name of each vector slot, with training row counts for indicators."""
        numeric_slots = create_literal_df(
            self.indicators.sparkSession,
            [
                {"slot": slot, "feature": name}
                for name, slot in self._plain_slots().items()
            ],
        )
        indicator_slots = self.indicators.select(
            "slot", indicator_name(), "n_train_rows"
        )
        return numeric_slots.unionByName(indicator_slots, allowMissingColumns=True)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add active indicator indices (`<label>_slot`) and the `features` vector to imputed rows.

        The vector is a struct; `sources.tables.read_vectors` converts it to an MLlib vector.
        """
        for label in self.spec.labels:
            slot_lookup = self.indicators.filter(col("label") == label).select(
                col("value").alias(label), col("slot").alias(f"{label}_slot")
            )
            df = df.join(materialize_lookup(slot_lookup), label, "left")
        numeric_slots = self._plain_slots()
        entries = [
            *[(lit(numeric_slots[name]), col(name)) for name in self.spec.measures],
            *[(col(f"{label}_slot"), lit(1.0)) for label in self.spec.labels],
            *[(lit(numeric_slots[name]), col(name)) for name in self.spec.codes],
        ]
        vector = build_sparse_vector_struct(
            len(numeric_slots) + self.n_indicators, entries
        )
        return df.withColumn("features", vector)

    def _plain_slots(self) -> dict[str, int]:
        code_offset = len(self.spec.measures) + self.n_indicators
        indexed_features = [
            *enumerate(self.spec.measures),
            *enumerate(self.spec.codes, code_offset),
        ]
        return {name: slot for slot, name in indexed_features}


def fit_one_hot(
    train: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
) -> OneHotEncoding:
    """Assign a vector slot to every categorical value in `train`, without dropping any."""
    label_order = array_position(lit(list(spec.labels)), col("label"))
    indexed_values = add_row_numbers(
        label_counts(train, spec.labels).orderBy(label_order, "value"), "slot"
    )
    indicators = indexed_values.withColumn(
        "slot", (col("slot") + len(spec.measures) - 1).cast("int")
    )
    return OneHotEncoding(spec, indicators, indicators.count())


def vector_digest() -> dict[str, Column]:
    """Return expressions for the size, non-zero count and checksum of the `features` vector."""
    vector = unwrap_udt("features")
    terms = zip_with(
        vector["indices"],
        vector["values"],
        lambda slot, value: (slot + 1) * F.abs(value),
    )
    return {
        "n_slots": vector["size"],
        "n_nonzero": size(vector["indices"]),
        "weighted_sum": aggregate(terms, lit(0.0), lambda acc, term: acc + term),
    }
