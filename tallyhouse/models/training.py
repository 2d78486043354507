"""Shared training utilities: pre-aggregated training sets and weighted logistic regression."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.storage import checkpoint_to_shared_folder

_CELLS_PER_TASK = 250_000
_NUM_HASHED_FEATURES = 1 << 14
# L2 penalty from a Gaussian prior on each coefficient. It stabilises small samples and barely affects large ones.
_PRIOR_PRECISION = 2.0


def aggregate_weighted_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` with their row count as ``weight``.

    The input is scanned once, so an iterative estimator only loops over the small aggregate. Partitioning
    and sort order are deterministic, so the fitted model does not depend on how the input was partitioned.
    """
    weighted_df = checkpoint_to_shared_folder(
        df.groupBy(*columns).agg(F.count("*").alias("weight"))
    )
    num_partitions = max(1, math.ceil(weighted_df.count() / _CELLS_PER_TASK))
    return weighted_df.repartition(num_partitions, *columns).sortWithinPartitions(
        *columns
    )


def with_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit on ``train_df`` and add the predicted probability of ``label_col`` to ``scoring_df`` as ``output_col``.

    String and boolean features are categorical and numeric ones are continuous; null and unseen values contribute
    nothing. Unless the training data contains both classes, every row gets the smoothed base rate.
    """
    weighted_df = aggregate_weighted_rows(train_df, [*features, label_col])
    num_positive, num_rows = weighted_df.agg(
        total(F.when(F.col(label_col), F.col("weight"))), total("weight")
    ).first()
    if num_positive in (0, num_rows):
        return scoring_df.withColumn(
            output_col, F.lit((num_positive + 1) / (num_rows + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=_PRIOR_PRECISION / num_rows, standardization=False
    )
    model = estimator.fit(
        hasher.transform(weighted_df).withColumn(
            "label", F.col(label_col).cast("double")
        )
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(hasher.transform(scoring_df)).select(
        *scoring_df.columns, probability.alias(output_col)
    )
