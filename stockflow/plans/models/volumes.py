"""Estimate the volume of unmeasured goods, which otherwise count as zero in the warehouse load."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.amounts import safe_divide
from stockflow.functions.columns import (
    alias_columns,
    is_null_or_non_positive,
    coalesce_zero,
)
from stockflow.operators.unions import union_by_name
from stockflow.session import run_concurrently
from stockflow.sources.schemas import GOODS
from stockflow.sources.scratch import materialize, materialize_and_release
from stockflow.sources.tables import read_table

# Number of hash buckets. Words and categories are hashed into separate spaces of this size.
NUM_HASH_FEATURES = 1 << 18
# Ridge penalty, expressed as the number of zero-effect pseudo-observations per word.
RIDGE_PENALTY = 0.15
# Terms below this count are mostly brands and model numbers, so they are regularised more strongly.
MIN_TERM_COUNT = 8
# Keeps estimates within the bigint range regardless of the item name.
MAX_LOG_VOLUME = 43.0


def _with_hashed_terms(items: DataFrame, terms_col: str) -> DataFrame:
    """Add the sparse vector ``<terms_col>_vector``, with one feature per non-empty hash bucket."""
    hashed_col = f"{terms_col}_hashes"
    sliced_col = f"{terms_col}_used"
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol=terms_col,
        outputCol=hashed_col,
    )
    items = hashing_tf.transform(items)
    doc_freq = items.agg(Summarizer.sum(F.col(hashed_col))).first()[0].toArray()
    indices = doc_freq.nonzero()[0].tolist()
    weights = (doc_freq[doc_freq > 0] / MIN_TERM_COUNT).clip(max=1)
    stages = [
        VectorSlicer(indices=indices, inputCol=hashed_col, outputCol=sliced_col),
        ElementwiseProduct(
            scalingVec=weights, inputCol=sliced_col, outputCol=f"{terms_col}_vector"
        ),
    ]
    return (
        PipelineModel(stages).transform(items).drop(terms_col, hashed_col, sliced_col)
    )


def _with_features(items: DataFrame) -> DataFrame:
    feature_cols = ["words_vector", "category_vector", "log_price"]
    hashed = _with_hashed_terms(_with_hashed_terms(items, "words"), "category")
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        hashed
    )
    return materialize_and_release(items, assembled.drop(*feature_cols))


def estimate_volumes(goods: DataFrame, n_folds: int = 5) -> DataFrame:
    """Estimate each item's volume from the words in its name, its category and its price.

    Word effects are multiplicative, so a ridge regression is fitted to the log volume. Predictions
    are out-of-fold, so an item's own volume never leaks into its estimate and the errors on
    measured items reflect model accuracy. If the other folds contain no measured items, the
    estimate falls back to the geometric mean of all other measured items.
    """
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    items = materialize(
        goods.select(
            "goods_id",
            "unit_volume",
            *alias_columns(
                measured=~is_null_or_non_positive("unit_volume"),
                label=F.log("unit_volume").cast("decimal(18,12)"),
                words=F.coalesce(words, F.array()),
                category=F.array(F.coalesce("category", F.lit(""))),
                log_price=F.log1p(F.greatest("unit_price", F.lit(0))),
                fold=F.pmod(F.xxhash64("goods_id"), F.lit(n_folds)),
            ),
        )
    )
    fold_stats = (
        items.groupBy("fold")
        .agg(F.count("label"), coalesce_zero(F.sum("label")))
        .collect()
    )
    n_measured = sum(count for _, count, _ in fold_stats)
    leave_one_out_mean = safe_divide(
        F.lit(sum(total for _, _, total in fold_stats)) - coalesce_zero("label"),
        n_measured - F.col("measured").cast("int"),
    )

    features_df = _with_features(items) if n_measured else items

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = features_df.where(F.col("fold") == fold)
        n_train = sum(
            count for other_fold, count, _ in fold_stats if other_fold != fold
        )
        if not n_train:
            return holdout_df.withColumn("prediction", leave_one_out_mean)
        penalty = RIDGE_PENALTY / n_train
        ridge = LinearRegression(
            solver="l-bfgs", regParam=penalty, standardization=False
        )
        return ridge.fit(
            features_df.where(F.col("measured") & (F.col("fold") != fold))
        ).transform(holdout_df)

    fold_predictions = run_concurrently(
        goods.sparkSession, predict_fold, range(n_folds)
    )
    clipped = F.signum("prediction") * F.least(
        F.abs("prediction"), F.lit(MAX_LOG_VOLUME)
    )
    return union_by_name(*fold_predictions).select(
        "goods_id", "unit_volume", "measured", F.exp(clipped).alias("estimated_volume")
    )


def estimate_unit_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the volume of every item, measured or not, from its catalogue attributes."""
    return estimate_volumes(read_table(spark, input_dir, GOODS))
