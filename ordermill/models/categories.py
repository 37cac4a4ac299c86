"""Predict product categories from the words in product names with naive Bayes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

# Categorized products whose id is a multiple of this are held out from training to evaluate the model.
HOLDOUT_MODULUS = 5

# Feature hashing fixes the number of weights per category, regardless of vocabulary size.
NUM_HASH_FEATURES = 2**16
SMOOTHING = 0.3


def fill_missing_category(products: DataFrame) -> DataFrame:
    """Return ``predicted_category`` alongside ``category`` for uncategorized and held-out products."""
    # Tokenize on letters only, so that a model number such as Mk17 does not become a feature of its own.
    words = array_distinct(
        regexp_extract_all(lower(upper("product_name")), lit(r"[\p{L}\p{M}]+"), 0)
    )
    features_df = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(products.select("product_id", "category", words.alias("words")))
    is_training = expr(f"category IS NOT NULL AND product_id % {HOLDOUT_MODULUS} <> 0")
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)
    if training_df.isEmpty():
        return scoring_df.selectExpr(
            "product_id", "category", "CAST(NULL AS string) AS predicted_category"
        )

    indexer = StringIndexer(inputCol="category", outputCol="label")
    indexer_model, classifier = (
        Pipeline(stages=[indexer, NaiveBayes(smoothing=SMOOTHING)])
        .fit(training_df)
        .stages
    )
    predicted = get(lit(list(indexer_model.labels)), col("prediction").cast("int"))
    return classifier.transform(scoring_df).select(
        "product_id", "category", predicted.alias("predicted_category")
    )
