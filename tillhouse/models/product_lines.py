"""Impute missing product lines."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sort_array,
    when,
)

from tillhouse.functions.codes import UNKNOWN
from tillhouse.sources.scratch import materialize

HOLDOUT_MODULUS = 5
NUM_HASH_FEATURES = 1 << 14


def _feature_tokens() -> Column:
    """Build feature tokens from a product's name, categories and log2 cost bucket."""
    name_tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"\p{L}{2,}"), 0
    )
    attributes = {
        "category_id": col("category_id"),
        "category": col("category"),
        "cost": floor(log2(greatest("cost", lit(1)))),
    }
    return array_union(
        name_tokens,
        array(
            *(concat_ws("=", lit(name), value) for name, value in attributes.items())
        ),
    )


def predict_product_lines(dim_products: DataFrame) -> DataFrame:
    """Return every product with a ``predicted_line`` from a naive Bayes classifier.

    Labelled products whose key is a multiple of ``HOLDOUT_MODULUS`` are held out from training and marked
    ``test`` in ``data_split``, so accuracy can be measured directly from the result.
    """
    data_split = (
        when(col("product_line") == UNKNOWN, "unknown")
        .when(col("product_key") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    output_columns = ["product_key", "product_number", "product_line", "data_split"]
    products = materialize(
        dim_products.withColumn("data_split", data_split).select(
            *output_columns, _feature_tokens().alias("clues")
        )
    )
    products = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(products)
    train_df = products.filter("data_split = 'train'")
    class_labels = train_df.agg(sort_array(collect_set("product_line"))).first()[0]
    if not class_labels:
        return products.select(
            *output_columns, lit(None).cast("string").alias("predicted_line")
        )
    label_array = lit(class_labels)
    labelled_df = train_df.withColumn(
        "label", array_position(label_array, col("product_line")) - 1
    )
    predictions = NaiveBayes(smoothing=0.1).fit(labelled_df).transform(products)
    return predictions.select(
        *output_columns,
        get(label_array, col("prediction").cast("int")).alias("predicted_line"),
    )
