"""Predict category labels for products missing from the label master."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import safe_divide, to_cents, total
from tillbook.functions.text import blank_to_null
from tillbook.operators.relational import lookup
from tillbook.operators.sales.cleaning import sale_lines
from tillbook.operators.sales.products import deduplicate_products
from tillbook.workspace import materialize

# Hold out one in every N labelled products, so that accuracy can be measured on the output.
HOLDOUT_MODULUS = 5

# Bin counts for discretising a product's cost-to-price ratio at several resolutions.
_COST_SHARE_BIN_COUNTS = (3, 5, 8, 13, 20)
# No terms are dropped: all are hashed into this many features, each with one weight per label.
_NUM_HASH_FEATURES = 1 << 14


def _build_product_terms(lines: DataFrame) -> DataFrame:
    """Build each sold product's ``terms`` from its name tokens, departments and cost share bins."""
    has_valid_cost = (F.col("basevalue") > 0) & (F.col("costofsale") >= 0)
    product_variants = (
        sale_lines(lines)
        .filter(F.col("productcode").isNotNull())
        .groupBy("productcode", "productname", "department")
        .agg(
            F.count("*").alias("n_lines"),
            total(to_cents("costofsale"), has_valid_cost).alias("cost"),
            total(to_cents("basevalue"), has_valid_cost).alias("price"),
        )
    )
    words = F.split(F.lower(F.coalesce("productname", F.lit(""))), r"[^\p{L}\p{M}]+")
    department = F.concat_ws("=", F.lit("department"), "department")
    terms = F.posexplode(F.array_prepend(F.array_remove(words, ""), department))
    is_first_term = F.col("pos") == 0
    products = (
        product_variants.select("*", terms)
        .groupBy("productcode")
        .agg(
            F.collect_set("col").alias("terms"),
            safe_divide(
                total("cost", is_first_term), total("price", is_first_term)
            ).alias("cost_share"),
        )
    )
    cost_share_terms = [
        F.concat_ws(
            "=", F.lit(f"cost/{num_bins}"), F.floor(F.col("cost_share") * num_bins)
        )
        for num_bins in _COST_SHARE_BIN_COUNTS
    ]
    return products.select(
        "productcode", F.concat("terms", F.array(*cost_share_terms)).alias("terms")
    )


def predict_labels(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every sold product with its master label, ``data_split`` and ``predicted_label``.

    A multinomial logistic regression is fitted on the ``train`` split only. If that split is
    empty, all predictions are null.
    """
    split = (
        F.when(F.col("mislabel").isNull(), "unlabelled")
        .when(F.col("productcode") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    products = (
        lookup(
            _build_product_terms(lines),
            deduplicate_products(labels, "mislabel"),
            ["productcode"],
        )
        .withColumn("mislabel", blank_to_null("mislabel"))
        .withColumn("data_split", split)
    )
    products = materialize(products, "product-terms")
    train_df = products.filter(F.col("data_split") == "train")

    indexer = StringIndexer(inputCol="mislabel", outputCol="label").fit(train_df)
    class_labels = indexer.labels
    if len(class_labels) < 2:
        constant_label = F.lit(class_labels[0] if class_labels else None).cast("string")
        predictions = products.withColumn("predicted_label", constant_label)
    else:
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        )
        classifier = LogisticRegression(
            regParam=0.001, standardization=False, maxIter=30
        )
        model = classifier.fit(indexer.transform(hashing_tf.transform(train_df)))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=class_labels
        )
        predictions = label_decoder.transform(
            model.transform(hashing_tf.transform(products))
        )
    return predictions.select(
        "productcode", "mislabel", "data_split", "predicted_label"
    )
