"""A learned detector of prices typed in USD instead of UZS.

Labels come from the data itself: the order lines carry each product's true
UZS unit price, so a listed price far below the median price it sold at (by
more than the square root of the exchange rate, the geometric middle between
"right" and "typed in USD") marks a USD entry. Products that never sold have
no label and are only scored.

The features use the product row alone, so the model also scores new
products: the log price, the category label, and the log price relative to
the category's median. A class-weighted logistic regression from Spark ML
learns, in effect, one floor per label, plus a rule that carries over to
labels it has not seen. Training runs as distributed aggregations in the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.functions.expressions import below_floor
from bozor.operators.cleaning import dedup_exact
from bozor.session import checkpoint_root, fresh_folder
from bozor.sources.tables import read_raw

HOLD_OUT_BUCKETS = 5
QUANTILE_ACCURACY = 10_000
NULL_LABEL = "(none)"


def sold_prices(order_lines: DataFrame) -> DataFrame:
    """Per product: the approximate median true UZS unit price over its distinct order lines."""
    return dedup_exact(order_lines).groupBy("product_id").agg(
        F.percentile_approx("unit_price_uzs", 0.5, QUANTILE_ACCURACY).cast(T.DoubleType()).alias("sold_price_uzs")
    )


def labelled_products(products: DataFrame, order_lines: DataFrame, rate: Decimal | int = rules.USD_TO_UZS_RATE) -> DataFrame:
    """Distinct product rows with features, a label where the product sold, and a hold-out split."""
    distinct_rows = dedup_exact(products)
    price = F.col("price_listed").cast(T.DoubleType())
    log_price = F.when(price > 0, F.log10(price)).otherwise(F.lit(-2.0))
    label_text = F.coalesce(F.col("category"), F.lit(NULL_LABEL))
    featured = distinct_rows.withColumns({"log_price": log_price, "category_label": label_text}).filter(
        F.col("price_listed").isNotNull()
    )
    medians = featured.groupBy("category_label").agg(
        F.percentile_approx("log_price", 0.5, QUANTILE_ACCURACY).alias("category_log_median")
    )
    with_relative = featured.join(medians, "category_label", "left").withColumn(
        "log_price_vs_category", F.col("log_price") - F.col("category_log_median")
    )
    sold = sold_prices(order_lines)
    threshold = F.col("sold_price_uzs") / F.lit(float(Decimal(str(rate)).sqrt()))
    label = F.when(F.col("sold_price_uzs").isNotNull(), (price < threshold).cast(T.DoubleType()))
    split = F.when(F.col("sold_price_uzs").isNull(), F.lit("unlabelled")).when(
        F.pmod(F.xxhash64("product_id"), F.lit(HOLD_OUT_BUCKETS)) == 0, F.lit("test")
    ).otherwise(F.lit("train"))
    return with_relative.join(sold, "product_id", "left").withColumns({"label": label, "split": split})


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCol="category_label", outputCol="category_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["category_index"], outputCols=["category_vector"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["log_price", "log_price_vs_category", "category_vector"], outputCol="features"
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=200, regParam=1e-4
    )
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train(labelled: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on the training split, weighting the rare USD class up to balance the two classes.

    The fitted pipeline is saved (to `model_path`, or a fresh folder of the
    lake) and loaded back, which leaves out the training summary: scoring
    then ships only the coefficients to the executors.
    """
    training = labelled.filter(F.col("split") == "train")
    counts = training.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positives")).first()
    n, positives = counts["n"], counts["positives"] or 0.0
    if n == 0 or positives in (0, n):
        raise ValueError("the training split needs products of both classes")
    weight = F.when(F.col("label") == 1.0, F.lit(n / (2.0 * positives))).otherwise(F.lit(n / (2.0 * (n - positives))))
    fitted = _pipeline().fit(training.withColumn("weight", weight))
    path = model_path or fresh_folder(labelled.sparkSession, "models/usd_price_error")
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Every product row with the model's USD probability and decision, next to the floor rule."""
    scored = model.transform(labelled.withColumn("weight", F.lit(1.0)))
    return scored.select(
        "product_id",
        "category",
        "price_listed",
        F.col("sold_price_uzs").cast(T.DecimalType(18, 2)).alias("sold_price_uzs"),
        (F.col("label") == 1.0).alias("is_usd_error_label"),
        "split",
        vector_to_array("probability")[1].alias("usd_probability"),
        (F.col("prediction") == 1.0).alias("is_usd_error_predicted"),
        below_floor("price_listed", "category", rules.CATEGORY_FLOORS).alias("is_usd_error_by_floor"),
    )


def usd_price_error_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the USD-price detector on the product and order-line extracts and score every product."""
    labelled = labelled_products(read_raw(spark, root, "raw_products"), read_raw(spark, root, "raw_order_items"))
    checkpoint_root(spark)
    labelled = labelled.checkpoint()
    return score(train(labelled), labelled)


def evaluation(scored: DataFrame) -> DataFrame:
    """Accuracy, precision and recall of the model and of the floor rule on the held-out split."""
    test = scored.filter(F.col("split") == "test")

    def measures(prefix: str, predicted: str) -> list:
        hit = F.col(predicted) == F.col("is_usd_error_label")
        tp = F.count_if(F.col(predicted) & F.col("is_usd_error_label"))
        return [
            F.avg(hit.cast(T.DoubleType())).alias(f"{prefix}_accuracy"),
            F.try_divide(tp, F.count_if(predicted)).alias(f"{prefix}_precision"),
            F.try_divide(tp, F.count_if("is_usd_error_label")).alias(f"{prefix}_recall"),
        ]

    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        *measures("model", "is_usd_error_predicted"),
        *measures("floor_rule", "is_usd_error_by_floor"),
    )
