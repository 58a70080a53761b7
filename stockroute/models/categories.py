"""Predict a product's category from its name.

Each unigram and bigram casts a weighted vote for the categories it occurs in. A term specific to one category, such as
"bar soap", carries far more weight than a brand or pack size that occurs across many categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    transform,
)

from stockroute.functions.text import ascii_lower
from stockroute.models.store import Model, ModelStore
from stockroute.sources.erp import Erp, Source

# Product templates whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 5

# Smoothing pseudocount added to each term's total count, to down-weight rare terms.
TERM_PRIOR_COUNT = 2


def _extract_terms(products: DataFrame) -> DataFrame:
    words = col("words")
    bigrams = transform(
        words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
    )
    return products.withColumn(
        "words",
        regexp_extract_all(ascii_lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0),
    ).withColumn("term", explode(array_union(words, array_compact(bigrams))))


def fit_category_classifier(products: DataFrame) -> Model:
    """Fit the classifier on products with a ``product_name`` and a ``category_id``."""
    # Each window partition has at most one row per category.
    share = col("count") / (
        F.sum("count").over(Window.partitionBy("term")) + TERM_PRIOR_COUNT
    )
    term_counts = _extract_terms(products).groupBy("term", "category_id").count()
    most_frequent = (
        products.groupBy("category_id")
        .count()
        .orderBy(desc("count"), "category_id")
        .first()
    )
    return Model(
        {"commonest_category": most_frequent["category_id"] if most_frequent else None},
        {
            "votes": term_counts.select(
                "term",
                "category_id",
                (share * share).cast("decimal(8,7)").alias("vote"),
            )
        },
    )


def predict_categories(model: Model, products: DataFrame) -> DataFrame:
    """Add ``suggested_categ_id``: the top-voted category, or the most frequent one if no term is in the vocabulary."""
    predictions = (
        _extract_terms(products.select("product_id", "product_name"))
        .join(model.tables["votes"], "term")
        .groupBy("product_id", "category_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(
            min_by("category_id", struct(-col("votes"), "category_id")).alias("winner")
        )
    )
    fallback = lit(model.parameters["commonest_category"]).cast("long")
    return products.join(predictions, "product_id", "left").withColumn(
        "suggested_categ_id", coalesce("winner", fallback)
    )


def _compute_accuracy(suggestions: DataFrame) -> dict:
    is_correct = (col("suggested_categ_id") == col("actual_categ_id")).cast("int")
    return (
        suggestions.agg(
            count("actual_categ_id").alias("rows"), avg(is_correct).alias("accuracy")
        )
        .first()
        .asDict()
    )


def category_suggestion(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Suggest categories for the holdout set and for named but uncategorized products, which reports would omit."""
    erp = Erp.open(spark, source)
    model_store = ModelStore(spark, output, "category_suggestion")
    labels = erp.categories.select(
        "category_id", col("category_id").alias("actual_categ_id")
    )
    products = erp.products.where(col("product_name").isNotNull()).join(
        labels, "category_id", "left"
    )
    is_train = col("actual_categ_id").isNotNull() & (
        col("product_tmpl_id") % HOLDOUT_MODULUS != 0
    ).eqNullSafe(True)
    model_store.save(fit_category_classifier(products.where(is_train)))
    suggestions = predict_categories(model_store.load(), products.where(~is_train))
    return model_store.record(
        suggestions.select("product_id", "suggested_categ_id", "actual_categ_id"),
        _compute_accuracy,
    )
