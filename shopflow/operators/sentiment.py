"""Review sentiment: extraction, scoring, label reports, upserts and audits.

Scoring is a projection (no shuffle). Reports are single ``groupBy`` aggregations with
conditional counts. Upserts and audits are joins on ``sales_id``, the key every stored
label carries, so a label can never drift onto another sale by row position.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import review_label, sentence_label, sentences
from shopflow.operators.sales import rank_by_measure
from shopflow.functions.parsing import parse_utc_timestamp
from shopflow.schemas import LABELS_SCHEMA, MONEY_SUM, SENTIMENT_LABELS

LABEL_COLUMNS = tuple(f.name for f in LABELS_SCHEMA.fields)


def review_extract(sales: DataFrame) -> DataFrame:
    """Fields scoring needs, carrying the sale id as ``sales_id``."""
    return sales.select(
        F.col("id").alias("sales_id"),
        "state",
        "branch",
        "product_name",
        F.col("shopping_experience").alias("text"),
        "timestamp",
    )


def score_reviews(reviews: DataFrame, text: str = "text", label: Column | None = None) -> DataFrame:
    """Add ``sentiment_result`` to each review row (lexicon scorer unless ``label`` is given)."""
    return reviews.withColumn("sentiment_result", label if label is not None else review_label(F.col(text)))


def label_sales(sales: DataFrame, model=None) -> DataFrame:
    """One stored-label row per sale: sales_id, state, branch, product_name, text, label.

    The lexicon scorer labels the reviews, or ``model`` if given (:func:`fit_sentiment_model`).
    """
    reviews = review_extract(sales)
    if model is None:
        return score_reviews(reviews).select(*LABEL_COLUMNS)
    return predict_labels(model, reviews).withColumnRenamed("predicted", "sentiment_result").select(*LABEL_COLUMNS)


def sentence_rows(sales: DataFrame) -> DataFrame:
    """One row per kept sentence of each review, with its index and label."""
    exploded = sales.select(
        F.col("id").alias("sales_id"),
        "state",
        "branch",
        "product_name",
        F.posexplode(sentences(F.col("shopping_experience"))).alias("sentence_index", "sentence"),
    )
    return exploded.select(
        "sales_id",
        F.col("sentence_index").cast("int").alias("sentence_index"),
        "sentence",
        "state",
        "branch",
        "product_name",
        sentence_label(F.col("sentence")).alias("sentiment_result"),
    )


def with_label(labels: DataFrame, label: str) -> DataFrame:
    """Rows carrying exactly ``label`` (case-sensitive; null never matches)."""
    return labels.where(F.col("sentiment_result") == label)


def products_with_label(labels: DataFrame, label: str, count_name: str) -> DataFrame:
    counts = with_label(labels, label).groupBy("product_name").agg(F.count(F.lit(1)).alias(count_name))
    return rank_by_measure(counts, count_name, ("product_name",))


def branch_sentiment(labels: DataFrame) -> DataFrame:
    return labels.groupBy("branch").agg(
        F.count_if(F.col("sentiment_result") == "positive").alias("positive_count"),
        F.count_if(F.col("sentiment_result") == "negative").alias("negative_count"),
    )


def state_sentiment(labels: DataFrame) -> DataFrame:
    return labels.groupBy("state").agg(
        F.count_if(F.col("sentiment_result") == "positive").alias("positive_count"),
        F.count_if(F.col("sentiment_result") == "negative").alias("negative_count"),
        F.count_if(F.col("sentiment_result") == "na").alias("neutral_count"),
    )


def product_trends(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("product_name", "sentiment_result")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("product_name"), F.asc_nulls_last("sentiment_result"))
    )


def revenue_by_label(labels: DataFrame, sales: DataFrame) -> DataFrame:
    """Per label: distinct sales carrying it and their revenue, each sale once per label."""
    pairs = labels.where(F.col("sentiment_result").isNotNull()).select(
        "sales_id", "sentiment_result"
    ).distinct()
    joined = pairs.join(
        sales.select(F.col("id").alias("sales_id"), "total_amount"), "sales_id"
    )
    return joined.groupBy("sentiment_result").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast(MONEY_SUM).alias("total_sales")
    )


def upsert_labels(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace every stored row of each fresh ``sales_id`` by its one fresh row."""
    ids = fresh.select("sales_id").distinct()
    kept = stored.join(ids, "sales_id", "left_anti")
    return kept.select(*LABEL_COLUMNS).unionByName(fresh.select(*LABEL_COLUMNS))


def unlabelled_sales(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Sales with no stored label row at all (a null-label row counts as labelled)."""
    ids = labels.select(F.col("sales_id").alias("id")).distinct()
    return sales.select("id", "timestamp").join(ids, "id", "left_anti")


def label_audit(labels: DataFrame, sales: DataFrame) -> DataFrame:
    """Per (sales_id, problem): 'no_sale', 'fields_differ' or 'repeated', with its row count.

    Each label row meets at most one sale row (ids are unique in the sales table), and
    the per-id findings come from one aggregation over the joined rows.
    """
    s = sales.select(
        F.col("id").alias("sales_id"),
        F.lit(True).alias("_exists"),
        F.col("state").alias("_s"),
        F.col("branch").alias("_b"),
        F.col("product_name").alias("_p"),
        F.col("shopping_experience").alias("_t"),
    )
    joined = labels.join(s, "sales_id", "left")
    differs = (
        ~F.col("state").eqNullSafe(F.col("_s"))
        | ~F.col("branch").eqNullSafe(F.col("_b"))
        | ~F.col("product_name").eqNullSafe(F.col("_p"))
        | ~F.col("text").eqNullSafe(F.col("_t"))
    )
    per_id = joined.groupBy("sales_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(F.col("_exists").isNotNull()).alias("has_sale"),
        F.bool_or(F.col("_exists").isNotNull() & differs).alias("any_differs"),
    )
    problems = F.filter(
        F.array(
            F.when(~F.col("has_sale"), F.lit("no_sale")),
            F.when(F.col("any_differs"), F.lit("fields_differ")),
            F.when(F.col("rows") > 1, F.lit("repeated")),
        ),
        lambda p: p.isNotNull(),
    )
    return per_id.select("sales_id", F.explode(problems).alias("problem"), "rows")


def label_changes(labels: DataFrame, sales: DataFrame) -> DataFrame:
    """What must change so that the labels are one sound row per sale: one row per such ``sales_id``.

    A sale's label is sound if each stored row has the sale's own fields and text and all have the
    same known label. ``change`` is 'added' (no label yet), 'rescored' (not sound), 'merged' (sound,
    but stored more than once) or 'removed' (no such sale).
    """
    fields = ("state", "branch", "product_name", "text")
    of_sale = review_extract(sales).select("sales_id", F.struct(*fields).alias("sale"))
    known = F.array(*[F.lit(v) for v in SENTIMENT_LABELS])
    of_label = labels.select("sales_id", F.struct(*fields).alias("stored"), F.array_position(known, F.col("sentiment_result")).alias("label"))
    fits = F.col("stored").eqNullSafe(F.col("sale")) & (F.coalesce("label", F.lit(0)) > 0)
    per_sale = of_sale.join(of_label, "sales_id", "full").groupBy("sales_id").agg(
        F.count("sale").alias("sales"), F.count("stored").alias("rows"), F.bool_and(fits).alias("fits"),
        (F.min("label") == F.max("label")).alias("agree"),
    )
    change = (
        F.when(F.col("sales") == 0, "removed")
        .when(F.col("rows") == 0, "added")
        .when(~(F.col("fits") & F.col("agree")), "rescored")
        .when(F.col("rows") > 1, "merged")
    )
    return per_sale.select("sales_id", change.alias("change")).where("change IS NOT NULL")


def rows_after(sales: DataFrame, bookmark: Column) -> DataFrame:
    """Sales strictly after the bookmark; null timestamps are never read."""
    return sales.where(F.col("timestamp") > bookmark)


def since_bookmark(sales: DataFrame, bookmark: str | None) -> DataFrame:
    """id, timestamp, review, and the new bookmark (the greatest timestamp read) on every row."""
    b = parse_utc_timestamp(F.lit(bookmark or "1970-01-01T00:00:00"))
    new = rows_after(sales, b).select("id", "timestamp", "shopping_experience")
    top = new.agg(F.max("timestamp").alias("new_bookmark"))
    return new.crossJoin(F.broadcast(top))


# ---------------------------------------------------------------------------------------
# Learned scorer: a pyspark.ml pipeline fitted on stored labels.


def training_examples(labels: DataFrame) -> DataFrame:
    """Stored rows with a known label and text, with the label's index; repeats count as given."""
    known = F.array(*[F.lit(v) for v in SENTIMENT_LABELS])
    return labels.where(
        F.col("sentiment_result").isin(*SENTIMENT_LABELS) & F.col("text").isNotNull()
    ).select("text", (F.array_position(known, F.col("sentiment_result")) - 1).cast("double").alias("label"))


def fit_sentiment_model(labels: DataFrame, num_features: int = 1 << 17, max_iter: int = 20):
    """Fit tokens + word pairs -> hashed counts -> multinomial logistic regression.

    Word pairs let the model learn negation ("not great"); hashing keeps the feature
    space fixed however large the vocabulary grows, and the training pass is a
    distributed aggregation over the labels table.
    """
    stages = [
        RegexTokenizer(inputCol="text", outputCol="_words", pattern="[^a-z']+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="features", numFeatures=num_features),
        LogisticRegression(maxIter=max_iter, regParam=0.001, family="multinomial"),
    ]
    return Pipeline(stages=stages).fit(training_examples(labels))


def predict_labels(model, reviews: DataFrame, text: str = "text") -> DataFrame:
    """Add ``predicted``: the model's label, or 'na' for a null or blank review."""
    safe = reviews.withColumn("_text", F.col(text)).withColumn(text, F.coalesce(F.col(text), F.lit("")))
    scored = model.transform(safe)
    names = F.array(*[F.lit(v) for v in SENTIMENT_LABELS])
    blank = F.length(F.regexp_replace(F.col(text), r"[\s\p{Z}]+", "")) == 0
    predicted = F.when(blank, "na").otherwise(F.element_at(names, F.col("prediction").cast("int") + 1))
    return scored.withColumn("predicted", predicted).withColumn(text, F.col("_text")).drop("_text")
