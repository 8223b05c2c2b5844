"""Models trained on warehouse data: bounce and payment prediction, SKU recommendation and buyer segmentation."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    log1p,
    sequence,
    stack,
    stddev_pop,
    struct,
)

from tillhouse.functions.numbers import integer_divide, money_total, whole_number
from tillhouse.functions.times import day_start, local_day, local_hour
from tillhouse.functions.views import clicked_sku, is_product_page
from tillhouse.operators import orders
from tillhouse.operators.relational import (
    join_aggregate,
    all_not_null,
    top_n_per_group,
    union_all,
)
from tillhouse.operators.timeline import Timeline, reverse_sort_key, running_sum
from tillhouse.operators.visitors import flag_bounces
from tillhouse.sources.folders import materialize

logger = logging.getLogger(__name__)

# L2 regularization strength: the weight of the zero-coefficient prior, measured in training rows.
_PRIOR_ROWS = 10.0

# Smoothing pseudo-count: a SKU's transition probabilities get half weight at this many observed transitions.
_TRANSITION_PRIOR = 50.0


def _fit_and_predict(examples: DataFrame, split_day: date) -> DataFrame:
    """Fit a logistic regression on rows before ``split_day`` and predict a probability (``chance``) for the rest.

    ``examples`` has ``ts``, a boolean label ``outcome`` and a feature struct ``inputs``. String features are hashed,
    so null and unseen values contribute nothing. If the training set lacks either class, every row gets the
    smoothed base rate.
    """
    feature_names = examples.schema["inputs"].dataType.names
    examples = materialize(examples.select("*", "inputs.*").drop("inputs"))
    is_train = col("ts") < day_start(split_day)
    train_count, positive_count = (
        examples.filter(is_train).agg(count("*"), count_if("outcome")).first()
    )
    if positive_count in (0, train_count):
        logger.warning(
            "%d rows before %s do not show both outcomes; every row gets the base rate",
            train_count,
            split_day,
        )
        return examples.filter(~is_train).withColumn(
            "chance", lit((positive_count + 1) / (train_count + 2))
        )

    hashed = FeatureHasher(
        inputCols=feature_names, outputCol="features", numFeatures=1 << 13
    ).transform(examples)
    estimator = LogisticRegression(
        regParam=_PRIOR_ROWS / train_count, standardization=False, maxIter=50, tol=1e-5
    )
    model = estimator.fit(
        hashed.filter(is_train).withColumn("label", col("outcome").cast("double"))
    )
    return model.transform(hashed.filter(~is_train)).withColumn(
        "chance", vector_to_array(col("probability"))[1]
    )


def _time_of_day() -> Column:
    return integer_divide(local_hour(col("ts")), 3).cast("string").alias("time_of_day")


def predict_bounce_probability(views: DataFrame, split_day: date) -> DataFrame:
    """Predict the bounce probability of each entry on or after ``split_day``, using only features known at entry."""
    common_features = [
        col(f"common.{name}").alias(name) for name in ("ch", "is_new", "vc", "os")
    ]
    logged_in = (coalesce("common.uid", lit("")) != "").alias("logged_in")
    features = struct(
        *common_features,
        logged_in,
        col("page.page_id").alias("page_id"),
        _time_of_day(),
    ).alias("inputs")
    entries = flag_bounces(views, features).select(
        "seq", "ts", "inputs", col("bounced").alias("outcome")
    )
    return _fit_and_predict(entries, split_day).select(
        "seq", col("outcome").alias("bounced"), col("chance").alias("p_bounce")
    )


def _log_amount(amount_col: str) -> Column:
    return log1p(greatest(col(amount_col).cast("double"), lit(0.0)))


def predict_payment_probability(
    order_info: DataFrame, payment_info: DataFrame, split_day: date
) -> DataFrame:
    """Predict the on-time payment probability of each order on or after ``split_day`` from amounts and time of day."""
    adjustment_cols = ("coupon_reduce_amount", "activity_reduce_amount", "feight_fee")
    features = struct(
        _log_amount("total_amount").alias("log_total"),
        *[
            (_log_amount(name) > 0).alias(f"has_{name}")
            for name in ("total_amount", *adjustment_cols)
        ],
        _time_of_day(),
    )
    labelled_orders = orders.with_paid_flag(
        orders.deduplicate_orders(order_info), payment_info
    )
    examples = labelled_orders.select(
        "id", "ts", features.alias("inputs"), col("paid").alias("outcome")
    )
    return _fit_and_predict(examples, split_day).select(
        col("id").alias("order_id"),
        col("outcome").alias("paid"),
        col("chance").alias("p_paid"),
    )


def user_clicks(views: DataFrame) -> DataFrame:
    """Return ``user_id``, ``ts``, ``seq`` and ``sku_id`` for product clicks by logged-in users."""
    user_id = whole_number(col("common.uid")).alias("user_id")
    return (
        views.filter(is_product_page())
        .select(user_id, "ts", "seq", clicked_sku().alias("sku_id"))
        .dropna()
    )


def recommend_skus(views: DataFrame, split_day: date, limit: int = 10) -> DataFrame:
    """Recommend the top ``limit`` unclicked SKUs to each user with clicks before ``split_day``.

    A SKU's score is its popularity share plus its highest smoothed transition probability from any SKU the user
    has clicked. Each origin SKU has a ranked candidate list, and a fallback list ranks all SKUs by popularity alone.
    The threshold algorithm (Fagin et al., 2001) finds the exact top ``limit``: scan the head of each of the user's
    lists, and scan deeper only where the next candidate outranks the user's lowest-ranked current result.
    """
    clicks = user_clicks(views).filter(col("ts") < day_start(split_day))
    seen = materialize(clicks.select("user_id", "sku_id").distinct())
    candidates = materialize(_rank_candidates(clicks, seen))

    active_lists = union_all(
        seen.withColumnRenamed("sku_id", "origin"), seen.select("user_id").distinct()
    )
    sort_key = struct("score", reverse_sort_key("sku_id").alias("tie"))
    previous_results = []
    scanned_depth = 0
    depth = limit
    while not previous_results or not active_lists.isEmpty():
        positions = active_lists.withColumn(
            "place",
            explode(sequence(lit(scanned_depth + 1), lit(depth).cast("bigint"))),
        )
        candidate_batch = join_aggregate(positions, candidates, ["origin", "place"])
        unseen = (
            union_all(
                candidate_batch,
                seen.withColumn("is_seen", lit(True)),
                *previous_results,
            )
            .groupBy("user_id", "sku_id")
            .agg(F.max("score").alias("score"), count("is_seen").alias("seen_ct"))
            .filter(col("seen_ct") == 0)
        )
        top_skus = materialize(
            top_n_per_group(unseen, "user_id", [sort_key.desc()], limit)
        )
        thresholds = top_skus.filter(col("rank_no") == limit).select(
            "user_id", sort_key.alias("to_beat")
        )
        next_candidates = join_aggregate(
            active_lists, candidates.filter(col("place") == depth + 1), ["origin"]
        )
        next_candidates = next_candidates.join(thresholds, "user_id", "left")
        active_lists = materialize(
            next_candidates.filter(
                isnull("to_beat") | (sort_key > col("to_beat"))
            ).select("user_id", "origin")
        )
        previous_results = [top_skus]
        scanned_depth = depth
        depth = 8 * depth
    return top_skus.select("user_id", "rank_no", "sku_id", "score")


def _rank_candidates(clicks: DataFrame, seen: DataFrame) -> DataFrame:
    """Return each candidate's ``sku_id``, ``score`` and rank (``place``) per ``origin`` SKU.

    Rows with a null ``origin`` form the popularity-only fallback list.
    """
    popularity = seen.groupBy("sku_id").agg(
        (count("*") / max(seen.count(), 1)).alias("score")
    )

    timeline = Timeline.of(clicks, ["user_id"], ["ts", "seq"])
    current_sku = col("sku_id")
    previous_sku = col("previous.sku_id")
    transitions = (
        timeline.with_earlier(previous=timeline.latest("sku_id"))
        .rows.filter(current_sku != previous_sku)
        .select(
            stack(lit(2), previous_sku, current_sku, current_sku, previous_sku).alias(
                "origin", "sku_id"
            )
        )
        .groupBy("origin", "sku_id")
        .agg(count("*").alias("step_ct"))
    )
    transitions = join_aggregate(
        transitions,
        transitions.groupBy("origin").agg(F.sum("step_ct").alias("origin_ct")),
        ["origin"],
    )
    related_skus = join_aggregate(transitions, popularity, ["sku_id"]).select(
        "origin",
        "sku_id",
        (col("score") + col("step_ct") / (col("origin_ct") + _TRANSITION_PRIOR)).alias(
            "score"
        ),
    )

    candidates = materialize(
        union_all(related_skus, popularity).withColumn("minus_score", -col("score"))
    )
    ranked = (
        Timeline.of(candidates, ["origin"], ["minus_score", "sku_id"])
        .with_earlier(better=running_sum(lit(1)))
        .rows
    )
    return ranked.select(
        "origin", "sku_id", "score", (coalesce("better", lit(0)) + 1).alias("place")
    )


def segment_buyers(
    order_info: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Assign each buyer a k-means ``segment`` from standardized recency, frequency and monetary (RFM) features."""
    buyers = materialize(
        orders.deduplicate_orders(order_info.filter(all_not_null("user_id")))
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), local_day(F.max("ts"))).alias("recency_days"),
            count("*").alias("order_ct"),
            money_total("total_amount").alias("amount"),
        )
    )
    features = {
        "recency": col("recency_days"),
        "frequency": log1p("order_ct"),
        "spend": _log_amount("amount"),
    }
    stats = buyers.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features.values()]
    ).first()
    scaled = {
        name: (features[name] - mean) / stddev
        for name, (mean, stddev) in zip(features, stats)
        if stddev
    }
    if not scaled:
        return buyers.withColumn("segment", lit(0))
    assembled = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        buyers.withColumns(scaled)
    )
    model = KMeans(
        k=num_segments, seed=0, maxIter=100, tol=1e-2, predictionCol="segment"
    ).fit(assembled)
    return model.transform(assembled).select(*buyers.columns, "segment")
