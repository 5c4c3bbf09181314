"""Which client addresses are robots, learned from how reviewed addresses behave."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    col,
    count,
    count_if,
    exp,
    get,
    hour,
    lit,
    log1p,
    struct,
    substring,
    when,
)

from footfall.analytics import measures
from footfall.analytics.visits import is_static_asset
from footfall.functions import agents, clock
from footfall.functions.columns import total
from footfall.operators.joins import lookup_join
from footfall.sources.access_log import with_derived
from footfall.storage import files
from footfall.storage.scratch import materialize

HIT_COLUMNS = (
    "remote_addr",
    "ts",
    "method",
    "url",
    "status",
    "referer_domain",
    "http_user_agent",
)
HOLDOUT_SUFFIXES = ("0", "1", "2")
_NOT_MODIFIED = 304
_NIGHT_END_HOUR = 6
_APPROX_DISTINCT_RSD = 0.1


def _features() -> list[Column]:
    """Aggregates of an address's hits. None looks at the address itself."""
    habits = [
        is_static_asset(),
        col("referer_domain").isNull(),
        col("status") >= measures.CLIENT_ERROR,
        col("status") == _NOT_MODIFIED,
        col("method") == "HEAD",
        col("url") == "/robots.txt",
        hour("ts") < _NIGHT_END_HOUR,
        agents.has_robot_keyword("http_user_agent"),
    ]
    second = clock.to_epoch_seconds("ts")
    varying = [
        col("url"),
        *(clock.period_index(second, span) for span in (clock.MINUTE, clock.DAY)),
    ]
    return [
        log1p(count("*")),
        *(count_if(habit) / count("*") for habit in habits),
        *(
            log1p(approx_count_distinct(value, _APPROX_DISTINCT_RSD))
            for value in varying
        ),
    ]


def build_address_features(hits: DataFrame) -> DataFrame:
    """One array of `behaviour` figures per address, from a single aggregation of fixed size."""
    typed = with_derived(hits, "ts", "url", "referer_domain")
    return typed.groupBy("remote_addr").agg(array(*_features()).alias("behaviour"))


def latest_labels(reviews: DataFrame) -> DataFrame:
    """Each address's latest decided verdict as `label`. On one day, robot wins."""
    decided = reviews.filter(col("is_robot").isNotNull())
    latest = F.max(struct("reviewed_on", "is_robot"))
    return decided.groupBy("remote_addr").agg(latest["is_robot"].alias("label"))


def train_robot_model(examples: DataFrame, model_path: str) -> LogisticRegressionModel:
    """Fit a model to rows of `behaviour` and `label`, and save it to a new folder."""
    # One faint example of either class keeps the fit defined while labels are few or one-sided.
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        array_repeat(lit(0.0), len(_features())), col("id").cast("double"), lit(0.01)
    )
    weighted = examples.selectExpr(
        "behaviour", "double(label) AS label", "1D AS weight"
    )
    rows = weighted.union(prior).withColumn("features", array_to_vector("behaviour"))
    model = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-4
    ).fit(rows)
    with files.publishing(examples.sparkSession, model_path) as draft:
        model.save(draft)
    return model


def score(model: LogisticRegressionModel, addresses: DataFrame) -> DataFrame:
    """Replace each row's `behaviour` with its `robot_score`, from 0 to 1.

    The model becomes a plain expression. Its own `transform` would send the training summary, and
    with it the session, to every task, which fails once the session has observed metrics.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    margin = (
        sum(get("behaviour", place) * weight for place, weight in weights)
        + model.intercept
    )
    robot_score = F.round(1 / (1 + exp(-margin)), 6)
    return addresses.withColumn("robot_score", robot_score).drop("behaviour")


def score_hits(hits: DataFrame, model_path: str) -> DataFrame:
    """Score the addresses of later hits with a saved model."""
    return score(LogisticRegressionModel.load(model_path), build_address_features(hits))


def classify_robots(hits: DataFrame, reviews: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model, and score every address.

    Addresses with one of the `HELD_OUT_ENDINGS` take no part in training, so their labels can
    measure the model.
    """
    addresses = (
        materialize(build_address_features(hits))
        .join(latest_labels(reviews), "remote_addr", "left")
        .withColumn("held_out", substring("remote_addr", -1, 1).isin(*HOLDOUT_SUFFIXES))
    )
    examples = materialize(addresses.filter("label IS NOT NULL AND NOT held_out"))
    return score(train_robot_model(examples, model_path), addresses)


def human_page_views(
    hits: DataFrame, scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Each page's views, and its views and visitors without addresses that score as robots."""
    human = col("robot_score") < threshold
    views = (
        with_derived(hits, "url")
        .groupBy("url", "remote_addr")
        .agg(measures.count("views"))
    )
    scores = scores.select("remote_addr", "robot_score")
    return (
        lookup_join(materialize(views), scores, ["remote_addr"])
        .groupBy("url")
        .agg(
            *measures.sum_columns("views"),
            total(when(human, col("views"))).alias("human_views"),
            count_if(human).alias("human_ips"),
        )
    )
