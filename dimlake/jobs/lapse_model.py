"""Predict churn: which customers active in January will lapse by placing no orders that year."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lead, log1p

from dimlake.functions.dates import month_index_range
from dimlake.plans import activity
from dimlake.plans.dimensions import dim_customer
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import order_totals
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import create_local_df
from dimlake.workspace import staged, make_unique_name

MODEL = "lapse_model"
SCORES = "customer_lapse_scores"

FEATURES = ["recent_orders", "earlier_orders", "has_earlier_years"]


def build_january_examples(snapshot: DataFrame) -> DataFrame:
    """Build features and a label per customer and year, for customers active in that January.

    Features use only past data. The ``lapsed`` label comes from the next January's snapshot and is
    null if there is none.
    """
    window = Window.partitionBy("customer_sk").orderBy("date_sk")
    prior_avg = avg("orders_12m").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        snapshot.filter("date_sk % 10000 = 101")
        .select(
            "customer_sk",
            "is_active",
            expr("int(date_sk div 10000) AS year"),
            "orders_12m",
            (lead("orders_12m").over(window) == 0).alias("lapsed"),
            F.round(log1p("orders_12m"), 2).alias("recent_orders"),
            F.round(log1p(coalesce(prior_avg, "orders_12m")), 2).alias(
                "earlier_orders"
            ),
            prior_avg.isNotNull().cast("double").alias("has_earlier_years"),
        )
        .filter("is_active")
        .drop("is_active")
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression model.

    The features have low cardinality, so identical examples are aggregated in one pass and the
    optimizer iterates over weighted rows instead of all customers. One zero-feature example per
    class keeps the model defined when the training data is empty or contains only one class.
    """
    weighted = examples.groupBy(
        *FEATURES, col("lapsed").cast("double").alias("label")
    ).count()
    priors = [(*[0.0] * len(FEATURES), label, 1) for label in (0.0, 1.0)]
    weighted = weighted.union(
        create_local_df(examples.sparkSession, priors, weighted.schema.toDDL())
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.001, maxIter=50, tol=1e-5),
    ]
    with staged(weighted.orderBy(weighted.columns), "lapse_cells") as training_df:
        return Pipeline(stages=stages).fit(training_df)


def score_customers(
    mirror: Mirror,
    star: Namespace,
    year: int,
    first_year: int = activity.FIRST_STATUS_YEAR,
) -> DataFrame:
    """Train on the years before ``year``, then save the model and the scores for that January.

    Orders placed in ``year`` or later do not leak into the scores; they only set the true label.
    """
    months = month_index_range(first_year, year + 1)[:-11]
    runs = activity.activity_runs(
        order_totals(mirror), dim_customer(mirror.customer), months
    )
    model_path = f"{star.path(MODEL)}/{make_unique_name(str(year))}"
    with staged(
        build_january_examples(activity.monthly_snapshot(runs, months)), "lapse"
    ) as examples:
        train(examples.filter(col("year") < year)).save(model_path)
        # Reload the model: the fitted one references the session and cannot be sent to executors.
        scored = PipelineModel.load(model_path).transform(
            examples.filter(col("year") == year)
        )
        lapse_score = vector_to_array(col("probability"))[1].alias("lapse_score")
        return star.save(
            SCORES, scored.select("customer_sk", "orders_12m", "lapsed", lapse_score)
        )
