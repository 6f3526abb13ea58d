"""Models over the sales and claim history: store segments, claim risk,
monthly forecasts and store-month anomalies.

Features are built with Spark aggregates and windows; fitting uses Spark ML
estimators (k-means, logistic regression) or closed-form least squares from
grouped sums, so training and scoring stay distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START, month_index, month_start
from shelflife.functions.rules import valid_claim
from shelflife.sources.tables import RetailTables

MONTHS = list(range(1, 13))


def _full_months(v: CurrentView) -> DataFrame:
    """Dated current sales in calendar months that ended before the cutoff's month."""
    first_partial = v.cutoff.replace(day=1)
    return v.sales.where(F.col("sale_date").isNotNull() & (F.col("sale_date") < F.lit(first_partial)))


# ---------------------------------------------------------------- segments


def store_profiles(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START) -> DataFrame:
    """Per physical store: total units and the share of units in each calendar month (1-12)."""
    v = CurrentView(tables, cutoff, start)
    stores = v.physical_stores
    per_store = (_full_months(v).groupBy("store_id", F.month("sale_date").alias("month"))
                 .agg(F.sum("quantity").alias("units")))
    per_physical = (per_store.join(stores.select("store_id", "canonical_store_id"), "store_id")
                    .groupBy("canonical_store_id")
                    .pivot("month", MONTHS).agg(F.sum("units")).na.fill(0))
    total = sum(F.col(str(m)) for m in MONTHS)
    shares = [F.when(total > 0, F.col(str(m)) / total).otherwise(0.0).alias(f"share_m{m:02d}") for m in MONTHS]
    names = stores.where(F.col("store_id") == F.col("canonical_store_id")).select(
        "canonical_store_id", "store_name", "city", "country")
    return per_physical.select("canonical_store_id", total.alias("total_units"), *shares).join(
        names, "canonical_store_id")


def store_segments(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                   k: int = 4, seed: int = 7) -> DataFrame:
    """Group physical stores into ``k`` segments by their monthly unit profile.

    The profile is the share of a store's units in each calendar month plus
    the log of its total units (standardised), so segments separate both
    seasonality and size. Store ids of one physical store are merged first.
    """
    # Fitting passes over the profiles several times: checkpoint them to the
    # shared checkpoint folder so each pass reads the small result, not the feed.
    # The first centres are drawn by a row's place, so a fixed order makes runs agree.
    profiles = (store_profiles(tables, cutoff, start)
                .withColumn("log_units", F.log1p(F.greatest(F.col("total_units"), F.lit(0))))
                .repartition("canonical_store_id").sortWithinPartitions("canonical_store_id").checkpoint())
    features = [f"share_m{m:02d}" for m in MONTHS] + ["log_units"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(profiles)
    peak = F.array_position(F.array(*[F.col(f"share_m{m:02d}") for m in MONTHS]),
                            F.array_max(F.array(*[F.col(f"share_m{m:02d}") for m in MONTHS])))
    return (model.transform(profiles)
            .select("canonical_store_id", "store_name", "city", "country", F.col("segment").cast("int"),
                    F.col("total_units").cast("bigint"), peak.cast("int").alias("peak_month"))
            .orderBy("segment", "canonical_store_id"))


# ---------------------------------------------------------------- claim risk


def claim_features(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START) -> DataFrame:
    """One row per current sale with its features and whether it drew a valid claim."""
    v = CurrentView(tables, cutoff, start)
    claimed = (v.claims_with_sales().where(valid_claim(F.col("claim_date"), F.col("sale_date")))
               .select("sale_id").distinct().withColumn("label", F.lit(1.0)))
    sales = (v.sales.where(F.col("sale_date").isNotNull())
             .join(v.product_category("inner").select("product_id", "category_name", "launch_date", "price"),
                   "product_id")
             .join(v.stores.select("store_id", "country"), "store_id"))
    return (sales.join(claimed, "sale_id", "left")
            .select("sale_id", "sale_date", "product_id",
                    F.coalesce(F.col("category_name"), F.lit("unknown")).alias("category_name"),
                    F.coalesce(F.col("country"), F.lit("unknown")).alias("country"),
                    F.coalesce(F.datediff("sale_date", "launch_date"), F.lit(0)).cast("double").alias("days_since_launch"),
                    F.log1p(F.greatest(F.coalesce(F.col("quantity"), F.lit(0)), F.lit(0)).cast("double")).alias("log_quantity"),
                    F.log1p(F.coalesce(F.col("price"), F.lit(0)).cast("double")).alias("log_price"),
                    F.coalesce(F.col("label"), F.lit(0.0)).alias("label")))


def _risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["category_name", "country"], outputCols=["category_idx", "country_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_idx", "country_idx"], outputCols=["category_vec", "country_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["category_vec", "country_vec", "product_rate", "days_since_launch",
                                   "log_quantity", "log_price"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _with_product_rate(df: DataFrame, train: DataFrame, prior_weight: float = 50.0) -> DataFrame:
    """Each product's smoothed claim rate in the training rows (shrunk toward the overall rate).

    Rates are one number per product, so they are sent to the sales; every
    pass of the fit would otherwise shuffle all sales by product.
    """
    overall = train.agg(F.avg("label").alias("overall"))
    rates = (train.groupBy("product_id").agg(F.sum("label").alias("claims"), F.count(F.lit(1)).alias("n"))
             .crossJoin(F.broadcast(overall))
             .select("product_id", ((F.col("claims") + F.lit(prior_weight) * F.col("overall"))
                                    / (F.col("n") + F.lit(prior_weight))).alias("product_rate")))
    return (df.join(F.broadcast(rates), "product_id", "left").crossJoin(F.broadcast(overall))
            .withColumn("product_rate", F.coalesce(F.col("product_rate"), F.col("overall"))).drop("overall"))


def claim_risk_model(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                     train_before: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Score each current sale's chance of a valid warranty claim.

    A logistic regression on category, country, the product's past claim
    rate, days since launch, quantity and price is trained on sales dated
    before ``train_before`` (old enough for their claims to have arrived) and
    scores every sale. Returns sale_id, the features, the observed label and
    claim_probability.
    """
    # Indexing, scaling and the solver each pass over the features: checkpoint
    # them once to the shared checkpoint folder.
    features = claim_features(tables, cutoff, start).checkpoint()
    train = features.where(F.col("sale_date") < F.lit(train_before))
    model = _risk_pipeline().fit(_with_product_rate(train, train))
    scored = model.transform(_with_product_rate(features, train))
    probability = F.element_at(vector_to_array(F.col("probability")), 2)
    return scored.select("sale_id", "sale_date", "product_id", "category_name", "country", "days_since_launch",
                         F.col("label").cast("int").alias("claimed"), probability.alias("claim_probability"))


# ---------------------------------------------------------------- forecast


def monthly_category_units(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                           start: dt.date = SALES_START) -> DataFrame:
    """Units per category name and full calendar month."""
    v = CurrentView(tables, cutoff, start)
    per_product = (_full_months(v).groupBy("product_id", month_start(F.col("sale_date")).alias("month_start"))
                   .agg(F.sum("quantity").alias("units")))
    return (per_product.join(v.products, "product_id").join(v.category, "category_id")
            .groupBy("category_name", "month_start").agg(F.sum("units").alias("units")))


def monthly_units_forecast(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                           horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of units per category from its monthly history.

    Model: a least-squares linear trend over the month index plus a seasonal
    offset per calendar month (the mean residual of that month). Fitting is
    closed-form from grouped sums, one small aggregate per category. The
    forecast starts at the cutoff's (partial) month.
    """
    history = (monthly_category_units(tables, cutoff, start)
               .withColumn("t", month_index(F.col("month_start")).cast("double"))
               .withColumn("y", F.col("units").cast("double")))
    fit = (history.groupBy("category_name")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
                F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"))
           .withColumn("den", F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
           .withColumn("slope", F.when(F.col("den") != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy"))
                                       / F.col("den")).otherwise(0.0))
           .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
           .select("category_name", "slope", "intercept"))
    seasonal = (history.join(fit, history["category_name"].eqNullSafe(fit["category_name"])).drop(fit["category_name"])
                .withColumn("residual", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
                .groupBy("category_name", F.month("month_start").alias("month"))
                .agg(F.avg("residual").alias("seasonal")))
    first = cutoff.replace(day=1)
    steps = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    future = (fit.select("category_name", "slope", "intercept", steps.alias("step"))
              .withColumn("month_start", F.add_months(F.lit(first), F.col("step")))
              .withColumn("month", F.month("month_start"))
              .withColumn("t", month_index(F.col("month_start")).cast("double")))
    joined = (future.join(seasonal, future["category_name"].eqNullSafe(seasonal["category_name"])
                          & (future["month"] == seasonal["month"]), "left")
              .drop(seasonal["category_name"]).drop(seasonal["month"]))
    forecast = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("t")
                          + F.coalesce(F.col("seasonal"), F.lit(0.0)))
    return (joined.select("category_name", "month_start", F.round(forecast, 1).alias("forecast_units"))
            .orderBy("category_name", "month_start"))


# ---------------------------------------------------------------- anomalies


def store_sales_anomalies(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                          threshold: float = 3.0, min_months: int = 6) -> DataFrame:
    """Store months whose units depart sharply from the store's own history.

    For each store id and full month, the expected units and spread are the
    mean and standard deviation of that store's other full months; a month
    is flagged when its z-score reaches ``threshold`` in either direction.
    Stores with fewer than ``min_months`` months are not judged.
    """
    v = CurrentView(tables, cutoff, start)
    monthly = (_full_months(v).groupBy("store_id", month_start(F.col("sale_date")).alias("month_start"))
               .agg(F.sum("quantity").cast("double").alias("units")))
    w = Window.partitionBy("store_id")
    stats = (monthly.withColumn("n", F.count(F.lit(1)).over(w))
             .withColumn("s1", F.sum("units").over(w))
             .withColumn("s2", F.sum(F.col("units") * F.col("units")).over(w)))
    # Leave-one-out mean and variance of the store's other months.
    others = F.col("n") - 1
    mean = (F.col("s1") - F.col("units")) / others
    var = ((F.col("s2") - F.col("units") * F.col("units")) - others * mean * mean) / (others - 1)
    scored = (stats.where(F.col("n") >= min_months)
              .withColumn("expected_units", mean)
              .withColumn("spread", F.sqrt(F.greatest(var, F.lit(0.0))))
              .withColumn("z_score", F.when(F.col("spread") > 0,
                                            (F.col("units") - F.col("expected_units")) / F.col("spread"))))
    return (scored.where(F.abs(F.col("z_score")) >= threshold)
            .select("store_id", "month_start", F.col("units").cast("bigint").alias("units"),
                    F.round("expected_units", 1).alias("expected_units"), F.round("z_score", 2).alias("z_score"),
                    F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"))
            .orderBy("store_id", "month_start"))
