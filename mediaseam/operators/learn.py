"""Learned predictions over catalog fields, trained with Spark ML.

Features are built with DataFrame expressions (one-hot categories, multi-hot
genre and studio sets, log-scaled counts) and fitted with distributed
estimators; nothing is collected to the driver but the model coefficients.
Held-out rows (``id % 5 == 0``) never reach the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaseam.functions.dates import date_value

# Held-out test rows: ids divisible by this number.
HOLDOUT_MODULUS = 5


def _text(c: str) -> F.Column:
    """A category value; NULL and the empty text become their own named levels."""
    return F.when(F.col(c) == "", F.lit("<empty>")).otherwise(F.coalesce(F.col(c), F.lit("<null>")))


def _log_count(c: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def _feature_frame(docs: DataFrame, with_anime_fields: bool) -> DataFrame:
    names = F.array_distinct(F.filter(F.col("genres.name"), lambda n: n.isNotNull() & (n != "")))
    cols = [
        F.col("id"),
        _text("media_type").alias("f_media_type"),
        _text("status").alias("f_status"),
        F.coalesce(names, F.array().cast("array<string>")).alias("f_genres"),
        _log_count("num_list_users").alias("f_users"),
        _log_count("popularity").alias("f_popularity"),
        F.coalesce(F.year(date_value(F.col("start_date"))).cast("double"), F.lit(0.0)).alias("f_year"),
        F.year(date_value(F.col("start_date"))).isNull().cast("double").alias("f_year_missing"),
        _log_count("synopsis_len").alias("f_synopsis"),
    ]
    if with_anime_fields:
        studios = F.transform(F.filter(F.col("studios.id"), lambda s: s.isNotNull()), lambda s: s.cast("string"))
        cols += [
            _text("rating").alias("f_rating"),
            _text("source").alias("f_source"),
            F.coalesce(F.array_distinct(studios), F.array().cast("array<string>")).alias("f_studios"),
            _log_count("num_episodes").alias("f_episodes"),
        ]
    return docs.withColumn("synopsis_len", F.length("synopsis")).select(*cols, *[c for c in docs.columns
                                                                               if c in ("mean", "nsfw", "kind")])


def _pipeline(categorical: list[str], sets: list[str], numeric: list[str], estimator) -> Pipeline:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
        encoded.append(f"{c}_oh")
    for c in sets:
        stages.append(CountVectorizer(inputCol=c, outputCol=f"{c}_mh", binary=True, minDF=1.0,
                                      vocabSize=(1 << 31) - 1))
        encoded.append(f"{c}_mh")
    stages.append(VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"))
    stages.append(estimator)
    return Pipeline(stages=stages)


# Ridge prior strength in pseudo-observations: a category level seen n times
# keeps about n / (n + PRIOR_ROWS) of its raw effect.
PRIOR_ROWS = 30.0


def predict_score(anime: DataFrame) -> DataFrame:
    """``anime_id, predicted_mean`` for held-out scored anime and unscored anime.

    An additive model over media type, genre set and studio set, fitted as
    unstandardized ridge regression so that rare levels are shrunk towards
    the mean in proportion to how rarely they occur.
    """
    frame = _feature_frame(anime, with_anime_fields=True).withColumn("label", F.col("mean"))
    held_out = (F.col("id") % HOLDOUT_MODULUS) == 0
    train = frame.where(F.col("label").isNotNull() & ~held_out)
    score = frame.where(F.col("label").isNull() | held_out)
    n_train = max(train.count(), 1)
    estimator = LinearRegression(featuresCol="features", labelCol="label", regParam=PRIOR_ROWS / n_train,
                                 elasticNetParam=0.0, standardization=False, maxIter=100, solver="l-bfgs")
    model = _pipeline(["f_media_type"], ["f_genres", "f_studios"], [], estimator).fit(train)
    pred = model.transform(score)
    clipped = F.least(F.greatest(F.coalesce(F.col("prediction"), F.lit(6.5)), F.lit(1.0)), F.lit(10.0))
    return pred.select(F.col("id").alias("anime_id"), clipped.alias("predicted_mean"))


# Labelled nsfw values; the label is "not white".
NSFW_LABELS = ("white", "gray", "black")


def predict_unsafe(anime: DataFrame, manga: DataFrame) -> DataFrame:
    """``kind, id, p_unsafe`` for held-out labelled titles and titles without a valid label."""
    a = _feature_frame(anime.withColumn("kind", F.lit("anime")), with_anime_fields=False)
    m = _feature_frame(manga.withColumn("kind", F.lit("manga")), with_anime_fields=False)
    frame = a.unionByName(m).withColumn("f_kind", F.col("kind"))
    labelled = F.col("nsfw").isNotNull() & F.col("nsfw").isin(list(NSFW_LABELS))
    frame = frame.withColumn("label", F.when(labelled, (F.col("nsfw") != "white").cast("double")))
    held_out = (F.col("id") % HOLDOUT_MODULUS) == 0
    train = frame.where(labelled & ~held_out)
    score = frame.where(~labelled | held_out)
    model = _pipeline(["f_media_type", "f_status", "f_kind"], ["f_genres"],
                      ["f_users", "f_popularity", "f_year", "f_year_missing", "f_synopsis"],
                      LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                                         maxIter=100)).fit(train)
    pred = model.transform(score)
    p = F.coalesce(vector_to_array("probability")[1], F.lit(0.5))
    return pred.select("kind", "id", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p_unsafe"))
