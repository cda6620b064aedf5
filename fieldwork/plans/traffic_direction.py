"""Whether a page's views will fall, stay or rise from one day to the next.

Every page's series lies in one row, so the features of all its days are made
inside the row. A day's features come from the calendar and earlier days only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.plans.traffic import HOLD_OUT, series
from fieldwork.session import output_dir
from fieldwork.sources.files import write_json
from fieldwork.sources.tables import read_table

CLASSES = ["DOWN", "STAY", "UP"]
# Days of history that the features of a day look back on.
HISTORY = 14


def direction_examples(raw: DataFrame) -> tuple[DataFrame, int]:
    """Columns page, i (day number from 0), day, label (0 to 2, as in
    ``CLASSES``) and features, from the second day on, and the number of days.
    Gaps count as 0 views, and so do days before the first."""
    rows, first, n_days = series(raw)
    views = F.transform("x", lambda v: F.coalesce(v, F.lit(0)).cast("double"))

    def example(i: Column) -> Column:
        back = lambda k: F.when(i >= k, F.get("x", i - k)).otherwise(0.0)
        today, last = F.get("x", i), back(1)
        mean = lambda days: sum((back(k) for k in range(1, days + 1)), F.lit(0.0)) / days
        log = F.log1p
        weekday = F.dayofweek(F.date_add(F.lit(first), i))
        features = [
            log(last) - log(mean(7)), log(last) - log(mean(HISTORY)), log(back(7)) - log(last), log(back(6)) - log(back(7)),
            log(back(7)) - log(back(8)), log(last) - log(back(2)), F.signum(last - back(2)), log(mean(7)),
            1 / (1 + last), (last == 0).cast("double"), (mean(7) == 0).cast("double"),
            *[(weekday == d).cast("double") for d in range(1, 8)]]
        return F.struct(i.alias("i"), F.date_add(F.lit(first), i).alias("day"),
                        (F.signum(today - last) + 1).alias("label"), F.array(*features).alias("values"))

    days = F.transform(F.sequence(F.lit(1), F.lit(max(n_days - 1, 1))), example)
    found = rows.select("page", views.alias("x")).select("page", F.inline(days)).where(F.col("i") < n_days)
    return found.withColumn("features", array_to_vector("values")).drop("values"), n_days


def traffic_direction_from(raw: DataFrame, folder: str, hold_out: int = HOLD_OUT) -> DataFrame:
    """One row per page and held-out day: label, prediction and the
    probability of each class, by a multinomial logistic model of the earlier
    days. The model and a report of its accuracy are saved below ``folder``."""
    examples, n_days = direction_examples(raw)
    earlier = examples.where((F.col("i") < n_days - hold_out) & (F.col("i") >= min(HISTORY, max(n_days - hold_out - 1, 1))))
    model = LogisticRegression(family="multinomial", maxIter=50, regParam=1e-4).fit(earlier)
    model.write().overwrite().save(f"{folder}/model")
    commonest = earlier.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    named = lambda c: F.get(F.lit(CLASSES), F.col(c).cast("int"))
    held = model.transform(examples.where(F.col("i") >= n_days - hold_out)).withColumn("p", vector_to_array("probability"))
    share = lambda k: F.coalesce(F.get("p", F.lit(k)), F.lit(0.0))
    report = held.agg(F.count("*").alias("examples"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                      F.avg((F.col("label") == F.lit(commonest)).cast("double")).alias("accuracy_of_commonest"))
    write_json(report, f"{folder}/report")
    return held.select("page", "day", named("label").alias("label"), named("prediction").alias("prediction"),
                       share(0).alias("p_down"), share(1).alias("p_stay"), share(2).alias("p_up"))


def traffic_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted direction of each page's views on the last 30 days."""
    raw = read_table(spark, root, "page_traffic")
    return traffic_direction_from(raw, output_dir(spark, "traffic_direction_model"))
