"""Changes in what the sales feed delivers from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.dates import month_start
from shelflife.sources.tables import RetailTables

# The two-sample Kolmogorov-Smirnov limit at 1%, to be multiplied by sqrt((n + m) / (n * m)).
LIMIT = 1.63


def feed_drift_report(tables: RetailTables, limit: float = LIMIT) -> DataFrame:
    """Whether stores, products, quantities and delays of a feed month are distributed as in the month before.

    Rows count as received. Each month is reduced to a histogram per measure;
    two months' histograms are merged by value, and the distance is the largest
    difference between their cumulative shares. Months without rows are passed over.
    """
    rows = tables.store_sales.withColumn("feed_month", month_start(F.col("loaded_at").cast("date")))
    delay = F.datediff(F.col("loaded_at").cast("date"), "sale_date")
    no_number, no_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    measures = {"store_id": (no_number, F.col("store_id")), "product_id": (no_number, F.col("product_id")),
                "quantity": (F.col("quantity").cast("long"), no_text), "delay_days": (delay.cast("long"), no_text)}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), number.alias("number"), text.alias("text"))
                               for name, (number, text) in measures.items()]))
    counts = rows.select("feed_month", each.alias("m")).groupBy("feed_month", "m.measure", "m.number", "m.text").agg(F.count("*").alias("rows"))
    months = rows.groupBy("feed_month").agg(F.count("*").alias("month_rows"))
    calendar = Window.orderBy("feed_month")  # one row per month of the feed
    months = months.select("feed_month", "month_rows", F.lead("feed_month").over(calendar).alias("next_month"),
                           F.lag("month_rows").over(calendar).alias("previous_rows"))
    # a histogram is compared twice: with the month before and with the one after
    sides = F.explode(F.array(F.struct(F.col("feed_month").alias("month"), F.col("rows").alias("now"), F.lit(0).cast("long").alias("before")),
                              F.struct(F.col("next_month").alias("month"), F.lit(0).cast("long").alias("now"), F.col("rows").alias("before"))))
    merged = (counts.join(months, "feed_month").select("measure", "number", "text", sides.alias("s"))
              .groupBy("s.month", "measure", "number", "text").agg(F.sum("s.now").alias("now"), F.sum("s.before").alias("before")))
    upto = Window.partitionBy("month", "measure").orderBy("number", "text")
    n, m = F.col("month_rows").cast("double"), F.col("previous_rows").cast("double")
    shares = (merged.select("month", "measure", F.sum("now").over(upto).alias("now"), F.sum("before").over(upto).alias("before"))
              .join(months.where("previous_rows IS NOT NULL"), F.col("month") == F.col("feed_month")))
    apart = F.abs(F.col("now") * m - F.col("before") * n) / (n * m)
    return (shares.groupBy("feed_month", "measure", F.col("month_rows").alias("row_count"), F.col("previous_rows").alias("previous_row_count"))
            .agg(F.max(apart).alias("distance"), F.first(F.sqrt((n + m) / (n * m))).alias("spread"))
            .select("feed_month", "measure", "row_count", "previous_row_count", "distance", (F.col("distance") > limit * F.col("spread")).alias("changed")))
