"""Single adverts over time: how long they stay listed, which open ones are worth a visit, which offer the same motorcycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearshift.operators.components import connected_components
from gearshift.operators.ordered import sequence_within
from gearshift.operators.recommend import value_label

TRAITS = ("brand", "model", "year", "km", "province")


def advert_lifecycles(clean: DataFrame) -> DataFrame:
    """First and last sighting of every advert (``url``) and the moves of its asking price between sightings.

    A sighting is a snapshot date, priced at the lowest price of the advert's rows
    of that date; rows without a date are no sightings.  Rows are reduced to
    sightings before they are brought together by advert, so an advert that
    was collected very often has at most one entry a day in one task.
    """
    daily = (clean.where("url is not null and snapshot_date is not null")
             .groupBy("url", "snapshot_date").agg(F.min("price").alias("price")))
    history = daily.groupBy("url").agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "price"))).alias("seen"))
    prices = F.transform("seen", lambda s: s["price"])
    steps = F.zip_with(F.slice("prices", 2, F.size("prices")), F.slice("prices", 1, F.size("prices") - 1),
                       lambda later, earlier: F.signum(later - earlier))
    told = history.withColumn("prices", prices).withColumn("steps", steps).select(
        "url", F.element_at("seen", 1)["snapshot_date"].alias("first_seen"),
        F.element_at("seen", -1)["snapshot_date"].alias("last_seen"), F.size("seen").cast("long").alias("sightings"),
        F.element_at("prices", 1).alias("first_price"), F.element_at("prices", -1).alias("last_price"),
        F.size(F.filter("steps", lambda s: s < 0)).cast("long").alias("price_cuts"),
        F.size(F.filter("steps", lambda s: s > 0)).cast("long").alias("price_rises"))
    return told.select(
        "url", "first_seen", "last_seen", "sightings", F.datediff("last_seen", "first_seen").alias("days_seen"), "first_price",
        "last_price", "price_cuts", "price_rises",
        (100 * (F.col("last_price") - F.col("first_price")) / F.col("first_price")).alias("price_change_pct"))


def score_open_adverts(clustered: DataFrame, summary: DataFrame) -> DataFrame:
    """Adverts seen in the latest snapshot month, each scored against the median price of its cell.

    ``summary`` is the cell summary over all months.  An advert counts with its
    latest date, the lowest price of that date and the cell of that price, the
    first by name if several rows have it; one aggregate finds all three.
    """
    latest = F.last_day(clustered.agg(F.max("snapshot_date")).scalar())
    now = F.min(F.struct((-F.unix_date("snapshot_date")).alias("age"), "price", "cluster_id", "snapshot_date"))
    seen = (clustered.where((F.last_day("snapshot_date") == latest) & F.col("url").isNotNull())
            .groupBy("url").agg(now.alias("now")).select("url", "now.snapshot_date", "now.cluster_id", "now.price"))
    cells = summary.select(F.concat_ws("__", "age_band", "km_band").alias("cluster_id"),
                           F.col("median_price").alias("cell_median_price"), "coverage_status")
    # One row per grid cell: safe to broadcast.
    return (seen.join(F.broadcast(cells), "cluster_id")
            .withColumn("relative_discount_pct", 100 * (F.col("cell_median_price") - F.col("price")) / F.col("cell_median_price"))
            .select("url", "snapshot_date", "cluster_id", "price", "cell_median_price", "coverage_status",
                    "relative_discount_pct", value_label(F.col("relative_discount_pct")).alias("value_label")))


def time_on_market(clustered: DataFrame) -> DataFrame:
    """Per cell, the share of adverts still listed after 30 and 90 days and the median time on the market.

    An advert runs from its earliest listing date to its last sighting and counts
    in the cell of that sighting.  If it was seen in the latest snapshot month it is
    still open, and its end is unknown.  The shares are Kaplan-Meier estimates:
    at every duration, the adverts that went are compared with those listed at
    least as long, so that open adverts count for as long as they were watched.

    One aggregate finds each advert's end; what follows works on one row per
    cell and duration.
    """
    seen = F.struct((-F.unix_date("snapshot_date")).alias("age"), "cluster_id", F.last_day("snapshot_date").alias("month"))
    adverts = (clustered.where("url is not null and snapshot_date is not null").groupBy("url")
               .agg(F.min(seen).alias("last"), F.max("snapshot_date").alias("last_seen"), F.min("listing_date").alias("listed")))
    days = F.greatest(F.datediff("last_seen", "listed"), F.lit(0)).alias("days")
    monthly = adverts.groupBy("last.cluster_id", "last.month", days).agg(F.count(F.lit(1)).alias("n"))
    ends = monthly.groupBy("cluster_id", "days").agg(
        F.sum("n").alias("n"), F.max("month").alias("month"), F.max_by("n", "month").alias("n_latest"))
    still_open = F.when(F.col("month") == F.max("month").over(Window.partitionBy(F.lit(0))), F.col("n_latest")).otherwise(0)
    by_days = Window.partitionBy("cluster_id").orderBy("days")
    at_least = by_days.rowsBetween(0, Window.unboundedFollowing)
    stayed = ends.withColumn("open", still_open).withColumn(
        "stay", 1 - (F.col("n") - F.col("open")) / F.sum("n").over(at_least)).withColumn(
        "listed", F.product("stay").over(by_days.rowsBetween(Window.unboundedPreceding, 0)))

    def listed_after(limit: int):
        return F.coalesce(F.min(F.when(F.col("days") <= limit, F.col("listed"))), F.lit(1.0))

    return stayed.groupBy("cluster_id").agg(
        F.sum("n").alias("adverts_count"), F.sum("open").alias("open_count"),
        F.min(F.when(F.col("listed") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
        listed_after(30).alias("listed_after_30_days"), listed_after(90).alias("listed_after_90_days"))


def relisted_motorcycles(clean: DataFrame) -> DataFrame:
    """Every advert (``url``) with the motorcycle that it offers and its place among that motorcycle's adverts.

    Two adverts offer the same motorcycle if rows of theirs agree in all of
    ``TRAITS``, with none missing and a mileage above 0; so do adverts that are
    joined by a chain of such pairs.  Each combination of traits links its
    adverts to the first of them only, so one that is very common gives as many
    links as it has adverts.
    """
    adverts = clean.where("url is not null").groupBy("url").agg(F.min("listing_date").alias("first_listed"))
    known = " and ".join(f"{c} is not null" for c in TRAITS)
    traits = (clean.where("url is not null").where(known).where("km > 0 and brand <> '' and model <> '' and province <> ''")
              .select("url", *TRAITS).distinct())
    firsts = traits.groupBy(*TRAITS).agg(F.min("url").alias("first"), F.max("url").alias("last")).where("first <> last")
    links = traits.join(firsts, list(TRAITS)).select(F.col("first").alias("a"), F.col("url").alias("b"))
    same = connected_components(links).withColumnRenamed("id", "url")
    owned = adverts.join(same, "url", "left").select("url", "first_listed", F.coalesce("component", "url").alias("motorcycle_id"))
    return sequence_within(owned, ["motorcycle_id"], ["first_listed", "url"]).select(
        "url", "motorcycle_id", F.col("group_rows").alias("adverts_count"), "first_listed",
        (F.col("position") + 1).alias("advert_number"))
