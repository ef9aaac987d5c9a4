"""How reported prices changed: through time, and as late files restated them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rxmart.functions import columns as C
from rxmart.operators.ranking import medians_of_counts, value_counts
from rxmart.plans.marts import CODE, HISTORY_VALUES

UNIT_PRICES = ("WAC_per_unit", "AWP_per_unit")
PACKAGE = (CODE, "NDC2")


def history_versions(typed: DataFrame) -> DataFrame:
    """Every version of each quarterly history row, as the first days of months saw it.

    A feed row counts from the first day of the month after it was loaded. The
    history of a quarter rests on its earliest month only, so a month's rows
    count until rows of an earlier month of the quarter arrive.

    All versions come from one pass over the feed. It is first reduced to
    counts of equal prices and sums of equal labels for each month in which
    they were loaded. These add up along the load time, and the values of a
    version are those of the sums up to it. So the work grows with the distinct
    prices of a drug and the months in which files changed them, not with the
    number of days that are looked back to.
    """
    month = [CODE, "Quarter", "period_date"]
    loaded = F.add_months(F.trunc("loaded_at", "month"), 1)
    rows = typed.where("period_date is not null and loaded_at is not null").withColumn("valid_from", loaded)
    labels = rows.groupBy(*month, "valid_from", "Manufacturer", C.drug_label_live(CODE, "Drug_Name").alias("hcpcs_drug")).agg(
        F.sum("ASP").alias("total"), F.count("ASP").alias("n"))
    counts = value_counts(rows, [*month, "valid_from"], UNIT_PRICES)

    # When each month of a quarter had new rows, up to the first rows of an earlier month; a quarter has three.
    earlier = Window.partitionBy(CODE, "Quarter").orderBy("period_date").rowsBetween(Window.unboundedPreceding, -1)
    versions = (
        rows.groupBy(*month).agg(F.min("valid_from").alias("first"), F.collect_set("valid_from").alias("dates"))
        .withColumn("until", F.min("first").over(earlier))
        .select(*month, F.explode("dates").alias("version"), "until").where("until is null or version < until").drop("until")
    )

    def up_to_each(parts: DataFrame) -> DataFrame:
        return parts.join(versions, month).where("valid_from <= version")

    key = [CODE, "Quarter", "version"]
    best = up_to_each(labels).groupBy(*key, "Manufacturer", "hcpcs_drug").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).groupBy(*key).agg(
        F.max(F.struct("Manufacturer", "hcpcs_drug", "total", "n")).alias("best"))
    medians = medians_of_counts(up_to_each(counts).groupBy(*key, "measure", "value").agg(F.sum("n").alias("n")), key, UNIT_PRICES)
    values = best.join(medians, key, "left").select(
        *key, "best.Manufacturer", "best.hcpcs_drug", C.na_text(C.exact_mean(F.col("best.total"), F.col("best.n"))).alias("ASP"),
        C.na_text("WAC_per_unit_median").alias("Median_WAC"), C.na_text("AWP_per_unit_median").alias("Median_AWP"))

    in_time = Window.partitionBy(CODE, "Quarter").orderBy("version")  # at most a row for each month
    now, before = F.struct(*HISTORY_VALUES), F.lag(F.struct(*HISTORY_VALUES)).over(in_time)
    changed = values.withColumn("same", now.eqNullSafe(before)).where("not same")
    return changed.select(CODE, "Quarter", F.col("version").alias("valid_from"), F.lead("version").over(in_time).alias("valid_to"), *HISTORY_VALUES)


def package_price_spans(typed: DataFrame) -> DataFrame:
    """Spans of months in which a package kept its WAC unit price.

    The price of a month is that of its latest loaded row, the highest of
    several. Months without a price are skipped and don't end a span.
    """
    priced = typed.where("period_date is not null and NDC2 is not null and WAC_per_unit is not null")
    monthly = priced.groupBy(*PACKAGE, "period_date").agg(F.max(F.struct("loaded_at", "WAC_per_unit")).alias("last")) \
        .select(*PACKAGE, "period_date", F.col("last.WAC_per_unit").alias("wac_per_unit"))
    in_time = Window.partitionBy(*PACKAGE).orderBy("period_date")  # at most a row for each month
    before = F.lag("wac_per_unit").over(in_time)
    starts = monthly.withColumn("before", before).withColumn("starts", F.expr("before is null or before != wac_per_unit"))
    spans = starts.withColumn("span", F.count_if("starts").over(in_time)).groupBy(*PACKAGE, "span").agg(
        F.min("period_date").alias("first_month"), F.max("period_date").alias("last_month"), F.count("*").alias("months"),
        F.max("wac_per_unit").alias("wac_per_unit"), F.max(F.when(F.col("starts"), F.col("before"))).alias("prev_wac_per_unit"))
    return spans.drop("span").withColumn("change_pct", _percent_move(F.col("prev_wac_per_unit"), F.col("wac_per_unit")))


def _percent_move(first: Column, last: Column) -> Column:
    """Unrounded change in percent; null if a price is missing or the first one is 0."""
    return F.try_divide((last - first).cast("double"), first.cast("double")) * 100


def restatement_report(typed: DataFrame) -> DataFrame:
    """Packages restated by later revision files, and how far that moved their unit prices, for each month.

    Files ending in ``_rev<n>.csv`` carry revision n, others revision 0. A
    package is restated in a month that several revisions cover; its move leads
    from the mean price of the lowest revision to that of the highest.
    """
    digits = F.regexp_extract("source_file", r"_rev([0-9]+)\.csv\z", 1)
    revision = F.coalesce(F.when(digits != "", digits.try_cast("decimal(38,0)")), F.lit(0))
    means = typed.where("period_date is not null and NDC2 is not null").groupBy(*PACKAGE, "period_date", revision.alias("revision")).agg(
        *[F.try_divide(F.sum(p).cast("double"), F.count(p)).alias(p) for p in UNIT_PRICES])
    ends = means.groupBy(*PACKAGE, "period_date").agg(
        F.count("*").alias("revisions"), F.min_by(F.struct(*UNIT_PRICES), "revision").alias("first"), F.max_by(F.struct(*UNIT_PRICES), "revision").alias("last"))
    moves = ends.select("period_date", (F.col("revisions") > 1).alias("restated"), *[
        F.when(F.col("revisions") > 1, _percent_move(F.col(f"first.{p}"), F.col(f"last.{p}"))).alias(p) for p in UNIT_PRICES])
    return moves.groupBy("period_date").agg(
        F.count("*").alias("packages"), F.count_if("restated").alias("restated"),
        *[F.round(F.avg(move(p)), 4).alias(f"{name}_mean_{kind}move") for p, name in zip(UNIT_PRICES, ("wac", "awp"))
          for kind, move in (("", F.col), ("abs_", F.abs))])


def payment_margin(staged: DataFrame) -> DataFrame:
    """How far the payment limit covers the acquisition price of each drug and quarter.

    Compares the medians of both and counts the packages whose lowest price in
    the quarter is above the median limit. Packages are reduced to that lowest
    price before they meet their group's median, so no group is gathered.
    """
    key = [CODE, "Quarter"]
    rows = staged.where("period_date is not null").withColumn("limit", F.nullif("Payment_Limit", F.lit(0)))
    medians = medians_of_counts(value_counts(rows, key, ["limit", "WAC_per_unit"]), key, ["limit", "WAC_per_unit"]).select(
        *key, C.round_to(F.col("limit_median"), C.PRICE).alias("payment_limit"), C.round_to(F.col("WAC_per_unit_median"), C.PRICE).alias("median_wac"))
    packages = rows.groupBy(*key, "NDC2").agg(F.min("WAC_per_unit").alias("lowest"))
    counted = F.expr("NDC2 is not null and lowest is not null")
    return packages.join(medians, key, "left").groupBy(*key, "payment_limit", "median_wac").agg(
        F.count_if(counted).alias("packages"), F.count_if(counted & F.expr("lowest > payment_limit")).alias("packages_below_cost")
    ).select(*key, "payment_limit", "median_wac", (F.col("payment_limit") - F.col("median_wac")).alias("margin"),
             F.col("packages").cast(LongType()).alias("packages"), "packages_below_cost")


def manufacturer_spellings(valid: DataFrame) -> DataFrame:
    """Spellings of labeler names that differ only by case, white space and punctuation.

    A company goes by its commonest spelling, the smallest of equally common
    ones. Accents, digits and symbols tell companies apart.
    """
    company = F.regexp_replace(F.lower("LABELER_NAME"), r"[\p{IsWhite_Space}\p{IsPunctuation}]", "")
    names = valid.where("LABELER_NAME is not null").groupBy("LABELER_NAME", CODE).agg(F.count("*").alias("n")) \
        .groupBy("LABELER_NAME").agg(F.sum("n").alias("rows"), F.count("*").alias("codes")).withColumn("key", company).where("key != ''")
    companies = names.groupBy("key").agg(F.count("*").alias("spellings"), F.min(F.struct(-F.col("rows"), "LABELER_NAME")).alias("best")).where("spellings > 1")
    return names.join(companies, "key").select("LABELER_NAME", F.col("best.LABELER_NAME").alias("company"), "spellings", "rows", "codes")


def feed_turnover(staged: DataFrame) -> DataFrame:
    """Codes and packages that each feed month brings, brings back or lacks, against the month before it in the feed.

    Rows without a package id count for their codes only. Codes come as sorted
    lists, packages as numbers. Each code and package is compared with its own
    latest and next month, so no month is joined with all earlier ones.
    """
    rows = staged.where("period_date is not null")
    seen = rows.select(CODE, F.lit(None).cast("string").alias("NDC2"), "period_date").union(
        rows.where("NDC2 is not null").select(CODE, "NDC2", "period_date")).distinct()
    calendar = Window.orderBy("period_date")  # over one row for each month
    months = rows.select("period_date").distinct().select(
        "period_date", F.lag("period_date").over(calendar).alias("previous"), F.lead("period_date").over(calendar).alias("following"))
    own = Window.partitionBy(CODE, "NDC2").orderBy("period_date")
    around = seen.select("*", F.lag("period_date").over(own).alias("last"), F.lead("period_date").over(own).alias("next")).join(F.broadcast(months), "period_date")
    arrived = F.when(F.col("last").isNull(), "new").when(F.col("last") < F.col("previous"), "returned").otherwise("stayed")
    left = F.when(F.col("next").isNull() | (F.col("next") > F.col("following")), F.col("following"))
    events = around.select(CODE, "NDC2", F.explode(F.array(
        F.struct(F.col("period_date").alias("month"), arrived.alias("event")), F.struct(left.alias("month"), F.lit("gone").alias("event")))).alias("at"))
    kinds = ("new", "returned", "gone")
    return events.where("at.month is not null").groupBy(F.col("at.month").alias("period_date")).agg(
        *[F.array_sort(F.collect_set(F.when(F.col("NDC2").isNull() & (F.col("at.event") == kind), F.col(CODE)))).alias(f"{kind}_codes") for kind in kinds],
        *[F.count(F.when(F.col("at.event") == kind, F.col("NDC2"))).alias(f"{kind}_packages") for kind in kinds])
