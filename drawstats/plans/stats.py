"""Jobs over a stored history folder: descriptive statistics and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.functions.special import chi2_upper_tail
from drawstats.operators import describe as D
from drawstats.operators import frequency as FR
from drawstats.operators import inference as INF
from drawstats.operators import replay
from drawstats.operators import sequences as S
from drawstats.operators.ordinals import link_rows
from drawstats.plans.frequency import clean_blocks, clean_history
from drawstats.plans.sequences import ITEM, SERIES, item_streaks_df, item_waits_df, positioned_history
from drawstats.plans.sets import carryover_counts
from drawstats.sources.tables import History

TEST_COLUMNS = ["series_id", "statistic", "df", "p_value", "reject"]
FIT_COLUMNS = ["pearson", "pearson_df", "pearson_p", "lr", "lr_df", "lr_p", "reject"]


def _draw_share(df: DataFrame) -> DataFrame:
    """Keep series with a draw size and add p = K/N."""
    return df.filter(F.col("draw_size").isNotNull()).withColumn(
        "p", F.col("draw_size") / F.col("universe_size")
    )


def _item_waits_with_p(spark: SparkSession, base: str) -> DataFrame:
    waits = item_waits_df(spark, base)
    return _draw_share(waits)


def five_number_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Tukey five numbers of the item frequencies of each series."""
    stats = FR.item_stats(clean_history(spark, base))
    return D.five_number(D.histogram(stats, SERIES, "frequency"), SERIES)


def wait_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of each item's waits."""
    hist = D.histogram(item_waits_df(spark, base), ITEM, "wait")
    return D.box_stats(hist, ITEM).select(
        "series_id", "item", "lower_hinge", "median", "upper_hinge",
        F.col("lower_whisker").cast("long"), F.col("upper_whisker").cast("long"),
        F.col("outliers").cast("long"),
    )


def wait_outliers(spark: SparkSession, base: str) -> DataFrame:
    """The waits outside their item's whiskers."""
    box = D.box_stats(D.histogram(item_waits_df(spark, base), ITEM, "wait"), ITEM)
    whiskers = box.select(*ITEM, F.col("lower_whisker").alias("low"), F.col("upper_whisker").alias("high"))
    return item_waits_df(spark, base, outside=whiskers).select("series_id", "item", "ordinal", "end_pos", "wait")


def quartile_bands_df(stats: DataFrame) -> DataFrame:
    freq = D.five_number(D.histogram(stats, SERIES, "frequency"), SERIES)
    lat = D.five_number(D.histogram(stats, SERIES, "latency"), SERIES)
    with_freq = stats.join(freq, SERIES).select(
        *ITEM, "latency", *D.band(F.col("frequency"), "freq")
    )
    return with_freq.join(lat, SERIES).select(
        *ITEM, "freq_band", "freq_position", *D.band(F.col("latency"), "lat")
    )


def quartile_bands(spark: SparkSession, base: str) -> DataFrame:
    """Frequency and latency bands of each item on its series' hinges."""
    return quartile_bands_df(FR.item_stats(clean_history(spark, base)))


def ecdf_vs_geometric(spark: SparkSession, base: str) -> DataFrame:
    """Empirical CDF of each item's wait minus one beside the geometric CDF."""
    return D.ecdf_vs_geometric(_item_waits_with_p(spark, base), ITEM, F.col("p"))


def _uniformity(spark: SparkSession, base: str) -> DataFrame:
    occ = FR.occurrences(clean_history(spark, base))
    counts = occ.groupBy("series_id", "item").agg(F.count(F.lit(1)).alias("o"))
    return INF.uniformity(counts, SERIES, "o")


def uniformity_test(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test per series that all items are drawn equally often."""
    return _uniformity(spark, base).select(*TEST_COLUMNS)


def uniformity_test_corrected(spark: SparkSession, base: str) -> DataFrame:
    """The uniformity test scaled by (N-1)/(N-K) for drawing without replacement."""
    clean = clean_history(spark, base).filter(
        F.col("draw_size").isNotNull() & (F.col("draw_size") < F.col("universe_size"))
    )
    counts = FR.occurrences(clean).groupBy("series_id", "item").agg(F.count(F.lit(1)).alias("o"))
    stat = INF.pearson_uniformity(counts, SERIES, "o")
    factor = FR.series_extent(clean).select(
        "series_id",
        ((F.col("universe_size") - 1) / (F.col("universe_size") - F.col("draw_size"))).alias("_f"),
    )
    stat = stat.join(factor, "series_id").withColumn("statistic", F.col("statistic") * F.col("_f"))
    return INF._with_p_value(stat).select(*TEST_COLUMNS)


def carryover_uniformity_test(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test per series that carry-overs are spread equally over items."""
    return INF.uniformity(carryover_counts(spark, base), SERIES, "times").select(*TEST_COLUMNS)


def _rate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per item: x = hits and n = position of the last hit, with N and K."""
    waits = item_waits_df(spark, base)
    return waits.groupBy(*ITEM).agg(
        F.count(F.lit(1)).alias("x"),
        F.max("end_pos").alias("n"),
        F.max("universe_size").alias("universe_size"),
        F.max("draw_size").alias("draw_size"),
    )


def proportions_test_pooled(spark: SparkSession, base: str) -> DataFrame:
    """Test per series that every item has the same hit rate."""
    return INF.proportions(_rate_summary(spark, base), SERIES).select(*TEST_COLUMNS)


def proportions_test_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Test per series that every item's hit rate equals K/N."""
    summary = _draw_share(_rate_summary(spark, base))
    return INF.proportions(summary, SERIES, F.col("p")).select(*TEST_COLUMNS)


def binomial_test(spark: SparkSession, base: str) -> DataFrame:
    """Exact binomial test per item that its hit probability is K/N."""
    summary = _draw_share(_rate_summary(spark, base))
    out = INF.binomial(summary, F.col("p"))
    return out.select(
        "series_id", "item", F.col("x").alias("hits"), F.col("n").alias("trials"),
        "p_value", "ci_low", "ci_high", "reject",
    )


def geometric_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit of each item's waits minus one to the geometric law with p = K/N."""
    waits = _item_waits_with_p(spark, base)
    values = waits.select(*ITEM, (F.col("wait") - 1).alias("x"), F.lit(1).alias("r"), "p")
    fit = INF.goodness_of_fit(values, ITEM)
    return fit.filter(F.col("cells") >= 2).select(*ITEM, *FIT_COLUMNS)


def _block_fits(spark: SparkSession, base: str, orders) -> DataFrame:
    """Fits of each item's waits to its r-th hit, in series with a draw size."""
    blocks = replay.wait_counts(clean_blocks(spark, base), orders)
    share = _draw_share(History(spark, base).series).select("series_id", "p")
    values = blocks.join(share, "series_id").select(*ITEM, "r", (F.col("wait") - F.col("r")).alias("x"), "p", "times")
    return INF.goodness_of_fit(values, [*ITEM, "r"], max_r=max(orders), times=F.col("times"))


def negative_binomial_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit of each item's waits to the 2nd and 3rd hit to negative binomial laws."""
    fit = _block_fits(spark, base, [2, 3])
    return fit.filter(F.col("cells") >= 2).select(
        *ITEM, F.col("r").cast("int").alias("r"), *FIT_COLUMNS
    )


def smallest_fitting_order(spark: SparkSession, base: str, max_order: int = 8) -> DataFrame:
    """Per item, the first r in 1..max_order whose block waits fit, with the p-values."""
    fit = _block_fits(spark, base, list(range(1, max_order + 1)))
    fit = fit.select(*ITEM, "r", F.when(F.col("cells") >= 2, F.col("pearson_p")).alias("p"))
    # Every item that was ever drawn has a wait to its first hit, so it is among the fits.
    agg = fit.groupBy(*ITEM).agg(
        F.min(F.when(F.col("p") >= INF.ALPHA, F.col("r"))).alias("fit_order"),
        F.map_from_entries(F.collect_list(F.struct("r", "p"))).alias("_all"),
    )
    upto = F.coalesce(F.col("fit_order"), F.lit(max_order))
    p_values = F.transform(F.sequence(F.lit(1), upto), lambda r: F.try_element_at("_all", r))
    return agg.select(*ITEM, F.col("fit_order").cast("int"), p_values.alias("p_values"))


def kruskal_wallis_waits(spark: SparkSession, base: str) -> DataFrame:
    """Kruskal-Wallis test per series that all items' waits share one law."""
    return INF.kruskal_wallis(item_waits_df(spark, base), SERIES, "item", "wait")


def kruskal_wallis_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Kruskal-Wallis test per series that all items' streak lengths share one law."""
    streaks = item_streaks_df(spark, base)
    return INF.kruskal_wallis(streaks, SERIES, "item", "length")


def award_geometric_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit of the waits between awards to a geometric law at the series' award rate."""
    p = positioned_history(spark, base)
    trials = S.award_trials(p)
    rate = trials.groupBy("series_id").agg(
        (F.count_if("hit") / F.max("draw_id")).alias("p")
    ).filter((F.col("p") > 0) & (F.col("p") < 1))
    waits = S.waits(trials.filter("hit"), SERIES)
    values = waits.join(rate, "series_id").select(
        "series_id", (F.col("wait") - 1).alias("x"), F.lit(1).alias("r"), "p"
    )
    fit = INF.goodness_of_fit(values, SERIES).filter(F.col("cells") >= 2)
    return fit.join(rate, "series_id").select("series_id", "p", *FIT_COLUMNS)


def item_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The daily picture per item: stats, record, rank, bands, status and verdict.

    One aggregate per item gives its frequency, last draw and waits.  A second one per
    series gathers its items, at most a universe of them, and ranks, bands and the
    verdict are read off that row.
    """
    drawn = link_rows(clean_history(spark, base), SERIES, "draw_id", ordinal="pos", prev="previous_id")
    extent = drawn.groupBy("series_id").agg(
        *[F.max(c).alias(c) for c in ("universe_size", "draw_size")],
        F.max("draw_id").alias("as_of"),
        F.max("previous_id").alias("previous_id"),
    )
    per_item = S.waits(S.item_hits(drawn), ITEM).groupBy(*ITEM).agg(
        F.count(F.lit(1)).alias("_f"),
        F.max("draw_id").alias("_l"),
        (F.max("wait") - 1).alias("record"),
        F.max_by("wait", "pos").alias("_wait"),
    )
    # An item of the latest draw is a repeat if the draw before has it too and no id lies between.
    repeat = (F.col("_wait") == 1) & (F.col("previous_id") == F.col("as_of") - 1)
    items = FR.universe(extent).join(per_item, ITEM, "left").select(
        "*",
        F.coalesce("_f", F.lit(0)).cast("long").alias("frequency"),
        (F.col("as_of") - F.coalesce("_l", F.lit(0))).alias("latency"),
    ).withColumn("atypical", FR.atypical(F.col("frequency"), F.col("latency"), F.col("as_of")))
    status = F.when(F.col("atypical"), "atypical").when(F.col("latency") > 0, "none").when(repeat, "repeat").otherwise("drawn")
    # By ascending latency, among ties the higher item first, as in the latency rank.
    row = F.struct("latency", (-F.col("item")).alias("_order"), "item", "frequency", "atypical", "record", status.alias("status"))
    whole = items.groupBy("series_id").agg(
        F.sort_array(F.collect_list(row)).alias("_items"),
        F.sort_array(F.collect_list("frequency")).alias("_frequencies"),
        F.count("_f").alias("_k"),
        F.sum("_f").alias("_n"),
        F.sum(F.pow(F.col("_f").cast("double"), 2)).alias("_squares"),
    )
    # The sum of (o - e)^2 / e over k items with e = n / k each.
    statistic = F.col("_squares") * F.col("_k") / F.col("_n") - F.col("_n")
    reject = F.when(F.col("_k") >= 2, chi2_upper_tail(statistic, F.col("_k") - 1) < INF.ALPHA)
    whole = whole.withColumn("_latencies", F.col("_items.latency")).withColumn("uniformity_reject", reject)
    whole = whole.withColumns({"_freq": F.struct(*D.five_of_sorted("_frequencies")), "_lat": F.struct(*D.five_of_sorted("_latencies"))})
    flat = whole.select("series_id", "uniformity_reject", "_freq", "_lat", F.posexplode("_items").alias("_at", "_item"))
    flat = flat.select("*", "_item.*", "_freq.*").withColumn("freq_band", D.band(F.col("frequency"), "freq")[0]).drop(*D.SUMMARY)
    flat = flat.select("*", "_lat.*").withColumn("lat_band", D.band(F.col("latency"), "lat")[0])
    return flat.select(
        "series_id", "item", "frequency", "latency", "atypical", "record", (F.col("_at") + 1).alias("rank"),
        "freq_band", "lat_band", "status", "uniformity_reject",
    )


def uniformity_test_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test per series and calendar year that all items are drawn equally often."""
    keys = [*SERIES, "year"]
    clean = clean_history(spark, base).select(*SERIES, F.year("draw_date").alias("year"), "items")
    draws = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("draws"))
    counts = clean.select(*keys, F.explode("items").alias("item")).groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("o"))
    tested = INF.uniformity(counts, keys, "o").join(draws, keys)
    return tested.select(*keys, "draws", "statistic", "df", "p_value", "reject")


def fitting_order_groups(spark: SparkSession, base: str) -> DataFrame:
    """The items of each series by the smallest order whose waits fit."""
    fits = smallest_fitting_order(spark, base).filter(F.col("fit_order").isNotNull())
    return fits.groupBy(*SERIES, "fit_order").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _award_waits(spark: SparkSession, base: str) -> DataFrame:
    return S.waits(S.award_trials(positioned_history(spark, base)).filter("hit"), SERIES)


def award_wait_report(spark: SparkSession, base: str) -> DataFrame:
    """How long awards keep players waiting, and an exact test of the rounded award rate."""
    summary = S.wait_summary(_award_waits(spark, base), SERIES).select(
        *SERIES, F.col("hits").alias("x"), F.col("last_pos").alias("n"), "max_wait", "mean_wait", "sd_wait",
        F.bround("rate", 2).alias("p"),
    )
    # A rate that rounds to 0 or 1 allows a single outcome, so the test needs no distribution.
    sure = F.when(F.col("p") == 0, F.lit(0.0)).when(F.col("p") == 1, (F.col("x") == F.col("n")).cast("double"))
    tested = INF.binomial(summary, F.when(sure.isNull(), F.col("p")).otherwise(0.5))
    tested = tested.withColumn("p_value", F.coalesce(sure, F.col("p_value")))
    return tested.select(
        *SERIES, F.col("x").alias("hits"), F.col("n").alias("trials"), "max_wait", "mean_wait", "sd_wait", "p",
        "p_value", "ci_low", "ci_high", (F.col("p_value") < INF.ALPHA).alias("reject"),
    )


def award_ecdf_vs_geometric(spark: SparkSession, base: str) -> DataFrame:
    """Empirical CDF of each series' award waits minus one beside the geometric CDF."""
    waits = _award_waits(spark, base)
    rate = S.wait_summary(waits, SERIES).select(*SERIES, F.bround("rate", 2).alias("p"))
    return D.ecdf_vs_geometric(waits.join(rate, SERIES), SERIES, F.col("p"))


def box_plot_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of item frequencies and latencies per series, and of streak lengths per item."""
    stats = FR.item_stats(clean_history(spark, base))
    whole = F.lit(0).alias("item")  # no item has this number
    values = [stats.select(*SERIES, F.lit(m).alias("measure"), whole, F.col(m).alias("value")) for m in ("frequency", "latency")]
    streaks = item_streaks_df(spark, base)
    values.append(streaks.select(*SERIES, F.lit("streak").alias("measure"), "item", F.col("length").alias("value")))
    keys = [*SERIES, "measure", "item"]
    box = D.box_stats(D.histogram(values[0].unionByName(values[1]).unionByName(values[2]), keys, "value"), keys)
    return box.select(
        *SERIES, "measure", F.nullif("item", F.lit(0)).alias("item"), "n", "lower_hinge", "median", "upper_hinge",
        F.col("lower_whisker").cast("long"), F.col("upper_whisker").cast("long"), F.col("outliers").cast("long"),
    )
