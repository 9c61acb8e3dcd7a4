"""Jobs that load, type, validate and store draws from raw feeds.

Every job has a pure part, which returns the rows it would add or report,
and a ``run_*`` part that performs the writes into a store folder.  Reruns
add nothing: new draws are always taken above the store's high-water mark,
the largest clean draw id of the series, so ids at or below it are never
backfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.functions import text as TX
from drawstats.functions.parsing import ANY_DATES, parse_amount, parse_date
from drawstats.operators import clean as C
from drawstats.operators import frequency as FR
from drawstats.session import scratch_path
from drawstats.sources import delimited as DL
from drawstats.sources import pages as PG
from drawstats.sources import store as ST
from drawstats.sources.tables import DRAW_VALUES, PARTITIONED, History

VALUE_COLUMNS = [f.name for f in DRAW_VALUES.fields]


def high_water_marks(draws: DataFrame, series: DataFrame) -> DataFrame:
    """Largest clean draw id per series: (series_id, mark)."""
    return C.clean_draws(draws, series).groupBy("series_id").agg(F.max("draw_id").alias("mark"))


def above_mark(incoming: DataFrame, marks: DataFrame) -> DataFrame:
    """Incoming rows with draw_id above their series' mark (0 when none)."""
    return (
        incoming.join(marks, "series_id", "left")
        .withColumn("mark", F.coalesce(F.col("mark"), F.lit(0)).cast("long"))
        .filter(F.col("draw_id") > F.col("mark"))
    )


# ---------------------------------------------------------------- pages


def parsed_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every data row of every page as a typed draw, with page keys."""
    h = History(spark, base)
    pages = h.result_pages.join(
        h.series.select("series_id", "universe_size", "draw_size"), "series_id"
    )
    return PG.draws_from_rows(PG.page_rows(pages), F.col("draw_size"))


def extract_draws(spark: SparkSession, base: str) -> DataFrame:
    """Typed draw rows of every fetched page, without validation."""
    return parsed_pages(spark, base).select(
        "page_id", "series_id", "draw_id", "draw_date", "items", "revenue",
        "winners_1", "winners_2", "winners_3", "winners_4", "winners_5",
        "payout_1", "payout_5", "rollover_amount", "estimated_prize", "special_pool",
    )


def extract_winners(spark: SparkSession, base: str) -> DataFrame:
    """Winner places nested in the pages, carrying the parent draw id."""
    return PG.places(parsed_pages(spark, base)).select(
        "page_id", "series_id", "draw_id", "ordinal", "city", "state"
    )


def clean_page_markup(spark: SparkSession, base: str) -> DataFrame:
    """Legacy page clean-up before extraction."""
    html = F.regexp_replace("html", r"(?i)<(tr|td)\b[^>]*>", "<$1>")
    html = F.regexp_replace(html, "\r", "")
    html = F.regexp_replace(html, "&nbsp(?!;)", "")
    html = F.regexp_replace(html, r"(?i)</body>|</html>", "")
    return History(spark, base).result_pages.select("page_id", html.alias("html"))


def _valid(df: DataFrame) -> DataFrame:
    """Parsed draws passing the integrity rules, with a non-null id."""
    ok = C.rule_failure(F.col("universe_size"), F.col("draw_size")).isNull()
    return df.filter(F.col("draw_id").isNotNull() & ok)


def _one_per_draw(df: DataFrame, order, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (series_id, draw_id), the largest by ``order``, with ``extra`` columns."""
    fields = [c for c in VALUE_COLUMNS if c not in C.KEY] + list(extra)
    best = df.groupBy(*C.KEY).agg(F.max_by(F.struct(*fields), order).alias("r"))
    return best.select(*C.KEY, *[F.col(f"r.{c}").alias(c) for c in fields])


def new_page_draws(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Valid parsed page draws above the mark, and their parsed rows."""
    h = History(spark, base)
    page_series = h.series.filter(F.col("source") == "pages").select("series_id")
    parsed = parsed_pages(spark, base).join(page_series, "series_id", "left_semi")
    valid = _one_per_draw(_valid(parsed), F.struct("page_id", "row_no"))
    fresh = above_mark(valid, high_water_marks(h.draws, h.series))
    return fresh.select(*VALUE_COLUMNS), parsed


def refresh_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """Valid page draws newer than each pages series' high-water mark."""
    return new_page_draws(spark, base)[0]


def append_new_draws(spark: SparkSession, base: str) -> DataFrame:
    """Incoming page draws above the stored mark, valid or not, with the mark."""
    h = History(spark, base)
    incoming = parsed_pages(spark, base).filter(F.col("draw_id").isNotNull())
    incoming = incoming.select(*C.KEY).distinct()
    return above_mark(incoming, high_water_marks(h.draws, h.series)).select(
        "series_id", "draw_id", "mark"
    )


def run_append_new(spark: SparkSession, source: str, store: str) -> int:
    """Append the draws that :func:`append_new_draws` lists, as published, and return their number.

    Draws above the mark that are stored already, valid or not, are not taken again.
    """
    ST.ensure_tables(spark, store)
    stored, series = History(spark, store).draws, History(spark, source).series
    incoming = parsed_pages(spark, source).filter(F.col("draw_id").isNotNull())
    fresh = above_mark(_one_per_draw(incoming, F.struct("page_id", "row_no")), high_water_marks(stored, series))
    rows = fresh.join(stored.select(*C.KEY), C.KEY, "left_anti").select(*VALUE_COLUMNS).checkpoint(eager=True)
    count = rows.count()
    if count:
        ST.append_draws(spark, store, rows, ST.next_batch_id(spark, store))
    return count


def run_refresh_from_pages(spark: SparkSession, source: str, store: str, others: DataFrame | None = None) -> dict:
    """Parse the pages of ``source`` and append new draws and places to ``store``.

    ``others`` are new draws from elsewhere, appended in the same step unless a
    page gives them too.  Quarantined parsed rows are written beside the store,
    and the latest draw and missing ids per series are returned for the report.
    Rerunning with the same pages appends nothing.
    """
    from drawstats.operators import quality as Q

    ST.ensure_tables(spark, store)
    stored = History(spark, store)
    series = History(spark, source).series
    page_series = series.filter(F.col("source") == "pages").select("series_id")
    parsed = parsed_pages(spark, source).join(page_series, "series_id", "left_semi")
    marks = high_water_marks(stored.draws, series)
    source_row = ("page_id", "row_no")
    valid = _one_per_draw(_valid(parsed), F.struct(*source_row), source_row)
    # A reliable checkpoint in the shared checkpoint folder pins the new rows,
    # so the appends below cannot change what is being appended.
    new_rows = above_mark(valid, marks).select(*VALUE_COLUMNS, *source_row).checkpoint(eager=True)
    added = new_rows.select(*VALUE_COLUMNS)
    if others is not None:
        added = added.unionByName(others.join(new_rows.select(*C.KEY), C.KEY, "left_anti").select(*VALUE_COLUMNS))
    count = added.count()
    reason = C.rule_failure(F.col("universe_size"), F.col("draw_size"))
    reason = F.when(F.col("draw_id").isNull(), F.lit("bad_id")).otherwise(reason)
    bad = parsed.filter(reason.isNotNull()).select(
        "page_id", "row_no", "series_id", "draw_id", reason.alias("reason")
    )
    ST.append_absent(bad, f"{store.rstrip('/')}/quarantine_pages.parquet", source_row)
    if count:
        # The places come from the page row that gave the draw.  Winners go
        # first, less the rows that are stored already, so a rerun after a
        # failure between the two appends adds no duplicates, and a stray
        # stored row of the same draw hides no place.
        places = _places_of(parsed, new_rows)
        present = stored.winners.select(places.columns).join(new_rows.select(*C.KEY), C.KEY, "left_semi")
        ST.append_winners(spark, store, places.exceptAll(present).checkpoint(eager=True))
        ST.append_draws(spark, store, added, ST.next_batch_id(spark, store))
    after = History(spark, store).draws
    report = {
        "appended": count,
        "latest": after.groupBy("series_id").agg(F.max("draw_id").alias("latest_id")),
        "missing": Q.missing_ids(after),
    }
    return report


def _places_of(parsed: DataFrame, rows: DataFrame) -> DataFrame:
    """The normalized winner places nested in those page rows that ``rows`` come from."""
    nested = PG.places(parsed).join(rows.select("page_id", "row_no"), ["page_id", "row_no"], "left_semi")
    return nested.select("series_id", "draw_id", *[TX.place_key(F.col(c)).alias(c) for c in ("city", "state")])


def _lacking(spark: SparkSession, source: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Published valid draws without a clean draw in ``store``, with their ``gap``, and all parsed rows."""
    series, stored = History(spark, source).series, History(spark, store).draws
    page_series = series.filter(F.col("source") == "pages").select("series_id")
    parsed = parsed_pages(spark, source).join(page_series, "series_id", "left_semi")
    published = _one_per_draw(_valid(parsed), F.struct("fetched_at", "page_id", "row_no"), ("page_id", "row_no"))
    clean = C.clean_draws(stored, series).select(*C.KEY)
    marks = clean.groupBy("series_id").agg(F.max("draw_id").alias("_mark"))
    known = stored.select(*C.KEY).distinct().withColumn("_known", F.lit(True))
    gap = (
        F.when(F.col("_known"), "invalid")
        .when(F.col("draw_id") > F.coalesce("_mark", F.lit(0)), "new")
        .otherwise("missing")
    )
    lacking = published.join(clean, C.KEY, "left_anti").join(known, C.KEY, "left").join(marks, "series_id", "left")
    return lacking.withColumn("gap", gap).drop("_known", "_mark"), parsed


def backfill_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every published valid draw that the store lacks or holds only in invalid form."""
    return _lacking(spark, base, base)[0].select(
        "series_id", "draw_id", "gap", "draw_date", "items", "revenue", "winners_1", "payout_1", "rollover_amount"
    )


def run_backfill_from_pages(spark: SparkSession, source: str, store: str, target: str) -> int:
    """Write snapshots of the draws and winners of ``store`` to ``target``, with all gaps filled from pages.

    A filled draw has exactly the places that its page lists, whatever winners
    were stored for it.  Returns the number of draws filled; the same pages fill
    none in ``target``.
    """
    lacking, parsed = _lacking(spark, source, store)
    filled = lacking.checkpoint(eager=True)
    stored = History(spark, store)
    rows = ST.landed(spark, store, filled, ST.next_batch_id(spark, store))
    ST.write_table(stored.draws.unionByName(rows), target, "draws")
    kept = stored.winners.join(filled.select(*C.KEY), C.KEY, "left_anti")
    ST.write_table(kept.unionByName(_places_of(parsed, filled)), target, "winners")
    return filled.count()


# ---------------------------------------------------------------- files


def parsed_lines(spark: SparkSession, base: str, strict: bool) -> DataFrame:
    h = History(spark, base)
    rows = DL.split_lines(h.draw_lines).join(
        h.series.select("series_id", "universe_size", "draw_size"), "series_id", "left"
    )
    return DL.typed_fields(rows, F.col("draw_size"), strict)


def read_delimited_draws(spark: SparkSession, base: str) -> DataFrame:
    """Lines typed by position, strict forms; unreadable lines kept in ``raw``."""
    t = parsed_lines(spark, base, strict=True)
    ok = F.col("width_ok") & F.col("all_parse")
    typed = ["draw_id", "draw_date", "items", "revenue", "winners_1", "special_pool"]
    return t.select(
        "file_name", "line_no", "series_id", ok.alias("ok"),
        F.when(~ok, F.col("line")).alias("raw"),
        *[F.when(ok, F.col(c)).alias(c) for c in typed],
    )


def line_failure():
    """First reason a landed line is not a valid draw, or null."""
    return (
        F.when(~F.col("width_ok"), F.lit("wrong_field_count"))
        .when(F.col("draw_id").isNull(), F.lit("bad_id"))
        .when(F.col("draw_date").isNull(), F.lit("bad_date"))
        .otherwise(C.rule_failure(F.col("universe_size"), F.col("draw_size")))
    )


def new_file_draws(spark: SparkSession, base: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid landed draws above the mark, and every line with its reason."""
    h = History(spark, base)
    checked = parsed_lines(spark, base, strict=False).withColumn("reason", line_failure())
    valid = checked.filter(F.col("reason").isNull()).withColumn(
        "items", F.sort_array("items")
    )
    best = _one_per_draw(valid, F.struct("file_name", "line_no"))
    stored = History(spark, store) if store else h
    fresh = above_mark(best, high_water_marks(stored.draws, h.series))
    return fresh.select(*VALUE_COLUMNS), checked


def refresh_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Valid landed draws newer than each series' high-water mark."""
    return new_file_draws(spark, base)[0]


def run_refresh_from_files(spark: SparkSession, source: str, store: str) -> int:
    """Append the new landed draws of ``source`` to ``store``; quarantine bad lines."""
    ST.ensure_tables(spark, store)
    fresh, checked = new_file_draws(spark, source, store)
    new_rows = fresh.checkpoint(eager=True)
    count = new_rows.count()
    _quarantine_lines(checked, store)
    if count:
        ST.append_draws(spark, store, new_rows, ST.next_batch_id(spark, store))
    return count


def _update_report(clean: DataFrame, taken: DataFrame) -> DataFrame:
    """Per series, the draws ``taken`` in and the latest draw, gaps and repeats of the updated history."""
    columns = ["series_id", "draw_id", "draw_date", "items"]
    history = clean.select(*columns, F.lit(0).alias("_new")).unionByName(taken.select(*columns, F.lit(1).alias("_new")))
    latest = history.groupBy("series_id").agg(
        F.sum("_new").alias("appended"),
        F.max("draw_id").alias("latest_id"),
        F.max_by("draw_date", "draw_id").alias("latest_date"),
        F.max_by("items", "draw_id").alias("items"),
        F.count_if(F.col("draw_id") >= 1).alias("_held"),
    )
    same = history.join(latest.select("series_id", "items"), ["series_id", "items"], "left_semi")
    times = same.groupBy("series_id").agg(F.count(F.lit(1)).alias("times_drawn"))
    return latest.join(times, "series_id").select(
        "series_id", "appended", "latest_id", "latest_date", (F.col("latest_id") - F.col("_held")).alias("missing"), "times_drawn"
    )


def daily_update(spark: SparkSession, base: str) -> DataFrame:
    """What an update from pages and files takes in, and the state of every series after it."""
    h = History(spark, base)
    pages, files = refresh_from_pages(spark, base), refresh_from_files(spark, base)
    taken = pages.unionByName(files.join(pages.select(*C.KEY), C.KEY, "left_anti").select(pages.columns))
    return _update_report(C.clean_draws(h.draws, h.series), taken)


def run_daily_update(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Take new draws from the pages and files of ``source`` into ``store`` and report on every series.

    The draws of both feeds are appended in one step, above the same marks, so
    a stop in between loses none and a rerun appends nothing.
    """
    ST.ensure_tables(spark, store)
    series = History(spark, source).series
    before = C.clean_draws(History(spark, store).draws, series).select(*C.KEY).checkpoint(eager=True)
    fresh, checked = new_file_draws(spark, source, store)
    _quarantine_lines(checked, store)
    run_refresh_from_pages(spark, source, store, fresh.checkpoint(eager=True))
    after = C.clean_draws(History(spark, store).draws, series)
    return _update_report(after.join(before, C.KEY, "left_semi"), after.join(before, C.KEY, "left_anti"))


def _quarantine_lines(checked: DataFrame, store: str) -> None:
    bad = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "series_id", "reason", "line")
    ST.append_absent(bad, f"{store.rstrip('/')}/quarantine_lines.parquet", ("file_name", "line_no"))


def normalize_raw_fields(spark: SparkSession, base: str) -> DataFrame:
    """Date and revenue text of each landed line, typed leniently."""
    rows = DL.split_lines(History(spark, base).draw_lines)
    nf = F.size("fields")
    date_text = F.when(nf >= 2, F.element_at("fields", 2))
    amount_text = F.when(nf >= DL.FIXED_FIELDS + 1, F.try_element_at("fields", (nf - 13).cast("int")))
    return rows.select(
        "file_name", "line_no", date_text.alias("date_text"), amount_text.alias("amount_text")
    ).select(
        "file_name", "line_no", "date_text",
        parse_date(F.col("date_text"), ANY_DATES).alias("draw_date"),
        "amount_text",
        parse_amount(F.col("amount_text")).alias("revenue"),
    )


def write_delimited_draws(spark: SparkSession, base: str) -> DataFrame:
    """Clean draws of fixed-size series in the landed pipe layout."""
    clean = C.clean_draws(History(spark, base).draws, History(spark, base).series)
    clean = clean.filter(F.col("draw_size").isNotNull())
    return clean.select("series_id", "draw_id", DL.to_line(clean).alias("line"))


def run_write_delimited(spark: SparkSession, base: str, target: str, separator: str = "|") -> None:
    """Write the clean draws as one folder of delimited text per series."""
    h = History(spark, base)
    DL.write_draw_files(C.clean_draws(h.draws, h.series), target, separator)


def run_load_delimited(spark: SparkSession, folder: str, target: str, separator: str = "|") -> None:
    """Load the text files below ``folder`` into new tables: typed draws, and lines that cannot be read.

    The latter keep their file name, line number and reason.
    """
    lines = DL.typed_lines(DL.text_lines(DL.text_files(spark.read, folder)), separator)
    ST.write_table(lines.filter("ok").select(*VALUE_COLUMNS), target, "draws")
    ST.write_table(lines.filter("not ok").select("file_name", "line_no", "reason", "line"), target, "quarantine_lines")


def exchange_draw_files(spark: SparkSession, base: str, separator: str = ";") -> DataFrame:
    """The clean draws handed over as delimited files in the shared scratch folder, and loaded back."""
    target = scratch_path(spark, "draw-files")
    run_write_delimited(spark, base, target, separator)
    loaded = DL.typed_lines(DL.text_lines(DL.text_files(spark.read, target)), separator).filter("ok")
    return loaded.select("series_id", "line", *[c for c in VALUE_COLUMNS if c != "series_id"])


# ---------------------------------------------------------------- store


def open_history(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the draws, winners and occurrences views."""
    h = History(spark, base)
    occ = FR.occurrences(C.clean_draws(h.draws, h.series))
    counts = [
        h.draws.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("draws").alias("view"), "rows"),
        h.winners.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("winners").alias("view"), "rows"),
        occ.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("occurrences").alias("view"), "rows"),
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def run_open_history(spark: SparkSession, base: str) -> DataFrame:
    """Create absent stores, register the views, and return their row counts."""
    ST.ensure_tables(spark, base)
    h = History(spark, base)
    ST.register_views(spark, base, FR.occurrences(C.clean_draws(h.draws, h.series)))
    return open_history(spark, base)


def _requested(spark: SparkSession, base: str) -> DataFrame:
    return History(spark, base).deletion_requests.select(*C.KEY).distinct()


def delete_draws(spark: SparkSession, base: str) -> DataFrame:
    """Per requested key, how many draws and winners rows it removes."""
    h = History(spark, base)
    keys = _requested(spark, base)
    draws = h.draws.join(keys, C.KEY, "left_semi").groupBy(*C.KEY).agg(
        F.count(F.lit(1)).alias("draw_rows")
    )
    winners = h.winners.join(keys, C.KEY, "left_semi").groupBy(*C.KEY).agg(
        F.count(F.lit(1)).alias("winner_rows")
    )
    out = keys.join(draws, C.KEY, "left").join(winners, C.KEY, "left")
    return out.select(
        *C.KEY,
        F.coalesce("draw_rows", F.lit(0)).cast("long").alias("draw_rows"),
        F.coalesce("winner_rows", F.lit(0)).cast("long").alias("winner_rows"),
    )


def run_delete_draws(spark: SparkSession, base: str, target: str) -> None:
    """Write new draws and winners snapshots without the requested keys.

    The snapshots go to ``target``, a new folder, so no path is overwritten
    while it is read; all other rows, duplicates included, are kept as they
    are.
    """
    h = History(spark, base)
    keys = _requested(spark, base)
    ST.write_table(h.draws.join(keys, C.KEY, "left_anti"), target, "draws")
    ST.write_table(h.winners.join(keys, C.KEY, "left_anti"), target, "winners")


def partition_history(spark: SparkSession, base: str, target: str) -> None:
    """Copy the draws and winners of ``base`` to new tables with one folder per series.

    Jobs on ``target`` then read only the series they filter for, and
    :func:`run_delete_in_place` rewrites only the series it touches.
    """
    for name in PARTITIONED:
        ST.write_partitioned(getattr(History(spark, base), name), target, name)


def run_delete_in_place(spark: SparkSession, store: str, requests: DataFrame) -> None:
    """Remove the requested ``(series_id, draw_id)`` from a partitioned store, winners included.

    Winners go first, so a rerun after a stop in between finds the draws again.
    """
    keys = requests.select(*C.KEY).distinct()
    for name in reversed(PARTITIONED):
        rows = getattr(History(spark, store), name)
        touched = rows.join(keys, C.KEY, "left_semi").select("series_id").distinct().checkpoint(eager=True)
        kept = rows.join(touched, "series_id", "left_semi").join(keys, C.KEY, "left_anti")
        # Written to the checkpoint folder first, as its source is replaced next.
        ST.replace_series(kept.checkpoint(eager=True), touched, store, name)


# ---------------------------------------------------------------- places


def normalize_winner_places(spark: SparkSession, base: str, corrections: DataFrame | None = None) -> DataFrame:
    """Winner places normalized so that equal places compare equal.

    ``corrections`` lists misspelled cities as ``wrong`` and ``right``.
    """
    return TX.with_places(History(spark, base).winners, TX.place_key, TX.place_key, corrections)


def exchange_winner_files(spark: SparkSession, base: str) -> DataFrame:
    """Winner places written to delimited files in the shared scratch folder, and loaded back."""
    target = scratch_path(spark, "winner-files")
    DL.write_winner_files(History(spark, base).winners, target)
    return DL.read_winner_files(spark, target)


def winners_by_place(spark: SparkSession, base: str) -> DataFrame:
    """Winning tickets and prize money per series, state and city."""
    h = History(spark, base)
    places = ["series_id", "state", "city"]
    tickets = normalize_winner_places(spark, base).groupBy(*places, "draw_id").agg(F.count(F.lit(1)).alias("_n"))
    payouts = C.clean_draws(h.draws, h.series).select(*C.KEY, "payout_1")
    prize = F.sum(F.col("_n").cast("decimal(19,0)") * F.col("payout_1"))
    by_place = tickets.join(payouts, C.KEY, "left").groupBy(*places).agg(
        F.sum("_n").alias("tickets"),
        F.count(F.lit(1)).alias("draws"),
        F.coalesce(prize, F.lit(0)).cast("decimal(28,2)").alias("prize"),
    )
    whole = by_place.groupBy("series_id").agg(F.sum("tickets").alias("_all"))
    return by_place.join(whole, "series_id").select(
        *places, "tickets", "draws", "prize", (F.col("tickets") / F.col("_all")).alias("share")
    )


def normalize_winner_places_legacy(spark: SparkSession, base: str, corrections: DataFrame | None = None) -> DataFrame:
    """Winner places in the legacy display style, misspelled cities corrected as above."""
    return TX.with_places(History(spark, base).winners, TX.display_city, TX.display_state, corrections)
