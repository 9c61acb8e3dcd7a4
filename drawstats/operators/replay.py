"""Item statistics at every draw of a long history, computed block by block.

A replay has a row for every draw and item, many times as many as there are draws.
Only the draws are shuffled, in blocks of consecutive draw ids.  A first pass sums up
what each block adds to an item; running totals of these short rows give the state with
which a block begins, and a second pass lays out the block's draws from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.operators.clean import in_blocks

#: Draw ids per block: bounds the draws, times items, that a task lays out at once.
BLOCK = 1024

KEYS = ["series_id", "_blk"]
_ADDED = "series_id long, _blk long, item int, hits long, last long, local_peak long, head long, newest long"


def _grid(draws: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The draws of a block by id, their ids, and whether each (row) holds each item (column)."""
    draws = draws.sort_by("draw_id")
    items = draws["items"].combine_chunks()
    sizes = items.value_lengths().to_numpy(zero_copy_only=False)
    held = np.zeros((len(draws), draws["universe_size"][0].as_py()), dtype=bool)
    held[np.repeat(np.arange(len(draws)), sizes), items.flatten().to_numpy(zero_copy_only=False) - 1] = True
    return draws, draws["draw_id"].to_numpy(), held


def _histories(draws: DataFrame) -> list[str]:
    """The columns that tell histories apart: each ``request``, if there are any, has its own of every series."""
    return [c for c in ("request", "series_id") if c in draws.columns]


def _added(draws: pa.Table) -> pa.Table:
    """What a block adds to each item: hits, the last of them, and its longest absences.

    ``local_peak`` is the largest latency after the first hit, and ``head`` the last draw before it.
    """
    draws, ids, held = _grid(draws)
    last = np.maximum.accumulate(np.where(held, ids[:, None], -1), axis=0)
    before_hit = (last < 0).sum(axis=0)  # draws before the first hit
    columns = {
        "series_id": np.full(held.shape[1], draws["series_id"][0].as_py()),
        "_blk": np.full(held.shape[1], draws["_blk"][0].as_py()),
        "item": np.arange(1, held.shape[1] + 1, dtype=np.int32),
        "hits": held.sum(axis=0),
        "last": pa.array(last[-1], mask=last[-1] < 0),
        "local_peak": np.where(last < 0, 0, ids[:, None] - last).max(axis=0),
        "head": pa.array(ids[np.maximum(before_hit, 1) - 1], mask=before_hit == 0),
        "newest": np.full(held.shape[1], ids[-1]),
    }
    if "request" in draws.column_names:
        columns["request"] = draws["request"].take(np.zeros(held.shape[1], dtype=int))
    return pa.table(columns)


def _states(draws: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Per block and item, the frequency, last draw, peak latency and newest draw before the block."""
    own = _histories(draws)
    before = Window.partitionBy(*own, "item").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    added = draws.groupBy(*own, "_blk").applyInArrow(_added, _ADDED + ", request int" * ("request" in own))
    if earlier is None:
        added = added.withColumns({"_f0": F.lit(0), "_l0": F.lit(0)})
    else:
        added = added.join(earlier, [*own, "item"], "left")
    state = added.select(
        *own, "_blk", "item", "local_peak", "head",
        (F.coalesce("_f0", F.lit(0)) + F.coalesce(F.sum("hits").over(before), F.lit(0))).cast("long").alias("frequency"),
        F.coalesce(F.greatest(F.max("last").over(before), "_l0"), F.lit(0)).cast("long").alias("last_seen"),
        F.max("newest").over(before).alias("newest"),
    )
    peak = F.greatest("local_peak", F.col("head") - F.col("last_seen"))
    peak = F.coalesce(F.max(peak).over(before), F.lit(0)).cast("long")
    return state.select(*own, "_blk", "item", "frequency", "last_seen", "newest", peak.alias("peak"))


def _in_blocks(draws: DataFrame) -> DataFrame:
    """``draws`` with their blocks, unless they come in blocks already."""
    return draws if "_blk" in draws.columns else in_blocks(draws, BLOCK)


def _apply(draws: DataFrame, earlier: DataFrame | None, lay_out: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    keys = [*_histories(draws), "_blk"]
    return draws.groupBy(*keys).cogroup(_states(draws, earlier).groupBy(*keys)).applyInArrow(lay_out, schema)


def _snapshots(draws: pa.Table, state: pa.Table) -> pa.Table:
    draws, ids, held = _grid(draws)
    state = state.sort_by("item")
    count, universe = held.shape
    last = np.maximum(np.maximum.accumulate(np.where(held, ids[:, None], 0), axis=0), state["last_seen"].to_numpy())
    latency = ids[:, None] - last
    peak = np.maximum(np.maximum.accumulate(latency, axis=0), state["peak"].to_numpy())
    each = draws.drop_columns(["_blk", "items"]).take(np.repeat(np.arange(count), universe))
    columns = {
        "item": np.tile(np.arange(1, universe + 1, dtype=np.int32), count),
        "frequency": (held.cumsum(axis=0) + state["frequency"].to_numpy()).ravel(),
        "latency": latency.ravel(),
        "peak_latency": peak.ravel(),
    }
    for name, values in columns.items():
        each = each.append_column(name, pa.array(values))
    return each.rename_columns({"draw_id": "as_of"})


def snapshots(draws: DataFrame, earlier: DataFrame) -> DataFrame:
    """Frequency, latency and peak latency of every item at every one of ``draws``, on its own for each ``request``, if any.

    ``earlier`` has (series_id, item, _f0, _l0), the frequency and last draw before all of them.
    """
    schema = (
        "series_id long, as_of long, universe_size int, draw_size int, winners_1 long, "
        "item int, frequency long, latency long, peak_latency long"
    )
    own = _histories(draws)
    columns = [*own, "_blk", "draw_id", "universe_size", "draw_size", "winners_1", "items"]
    return _apply(_in_blocks(draws).select(columns), earlier, _snapshots, "request int, " * ("request" in own) + schema)


def _cases(draws: pa.Table, state: pa.Table) -> pa.Table:
    draws, ids, held = _grid(draws)
    state = state.sort_by("item")
    n, k = draws["universe_size"][0].as_py(), draws["draw_size"][0].as_py()
    newest = state["newest"][0].as_py()
    # Every draw is judged by those before it, so totals are taken up to the draw before.
    upto = np.concatenate([[newest or 0], ids[:-1]])[:, None]
    frequency = held.cumsum(axis=0) - held + state["frequency"].to_numpy()
    last = np.maximum.accumulate(np.where(held, ids[:, None], 0), axis=0)
    last = np.maximum(np.vstack([np.zeros_like(last[:1]), last[:-1]]), state["last_seen"].to_numpy())
    atypical = (frequency * n < upto * k) & ((upto - last) * k >= n)
    if newest is None:  # nothing precedes the first draw of a series
        atypical, held = atypical[1:], held[1:]
    rows = [(flag, int((atypical == flag).sum()), int((held & (atypical == flag)).sum())) for flag in (False, True)]
    rows = [row for row in rows if row[1]]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.bool_(), pa.int64(), pa.int64()))]
    series = pa.array([draws["series_id"][0].as_py()] * len(rows), pa.int64())
    rate = pa.array([k / n] * len(rows), pa.float64())
    return pa.table([series, *columns, rate], ["series_id", "atypical", "cases", "hits", "expected_rate"])


def cases(draws: DataFrame) -> DataFrame:
    """Per block of draws: how many items were atypical or not before a draw, and how many of them it held."""
    columns = [*KEYS, "draw_id", "universe_size", "draw_size", "items"]
    return _apply(_in_blocks(draws).select(columns), None, _cases, "series_id long, atypical boolean, cases long, hits long, expected_rate double")


_HELD = "series_id long, _blk long, item int, draws long, hits long, last long, recent array<long>"


def _held(draws: pa.Table, most: int) -> pa.Table:
    """How often a block holds each item, and the last of its draws that does, counted from 1.

    ``recent`` has up to ``most`` of these draws, the last one first.
    """
    draws, _, held = _grid(draws)
    _, row = np.nonzero(held.T)
    hits, back = held.sum(axis=0), np.arange(most)
    recent = row[(np.cumsum(hits)[:, None] - 1 - back)[back < hits[:, None]]] + 1
    ends = np.concatenate([[0], np.cumsum(np.minimum(hits, most))]).astype(np.int32)
    columns = {
        "series_id": np.full(held.shape[1], draws["series_id"][0].as_py()),
        "_blk": np.full(held.shape[1], draws["_blk"][0].as_py()),
        "item": np.arange(1, held.shape[1] + 1, dtype=np.int32),
        "draws": np.full(held.shape[1], len(held)),
        "hits": hits,
        "last": pa.array(len(held) - held[::-1].argmax(axis=0), mask=hits == 0),
        "recent": pa.ListArray.from_arrays(ends, pa.array(recent, pa.int64())),
    }
    return pa.table(columns)


def _before(name: str) -> Column:
    """The sum of ``name`` over an item's earlier blocks."""
    earlier = Window.partitionBy("series_id", "item").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(name).over(earlier), F.lit(0)).cast("long")


def _hits_before(draws: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Per block and item: the draws and hits before the block, and the position of the last hit.

    ``ended_r`` is that of the last hit whose ordinal is a multiple of r, for each r of ``orders``.
    """
    before = Window.partitionBy("series_id", "item").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    most = max(orders, default=0)
    held = draws.groupBy(*KEYS).applyInArrow(lambda block: _held(block, most), _HELD)
    held = held.withColumns({"start": _before("draws"), "frequency": _before("hits")})
    marks = {"last_seen": F.col("last")}
    for r in orders:
        since = (F.col("frequency") + F.col("hits")) % r  # hits after the last multiple
        marks[f"ended_{r}"] = F.when(since < F.col("hits"), F.get("recent", since.cast("int")))
    latest = [F.coalesce(F.max(F.col("start") + at).over(before), F.lit(0)).cast("long").alias(name) for name, at in marks.items()]
    return held.select(*KEYS, "item", "start", "frequency", *latest)


def _waits(draws: pa.Table, state: pa.Table, longest: int | None, orders: Sequence[int]) -> pa.Table:
    draws, _, held = _grid(draws)
    state = state.sort_by("item")
    item, row = np.nonzero(held.T)  # by item, then by draw
    hits = held.sum(axis=0)
    first = np.cumsum(hits) - hits
    at = row + 1 + state["start"][0].as_py()
    before = np.concatenate([[0], at[:-1]]) if len(at) else at
    before[first[hits > 0]] = state["last_seen"].to_numpy()[hits > 0]
    columns = {
        "item": (item + 1).astype(np.int32),
        "ordinal": np.arange(1, len(at) + 1) - first[item] + state["frequency"].to_numpy()[item],
        "end_pos": at,
        "wait": at - before,
    }
    if "low" in state.column_names:
        low, high = (state[c].to_numpy()[item] for c in ("low", "high"))
        chosen = np.flatnonzero((columns["wait"] < low) | (columns["wait"] > high))
    elif longest is not None:
        chosen = np.lexsort((item, before, -columns["wait"]))[:longest]
    else:
        chosen = slice(None)
    each = draws.select(["series_id", "universe_size", "draw_size"]).take(row[chosen])
    for name, values in columns.items():
        each = each.append_column(name, pa.array(values[chosen]))
    for r in orders:
        ends = columns["ordinal"] % r == 0
        own, until = item[ends], at[ends]
        since = np.concatenate([[0], until[:-1]]) if len(until) else until
        opens = np.diff(own, prepend=-1) != 0  # the first of an item in this block
        since[opens] = state[f"ended_{r}"].to_numpy()[own[opens]]
        wait = np.zeros_like(at)
        wait[ends] = until - since
        each = each.append_column(f"wait_{r}", pa.array(wait[chosen], mask=~ends[chosen]))
    return each


def item_waits(
    draws: DataFrame, outside: DataFrame | None = None, longest: int | None = None, orders: Sequence[int] = ()
) -> DataFrame:
    """The wait of every item for each of its draws, counted in positions of the series' draws.

    ``outside`` has (series_id, item, low, high), and only waits below ``low`` or above ``high`` are
    laid out.  With ``longest``, only so many waits of each block are: the longest, among equals those
    begun first, then those of the smaller item.  For each r of ``orders``, ``wait_r`` is the wait
    since the r-th hit before, at every r-th hit of an item.
    """
    draws = _in_blocks(draws).select(*KEYS, "draw_id", "universe_size", "draw_size", "items")
    # Without nulls, no use of the waits filters them in its own way, so several uses share one computation.
    schema = (
        "series_id long not null, universe_size int, draw_size int, "
        "item int not null, ordinal long not null, end_pos long not null, wait long not null"
    )
    schema += "".join(f", wait_{r} long" for r in orders)
    state = _hits_before(draws, orders)
    if outside is not None:
        state = state.join(outside, ["series_id", "item"], "left")
    lay_out = lambda draws, state: _waits(draws, state, longest, orders)
    return draws.groupBy(*KEYS).cogroup(state.groupBy(*KEYS)).applyInArrow(lay_out, schema)


def _wait_counts(draws: pa.Table, state: pa.Table, orders: Sequence[int]) -> pa.Table:
    waits = _waits(draws, state, None, orders)
    counts = []
    for r in orders:
        ended = waits.select(["series_id", "item", f"wait_{r}"]).drop_null()
        counted = ended.group_by(["series_id", "item", f"wait_{r}"], use_threads=False).aggregate([([], "count_all")])
        counted = counted.rename_columns(["series_id", "item", "wait", "times"])
        counts.append(counted.append_column("r", pa.array(np.full(len(counted), r, dtype=np.int32))))
    return pa.concat_tables(counts)


def wait_counts(draws: DataFrame, orders: Sequence[int]) -> DataFrame:
    """How often an item had each wait to its r-th hit, for each r of ``orders``.

    (series_id, item, r, wait, times), counted within every block of draws, so a wait has a row for each block with it.
    """
    draws = _in_blocks(draws).select(*KEYS, "draw_id", "universe_size", "draw_size", "items")
    schema = "series_id long not null, item int not null, wait long not null, times long not null, r int not null"
    lay_out = lambda draws, state: _wait_counts(draws, state, orders)
    return draws.groupBy(*KEYS).cogroup(_hits_before(draws, orders).groupBy(*KEYS)).applyInArrow(lay_out, schema)


_BEGUN = "series_id long, _blk long, item int, draws long, opens boolean, closes boolean, begun long, start_pos long, first_id long, first_date date"


def _begun(draws: pa.Table) -> pa.Table:
    """The streaks of each item that begin in a block, taken on its own, and where the last of them does.

    ``opens`` and ``closes`` tell whether the block's first and last draw hold the item.
    """
    draws, ids, held = _grid(draws)
    begins = held.copy()
    begins[1:] &= ~held[:-1]
    last = len(held) - 1 - begins[::-1].argmax(axis=0)
    columns = {
        "series_id": np.full(held.shape[1], draws["series_id"][0].as_py()),
        "_blk": np.full(held.shape[1], draws["_blk"][0].as_py()),
        "item": np.arange(1, held.shape[1] + 1, dtype=np.int32),
        "draws": np.full(held.shape[1], len(held)),
        "opens": held[0],
        "closes": held[-1],
        "begun": begins.sum(axis=0),
        "start_pos": last + 1,
        "first_id": ids[last],
        "first_date": draws["draw_date"].take(last),
    }
    return pa.table(columns)


def _open_streaks(draws: DataFrame) -> DataFrame:
    """Per block and item, the draws and streaks before the block, the last streak, and whether the draws next to the block hold the item."""
    along = Window.partitionBy("series_id", "item").orderBy("_blk")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    begun = draws.groupBy(*KEYS).applyInArrow(_begun, _BEGUN).withColumns({
        "start": _before("draws"),
        "held_before": F.coalesce(F.lag("closes").over(along), F.lit(False)),
        "held_after": F.coalesce(F.lead("opens").over(along), F.lit(False)),
    })
    # A streak that goes on from the block before does not begin in this one.
    own = F.col("begun") - (F.col("opens") & F.col("held_before")).cast("long")
    begun = begun.withColumns({"begun": own, "start_pos": F.col("start") + F.col("start_pos")})
    start = F.max(F.when(F.col("begun") > 0, F.struct("start_pos", "first_id", "first_date"))).over(before)
    return begun.select(
        *KEYS, "item", "start", "held_before", "held_after", _before("begun").alias("streaks"), start.alias("_start")
    ).select(*KEYS, "item", "start", "held_before", "held_after", "streaks", "_start.*")


def _streaks(draws: pa.Table, state: pa.Table) -> pa.Table:
    """The streaks that end in a block."""
    draws, _, held = _grid(draws)
    state = state.sort_by("item")
    positions = np.arange(1, len(held) + 1) + state["start"][0].as_py()
    draws = draws.append_column("start_pos", pa.array(positions))
    held_before, held_after = (state[c].to_numpy()[None, :] for c in ("held_before", "held_after"))
    begins = held & ~np.vstack([held_before, held[:-1]])
    item, row = np.nonzero((held & ~np.vstack([held[1:], held_after])).T)  # by item, then by draw
    first = np.maximum.accumulate(np.where(begins, np.arange(len(held))[:, None], -1), axis=0)[row, item]
    # Streaks begun in an earlier block are looked up behind the draws of this one.
    at = np.where(first < 0, len(held) + item, first)
    start = {
        name: pa.chunked_array([*draws[own].chunks, *state[name].chunks]).take(at)
        for name, own in (("start_pos", "start_pos"), ("first_id", "draw_id"), ("first_date", "draw_date"))
    }
    columns = {
        "series_id": draws["series_id"].take(row),
        "item": (item + 1).astype(np.int32),
        "ordinal": begins.cumsum(axis=0)[row, item] + state["streaks"].to_numpy()[item],
        **start,
        "length": positions[row] - start["start_pos"].to_numpy() + 1,
        "last_id": draws["draw_id"].take(row),
        "last_date": draws["draw_date"].take(row),
    }
    return pa.table(columns)


def item_streaks(draws: DataFrame) -> DataFrame:
    """Every maximal run of consecutive draws that hold an item, with its first and last draw.

    Runs are numbered and measured within blocks of draws, so no row of a single hit leaves them.
    """
    draws = _in_blocks(draws).select(*KEYS, "draw_id", "draw_date", "universe_size", "items")
    schema = (
        "series_id long not null, item int not null, ordinal long not null, start_pos long not null, first_id long, first_date date, "
        "length long not null, last_id long, last_date date"
    )
    return draws.groupBy(*KEYS).cogroup(_open_streaks(draws).groupBy(*KEYS)).applyInArrow(_streaks, schema)
