"""Reference SQL of the jobs, for DuckDB over the same tables.

Each constant states in plain SQL what one job returns, over views named
like the tables (draws, series, winners, deletion_requests).  The tests run
these in DuckDB and compare them with the Spark jobs; they are a second,
independent statement of the definitions, not an execution path.
"""

from __future__ import annotations

# The clean history: per (series_id, draw_id) the record landed last (null
# landed_at earliest), then of the largest batch, kept when its items are
# non-null, distinct, inside 1..N, K of them when K is set, and it has a date.
CLEAN_HISTORY_CTE = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.*, row_number() OVER (
            PARTITION BY series_id, draw_id
            ORDER BY landed_at DESC NULLS LAST, batch_id DESC) AS rn
        FROM draws d)
    WHERE rn = 1
),
clean AS (
    SELECT c.series_id, c.draw_id, c.draw_date, list_sort(c.items) AS items,
           c.winners_1, c.landed_at, s.universe_size, s.draw_size
    FROM cur c JOIN series s USING (series_id)
    WHERE c.items IS NOT NULL
      AND list_count(c.items) = len(c.items)
      AND (len(c.items) = 0 OR (list_min(c.items) >= 1 AND list_max(c.items) <= s.universe_size))
      AND len(list_distinct(c.items)) = len(c.items)
      AND (s.draw_size IS NULL OR len(c.items) = s.draw_size)
      AND c.draw_date IS NOT NULL
),
occ AS (
    SELECT series_id, draw_id, unnest(items) AS item FROM clean
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY draw_id) AS pos FROM clean
),
hits AS (
    SELECT series_id, pos, draw_id, unnest(items) AS item FROM positioned
),
waits AS (
    SELECT series_id, item,
           row_number() OVER w AS ordinal, pos AS end_pos,
           pos - coalesce(lag(pos) OVER w, 0) AS wait
    FROM hits
    WINDOW w AS (PARTITION BY series_id, item ORDER BY pos)
),
streaks AS (
    SELECT series_id, item, min(pos) AS start_pos, count(*) AS length
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY series_id, item ORDER BY pos) AS island
          FROM hits)
    GROUP BY series_id, item, island
)
"""

ITEM_STATS_SQL = CLEAN_HISTORY_CTE + """,
ext AS (
    SELECT series_id, max(draw_id) AS m, max(universe_size) AS n, max(draw_size) AS k
    FROM clean GROUP BY series_id
),
grid AS (
    SELECT series_id, m, n, k, unnest(range(1, n + 1))::INTEGER AS item FROM ext
),
per_item AS (
    SELECT series_id, item, count(*) AS f, max(draw_id) AS last FROM occ GROUP BY ALL
)
SELECT g.series_id, g.item,
       coalesce(p.f, 0)::BIGINT AS frequency,
       (g.m - coalesce(p.last, 0))::BIGINT AS latency,
       CASE WHEN g.k IS NULL THEN NULL
            ELSE coalesce(p.f, 0) * g.n < g.m * g.k AND (g.m - coalesce(p.last, 0)) * g.k >= g.n
       END AS atypical,
       CASE WHEN g.k IS NULL THEN NULL ELSE g.m * g.k / g.n END AS expected_frequency,
       CASE WHEN g.k IS NULL THEN NULL ELSE g.n / g.k END AS expected_latency
FROM grid g LEFT JOIN per_item p USING (series_id, item)
"""

ITEM_STATS_AS_OF_SQL = CLEAN_HISTORY_CTE + """,
ext AS (
    SELECT series_id, max(draw_id) AS m, max(universe_size) AS n, max(draw_size) AS k
    FROM clean GROUP BY series_id
),
cut AS (
    SELECT c.series_id, max(c.draw_id) AS as_of
    FROM clean c JOIN ext e USING (series_id)
    WHERE c.draw_id <= e.m - 100 GROUP BY c.series_id
),
grid AS (
    SELECT e.series_id, c.as_of, e.n, e.k, unnest(range(1, e.n + 1))::INTEGER AS item
    FROM ext e JOIN cut c USING (series_id)
),
per_item AS (
    SELECT o.series_id, o.item, count(*) AS f, max(o.draw_id) AS last
    FROM occ o JOIN cut c USING (series_id) WHERE o.draw_id <= c.as_of GROUP BY ALL
)
SELECT g.series_id, g.as_of, g.item,
       coalesce(p.f, 0)::BIGINT AS frequency,
       (g.as_of - coalesce(p.last, 0))::BIGINT AS latency,
       CASE WHEN g.k IS NULL THEN NULL
            ELSE coalesce(p.f, 0) * g.n < g.as_of * g.k AND (g.as_of - coalesce(p.last, 0)) * g.k >= g.n
       END AS atypical
FROM grid g LEFT JOIN per_item p USING (series_id, item)
"""

LATENCY_RANK_SQL = """
SELECT series_id, item, latency,
       row_number() OVER (PARTITION BY series_id ORDER BY latency, item DESC)::INTEGER AS rank
FROM ({item_stats})
""".format(item_stats=ITEM_STATS_SQL)

AWARD_HIT_RATE_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id,
       count(*) FILTER (WHERE winners_1 > 0)::BIGINT AS hits,
       count(*) FILTER (WHERE winners_1 > 0) / max(draw_id) AS rate_by_latest,
       max(pos) FILTER (WHERE winners_1 > 0)::BIGINT AS last_hit_pos,
       count(*) FILTER (WHERE winners_1 > 0) / max(pos) FILTER (WHERE winners_1 > 0) AS rate_by_last_hit
FROM positioned GROUP BY series_id
"""

REPEATED_SETS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, items, count(*)::BIGINT AS times,
       min(draw_id) AS first_id, max(draw_id) AS last_id
FROM clean GROUP BY series_id, items HAVING count(*) >= 2
"""

CARRYOVERS_SQL = CLEAN_HISTORY_CTE + """
SELECT a.series_id, a.draw_id, a.item
FROM occ a JOIN occ b ON a.series_id = b.series_id AND a.item = b.item AND b.draw_id = a.draw_id - 1
"""

CARRYOVER_FREQUENCIES_SQL = """
SELECT series_id, item, times, avg(times) OVER (PARTITION BY series_id) AS mean_times
FROM (SELECT series_id, item, count(*)::BIGINT AS times FROM ({c}) GROUP BY ALL)
""".format(c=CARRYOVERS_SQL)

DRAW_OCCURRENCES_SQL = CLEAN_HISTORY_CTE + "SELECT series_id, draw_id, item FROM occ"

SET_MASKS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, draw_id, sum(1::BIGINT << (item - 1))::BIGINT AS mask
FROM occ JOIN series USING (series_id) WHERE universe_size <= 63 GROUP BY ALL
"""

AWARD_STATUS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, draw_id, coalesce(winners_1, 0) > 0 AS awarded, NOT (coalesce(winners_1, 0) > 0) AS rollover
FROM clean
"""

RECENT_AWARDS_SQL = CLEAN_HISTORY_CTE + """
SELECT c.series_id, c.draw_id, coalesce(c.winners_1, 0) > 0 AS awarded
FROM clean c JOIN (SELECT series_id, max(draw_id) AS m FROM clean GROUP BY ALL) e USING (series_id)
WHERE c.draw_id >= e.m - 11
"""

SELECT_DRAW_RANGE_SQL = CLEAN_HISTORY_CTE + """
SELECT c.series_id, c.draw_id, c.draw_date
FROM clean c JOIN (SELECT series_id, max(draw_id) AS m FROM clean GROUP BY ALL) e USING (series_id)
WHERE c.draw_id >= greatest(1, e.m - 99)
"""

LATEST_DRAW_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, max(draw_id) AS draw_id,
       arg_max(draw_date, draw_id) AS draw_date,
       arg_max(items, draw_id) AS items,
       arg_max(draw_id, (draw_date, draw_id)) AS by_date_id
FROM clean GROUP BY series_id
"""

HISTORY_SUMMARY_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, count(DISTINCT draw_id)::BIGINT AS draws, max(draw_id) AS latest_id,
       coalesce(sum(coalesce(winners_1, 0)) FILTER (WHERE draw_id > 0), 0)::BIGINT AS top_winners,
       count(*) FILTER (WHERE draw_id > 0 AND winners_1 > 0)::BIGINT AS awarded
FROM clean GROUP BY series_id
"""

ITEM_WAITS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, item, ordinal::BIGINT AS ordinal, end_pos::BIGINT AS end_pos, wait::BIGINT AS wait
FROM waits
"""

WAITS_TO_RTH_SQL = CLEAN_HISTORY_CTE + """,
blocks AS (
    SELECT series_id, item, r, (ordinal - 1) // r + 1 AS j, count(*) AS c,
           max(end_pos) AS end_pos, sum(wait) AS wait
    FROM waits, (SELECT unnest([2, 3]) AS r) GROUP BY ALL
)
SELECT series_id, item, r::INTEGER AS r, j::BIGINT AS ordinal, end_pos::BIGINT AS end_pos,
       wait::BIGINT AS wait
FROM blocks WHERE c = r
"""

ITEM_STREAKS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, item,
       row_number() OVER (PARTITION BY series_id, item ORDER BY start_pos)::BIGINT AS ordinal,
       start_pos::BIGINT AS start_pos, length::BIGINT AS length
FROM streaks
"""

WAIT_SUMMARY_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, item, count(*)::BIGINT AS hits, max(end_pos)::BIGINT AS last_pos,
       count(*) / max(end_pos) AS rate, max(wait)::BIGINT AS max_wait,
       avg(wait) AS mean_wait, stddev_samp(wait) AS sd_wait
FROM waits GROUP BY ALL
"""

RECORD_LATENCY_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, item, (max(wait) - 1)::BIGINT AS record FROM waits GROUP BY ALL
"""

STREAK_SUMMARY_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, item, count(*)::BIGINT AS streaks, avg(length) AS mean_length,
       stddev_samp(length) AS sd_length, max(length)::BIGINT AS max_length,
       count(*) FILTER (WHERE length > 1)::BIGINT AS multi
FROM streaks GROUP BY ALL
"""

CARRYOVER_HISTOGRAM_SQL = CLEAN_HISTORY_CTE + """,
pairs AS (
    SELECT a.series_id, len(list_intersect(a.items, b.items)) AS overlap
    FROM clean a JOIN clean b ON a.series_id = b.series_id AND b.draw_id = a.draw_id - 1
    WHERE a.draw_size IS NOT NULL
),
ext AS (
    SELECT series_id, max(universe_size) AS n, max(draw_size) AS k
    FROM clean WHERE draw_size IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT series_id, unnest(range(greatest(0, 2 * k - n), k + 1)) AS overlap FROM ext
),
counts AS (SELECT series_id, overlap, count(*) AS draws FROM pairs GROUP BY ALL),
means AS (SELECT series_id, avg(overlap) AS mean_overlap FROM pairs GROUP BY ALL)
SELECT g.series_id, g.overlap::INTEGER AS overlap, coalesce(c.draws, 0)::BIGINT AS draws,
       m.mean_overlap
FROM grid g LEFT JOIN counts c USING (series_id, overlap) LEFT JOIN means m USING (series_id)
"""

AWARD_WAITS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, row_number() OVER w::BIGINT AS ordinal, pos::BIGINT AS end_pos, draw_id,
       (pos - coalesce(lag(pos) OVER w, 0))::BIGINT AS wait
FROM positioned WHERE winners_1 > 0
WINDOW w AS (PARTITION BY series_id ORDER BY pos)
"""

MISSING_DRAW_IDS_SQL = """
WITH ext AS (SELECT series_id, max(draw_id) AS m FROM draws GROUP BY ALL),
ids AS (SELECT series_id, unnest(range(1, m + 1)) AS draw_id FROM ext)
SELECT series_id, draw_id FROM ids
WHERE NOT EXISTS (SELECT 1 FROM draws d WHERE d.series_id = ids.series_id AND d.draw_id = ids.draw_id)
"""

MISSING_DRAW_RANGES_SQL = """
WITH m AS ({missing}),
g AS (SELECT series_id, draw_id, draw_id - row_number() OVER (PARTITION BY series_id ORDER BY draw_id) AS grp FROM m)
SELECT series_id, min(draw_id) AS first_id, max(draw_id) AS last_id, count(*)::BIGINT AS ids
FROM g GROUP BY series_id, grp
""".format(missing=MISSING_DRAW_IDS_SQL)

ORPHAN_ROWS_SQL = """
SELECT 'winners' AS child, series_id, draw_id, count(*)::BIGINT AS rows FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM draws d WHERE d.series_id = w.series_id AND d.draw_id = w.draw_id)
GROUP BY ALL
UNION ALL
SELECT 'deletion_requests' AS child, series_id, draw_id, count(*)::BIGINT AS rows FROM deletion_requests r
WHERE NOT EXISTS (SELECT 1 FROM draws d WHERE d.series_id = r.series_id AND d.draw_id = r.draw_id)
GROUP BY ALL
"""

DELETE_DRAWS_SQL = """
WITH k AS (SELECT DISTINCT series_id, draw_id FROM deletion_requests)
SELECT k.series_id, k.draw_id,
       (SELECT count(*) FROM draws d WHERE d.series_id = k.series_id AND d.draw_id = k.draw_id)::BIGINT AS draw_rows,
       (SELECT count(*) FROM winners w WHERE w.series_id = k.series_id AND w.draw_id = k.draw_id)::BIGINT AS winner_rows
FROM k
"""

OPEN_HISTORY_SQL = CLEAN_HISTORY_CTE + """
SELECT 'draws' AS view, (SELECT count(*) FROM draws)::BIGINT AS rows
UNION ALL SELECT 'winners', (SELECT count(*) FROM winners)::BIGINT
UNION ALL SELECT 'occurrences', (SELECT count(*) FROM occ)::BIGINT
"""

VALIDATE_DRAWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM draws),
r AS (
    SELECT d.*, s.universe_size AS n, s.draw_size AS k,
           row_number() OVER (PARTITION BY series_id, draw_id
                              ORDER BY landed_at DESC NULLS LAST, batch_id DESC) AS rn
    FROM d JOIN series s USING (series_id)
)
SELECT series_id, draw_id, batch_id,
       CASE WHEN rn > 1 THEN 'superseded'
            WHEN items IS NULL THEN 'null_items'
            WHEN list_count(items) < len(items) THEN 'null_item'
            WHEN len(items) > 0 AND (list_min(items) < 1 OR list_max(items) > n) THEN 'out_of_range'
            WHEN len(list_distinct(items)) < len(items) THEN 'repeated_item'
            WHEN k IS NOT NULL AND len(items) <> k THEN 'wrong_size'
            WHEN draw_date IS NULL THEN 'null_date'
       END AS reason
FROM r
"""

QUARANTINE_SUMMARY_SQL = """
WITH v AS ({validate}),
copies AS (
    SELECT a.series_id, a.c - b.c AS copies
    FROM (SELECT series_id, count(*) AS c FROM draws GROUP BY ALL) a
    JOIN (SELECT series_id, count(*) AS c FROM (SELECT DISTINCT * FROM draws) GROUP BY ALL) b USING (series_id)
)
SELECT series_id, reason, count(*)::BIGINT AS rows, max(coalesce(c.copies, 0))::BIGINT AS copies
FROM v LEFT JOIN copies c USING (series_id)
WHERE reason IS NOT NULL GROUP BY series_id, reason
""".format(validate=VALIDATE_DRAWS_SQL)

# Jobs with a reference statement, by job name.
ITEM_STATUS_SQL = CLEAN_HISTORY_CTE + """,
ext AS (
    SELECT series_id, max(draw_id) AS m, max(universe_size) AS n, max(draw_size) AS k
    FROM clean GROUP BY series_id
),
grid AS (
    SELECT series_id, m, n, k, unnest(range(1, n + 1))::INTEGER AS item FROM ext
),
per_item AS (
    SELECT series_id, item, count(*) AS f, max(draw_id) AS last FROM occ GROUP BY ALL
),
prev AS (
    SELECT o.series_id, o.item FROM occ o JOIN ext e USING (series_id) WHERE o.draw_id = e.m - 1
)
SELECT g.series_id, g.item,
       CASE WHEN g.k IS NOT NULL AND coalesce(p.f, 0) * g.n < g.m * g.k
                 AND (g.m - coalesce(p.last, 0)) * g.k >= g.n THEN 'atypical'
            WHEN g.m - coalesce(p.last, 0) = 0 THEN
                 CASE WHEN EXISTS (SELECT 1 FROM prev q WHERE q.series_id = g.series_id AND q.item = g.item)
                      THEN 'repeat' ELSE 'drawn' END
            ELSE 'none' END AS status
FROM grid g LEFT JOIN per_item p USING (series_id, item)
"""

# Item statistics at every clean draw a of the last 100 draw ids, counting
# every clean draw with id <= a, and the running peak of latency from the
# first draw of the range.
TIMELINE_CTE = CLEAN_HISTORY_CTE + """,
ext AS (
    SELECT series_id, max(draw_id) AS m, max(universe_size) AS n, max(draw_size) AS k
    FROM clean GROUP BY series_id
),
snap AS (
    SELECT c.series_id, c.draw_id AS a, c.winners_1, e.n, e.k
    FROM clean c JOIN ext e USING (series_id) WHERE c.draw_id >= greatest(1, e.m - 99)
),
grid AS (
    SELECT series_id, a, winners_1, n, k, unnest(range(1, n + 1))::INTEGER AS item FROM snap
),
tl AS (
    SELECT g.series_id, g.a AS as_of, g.item, g.winners_1, g.n, g.k,
           count(o.draw_id) AS f, coalesce(max(o.draw_id), 0) AS last
    FROM grid g LEFT JOIN occ o
      ON o.series_id = g.series_id AND o.item = g.item AND o.draw_id <= g.a
    GROUP BY ALL
),
timeline AS (
    SELECT series_id, as_of, item, f::BIGINT AS frequency, (as_of - last)::BIGINT AS latency,
           CASE WHEN k IS NULL THEN NULL ELSE f * n < as_of * k AND (as_of - last) * k >= n END AS atypical,
           max(as_of - last) OVER (PARTITION BY series_id, item ORDER BY as_of
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS peak_latency,
           coalesce(winners_1, 0) <= 0 AS rollover
    FROM tl
)
"""

ITEM_TIMELINE_SQL = TIMELINE_CTE + """
SELECT series_id, as_of, item, frequency, latency, atypical FROM timeline
"""

PEAK_LATENCY_SQL = TIMELINE_CTE + """
SELECT series_id, as_of, item, peak_latency FROM timeline
"""

HISTORY_REPLAY_SQL = TIMELINE_CTE + """
SELECT series_id, as_of, item, frequency, latency, atypical, peak_latency, rollover FROM timeline
"""

# Maximal runs of consecutive item values inside each clean draw: items of a
# run share item - (rank of the item in its draw).
VALUE_RUNS_CTE = CLEAN_HISTORY_CTE + """,
ranked AS (
    SELECT series_id, draw_id, universe_size, item,
           item - row_number() OVER (PARTITION BY series_id, draw_id ORDER BY item) AS island
    FROM (SELECT series_id, draw_id, universe_size, unnest(items) AS item FROM clean)
),
runs AS (
    SELECT series_id, draw_id, any_value(universe_size) AS n,
           min(item)::INTEGER AS first_item, count(*)::INTEGER AS length
    FROM ranked GROUP BY series_id, draw_id, island
)
"""

VALUE_RUNS_SQL = VALUE_RUNS_CTE + """
SELECT series_id, draw_id, first_item, length FROM runs
"""

VALUE_RUN_PROFILE_SQL = VALUE_RUNS_CTE + """
SELECT c.series_id, c.draw_id, count(r.length)::INTEGER AS runs,
       coalesce(string_agg(r.length::VARCHAR, ' ' ORDER BY r.first_item), '') AS lengths
FROM clean c LEFT JOIN runs r USING (series_id, draw_id)
GROUP BY c.series_id, c.draw_id
"""

VALUE_RUN_HISTOGRAM_SQL = VALUE_RUNS_CTE + """
SELECT series_id, length AS width, count(DISTINCT draw_id)::BIGINT AS draws
FROM runs GROUP BY series_id, length
"""

VALUE_RUN_HISTOGRAM_LEGACY_SQL = VALUE_RUNS_CTE + """
SELECT series_id, length AS width, count(DISTINCT draw_id)::BIGINT AS draws
FROM runs WHERE first_item > 1 AND first_item + length - 1 < n
GROUP BY series_id, length
"""

# Every item of the universe against every clean draw, in position order.
ITEM_TRIALS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, item, pos, draw_id, list_contains(items, item) AS hit
FROM (SELECT series_id, pos, draw_id, items, unnest(range(1, universe_size + 1))::INTEGER AS item
      FROM positioned)
"""

AWARD_TRIALS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, pos, draw_id, coalesce(winners_1, 0) > 0 AS hit FROM positioned
"""

INDICATOR_STRINGS_SQL = CLEAN_HISTORY_CTE + """
SELECT series_id, draw_id, low_first, reverse(low_first) AS high_first
FROM (SELECT series_id, draw_id,
             array_to_string(list_transform(range(1, universe_size + 1),
                                            lambda i: CASE WHEN list_contains(items, i) THEN '1' ELSE '0' END), '')
             AS low_first
      FROM clean)
"""

PACK_TRIALS_SQL = CLEAN_HISTORY_CTE + """,
trials AS (
    SELECT series_id, item, pos, list_contains(items, item) AS hit
    FROM (SELECT series_id, pos, items, unnest(range(1, universe_size + 1))::INTEGER AS item FROM positioned)
),
packed AS (
    SELECT series_id, item, string_agg(CASE WHEN hit THEN '1' ELSE '0' END, '' ORDER BY pos) AS bits
    FROM trials GROUP BY series_id, item
)
SELECT series_id, item, bits, length(bits)::BIGINT AS length, left(bits, 10) AS head, right(bits, 10) AS tail
FROM packed
"""

WAITS_WITH_STREAKS_SQL = CLEAN_HISTORY_CTE + """
SELECT w.series_id, w.item, w.end_pos, w.wait, s.start_pos AS streak_start, s.length AS streak_length
FROM waits w LEFT JOIN streaks s
  ON s.series_id = w.series_id AND s.item = w.item AND s.start_pos + s.length - 1 = w.end_pos
"""

# Runs of consecutive awarded positions, numbered per series before the
# length filter.
AWARD_STREAK_REPORT_SQL = CLEAN_HISTORY_CTE + """,
awarded AS (
    SELECT series_id, pos, draw_id, draw_date, winners_1,
           pos - row_number() OVER (PARTITION BY series_id ORDER BY pos) AS island
    FROM positioned WHERE winners_1 > 0
),
runs AS (
    SELECT series_id, min(pos) AS start_pos,
           arg_min(draw_id, pos) AS first_id, arg_min(draw_date, pos) AS first_date,
           arg_max(draw_id, pos) AS last_id, arg_max(draw_date, pos) AS last_date,
           count(*) AS length, sum(winners_1) AS winners
    FROM awarded GROUP BY series_id, island
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY start_pos) AS streak FROM runs
)
SELECT series_id, streak::BIGINT AS streak, first_id, first_date, last_id, last_date,
       length::BIGINT AS length, winners::BIGINT AS winners, winners / length AS per_draw
FROM numbered WHERE length >= 2
"""

# Tukey's five numbers of a sorted list xs of n values: depths 1, h,
# (n+1)/2, n+1-h and n with h = floor((n+3)/2)/2, each the mean of the
# order statistics at the floor and ceiling of the depth.
FIVE_NUMBER_COLUMNS = """
       xs[1]::DOUBLE AS minimum,
       (xs[floor(h)::INTEGER] + xs[ceil(h)::INTEGER]) / 2.0 AS lower_hinge,
       (xs[floor((n + 1) / 2.0)::INTEGER] + xs[ceil((n + 1) / 2.0)::INTEGER]) / 2.0 AS median,
       (xs[floor(n + 1 - h)::INTEGER] + xs[ceil(n + 1 - h)::INTEGER]) / 2.0 AS upper_hinge,
       xs[n]::DOUBLE AS maximum"""

FIVE_NUMBER_FREQUENCY_SQL = """
SELECT series_id,""" + FIVE_NUMBER_COLUMNS + """
FROM (SELECT series_id, xs, len(xs) AS n, ((len(xs) + 3) // 2) / 2.0 AS h
      FROM (SELECT series_id, list_sort(list(frequency)) AS xs
            FROM ({item_stats}) GROUP BY series_id))
""".format(item_stats=ITEM_STATS_SQL)

WAIT_BOX_CTE = CLEAN_HISTORY_CTE + """,
five AS (
    SELECT series_id, item, xs, n,""" + FIVE_NUMBER_COLUMNS + """
    FROM (SELECT series_id, item, xs, len(xs) AS n, ((len(xs) + 3) // 2) / 2.0 AS h
          FROM (SELECT series_id, item, list_sort(list(wait)) AS xs FROM waits GROUP BY series_id, item))
),
box AS (
    SELECT series_id, item, lower_hinge, median, upper_hinge,
           list_min(list_filter(xs, lambda x: x >= lower_hinge - 1.5 * (upper_hinge - lower_hinge))) AS lower_whisker,
           list_max(list_filter(xs, lambda x: x <= upper_hinge + 1.5 * (upper_hinge - lower_hinge))) AS upper_whisker
    FROM five
)
"""

WAIT_BOX_STATS_SQL = WAIT_BOX_CTE + """
SELECT b.series_id, b.item, b.lower_hinge, b.median, b.upper_hinge,
       b.lower_whisker::BIGINT AS lower_whisker, b.upper_whisker::BIGINT AS upper_whisker,
       count(*) FILTER (WHERE w.wait < b.lower_whisker OR w.wait > b.upper_whisker)::BIGINT AS outliers
FROM box b JOIN waits w USING (series_id, item)
GROUP BY ALL
"""

WAIT_OUTLIERS_SQL = WAIT_BOX_CTE + """
SELECT w.series_id, w.item, w.ordinal::BIGINT AS ordinal, w.end_pos::BIGINT AS end_pos, w.wait::BIGINT AS wait
FROM waits w JOIN box b USING (series_id, item)
WHERE w.wait < b.lower_whisker OR w.wait > b.upper_whisker
"""

ECDF_VS_GEOMETRIC_SQL = CLEAN_HISTORY_CTE + """,
xw AS (
    SELECT w.series_id, w.item, w.wait - 1 AS x, e.k / e.n AS p
    FROM waits w
    JOIN (SELECT series_id, max(universe_size) AS n, max(draw_size) AS k FROM clean GROUP BY series_id) e
      USING (series_id)
    WHERE e.k IS NOT NULL
),
ext AS (
    SELECT series_id, item, max(x) AS mx, count(*) AS total, any_value(p) AS p FROM xw GROUP BY ALL
),
grid AS (
    SELECT series_id, item, total, p, unnest(range(0, mx + 1)) AS x FROM ext
)
SELECT g.series_id, g.item, g.x::BIGINT AS x,
       (SELECT count(*) FROM xw w WHERE w.series_id = g.series_id AND w.item = g.item AND w.x <= g.x)
           / g.total AS ecdf,
       1 - pow(1 - g.p, g.x + 1) AS cdf
FROM grid g
"""

# The registered 0/1 series: per label the registration landed last (ties:
# the larger text), accepted when it is a non-empty string of 0 and 1 only.
REGISTERED_CTE = """
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY registered_at DESC, bits DESC) AS rn
        FROM packed_series)
    WHERE rn = 1
),
checked AS (
    SELECT label, bits, active, registered_at,
           CASE WHEN bits = '' THEN 'empty'
                WHEN NOT regexp_full_match(bits, '[01]+') THEN 'bad_character' END AS reason
    FROM kept
),
positions AS (
    SELECT label, pos, substr(bits, pos, 1) = '1' AS hit
    FROM (SELECT label, bits, unnest(range(1, length(bits) + 1)) AS pos FROM checked WHERE reason IS NULL)
),
reg_hits AS (
    SELECT label, pos, row_number() OVER (PARTITION BY label ORDER BY pos) AS ordinal
    FROM positions WHERE hit
),
reg_waits AS (
    SELECT label, ordinal, pos AS end_pos,
           pos - coalesce(lag(pos) OVER (PARTITION BY label ORDER BY pos), 0) AS wait
    FROM reg_hits
),
reg_streaks AS (
    SELECT label, row_number() OVER (PARTITION BY label ORDER BY min(pos)) AS ordinal,
           min(pos) AS start_pos, count(*) AS length
    FROM reg_hits GROUP BY label, pos - ordinal
)
"""

REGISTER_SERIES_SQL = REGISTERED_CTE + """
SELECT label, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN length(bits)::BIGINT END AS length,
       CASE WHEN reason IS NULL THEN left(bits, 10) END AS head,
       CASE WHEN reason IS NULL THEN right(bits, 10) END AS tail,
       coalesce(label = (SELECT label FROM checked WHERE reason IS NULL AND active
                         ORDER BY registered_at DESC, label DESC LIMIT 1), false) AS active
FROM checked
"""

UNPACK_TRIALS_SQL = REGISTERED_CTE + """
SELECT label, pos::BIGINT AS pos, hit FROM positions
"""

REGISTERED_WAITS_SQL = REGISTERED_CTE + """
SELECT label, ordinal::BIGINT AS ordinal, end_pos::BIGINT AS end_pos, wait::BIGINT AS wait FROM reg_waits
"""

REGISTERED_STREAKS_SQL = REGISTERED_CTE + """
SELECT label, ordinal::BIGINT AS ordinal, start_pos::BIGINT AS start_pos, length::BIGINT AS length
FROM reg_streaks
"""

REGISTERED_WAITS_WITH_STREAKS_SQL = REGISTERED_CTE + """
SELECT w.label, w.end_pos::BIGINT AS end_pos, w.wait::BIGINT AS wait,
       s.start_pos::BIGINT AS streak_start, s.length::BIGINT AS streak_length
FROM reg_waits w LEFT JOIN reg_streaks s
  ON s.label = w.label AND s.start_pos + s.length - 1 = w.end_pos
"""

# Test statistics and their degrees of freedom.  DuckDB has no chi-square
# tail, so these state every column of the tests except p_value and reject.
UNIFORMITY_STATISTIC_SQL = CLEAN_HISTORY_CTE + """,
counts AS (SELECT series_id, item, count(*) AS o FROM occ GROUP BY ALL),
per AS (SELECT series_id, count(*) AS k, sum(o) AS total FROM counts GROUP BY series_id)
SELECT series_id, sum((o - total / k) ** 2 / (total / k)) AS statistic, (any_value(k) - 1)::INTEGER AS df
FROM counts JOIN per USING (series_id) WHERE k >= 2 GROUP BY series_id
"""

UNIFORMITY_CORRECTED_STATISTIC_SQL = """
SELECT u.series_id, u.statistic * (s.universe_size - 1) / (s.universe_size - s.draw_size) AS statistic, u.df
FROM ({uniformity}) u JOIN series s USING (series_id)
WHERE s.draw_size IS NOT NULL AND s.draw_size < s.universe_size
""".format(uniformity=UNIFORMITY_STATISTIC_SQL)

RATE_SUMMARY_CTE = CLEAN_HISTORY_CTE + """,
rates AS (
    SELECT w.series_id, w.item, count(*) AS x, max(w.end_pos) AS n, e.k / e.nn AS p
    FROM waits w
    JOIN (SELECT series_id, max(universe_size) AS nn, max(draw_size) AS k FROM clean GROUP BY series_id) e
      USING (series_id)
    GROUP BY w.series_id, w.item, e.k, e.nn
)
"""

PROPORTIONS_POOLED_STATISTIC_SQL = RATE_SUMMARY_CTE + """,
pooled AS (SELECT series_id, sum(x) / sum(n) AS q, count(*) AS k FROM rates GROUP BY series_id)
SELECT series_id, sum((x - n * q) ** 2 / (n * q * (1 - q))) AS statistic, (any_value(k) - 1)::INTEGER AS df
FROM rates JOIN pooled USING (series_id)
WHERE k >= 2 AND q > 0 AND q < 1
GROUP BY series_id
"""

PROPORTIONS_FIXED_STATISTIC_SQL = RATE_SUMMARY_CTE + """
SELECT series_id, sum((x - n * p) ** 2 / (n * p * (1 - p))) AS statistic, count(*)::INTEGER AS df
FROM rates WHERE p IS NOT NULL GROUP BY series_id
"""

# Geometric fit of wait - 1 at p = K/N: cells 0..max, the last holding the
# upper tail (1-p)^max for Pearson; untailed masses over non-empty cells for
# the likelihood ratio.
GEOMETRIC_FIT_STATISTIC_SQL = RATE_SUMMARY_CTE + """,
xs AS (
    SELECT w.series_id, w.item, w.wait - 1 AS x, r.p
    FROM waits w JOIN rates r USING (series_id, item) WHERE r.p IS NOT NULL
),
ext AS (SELECT series_id, item, max(x) AS mx, count(*) AS total, any_value(p) AS p FROM xs GROUP BY ALL),
obs AS (SELECT series_id, item, x, count(*) AS o FROM xs GROUP BY ALL),
cells AS (
    SELECT e.series_id, e.item, e.mx, e.total, e.p, g.x, coalesce(o.o, 0) AS o
    FROM ext e, unnest(range(0, e.mx + 1)) AS g(x)
    LEFT JOIN obs o ON o.series_id = e.series_id AND o.item = e.item AND o.x = g.x
)
SELECT series_id, item,
       sum((o - CASE WHEN x = mx THEN total * (1 - p) ** x ELSE total * p * (1 - p) ** x END) ** 2
           / CASE WHEN x = mx THEN total * (1 - p) ** x ELSE total * p * (1 - p) ** x END) AS pearson,
       (count(*) - 1)::INTEGER AS pearson_df,
       2 * sum(CASE WHEN o > 0 THEN o * ln(o / (total * p * (1 - p) ** x)) END) AS lr,
       (count(*) FILTER (WHERE o > 0) - 1)::INTEGER AS lr_df
FROM cells GROUP BY series_id, item HAVING count(*) >= 2
"""

# Kruskal-Wallis H over every wait of a series, items as groups, mid-ranks.
KRUSKAL_WALLIS_WAITS_STATISTIC_SQL = CLEAN_HISTORY_CTE + """,
ranked AS (
    SELECT series_id, item, wait,
           rank() OVER (PARTITION BY series_id ORDER BY wait)
           + (count(*) OVER (PARTITION BY series_id, wait) - 1) / 2.0 AS r
    FROM waits
),
groups AS (SELECT series_id, item, sum(r) AS rs, count(*) AS ng FROM ranked GROUP BY ALL),
ties AS (SELECT series_id, sum(t ** 3 - t) AS tt FROM (SELECT series_id, wait, count(*) AS t FROM waits GROUP BY ALL)
         GROUP BY series_id),
totals AS (SELECT series_id, count(*) AS n FROM waits GROUP BY series_id)
SELECT g.series_id,
       CASE WHEN 1 - any_value(ti.tt) / (any_value(t.n) ** 3 - any_value(t.n)) > 0 THEN
            (12.0 / (any_value(t.n) * (any_value(t.n) + 1)) * sum(g.rs ** 2 / g.ng) - 3 * (any_value(t.n) + 1))
            / (1 - any_value(ti.tt) / (any_value(t.n) ** 3 - any_value(t.n))) END AS statistic,
       (count(*) - 1)::INTEGER AS df
FROM groups g JOIN ties ti USING (series_id) JOIN totals t USING (series_id)
GROUP BY g.series_id HAVING count(*) >= 2
"""


def _fit_sql(keys: list[str]) -> str:
    """Pearson and likelihood-ratio sums of x against the negative binomial law.

    Expects a CTE ``xs`` with the ``keys``, x, p and r.  Cells run over 0..max
    zero-filled; the last cell holds P(X >= max), fewer than r successes in
    max + r - 1 trials.
    """
    k = ", ".join(keys)
    on = " AND ".join(f"o.{c} = e.{c}" for c in keys)
    return f""",
ext AS (SELECT {k}, max(x) AS mx, count(*) AS total, any_value(p) AS p, any_value(r) AS r FROM xs GROUP BY {k}),
obs AS (SELECT {k}, x, count(*) AS o FROM xs GROUP BY {k}, x),
cells AS (
    SELECT e.*, g.x AS cx, coalesce(o.o, 0) AS o,
           exp(lgamma(g.x + e.r) - lgamma(g.x + 1) - lgamma(e.r)) * e.p ** e.r * (1 - e.p) ** g.x AS mass,
           list_sum(list_transform(range(0, e.r), lambda j:
               exp(lgamma(g.x + e.r) - lgamma(j + 1) - lgamma(g.x + e.r - j))
               * e.p ** j * (1 - e.p) ** (g.x + e.r - 1 - j))) AS tail
    FROM ext e, unnest(range(0, (e.mx + 1)::BIGINT)) AS g(x)
    LEFT JOIN obs o ON {on} AND o.x = g.x
)
SELECT {k}, any_value(p) AS p,
       sum((o - CASE WHEN cx = mx THEN total * tail ELSE total * mass END) ** 2
           / CASE WHEN cx = mx THEN total * tail ELSE total * mass END) AS pearson,
       (count(*) - 1)::INTEGER AS pearson_df,
       2 * sum(CASE WHEN o > 0 THEN o * ln(o / (total * mass)) END) AS lr,
       (count(*) FILTER (WHERE o > 0) - 1)::INTEGER AS lr_df
FROM cells GROUP BY {k} HAVING count(*) >= 2
"""


NEGATIVE_BINOMIAL_FIT_STATISTIC_SQL = "SELECT series_id, item, r, pearson, pearson_df, lr, lr_df FROM (" + (
    RATE_SUMMARY_CTE + """,
blocks AS (
    SELECT w.series_id, w.item, o.r, (w.ordinal - 1) // o.r AS blk, sum(w.wait) AS wait, count(*) AS c
    FROM waits w, (VALUES (2), (3)) AS o(r)
    GROUP BY ALL
),
xs AS (
    SELECT b.series_id, b.item, b.r::INTEGER AS r, b.wait - b.r AS x, t.p
    FROM blocks b JOIN rates t USING (series_id, item)
    WHERE b.c = b.r AND t.p IS NOT NULL
)""" + _fit_sql(["series_id", "item", "r"]) + ")"
)

AWARD_GEOMETRIC_FIT_STATISTIC_SQL = "SELECT series_id, p, pearson, pearson_df, lr, lr_df FROM (" + (
    CLEAN_HISTORY_CTE + """,
rate AS (
    SELECT series_id, count(*) FILTER (WHERE winners_1 > 0) / max(draw_id) AS p FROM clean GROUP BY series_id
),
award_waits AS (
    SELECT series_id, pos - coalesce(lag(pos) OVER (PARTITION BY series_id ORDER BY pos), 0) AS wait
    FROM positioned WHERE winners_1 > 0
),
xs AS (
    SELECT a.series_id, a.wait - 1 AS x, r.p, 1 AS r
    FROM award_waits a JOIN rate r USING (series_id) WHERE r.p > 0 AND r.p < 1
)""" + _fit_sql(["series_id"]) + ")"
)

CARRYOVER_UNIFORMITY_STATISTIC_SQL = CLEAN_HISTORY_CTE + """,
counts AS (
    SELECT a.series_id, a.item, count(*) AS o
    FROM occ a JOIN occ b ON b.series_id = a.series_id AND b.item = a.item AND b.draw_id = a.draw_id - 1
    GROUP BY ALL
),
per AS (SELECT series_id, count(*) AS k, sum(o) AS total FROM counts GROUP BY series_id)
SELECT series_id, sum((o - total / k) ** 2 / (total / k)) AS statistic, (any_value(k) - 1)::INTEGER AS df
FROM counts JOIN per USING (series_id) WHERE k >= 2 GROUP BY series_id
"""

KRUSKAL_WALLIS_STREAKS_STATISTIC_SQL = KRUSKAL_WALLIS_WAITS_STATISTIC_SQL.replace(
    "FROM waits", "FROM (SELECT series_id, item, length AS wait FROM streaks)"
)

# Ranges as requested: draw 1000 to the latest, and between draws 260 and 201.
REPLAY_DRAW_RANGE_SQL = CLEAN_HISTORY_CTE + """,
ext AS (
    SELECT series_id, max(draw_id) AS m, max(universe_size) AS n, max(draw_size) AS k
    FROM clean GROUP BY series_id
),
ranges AS (
    SELECT series_id, 'from' AS request, least(1000, m) AS lo, m AS hi FROM ext
    UNION ALL SELECT series_id, 'between', least(201, m), least(260, m) FROM ext
),
held AS (
    SELECT c.series_id, c.draw_id, coalesce(c.winners_1, 0) <= 0 AS rollover, i.item,
           list_contains(c.items, i.item) AS hit, e.n, e.k
    FROM clean c JOIN ext e USING (series_id)
    JOIN (SELECT series_id, unnest(range(1, n + 1))::INTEGER AS item FROM ext) i USING (series_id)
),
snap AS (
    SELECT *, count(*) FILTER (WHERE hit) OVER w AS f,
           draw_id - coalesce(max(draw_id) FILTER (WHERE hit) OVER w, 0) AS latency
    FROM held WINDOW w AS (PARTITION BY series_id, item ORDER BY draw_id)
)
SELECT r.request, series_id, s.draw_id AS as_of, s.item, s.f::BIGINT AS frequency, s.latency::BIGINT AS latency,
       CASE WHEN s.k IS NOT NULL THEN s.f * s.n < s.draw_id * s.k AND s.latency * s.k >= s.n END AS atypical,
       max(s.latency) OVER (PARTITION BY r.request, series_id, s.item ORDER BY s.draw_id)::BIGINT AS peak_latency,
       s.rollover
FROM snap s JOIN ranges r USING (series_id)
WHERE s.draw_id BETWEEN r.lo AND r.hi
"""

ITEM_STATS_BY_KEY_SQL = """
WITH once AS (
    SELECT DISTINCT ON (basket_id) * FROM baskets
),
sold AS (
    SELECT DISTINCT basket_id, store_id, basket_type, basket_no, item
    FROM (SELECT *, unnest(items) AS item FROM once) WHERE item IS NOT NULL
),
latest AS (
    SELECT store_id, basket_type, max(basket_no) AS m FROM once GROUP BY ALL
)
SELECT s.store_id, s.basket_type, s.item, count(*) AS frequency, max(s.basket_no) AS last_seen,
       any_value(l.m) - max(s.basket_no) AS latency
FROM sold s JOIN latest l ON l.store_id = s.store_id AND l.basket_type IS NOT DISTINCT FROM s.basket_type
GROUP BY s.store_id, s.basket_type, s.item
"""

# The rate in hundredths, rounded half to even in whole numbers.
AWARD_RATE_CTE = CLEAN_HISTORY_CTE + """,
award_waits AS (
    SELECT series_id, pos, pos - coalesce(lag(pos) OVER (PARTITION BY series_id ORDER BY pos), 0) AS wait
    FROM positioned WHERE winners_1 > 0
),
award_rates AS (
    SELECT *, (q + CASE WHEN 2 * r > trials OR (2 * r = trials AND q % 2 = 1) THEN 1 ELSE 0 END) / 100 AS p
    FROM (SELECT series_id, count(*) AS hits, max(pos) AS trials, max(wait) AS max_wait, avg(wait) AS mean_wait,
                 stddev_samp(wait) AS sd_wait, 100 * count(*) // max(pos) AS q, 100 * count(*) % max(pos) AS r
          FROM award_waits GROUP BY series_id)
)
"""

AWARD_WAIT_STATISTIC_SQL = AWARD_RATE_CTE + """
SELECT series_id, hits, trials, max_wait, mean_wait, sd_wait, p FROM award_rates
"""

AWARD_ECDF_VS_GEOMETRIC_SQL = AWARD_RATE_CTE + """
SELECT g.series_id, g.x::BIGINT AS x,
       (SELECT count(*) FROM award_waits w WHERE w.series_id = g.series_id AND w.wait - 1 <= g.x) / g.hits AS ecdf,
       1 - pow(1 - g.p, g.x + 1) AS cdf
FROM (SELECT *, unnest(range(0, max_wait)) AS x FROM award_rates) g
"""

BOX_PLOT_STATS_SQL = CLEAN_HISTORY_CTE + """,
vals AS (
    SELECT series_id, 'frequency' AS measure, NULL::INTEGER AS item, frequency AS v FROM ({item_stats})
    UNION ALL SELECT series_id, 'latency', NULL, latency FROM ({item_stats})
    UNION ALL SELECT series_id, 'streak', item, length FROM streaks
),
five AS (
    SELECT series_id, measure, item, xs, n,{five}
    FROM (SELECT *, len(xs) AS n, ((len(xs) + 3) // 2) / 2.0 AS h
          FROM (SELECT series_id, measure, item, list_sort(list(v)) AS xs FROM vals GROUP BY ALL))
),
inside AS (
    SELECT *, list_filter(xs, lambda x: x BETWEEN lower_hinge - 1.5 * (upper_hinge - lower_hinge)
                                              AND upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS kept
    FROM five
)
SELECT series_id, measure, item, n, lower_hinge, median, upper_hinge,
       list_min(kept)::BIGINT AS lower_whisker, list_max(kept)::BIGINT AS upper_whisker, n - len(kept) AS outliers
FROM inside
""".format(item_stats=ITEM_STATS_SQL, five=FIVE_NUMBER_COLUMNS)

RECONCILE_WINNER_COUNTS_SQL = CLEAN_HISTORY_CTE + """,
counts AS (
    SELECT series_id, coalesce(winners_1, 0) AS w,
           (SELECT count(*) FROM winners p WHERE p.series_id = c.series_id AND p.draw_id = c.draw_id) AS p
    FROM clean c
)
SELECT series_id, count(*) AS draws, sum(w)::BIGINT AS winners, sum(p)::BIGINT AS places,
       count(*) FILTER (WHERE p < w) AS short_draws, sum(greatest(w - p, 0))::BIGINT AS lost_places,
       count(*) FILTER (WHERE p > w) AS surplus_draws, sum(greatest(p - w, 0))::BIGINT AS extra_places
FROM counts GROUP BY series_id
"""

STATISTIC_SQL = {
    "award_wait_report": AWARD_WAIT_STATISTIC_SQL,
    "uniformity_test": UNIFORMITY_STATISTIC_SQL,
    "uniformity_test_corrected": UNIFORMITY_CORRECTED_STATISTIC_SQL,
    "proportions_test_pooled": PROPORTIONS_POOLED_STATISTIC_SQL,
    "proportions_test_fixed": PROPORTIONS_FIXED_STATISTIC_SQL,
    "geometric_fit": GEOMETRIC_FIT_STATISTIC_SQL,
    "kruskal_wallis_waits": KRUSKAL_WALLIS_WAITS_STATISTIC_SQL,
    "kruskal_wallis_streaks": KRUSKAL_WALLIS_STREAKS_STATISTIC_SQL,
    "negative_binomial_fit": NEGATIVE_BINOMIAL_FIT_STATISTIC_SQL,
    "award_geometric_fit": AWARD_GEOMETRIC_FIT_STATISTIC_SQL,
    "carryover_uniformity_test": CARRYOVER_UNIFORMITY_STATISTIC_SQL,
}

# Place names: white space trimmed, composed Unicode, upper case; empty text
# and the placeholder NULL in any case become null.  Every row is kept.
NORMALIZE_WINNER_PLACES_SQL = """
SELECT series_id, draw_id,
       CASE WHEN c = '' OR upper(c) = 'NULL' THEN NULL ELSE upper(nfc_normalize(c)) END AS city,
       CASE WHEN s = '' OR upper(s) = 'NULL' THEN NULL ELSE upper(nfc_normalize(s)) END AS state
FROM (SELECT series_id, draw_id,
             regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS c,
             regexp_replace(state, '^\\s+|\\s+$', '', 'g') AS s
      FROM winners)
"""

STREAK_REPORT_BY_ITEM_SQL = CLEAN_HISTORY_CTE + """,
held AS (
    SELECT o.series_id, o.item, p.pos, p.draw_id, p.draw_date,
           p.pos - row_number() OVER (PARTITION BY o.series_id, o.item ORDER BY p.pos) AS island
    FROM occ o JOIN positioned p USING (series_id, draw_id)
),
runs AS (
    SELECT series_id, item, island, min(draw_id) AS first_id, arg_min(draw_date, pos) AS first_date,
           max(draw_id) AS last_id, arg_max(draw_date, pos) AS last_date, count(*) AS length
    FROM held GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, item ORDER BY first_id) AS streak FROM runs
)
SELECT series_id, item, streak, first_id, first_date, last_id, last_date, length,
       row_number() OVER (PARTITION BY series_id, item ORDER BY length DESC, streak) AS rank
FROM numbered WHERE length >= 2
"""

PAIR_FREQUENCIES_SQL = CLEAN_HISTORY_CTE + """,
s AS (
    SELECT series_id, count(*) AS d, max(universe_size) AS n, max(draw_size) AS k FROM clean GROUP BY series_id
),
pairs AS (
    SELECT series_id, d, n, k, a.i::INTEGER AS item_a, b.i::INTEGER AS item_b
    FROM s, range(1, 1000) a(i), range(1, 1000) b(i) WHERE a.i < b.i AND b.i <= n
),
seen AS (
    SELECT a.series_id, a.item AS item_a, b.item AS item_b, count(*) AS times, max(a.draw_id) AS last_id
    FROM occ a JOIN occ b ON a.series_id = b.series_id AND a.draw_id = b.draw_id AND a.item < b.item GROUP BY ALL
)
SELECT series_id, item_a, item_b, coalesce(times, 0) AS times, last_id,
       d::DOUBLE * k * (k - 1) / (n::DOUBLE * (n - 1)) AS expected, coalesce(times, 0) / nullif(expected, 0) AS lift
FROM pairs LEFT JOIN seen USING (series_id, item_a, item_b)
"""

YEARLY_PRIZE_BALANCE_SQL = CLEAN_HISTORY_CTE + """,
money AS (
    SELECT c.series_id, year(c.draw_date)::INTEGER AS year, coalesce(r.revenue, 0) AS revenue,
           coalesce(r.winners_1 * r.payout_1::DECIMAL(38, 2), 0) AS top,
           top + coalesce(r.winners_2 * r.payout_2::DECIMAL(38, 2), 0) + coalesce(r.winners_3 * r.payout_3::DECIMAL(38, 2), 0)
           + coalesce(r.winners_4 * r.payout_4::DECIMAL(38, 2), 0) + coalesce(r.winners_5 * r.payout_5::DECIMAL(38, 2), 0) AS prizes
    FROM clean c JOIN cur r USING (series_id, draw_id)
)
SELECT series_id, year, count(*) AS draws, sum(revenue) AS revenue, sum(prizes) AS prizes, sum(top) AS top_prizes,
       sum(prizes)::DOUBLE / nullif(sum(revenue)::DOUBLE, 0) AS paid_share
FROM money GROUP BY ALL
"""

WINNERS_BY_PLACE_SQL = CLEAN_HISTORY_CTE + """
SELECT w.series_id, w.state, w.city, count(*) AS tickets, count(DISTINCT w.draw_id) AS draws,
       sum(CASE WHEN k.draw_id IS NULL THEN 0 ELSE coalesce(c.payout_1, 0) END)::DECIMAL(28, 2) AS prize,
       count(*) / sum(count(*)) OVER (PARTITION BY w.series_id) AS share
FROM ({places}) w
LEFT JOIN cur c ON c.series_id = w.series_id AND c.draw_id = w.draw_id
LEFT JOIN clean k ON k.series_id = w.series_id AND k.draw_id = w.draw_id
GROUP BY w.series_id, w.state, w.city
""".format(places=NORMALIZE_WINNER_PLACES_SQL)

EXCHANGE_WINNER_FILES_SQL = """
SELECT series_id, draw_id || '|' || coalesce(city, 'NULL') || '|' || coalesce(state, 'NULL') AS line, draw_id, city, state
FROM ({places})
""".format(places=NORMALIZE_WINNER_PLACES_SQL)

# Every item at every draw but a series' first, judged by the draws before it.
ATYPICAL_BACKTEST_SQL = CLEAN_HISTORY_CTE + """
, grid AS (
    SELECT series_id, draw_id, universe_size::BIGINT AS n, draw_size::BIGINT AS k, unnest(range(1, universe_size + 1)) AS item, items
    FROM clean WHERE draw_size IS NOT NULL
),
seen AS (
    SELECT *, list_contains(items, item::INT) AS hit,
           max(draw_id) OVER w AS m,
           coalesce(sum(CASE WHEN list_contains(items, item::INT) THEN 1 ELSE 0 END) OVER w, 0) AS f,
           coalesce(max(CASE WHEN list_contains(items, item::INT) THEN draw_id END) OVER w, 0) AS last_id
    FROM grid
    WINDOW w AS (PARTITION BY series_id, item ORDER BY draw_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT series_id, (f * n < m * k AND (m - last_id) * k >= n) AS atypical, count(*) AS cases,
       count(*) FILTER (hit) AS hits, count(*) FILTER (hit) / count(*) AS hit_rate, max(k / n) AS expected_rate
FROM seen WHERE m IS NOT NULL GROUP BY ALL
"""

# Misses of each item numbered two ways: their difference names a run.
LONGEST_ABSENCES_SQL = CLEAN_HISTORY_CTE + """
, misses AS (
    SELECT series_id, item, pos, pos - row_number() OVER (PARTITION BY series_id, item ORDER BY pos) AS run
    FROM (SELECT series_id, pos, items, unnest(range(1, universe_size + 1))::INT AS item FROM positioned)
    WHERE NOT list_contains(items, item)
),
runs AS (
    SELECT series_id, item, min(pos) AS a, max(pos) AS b, count(*) AS length FROM misses GROUP BY series_id, item, run
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY length DESC, a, item) AS rank FROM runs
)
SELECT r.series_id, r.rank::INT AS rank, r.item, f.draw_id AS first_id, f.draw_date AS first_date, l.draw_id AS last_id,
       l.draw_date AS last_date, r.length, r.b = (SELECT max(pos) FROM positioned p WHERE p.series_id = r.series_id) AS lasting
FROM ranked r
JOIN positioned f ON f.series_id = r.series_id AND f.pos = r.a
JOIN positioned l ON l.series_id = r.series_id AND l.pos = r.b
WHERE r.rank <= 10
"""

SALES_BY_ROLLOVERS_SQL = CLEAN_HISTORY_CTE + """
, rolled AS (
    SELECT series_id, draw_id, coalesce(winners_1, 0) > 0 AS awarded,
           pos - 1 - coalesce(max(CASE WHEN winners_1 > 0 THEN pos END) OVER (
               PARTITION BY series_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rollovers
    FROM positioned
)
SELECT r.series_id, r.rollovers, count(*) AS draws, count(*) FILTER (awarded) AS awards,
       count(*) FILTER (awarded) / count(*) AS award_rate,
       coalesce(sum(c.revenue), 0)::DECIMAL(28, 2) AS revenue, avg(c.revenue::DOUBLE) AS mean_revenue
FROM rolled r JOIN cur c ON c.series_id = r.series_id AND c.draw_id = r.draw_id
GROUP BY r.series_id, r.rollovers
"""

# Every run against every draw of its series, as the definition reads.
HISTORY_AT_RUNS_SQL = CLEAN_HISTORY_CTE + """
, landed AS (
    SELECT c.series_id, c.draw_id, c.draw_date, c.landed_at, min(d.landed_at) AS first_landed
    FROM clean c JOIN draws d ON d.series_id = c.series_id AND d.draw_id = c.draw_id
    GROUP BY ALL HAVING min(d.landed_at) IS NOT NULL
)
SELECT r.run_id, r.series_id, count(l.draw_id) AS due,
       count(*) FILTER (l.first_landed > r.run_at) AS late,
       min(l.draw_id) FILTER (l.first_landed > r.run_at) AS first_late,
       count(*) FILTER (l.first_landed <= r.run_at AND l.landed_at > r.run_at) AS corrected
FROM (SELECT DISTINCT run_id, series_id, run_at FROM refresh_runs) r
LEFT JOIN landed l ON l.series_id = r.series_id AND l.draw_date < r.run_at::DATE
GROUP BY r.run_id, r.series_id, r.run_at
"""

REFRESH_REGISTERED_SERIES_SQL = CLEAN_HISTORY_CTE + """
, tracked AS (
    SELECT * FROM tracked_series
    QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY registered_at DESC NULLS LAST, bits DESC NULLS LAST) = 1
),
paired AS (
    SELECT t.tracking_id, c.draw_id, c.draw_id >= t.first_draw_id + length(t.bits) AS behind,
           substr(t.bits, (c.draw_id - t.first_draw_id + 1)::BIGINT, 1) <>
               CASE WHEN t.item IS NULL AND c.winners_1 > 0 OR t.item IS NOT NULL AND list_contains(c.items, t.item) THEN '1' ELSE '0' END AS wrong
    FROM tracked t JOIN clean c ON c.series_id = t.series_id AND c.draw_id >= t.first_draw_id
    WHERE t.bits IS NOT NULL
)
SELECT t.tracking_id, t.series_id, t.item, count(*) FILTER (NOT p.behind) AS compared,
       count(*) FILTER (NOT p.behind AND p.wrong) AS wrong, min(p.draw_id) FILTER (NOT p.behind AND p.wrong) AS first_wrong,
       count(*) FILTER (p.behind) AS behind
FROM tracked t LEFT JOIN paired p ON p.tracking_id = t.tracking_id
GROUP BY t.tracking_id, t.series_id, t.item
"""

REFERENCE_SQL = {
    "atypical_backtest": ATYPICAL_BACKTEST_SQL,
    "longest_absences": LONGEST_ABSENCES_SQL,
    "sales_by_rollovers": SALES_BY_ROLLOVERS_SQL,
    "history_at_runs": HISTORY_AT_RUNS_SQL,
    "refresh_registered_series": REFRESH_REGISTERED_SERIES_SQL,
    "replay_draw_range": REPLAY_DRAW_RANGE_SQL,
    "item_stats_by_key": ITEM_STATS_BY_KEY_SQL,
    "award_ecdf_vs_geometric": AWARD_ECDF_VS_GEOMETRIC_SQL,
    "box_plot_stats": BOX_PLOT_STATS_SQL,
    "reconcile_winner_counts": RECONCILE_WINNER_COUNTS_SQL,
    "winners_by_place": WINNERS_BY_PLACE_SQL,
    "exchange_winner_files": EXCHANGE_WINNER_FILES_SQL,
    "streak_report_by_item": STREAK_REPORT_BY_ITEM_SQL,
    "pair_frequencies": PAIR_FREQUENCIES_SQL,
    "yearly_prize_balance": YEARLY_PRIZE_BALANCE_SQL,
    "item_stats": ITEM_STATS_SQL,
    "item_stats_as_of": ITEM_STATS_AS_OF_SQL,
    "latency_rank": LATENCY_RANK_SQL,
    "award_hit_rate": AWARD_HIT_RATE_SQL,
    "repeated_sets": REPEATED_SETS_SQL,
    "carryovers": CARRYOVERS_SQL,
    "carryover_frequencies": CARRYOVER_FREQUENCIES_SQL,
    "draw_occurrences": DRAW_OCCURRENCES_SQL,
    "set_masks": SET_MASKS_SQL,
    "award_status": AWARD_STATUS_SQL,
    "recent_awards": RECENT_AWARDS_SQL,
    "select_draw_range": SELECT_DRAW_RANGE_SQL,
    "latest_draw": LATEST_DRAW_SQL,
    "history_summary": HISTORY_SUMMARY_SQL,
    "item_waits": ITEM_WAITS_SQL,
    "award_waits": AWARD_WAITS_SQL,
    "waits_to_rth": WAITS_TO_RTH_SQL,
    "item_streaks": ITEM_STREAKS_SQL,
    "wait_summary": WAIT_SUMMARY_SQL,
    "record_latency": RECORD_LATENCY_SQL,
    "streak_summary": STREAK_SUMMARY_SQL,
    "carryover_histogram": CARRYOVER_HISTOGRAM_SQL,
    "missing_draw_ids": MISSING_DRAW_IDS_SQL,
    "missing_draw_ranges": MISSING_DRAW_RANGES_SQL,
    "orphan_rows": ORPHAN_ROWS_SQL,
    "delete_draws": DELETE_DRAWS_SQL,
    "open_history": OPEN_HISTORY_SQL,
    "validate_draws": VALIDATE_DRAWS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "item_status": ITEM_STATUS_SQL,
    "item_timeline": ITEM_TIMELINE_SQL,
    "peak_latency": PEAK_LATENCY_SQL,
    "history_replay": HISTORY_REPLAY_SQL,
    "value_runs": VALUE_RUNS_SQL,
    "value_run_profile": VALUE_RUN_PROFILE_SQL,
    "value_run_histogram": VALUE_RUN_HISTOGRAM_SQL,
    "value_run_histogram_legacy": VALUE_RUN_HISTOGRAM_LEGACY_SQL,
    "item_trials": ITEM_TRIALS_SQL,
    "award_trials": AWARD_TRIALS_SQL,
    "indicator_strings": INDICATOR_STRINGS_SQL,
    "pack_trials": PACK_TRIALS_SQL,
    "waits_with_streaks": WAITS_WITH_STREAKS_SQL,
    "award_streak_report": AWARD_STREAK_REPORT_SQL,
    "five_number_frequency": FIVE_NUMBER_FREQUENCY_SQL,
    "wait_box_stats": WAIT_BOX_STATS_SQL,
    "wait_outliers": WAIT_OUTLIERS_SQL,
    "ecdf_vs_geometric": ECDF_VS_GEOMETRIC_SQL,
    "register_series": REGISTER_SERIES_SQL,
    "normalize_winner_places": NORMALIZE_WINNER_PLACES_SQL,
    "unpack_trials": UNPACK_TRIALS_SQL,
    "registered_waits": REGISTERED_WAITS_SQL,
    "registered_streaks": REGISTERED_STREAKS_SQL,
    "registered_waits_with_streaks": REGISTERED_WAITS_WITH_STREAKS_SQL,
}
