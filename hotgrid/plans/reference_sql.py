"""DuckDB SQL that states what the queries return, used to check them.

The tables are registered as views under their own names
(``position_reports``, ``report_lines``, ``checked_lines``, ``cell_scores``, ``rerun_scores``, ``run_settings``).
The SQL is written independently of the Spark code: neighbours are found by
enumerating the 26 offsets and counted by enumeration too, rather than with
the closed form the Spark plan uses. In DuckDB ``//`` is integer floor
division and ``0.01::DOUBLE`` keeps the arithmetic in doubles.
"""

# Points of the report table: finite lon and lat, every copy counts.
REPORT_POINTS = """
  SELECT epoch_s, object_id, lon, lat FROM position_reports
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)
"""


def scoring_ctes(points_sql: str = REPORT_POINTS, group_sql: str = "0",
                 steps_sql: str = "0.01::DOUBLE AS sx, 0.01::DOUBLE AS sy, 7200 AS bs") -> str:
    """CTEs from points to scores, scored separately per group ``grp``.

    ``points_sql`` selects the points, ``group_sql`` their group and
    ``steps_sql`` the grid steps of each point (``sx``, ``sy`` in degrees,
    ``bs`` bucket seconds). Cells, box, moments and neighbours are per group.
    """
    return f"""
WITH pts AS (SELECT p.*, {group_sql} AS grp, {steps_sql} FROM ({points_sql}) p),
org AS (SELECT grp, min(epoch_s) AS t0 FROM pts GROUP BY grp),
g AS (
  SELECT p.grp, p.epoch_s, p.object_id, p.lon, p.lat, o.t0,
         CAST(ceil(p.lon / p.sx) AS BIGINT) AS ix,
         CAST(ceil(p.lat / p.sy) AS BIGINT) AS iy,
         CAST((p.epoch_s - o.t0) // p.bs AS BIGINT) AS it,
         sqrt(CAST((p.epoch_s - o.t0) // p.bs AS DOUBLE) ^ 2 + (p.lon / p.sx) ^ 2 + (p.lat / p.sy) ^ 2) AS weight
  FROM pts p JOIN org o USING (grp)
),
cells AS (
  SELECT grp, ix, iy, it, count(*) AS n_points, sum(weight) AS xi FROM g GROUP BY grp, ix, iy, it
),
box AS (
  SELECT grp, min(ix) AS ix_min, max(ix) AS ix_max, min(iy) AS iy_min, max(iy) AS iy_max,
         min(it) AS it_min, max(it) AS it_max,
         CAST(max(ix) - min(ix) AS DOUBLE) * CAST(max(iy) - min(iy) AS DOUBLE)
           * CAST(max(it) - min(it) AS DOUBLE) AS n,
         sum(xi) AS sum_x, sum(xi * xi) AS sum_x2
  FROM cells GROUP BY grp
),
stats AS (
  SELECT *, CASE WHEN n <> 0 THEN sum_x / n END AS mean FROM box
),
stats2 AS (
  SELECT *, CASE WHEN mean IS NOT NULL AND sum_x2 / n - mean * mean >= 0
                 THEN sqrt(sum_x2 / n - mean * mean) END AS stddev
  FROM stats
),
offs AS (
  SELECT a.range AS dx, b.range AS dy, c.range AS dt
  FROM range(-1, 2) a, range(-1, 2) b, range(-1, 2) c
  WHERE NOT (a.range = 0 AND b.range = 0 AND c.range = 0)
),
pairs AS (
  SELECT c.grp, c.ix + o.dx AS ix, c.iy + o.dy AS iy, c.it + o.dt AS it,
         c.ix AS from_ix, c.iy AS from_iy, c.it AS from_it, c.xi
  FROM cells c CROSS JOIN offs o JOIN stats2 s USING (grp)
  WHERE c.ix + o.dx BETWEEN s.ix_min AND s.ix_max
    AND c.iy + o.dy BETWEEN s.iy_min AND s.iy_max
    AND c.it + o.dt BETWEEN s.it_min AND s.it_max
),
sums AS (SELECT grp, ix, iy, it, sum(xi) AS sumxi FROM pairs GROUP BY grp, ix, iy, it),
ks AS (
  SELECT u.grp, u.ix, u.iy, u.it, count(*) AS k
  FROM sums u CROSS JOIN offs o JOIN stats2 s USING (grp)
  WHERE u.ix + o.dx BETWEEN s.ix_min AND s.ix_max
    AND u.iy + o.dy BETWEEN s.iy_min AND s.iy_max
    AND u.it + o.dt BETWEEN s.it_min AND s.it_max
  GROUP BY u.grp, u.ix, u.iy, u.it
),
scores AS (
  SELECT u.grp, u.ix, u.iy, u.it, k.k, u.sumxi,
         CASE WHEN s.n > 1 AND s.stddev > 0 AND k.k < s.n
              THEN (u.sumxi - s.mean * k.k) / (s.stddev * sqrt((s.n * k.k - k.k * k.k) / (s.n - 1)))
         END AS gi
  FROM sums u JOIN ks k USING (grp, ix, iy, it) JOIN stats2 s USING (grp)
)
"""


# Points, gridded points, cells, box statistics and scores on the default grid.
SCORING_CTES = scoring_ctes()

CELL_ID = "concat_ws('_', ix, iy, it)"

TIME_ORIGIN_SQL = SCORING_CTES + "SELECT min(epoch_s) AS t0, count(*) AS n_points FROM pts"

TIME_BUCKETS_SQL = SCORING_CTES + "SELECT epoch_s, object_id, lon, lat, t0, it FROM g"

GRID_POINTS_SQL = SCORING_CTES + "SELECT epoch_s, object_id, lon, lat, ix, iy, it, weight FROM g"

TOP_GRID_POINTS_SQL = SCORING_CTES + """
SELECT row_number() OVER (ORDER BY it DESC, ix DESC, iy DESC, round(weight, 6) DESC, object_id DESC) AS rank,
       it, ix, iy, round(weight, 6) AS weight, object_id
FROM g ORDER BY rank LIMIT 20"""

CELL_COUNTS_SQL = SCORING_CTES + f"SELECT {CELL_ID} AS id, ix, iy, it, n_points FROM cells"

MULTI_POINT_CELLS_SQL = CELL_COUNTS_SQL + " WHERE n_points > 1"

CELL_WEIGHTS_SQL = SCORING_CTES + f"SELECT {CELL_ID} AS id, ix, iy, it, xi FROM cells"

GRID_EXTENT_SQL = SCORING_CTES + "SELECT ix_min, ix_max, iy_min, iy_max, it_min, it_max, n FROM stats2"

GLOBAL_MOMENTS_SQL = SCORING_CTES + "SELECT sum_x, sum_x2, mean, stddev FROM stats2"

RUN_SUMMARY_SQL = SCORING_CTES + """
SELECT (SELECT count(*) FROM position_reports) AS n_records,
       (SELECT count(*) FROM pts) AS n_points,
       sum_x, sum_x2, mean, stddev, n, ix_min, ix_max, iy_min, iy_max, it_min, it_max
FROM stats2"""

NEIGHBOR_PAIRS_SQL = SCORING_CTES + f"""
SELECT {CELL_ID} AS id, concat_ws('_', from_ix, from_iy, from_it) AS from_id, xi FROM pairs"""

NEIGHBOR_SUMS_SQL = SCORING_CTES + f"SELECT {CELL_ID} AS id, ix, iy, it, sumxi FROM sums"

NEIGHBOR_COUNTS_SQL = SCORING_CTES + f"SELECT {CELL_ID} AS id, ix, iy, it, k FROM ks"

GI_SCORES_SQL = SCORING_CTES + f"SELECT {CELL_ID} AS id, ix, iy, it, k, sumxi, gi FROM scores"

TOP_HOTSPOTS_SQL = SCORING_CTES + f"""
SELECT row_number() OVER (ORDER BY round(gi, 6) DESC, ix, iy, it) AS rank, {CELL_ID} AS id, gi
FROM scores WHERE gi IS NOT NULL
ORDER BY round(gi, 6) DESC, ix, iy, it LIMIT 15000"""

TOP_CELLS_BY_WEIGHT_SQL = SCORING_CTES + f"""
SELECT row_number() OVER (ORDER BY xi DESC, ix, iy, it) AS rank, {CELL_ID} AS id, xi
FROM cells ORDER BY xi DESC, ix, iy, it LIMIT 20"""

COLD_SPOTS_SQL = SCORING_CTES + f"""
SELECT row_number() OVER (ORDER BY round(gi, 6), ix, iy, it) AS rank, {CELL_ID} AS id, gi
FROM scores WHERE gi IS NOT NULL ORDER BY round(gi, 6), ix, iy, it LIMIT 100"""

HOTSPOTS_ABOVE_Z_SQL = SCORING_CTES + f"SELECT {CELL_ID} AS id, ix, iy, it, gi FROM scores WHERE gi >= 1.96"

ISOLATED_CELLS_SQL = SCORING_CTES + f"""
SELECT {CELL_ID} AS id, ix, iy, it, n_points, xi FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM sums u WHERE u.ix = c.ix AND u.iy = c.iy AND u.it = c.it)"""

INVALID_REPORTS_SQL = """
SELECT epoch_s, object_id, lon, lat,
       CASE WHEN lon IS NULL THEN 'lon_null' WHEN lat IS NULL THEN 'lat_null'
            WHEN NOT isfinite(lon) THEN 'lon_not_finite' ELSE 'lat_not_finite' END AS reason
FROM position_reports
WHERE lon IS NULL OR lat IS NULL OR NOT isfinite(lon) OR NOT isfinite(lat)"""

REPEATED_REPORTS_SQL = """
SELECT epoch_s, object_id, lon, lat, count(*) AS copies
FROM position_reports GROUP BY epoch_s, object_id, lon, lat HAVING count(*) >= 2"""

TOP_CELLS_PER_BUCKET_SQL = SCORING_CTES + f"""
SELECT it, rank, {CELL_ID} AS id, gi FROM (
  SELECT *, row_number() OVER (PARTITION BY it ORDER BY round(gi, 6) DESC, ix, iy) AS rank
  FROM scores WHERE gi IS NOT NULL) WHERE rank <= 10"""

REPORTS_PER_BUCKET_SQL = SCORING_CTES + """
SELECT it, min(t0) + 7200 * it AS bucket_start, count(*) AS n_points,
       count(DISTINCT object_id) AS n_objects
FROM g GROUP BY it"""

CELL_OBJECT_COUNTS_SQL = SCORING_CTES + f"""
SELECT {CELL_ID} AS id, ix, iy, it, count(*) AS n_points, count(DISTINCT object_id) AS n_objects
FROM g GROUP BY ix, iy, it"""

BUSIEST_OBJECTS_SQL = SCORING_CTES + """
SELECT row_number() OVER (ORDER BY count(*) DESC, object_id) AS rank, object_id,
       count(*) AS n_points, count(*) / (SELECT count(*) FROM pts) AS share
FROM pts GROUP BY object_id ORDER BY n_points DESC, object_id LIMIT 20"""

POSITION_DENSITY_2D_SQL = SCORING_CTES + """
SELECT ix, iy, ix * 0.01::DOUBLE AS lon, iy * 0.01::DOUBLE AS lat, count(*) AS n_points,
       count(DISTINCT it) AS n_buckets, sum(weight) AS xi_total
FROM g GROUP BY ix, iy"""

# The feed-line checks, in order, over single-space fields.
LINE_CHECK_CTES = r"""
WITH s AS (
  SELECT file_name, line_no, value, string_split(value, ' ') AS f FROM report_lines
),
c AS (
  SELECT *,
    CASE
      WHEN value = '' THEN 'blank'
      WHEN len(f) < 4 THEN 'fields'
      WHEN f[1] = '' OR f[2] = '' OR f[3] = '' OR f[4] = '' THEN 'empty_field'
      WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR try_cast(f[1] AS BIGINT) IS NULL THEN 'epoch_s'
      WHEN NOT regexp_full_match(f[2], '-?[0-9]+') OR try_cast(f[2] AS BIGINT) IS NULL THEN 'object_id'
      WHEN NOT (regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(f[3]), '[+-]?(nan|inf|infinity)')) THEN 'lon'
      WHEN NOT (regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(f[4]), '[+-]?(nan|inf|infinity)')) THEN 'lat'
      WHEN NOT isfinite(CAST(f[3] AS DOUBLE)) OR NOT isfinite(CAST(f[4] AS DOUBLE)) THEN 'not_finite'
      ELSE 'good'
    END AS reason
  FROM s
)
"""

POINTS_SCAN_SQL = LINE_CHECK_CTES + """
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS epoch_s, CAST(f[2] AS BIGINT) AS object_id,
       CAST(f[3] AS DOUBLE) AS lon, CAST(f[4] AS DOUBLE) AS lat
FROM c WHERE reason = 'good'"""

LINE_QUARANTINE_SQL = LINE_CHECK_CTES + """
SELECT file_name, line_no, value, reason FROM c WHERE reason <> 'good'"""

LINE_CHECK_SUMMARY_SQL = LINE_CHECK_CTES + """
SELECT reason, count(*) AS n_lines, count(*) / (SELECT count(*) FROM report_lines) AS share
FROM c GROUP BY reason"""

LATE_LINES_SQL = LINE_CHECK_CTES + """
SELECT file_name, line_no, epoch_s, lateness_s FROM (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS epoch_s,
         max(CAST(f[1] AS BIGINT)) OVER (PARTITION BY file_name ORDER BY line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - CAST(f[1] AS BIGINT) AS lateness_s
  FROM c WHERE reason = 'good')
WHERE lateness_s > 0"""

ALL_LINES = "(SELECT * FROM report_lines UNION ALL SELECT * FROM checked_lines)"

RELAYED_LINES_SQL = LINE_CHECK_CTES.replace("FROM report_lines", f"FROM {ALL_LINES}") + """
SELECT CAST(f[1] AS BIGINT) AS epoch_s, CAST(f[2] AS BIGINT) AS object_id,
       CAST(f[3] AS DOUBLE) AS lon, CAST(f[4] AS DOUBLE) AS lat,
       count(DISTINCT file_name) AS n_files, count(*) AS n_lines
FROM c WHERE reason = 'good' GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT file_name) >= 2"""

# Result rows whose id decodes: three signed integers that fit 64 bits, after trimming spaces.
DECODED_CTES = """
WITH d AS (
  SELECT *, trim(id) AS tid,
         try_cast(split_part(trim(id), '_', 1) AS BIGINT) AS ix,
         try_cast(split_part(trim(id), '_', 2) AS BIGINT) AS iy,
         try_cast(split_part(trim(id), '_', 3) AS BIGINT) AS it,
         coalesce(regexp_full_match(trim(id), '-?[0-9]+_-?[0-9]+_-?[0-9]+'), false) AS shape_ok
  FROM cell_scores
),
u AS (
  SELECT * FROM d WHERE shape_ok AND ix IS NOT NULL AND iy IS NOT NULL AND it IS NOT NULL
)
"""

CELL_ID_DECODE_SQL = DECODED_CTES + "SELECT run_name, file_name, row_no, ix, iy, it FROM u"

HEAT_POINTS_SQL = DECODED_CTES + """
SELECT u.run_name, u.file_name, u.row_no, u.tid AS id, u.ix * s.step_x AS lon, u.iy * s.step_y AS lat, u.gi
FROM u LEFT JOIN run_settings s USING (setting_id)"""

HEAT_DENSITY_SQL = DECODED_CTES + """
SELECT u.run_name, u.ix, u.iy, max(u.ix * s.step_x) AS lon, max(u.iy * s.step_y) AS lat,
       count(*) AS intensity
FROM u LEFT JOIN run_settings s USING (setting_id) GROUP BY u.run_name, u.ix, u.iy"""

RESULT_FILE_CHECK_SQL = DECODED_CTES + """,
p AS (
  SELECT d.*, (SELECT count(*) FROM u e WHERE e.run_name = d.run_name AND e.tid = d.tid
                 AND (e.file_name < d.file_name OR (e.file_name = d.file_name AND e.row_no < d.row_no))) AS earlier
  FROM d
)
SELECT run_name, file_name, row_no, problem FROM (
  SELECT run_name, file_name, row_no,
    CASE WHEN id IS NULL THEN 'id_null'
         WHEN NOT (shape_ok AND ix IS NOT NULL AND iy IS NOT NULL AND it IS NOT NULL) THEN 'id_malformed'
         WHEN gi IS NULL THEN 'gi_null'
         WHEN isnan(gi) THEN 'gi_nan'
         WHEN earlier > 0 THEN 'repeated' END AS problem
  FROM p)
WHERE problem IS NOT NULL"""

RESULT_RUN_SUMMARY_SQL = DECODED_CTES + """
SELECT run_name, min(setting_id) AS setting_id, count(DISTINCT file_name) AS n_files,
       count(*) AS n_rows,
       sum(CASE WHEN shape_ok AND ix IS NOT NULL AND iy IS NOT NULL AND it IS NOT NULL THEN 1 ELSE 0 END) AS n_usable,
       max(CASE WHEN NOT isnan(gi) THEN gi END) AS max_gi, min(CASE WHEN NOT isnan(gi) THEN gi END) AS min_gi
FROM d GROUP BY run_name"""

RUN_SCORE_RANKS_SQL = """
SELECT run_name, file_name, row_no, gi,
       rank() OVER (PARTITION BY run_name ORDER BY gi DESC) AS rank,
       dense_rank() OVER (PARTITION BY run_name ORDER BY gi DESC) AS dense_rank
FROM cell_scores WHERE gi IS NOT NULL AND NOT isnan(gi)"""

ALL_SCORES = "(SELECT * FROM cell_scores UNION ALL SELECT * FROM rerun_scores)"

CELLS_IN_MANY_RUNS_SQL = DECODED_CTES.replace("FROM cell_scores", f"FROM {ALL_SCORES}") + """
SELECT setting_id, concat_ws('_', ix, iy, it) AS id, count(DISTINCT run_name) AS n_runs
FROM u GROUP BY setting_id, ix, iy, it HAVING count(DISTINCT run_name) >= 2"""

RERUN_CTES = DECODED_CTES.replace("FROM cell_scores", "FROM rerun_scores")

RUN_CHANGES_SQL = RERUN_CTES + """,
k AS (
  SELECT setting_id, run_name, ix, iy, it, max(gi) AS gi FROM u
  WHERE gi IS NOT NULL AND NOT isnan(gi) GROUP BY ALL
),
r AS (
  SELECT setting_id, run_name, lag(run_name) OVER (PARTITION BY setting_id ORDER BY run_name) AS prev_run_name
  FROM (SELECT DISTINCT setting_id, run_name FROM k)
),
now AS (SELECT k.*, r.prev_run_name FROM k JOIN r USING (setting_id, run_name) WHERE r.prev_run_name IS NOT NULL),
old AS (
  SELECT r.setting_id, r.run_name, r.prev_run_name, k.ix, k.iy, k.it, k.gi AS prev_gi
  FROM r JOIN k ON k.setting_id = r.setting_id AND k.run_name = r.prev_run_name
)
SELECT setting_id, run_name, prev_run_name, concat_ws('_', ix, iy, it) AS id, gi, prev_gi,
       CASE WHEN prev_gi IS NULL THEN 'entered' WHEN gi IS NULL THEN 'left'
            WHEN gi > prev_gi THEN 'up' WHEN gi < prev_gi THEN 'down' ELSE 'same' END AS change
FROM now FULL JOIN old USING (setting_id, run_name, prev_run_name, ix, iy, it)"""

SETTINGS_CHECK_SQL = """
SELECT setting_id, reason IS NULL AS valid, reason FROM (
  SELECT setting_id,
    CASE WHEN step_x IS NULL OR NOT isfinite(step_x) OR step_x <= 0 THEN 'step_x'
         WHEN step_y IS NULL OR NOT isfinite(step_y) OR step_y <= 0 THEN 'step_y'
         WHEN step_minutes IS NULL OR step_minutes <= 0 THEN 'step_minutes'
         WHEN top_k IS NULL OR top_k <= 0 THEN 'top_k' END AS reason
  FROM run_settings)"""


def ranked_list(ctes: str, limit_sql: str = "15000") -> str:
    """Adds ``listed``: per group, scored cells ranked by rounded score, then
    ``ix, iy, it``, kept while the rank is within ``limit_sql``."""
    return ctes + f""",
ranked AS (
  SELECT row_number() OVER (PARTITION BY grp ORDER BY round(gi, 6) DESC, ix, iy, it) AS rank,
         grp, ix, iy, it, gi
  FROM scores WHERE gi IS NOT NULL
),
listed AS (SELECT * FROM ranked WHERE rank <= {limit_sql})
"""


TOP_LIST_CTES = ranked_list(SCORING_CTES)

RESULT_CSV_ROUNDTRIP_SQL = TOP_LIST_CTES + f"SELECT {CELL_ID} AS id, gi FROM listed ORDER BY rank"

TABLE_HOTSPOT_JOB_SQL = RESULT_CSV_ROUNDTRIP_SQL

STREAM_TOP_HOTSPOTS_SQL = TOP_LIST_CTES + f"SELECT rank, {CELL_ID} AS id, gi FROM listed ORDER BY rank"

TOP_HOTSPOTS_DISTINCT_REPORTS_SQL = ranked_list(
    scoring_ctes(f"SELECT DISTINCT * FROM ({REPORT_POINTS})")
) + f"SELECT rank, {CELL_ID} AS id, gi FROM listed ORDER BY rank"

# Study area and week: lon 4.2-4.9, lat 51.9-52.5, 2026-03-08 to 2026-03-15 UTC.
HOTSPOTS_IN_AREA_SQL = ranked_list(scoring_ctes(
    REPORT_POINTS + " AND lon BETWEEN 4.2 AND 4.9 AND lat BETWEEN 51.9 AND 52.5"
                    " AND epoch_s >= 1772928000 AND epoch_s < 1773532800"
), "1000") + f"SELECT rank, {CELL_ID} AS id, gi FROM listed ORDER BY rank"

DAILY_TOP_HOTSPOTS_SQL = ranked_list(
    scoring_ctes(group_sql="DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER)"), "100"
) + f"SELECT grp AS day, rank, {CELL_ID} AS id, gi FROM listed ORDER BY rank"

# Each day's list tested on the next day's points.
HOTSPOT_BACKTEST_SQL = ranked_list(
    scoring_ctes(group_sql="DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER)"), "100"
) + """,
hot AS (SELECT DISTINCT grp + 1 AS day, ix, iy FROM listed),
days AS (SELECT grp AS day, count(*) AS n_points FROM g GROUP BY grp),
hits AS (SELECT g.grp AS day, count(*) AS n FROM g JOIN hot ON hot.day = g.grp AND hot.ix = g.ix AND hot.iy = g.iy
         GROUP BY g.grp),
v AS (
  SELECT day, (SELECT count(*) FROM hot WHERE hot.day = days.day) AS n_places, n_points,
         coalesce((SELECT n FROM hits WHERE hits.day = days.day), 0) AS n_hits,
         (SELECT count(*) FROM (SELECT DISTINCT ix, iy FROM g)) AS used
  FROM days
)
SELECT day, n_places, n_points, n_hits, n_hits / n_points AS hit_rate, n_places / used AS area_share,
       (n_hits / n_points) / (n_places / used) AS gain
FROM v WHERE n_places > 0"""


def metres(a: str, b: str) -> str:
    """Great-circle distance between the positions of rows ``a`` and ``b``."""
    return f"""(2 * 6371000 * asin(sqrt(least(1, sin(radians({b}lat - {a}lat) / 2) ^ 2
      + cos(radians({a}lat)) * cos(radians({b}lat)) * sin(radians({b}lon - {a}lon) / 2) ^ 2))))"""


IMPLAUSIBLE_REPORTS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({REPORT_POINTS})),
o AS (
  SELECT *, lag(epoch_s) OVER w AS b_s, lag(lon) OVER w AS b_lon, lag(lat) OVER w AS b_lat,
         lead(epoch_s) OVER w AS a_s, lead(lon) OVER w AS a_lon, lead(lat) OVER w AS a_lat
  FROM p WHERE abs(lon) <= 180 AND abs(lat) <= 90
  WINDOW w AS (PARTITION BY object_id ORDER BY epoch_s, lon, lat)
),
m AS (SELECT *, {metres("", "b_")} AS b_m, {metres("", "a_")} AS a_m FROM o)
SELECT epoch_s, object_id, lon, lat, 'range' AS reason FROM p WHERE abs(lon) > 180 OR abs(lat) > 90
UNION ALL
SELECT epoch_s, object_id, lon, lat, 'jump' FROM m
WHERE b_m > 10000 AND a_m > 10000 AND b_m > 50 * (epoch_s - b_s) AND a_m > 50 * (a_s - epoch_s)"""

VESSEL_HOURS_SQL = f"""
WITH p AS (
  SELECT * FROM ({REPORT_POINTS})
  QUALIFY row_number() OVER (PARTITION BY object_id, epoch_s ORDER BY lon DESC, lat DESC) = 1
),
q AS (
  SELECT object_id, epoch_s, lon, lat, lead(epoch_s) OVER (PARTITION BY object_id ORDER BY epoch_s) - epoch_s AS s
  FROM p
),
c AS (
  SELECT CAST(ceil(lon / 0.01::DOUBLE) AS BIGINT) AS ix, CAST(ceil(lat / 0.01::DOUBLE) AS BIGINT) AS iy, object_id, s
  FROM q WHERE s <= 21600
)
SELECT ix, iy, ix * 0.01::DOUBLE AS lon, iy * 0.01::DOUBLE AS lat, sum(s) / 3600 AS vessel_hours,
       count(DISTINCT object_id) AS n_vessels
FROM c GROUP BY ix, iy"""

# Usable grid settings: every step and the list length positive and finite.
USABLE_SETTINGS = """
  SELECT * FROM run_settings
  WHERE step_x > 0 AND isfinite(step_x) AND step_y > 0 AND isfinite(step_y)
    AND step_minutes > 0 AND top_k > 0
"""

MULTI_SETTING_HOTSPOTS_SQL = ranked_list(
    scoring_ctes(
        f"SELECT p.*, s.setting_id, s.step_x, s.step_y, s.step_minutes * 60 AS bucket_s "
        f"FROM ({REPORT_POINTS}) p, ({USABLE_SETTINGS}) s",
        group_sql="p.setting_id",
        steps_sql="p.step_x AS sx, p.step_y AS sy, p.bucket_s AS bs",
    ),
    f"(SELECT top_k FROM ({USABLE_SETTINGS}) u WHERE u.setting_id = ranked.grp)",
) + f"SELECT grp AS setting_id, {CELL_ID} AS id, gi, rank FROM listed ORDER BY rank"

GI_STAR_SCORES_SQL = SCORING_CTES + f""",
star_box AS (
  SELECT min(ix) AS ix_min, max(ix) AS ix_max, min(iy) AS iy_min, max(iy) AS iy_max,
         min(it) AS it_min, max(it) AS it_max,
         CAST(max(ix) - min(ix) + 1 AS DOUBLE) * CAST(max(iy) - min(iy) + 1 AS DOUBLE)
           * CAST(max(it) - min(it) + 1 AS DOUBLE) AS n,
         sum(n_points) AS sum_x, sum(n_points * n_points) AS sum_x2
  FROM cells
),
star_stats AS (
  SELECT *, sum_x / n AS mean,
         CASE WHEN sum_x2 / n - (sum_x / n) ^ 2 >= 0 THEN sqrt(sum_x2 / n - (sum_x / n) ^ 2) END AS stddev
  FROM star_box
),
offs27 AS (SELECT a.range AS dx, b.range AS dy, c.range AS dt FROM range(-1, 2) a, range(-1, 2) b, range(-1, 2) c),
star_sums AS (
  SELECT c.ix + o.dx AS ix, c.iy + o.dy AS iy, c.it + o.dt AS it, sum(c.n_points) AS sx
  FROM cells c, offs27 o, star_stats s
  WHERE c.ix + o.dx BETWEEN s.ix_min AND s.ix_max AND c.iy + o.dy BETWEEN s.iy_min AND s.iy_max
    AND c.it + o.dt BETWEEN s.it_min AND s.it_max
  GROUP BY 1, 2, 3
),
star_ks AS (
  SELECT u.ix, u.iy, u.it, count(*) AS k FROM star_sums u, offs27 o, star_stats s
  WHERE u.ix + o.dx BETWEEN s.ix_min AND s.ix_max AND u.iy + o.dy BETWEEN s.iy_min AND s.iy_max
    AND u.it + o.dt BETWEEN s.it_min AND s.it_max
  GROUP BY 1, 2, 3
)
SELECT {CELL_ID} AS id, ix, iy, it,
       CASE WHEN s.n > 1 AND s.stddev > 0 AND k.k < s.n
            THEN (u.sx - s.mean * k.k) / (s.stddev * sqrt((s.n * k.k - k.k * k.k) / (s.n - 1))) END AS gi_star
FROM star_sums u JOIN star_ks k USING (ix, iy, it), star_stats s"""

HOTSPOT_VISITORS_SQL = TOP_LIST_CTES + """,
visits AS (
  SELECT g.object_id, count(*) AS n_points, count(DISTINCT (g.ix, g.iy, g.it)) AS n_cells
  FROM g JOIN listed l ON g.ix = l.ix AND g.iy = l.iy AND g.it = l.it
  GROUP BY g.object_id
)
SELECT row_number() OVER (ORDER BY n_points DESC, object_id) AS rank, object_id, n_points, n_cells
FROM visits ORDER BY n_points DESC, object_id LIMIT 20"""

HEAT_DENSITY_FROM_REPORTS_SQL = TOP_LIST_CTES + """
SELECT ix, iy, ix * 0.01::DOUBLE AS lon, iy * 0.01::DOUBLE AS lat, count(*) AS intensity
FROM listed GROUP BY ix, iy"""

PLACE_PERSISTENCE_SQL = TOP_LIST_CTES + """,
islands AS (
  SELECT ix, iy, it, it - row_number() OVER (PARTITION BY ix, iy ORDER BY it) AS island FROM listed
),
runs AS (
  SELECT ix, iy, island, count(*) AS length, min(it) AS start FROM islands GROUP BY ix, iy, island
)
SELECT ix, iy, sum(length)::BIGINT AS n_buckets, max(length) AS longest_run,
       arg_min(start, (-length, start)) AS run_start
FROM runs GROUP BY ix, iy"""

# Good feed lines as points, in the feed's field order.
GOOD_LINE_POINTS = f"""
  SELECT CAST(f[1] AS BIGINT) AS epoch_s, CAST(f[2] AS BIGINT) AS object_id,
         CAST(f[3] AS DOUBLE) AS lon, CAST(f[4] AS DOUBLE) AS lat
  FROM ({LINE_CHECK_CTES} SELECT * FROM c) WHERE reason = 'good'
"""

TEXT_HOTSPOT_JOB_QUARANTINE_SQL = ranked_list(scoring_ctes(GOOD_LINE_POINTS)) + f"SELECT {CELL_ID} AS id, gi FROM listed ORDER BY rank"

TEXT_HOTSPOT_JOB_SQL = ranked_list(scoring_ctes(GOOD_LINE_POINTS.replace("FROM report_lines", "FROM checked_lines"))) + f"""
SELECT {CELL_ID} AS id, gi FROM listed ORDER BY rank"""

HOTSPOT_JOB_RESTART_SQL = TEXT_HOTSPOT_JOB_QUARANTINE_SQL

GRID_STATISTICS_JOB_SQL = scoring_ctes(GOOD_LINE_POINTS) + """
SELECT (SELECT count(*) FROM report_lines) AS n_records, (SELECT count(*) FROM pts) AS n_points,
       sum_x, sum_x2, mean, stddev, n, ix_min, ix_max, iy_min, iy_max, it_min, it_max
FROM stats2"""

POINTS_INGEST_JOB_SQL = f"""
SELECT *, DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS day FROM ({POINTS_SCAN_SQL})"""

STREAM_LINE_INGEST_SQL = POINTS_SCAN_SQL

HEAT_MAP_JOB_SQL = HEAT_DENSITY_SQL

# Visits to the places of the latest run on the default grid.
STREAM_PLACE_WATCH_SQL = RERUN_CTES + f""",
w AS (
  SELECT DISTINCT ix, iy FROM u WHERE setting_id = 1
    AND run_name = (SELECT max(run_name) FROM rerun_scores WHERE setting_id = 1)
)
SELECT object_id, ix, iy, min(epoch_s) AS first_seen, max(epoch_s) AS last_seen, count(*) AS n_points
FROM (SELECT *, CAST(ceil(lon / 0.01::DOUBLE) AS BIGINT) AS ix, CAST(ceil(lat / 0.01::DOUBLE) AS BIGINT) AS iy
      FROM ({REPORT_POINTS})) JOIN w USING (ix, iy)
GROUP BY object_id, ix, iy"""

STREAM_DEDUP_REPORTS_SQL = "SELECT DISTINCT epoch_s, object_id, lon, lat FROM position_reports"


def fixed_origin_cells(points_sql: str) -> str:
    """Cells on the fixed origin 2026-03-01 00:00 UTC (1772323200), 120-minute buckets."""
    return f"""
SELECT ix, iy, it, count(*) AS n_points, sum(w) AS xi FROM (
  SELECT CAST(ceil(lon / 0.01::DOUBLE) AS BIGINT) AS ix, CAST(ceil(lat / 0.01::DOUBLE) AS BIGINT) AS iy,
         CAST(floor((epoch_s - 1772323200) / 7200.0) AS BIGINT) AS it,
         sqrt(floor((epoch_s - 1772323200) / 7200.0) ^ 2 + (lon / 0.01::DOUBLE) ^ 2 + (lat / 0.01::DOUBLE) ^ 2) AS w
  FROM ({points_sql}))
GROUP BY ix, iy, it"""


STREAM_CELL_WEIGHTS_SQL = fixed_origin_cells(REPORT_POINTS)

CELL_WEIGHT_UPSERT_SQL = fixed_origin_cells(GOOD_LINE_POINTS)
