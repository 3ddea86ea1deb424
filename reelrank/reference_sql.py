"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states what one query returns, written independently of the
Spark implementation (regular expressions instead of string splitting, JSON
type inspection instead of variants, window row numbers instead of the
distributed numbering).  The tests run them over the same tables, registered
as views under their table names, and compare results.

Rounding is done on integers so that both engines agree to the cent:
a batch mean is ``sign(S) * floor((200|S| + m) / 2m)`` cents and a blend is
``sign(N) * floor((2|N| + D) / 2D)`` cents.
"""

from __future__ import annotations

# Shared common table expressions -------------------------------------------

_CLEAN_CATALOG = """
clean_catalog AS (
    SELECT movie_id, any_value(title) AS title, any_value(avg_rating) AS avg_rating,
           any_value(rating_std) AS rating_std, any_value("count") AS "count",
           any_value(release_year) AS release_year
    FROM (SELECT DISTINCT movie_id, title, avg_rating, rating_std, "count", release_year FROM movie_catalog)
    GROUP BY movie_id
    HAVING count(*) = 1 AND max(coalesce(length(title), 0)) <= 255
)"""

_CLEAN_RANKS = """
clean_ranks AS (
    SELECT DISTINCT movie_id, movie_rank, rank_diff FROM movie_ranks
    WHERE movie_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM clean_catalog)
)"""

_DUMP_PARSED = r"""
dump_distinct AS (
    SELECT DISTINCT ON (dump_file, line_no) dump_file, line_no, line FROM dump_lines
),
dump_parsed AS (
    SELECT dump_file, line_no, line,
           regexp_matches(line, '^-?[0-9]+,".*",-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?$', 's')
             AND TRY_CAST(regexp_extract(line, '^(-?[0-9]+),', 1) AS BIGINT) IS NOT NULL AS valid
    FROM dump_distinct
),
dump_scan AS (
    SELECT dump_file, line_no,
           CAST(regexp_extract(line, '^(-?[0-9]+),', 1) AS BIGINT) AS movie_id,
           regexp_extract(line, '^-?[0-9]+,"(.*)",-?[0-9]+(?:\.[0-9]+)?,-?[0-9]+(?:\.[0-9]+)?$', 1, 's') AS title,
           CAST(regexp_extract(line, ',(-?[0-9]+(?:\.[0-9]+)?),-?[0-9]+(?:\.[0-9]+)?$', 1) AS DOUBLE) AS rating,
           CAST(regexp_extract(line, ',(-?[0-9]+(?:\.[0-9]+)?)$', 1) AS DOUBLE) AS rating_old
    FROM dump_parsed WHERE valid
)"""

_STATS_OF = """
{name} AS (
    SELECT {keys}, rating_count,
           CASE WHEN s_units < 0 THEN -1 ELSE 1 END
             * ((2 * abs(s_units) * 100 + rating_count * 1000000000000) // (2 * rating_count * 1000000000000))
             / 100.0 AS mean_rating,
           CASE WHEN rating_count > 1 THEN CAST(round(CAST(sd AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS std_rating
    FROM (
        SELECT {keys}, count(rating) AS rating_count,
               CAST(sum(CAST(rating AS DECIMAL(38, 12))) * 1000000000000 AS HUGEINT) AS s_units,
               stddev_samp(rating) AS sd
        FROM {source} GROUP BY {keys}
    ) WHERE rating_count > 0
)"""

_BATCH_STATS = _STATS_OF.format(name="batch_stats", keys="movie_id, title", source="dump_scan")

_BLEND_OF = """
{name} AS (
    SELECT movie_id, title, avg_rating, "count", mean_rating, rating_count,
           CAST((CASE WHEN num < 0 THEN -1 ELSE 1 END * ((2 * abs(num) + den) // (2 * den))) / 100.0
                AS DECIMAL(3, 2)) AS new_avg_rating,
           CAST(den AS BIGINT) AS new_count
    FROM (
        SELECT s.movie_id, s.title, c.avg_rating, c."count", s.mean_rating, s.rating_count,
               CASE WHEN c.avg_rating IS NOT NULL AND c."count" IS NOT NULL
                    THEN CAST(c.avg_rating * 100 AS HUGEINT) * c."count" ELSE 0 END
                 + CAST(round(s.mean_rating * 100) AS HUGEINT) * s.rating_count AS num,
               CASE WHEN c.avg_rating IS NOT NULL AND c."count" IS NOT NULL THEN c."count" ELSE 0 END
                 + s.rating_count AS den
        FROM {stats} s JOIN clean_catalog c ON s.movie_id = c.movie_id AND s.title = c.title
    )
    WHERE (2 * abs(num) + den) // (2 * den) <= 999
)"""

_BLENDED = _BLEND_OF.format(name="blended", stats="batch_stats")

_REFRESHED_OF = """
{name} AS (
    SELECT c.movie_id, c.title, CASE WHEN b.movie_id IS NOT NULL THEN b.new_avg_rating ELSE c.avg_rating END
             AS avg_rating,
           c.rating_std, {count_expr} AS "count", c.release_year
    FROM clean_catalog c LEFT JOIN {blended} b ON c.movie_id = b.movie_id
)"""

_REF_REFRESHED = _REFRESHED_OF.format(name="ref_catalog", count_expr='c."count"', blended="blended")
_COR_REFRESHED = _REFRESHED_OF.format(
    name="cor_catalog",
    count_expr='CASE WHEN b.movie_id IS NOT NULL THEN b.new_count ELSE CAST(c."count" AS BIGINT) END',
    blended="blended",
)

_POSITIONS_OF = """
{name} AS (
    SELECT movie_id, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id) - 1 AS new_rank
    FROM {catalog} WHERE "count" > 5000
)"""

_RERANK_REF_OF = """
{name} AS (
    SELECT DISTINCT r.movie_id,
           CASE WHEN p.movie_id IS NOT NULL THEN CAST(p.new_rank AS INTEGER) ELSE r.movie_rank END AS movie_rank,
           CASE WHEN p.movie_id IS NOT NULL THEN CAST(r.movie_rank - p.new_rank AS INTEGER) ELSE r.rank_diff END
             AS rank_diff
    FROM clean_ranks r LEFT JOIN {positions} p ON r.movie_id = p.movie_id
)"""

_RERANK_COR_OF = """
{name} AS (
    SELECT p.movie_id, CAST(p.new_rank AS INTEGER) AS movie_rank, CAST(o.old - p.new_rank AS INTEGER) AS rank_diff
    FROM {positions} p LEFT JOIN (SELECT movie_id, min(movie_rank) AS old FROM clean_ranks GROUP BY movie_id) o
      ON p.movie_id = o.movie_id
)"""

_BOARDS_OF = """,
joined AS (
    SELECT r.movie_id, c.title, c.avg_rating, c.release_year, r.movie_rank, r.rank_diff
    FROM {ranks} r JOIN {catalog} c ON r.movie_id = c.movie_id
),
boards AS (
    SELECT 'top' AS board, row_number() OVER (ORDER BY movie_rank ASC NULLS LAST, movie_id,
             rank_diff ASC NULLS FIRST) AS position, movie_id, title, avg_rating, release_year,
           CAST(NULL AS INTEGER) AS rank_diff
    FROM joined
    UNION ALL
    SELECT 'risers', row_number() OVER (ORDER BY rank_diff DESC NULLS LAST, movie_id, movie_rank ASC NULLS LAST),
           movie_id, title, avg_rating, release_year, rank_diff
    FROM joined {known}
    UNION ALL
    SELECT 'fallers', row_number() OVER (ORDER BY rank_diff ASC NULLS FIRST, movie_id, movie_rank ASC NULLS LAST),
           movie_id, title, avg_rating, release_year, rank_diff
    FROM joined {known}
)
SELECT board, CAST(position AS INTEGER) AS position, movie_id, title, avg_rating, release_year, rank_diff
FROM boards WHERE position <= 10"""

_DECODED = r"""
records AS (
    SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, broker_ts, value
    FROM rating_messages
),
bodies AS (
    SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN CAST(value AS JSON) END AS js FROM records
),
typed AS (
    SELECT *, json_type(js) AS t_body,
           json_type(js, '$.movie_id') AS t_id, json_extract_string(js, '$.movie_id') AS s_id,
           json_type(js, '$.title') AS t_title, json_extract_string(js, '$.title') AS s_title,
           json_type(js, '$.rating') AS t_rating, json_extract_string(js, '$.rating') AS s_rating,
           json_type(js, '$.old_rating') AS t_old, json_extract_string(js, '$.old_rating') AS s_old
    FROM bodies
),
fields AS (
    SELECT *,
        CASE WHEN t_id IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_id AS BIGINT)
             WHEN t_id = 'DOUBLE' AND TRY_CAST(s_id AS DOUBLE) = floor(TRY_CAST(s_id AS DOUBLE))
                  AND abs(TRY_CAST(s_id AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(s_id AS DOUBLE) AS BIGINT)
             WHEN t_id = 'VARCHAR' AND regexp_matches(s_id, '^[+-]?[0-9]+$') THEN TRY_CAST(s_id AS BIGINT)
        END AS movie_id,
        CASE WHEN t_title = 'VARCHAR' THEN s_title END AS title,
        CASE WHEN t_rating IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s_rating AS DOUBLE)
             WHEN t_rating = 'VARCHAR' AND regexp_matches(s_rating, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                  THEN TRY_CAST(s_rating AS DOUBLE)
        END AS rating,
        CASE WHEN t_old IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s_old AS DOUBLE)
             WHEN t_old = 'VARCHAR' AND regexp_matches(s_old, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                  THEN TRY_CAST(s_old AS DOUBLE)
        END AS old_rating
    FROM typed
),
decoded_all AS (
    SELECT *, (t_body = 'OBJECT' AND movie_id IS NOT NULL AND title IS NOT NULL
               AND rating IS NOT NULL AND isfinite(rating) AND old_rating IS NOT NULL AND isfinite(old_rating))
              IS TRUE AS ok
    FROM fields
),
decoded AS (
    SELECT topic_partition, msg_offset, broker_ts, movie_id, title, rating, old_rating FROM decoded_all WHERE ok
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


# Named queries ----------------------------------------------------------------

CATALOG_LOAD_SQL = _with(_CLEAN_CATALOG) + "SELECT * FROM clean_catalog"

RANKS_LOAD_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS) + "SELECT * FROM clean_ranks"

CATALOG_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'duplicate_id' AS check_name, movie_id, CAST(count(*) AS BIGINT) AS offending_rows
FROM movie_catalog GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'title_too_long', movie_id, CAST(count(*) AS BIGINT) FROM movie_catalog
WHERE length(title) > 255 GROUP BY movie_id
UNION ALL
SELECT 'unknown_rank_id', movie_id, CAST(count(*) AS BIGINT) FROM movie_ranks
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog) GROUP BY movie_id
UNION ALL
SELECT 'null_rank_id', NULL, CAST(count(*) AS BIGINT) FROM movie_ranks WHERE movie_id IS NULL HAVING count(*) > 0
"""

DUMP_SCAN_SQL = _with(_DUMP_PARSED) + "SELECT * FROM dump_scan"

DUMP_REJECTS_SQL = _with(_DUMP_PARSED) + "SELECT dump_file, line_no, line FROM dump_parsed WHERE NOT valid"

DUMP_FILE_MANIFEST_SQL = _with(_DUMP_PARSED) + r"""
SELECT f.dump_file,
       CASE WHEN regexp_matches(f.dump_file, '[0-9]{14}\.csv$')
            THEN try_strptime(regexp_extract(f.dump_file, '([0-9]{14})\.csv$', 1), '%Y%m%d%H%M%S') END AS label_time,
       CAST(f.lines AS BIGINT) AS lines, CAST(coalesce(s.valid_rows, 0) AS BIGINT) AS valid_rows,
       CAST(coalesce(s.movies, 0) AS BIGINT) AS movies
FROM (SELECT dump_file, count(*) AS lines FROM dump_parsed GROUP BY dump_file) f
LEFT JOIN (SELECT dump_file, count(*) AS valid_rows, count(DISTINCT movie_id) AS movies FROM dump_scan
           GROUP BY dump_file) s ON f.dump_file = s.dump_file
"""

BATCH_RATING_STATS_SQL = _with(_DUMP_PARSED, _BATCH_STATS) + """
SELECT movie_id, title, mean_rating, std_rating, CAST(rating_count AS BIGINT) AS rating_count FROM batch_stats
"""

PER_FILE_BATCH_STATS_SQL = _with(
    _DUMP_PARSED, _STATS_OF.format(name="file_stats", keys="dump_file, movie_id, title", source="dump_scan")
) + """
SELECT dump_file, movie_id, title, mean_rating, std_rating, CAST(rating_count AS BIGINT) AS rating_count
FROM file_stats
"""

TOUCHED_CATALOG_ROWS_SQL = _with(_CLEAN_CATALOG, _DUMP_PARSED) + """
SELECT * FROM clean_catalog WHERE movie_id IN (SELECT movie_id FROM dump_scan)
"""

BLENDED_MEANS_SQL = _with(_CLEAN_CATALOG, _DUMP_PARSED, _BATCH_STATS, _BLENDED) + "SELECT * FROM blended"

UNMATCHED_BATCH_GROUPS_KEYS_SQL = _with(_CLEAN_CATALOG, _DUMP_PARSED, _BATCH_STATS) + """
SELECT s.movie_id, s.title, CAST(s.rating_count AS BIGINT) AS rating_count,
       CASE WHEN c.movie_id IS NULL THEN 'unknown_id' ELSE 'title_mismatch' END AS reason,
       c.title AS catalog_title
FROM batch_stats s LEFT JOIN clean_catalog c ON s.movie_id = c.movie_id
WHERE c.movie_id IS NULL OR c.title IS NULL OR c.title <> s.title
"""

DUMP_REFRESH_SQL = _with(_CLEAN_CATALOG, _DUMP_PARSED, _BATCH_STATS, _BLENDED, _REF_REFRESHED) + (
    "SELECT * FROM ref_catalog"
)

DUMP_REFRESH_CORRECTED_SQL = _with(_CLEAN_CATALOG, _DUMP_PARSED, _BATCH_STATS, _BLENDED, _COR_REFRESHED) + (
    "SELECT * FROM cor_catalog"
)

NEWLY_ELIGIBLE_MOVIES_SQL = _with(_CLEAN_CATALOG, _DUMP_PARSED, _BATCH_STATS, _BLENDED, _COR_REFRESHED) + """
SELECT c.movie_id, c."count" AS old_count, r."count" AS new_count, r.avg_rating AS new_avg_rating
FROM clean_catalog c JOIN cor_catalog r ON c.movie_id = r.movie_id
WHERE (c."count" IS NULL OR c."count" <= 5000) AND r."count" > 5000
"""

ELIGIBLE_PRIOR_RANKS_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS) + """
SELECT c.movie_id, c.avg_rating, r.movie_rank
FROM clean_catalog c LEFT JOIN clean_ranks r ON c.movie_id = r.movie_id WHERE c."count" > 5000
"""

GLOBAL_RATING_RANK_SQL = _with(_CLEAN_CATALOG) + """
SELECT movie_id, avg_rating, row_number() OVER (ORDER BY avg_rating DESC, movie_id) - 1 AS position
FROM clean_catalog WHERE avg_rating IS NOT NULL
"""

RANK_COLLISIONS_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS) + """
SELECT movie_rank, CAST(count(*) AS BIGINT) AS movies, list_sort(list(movie_id)) AS movie_ids
FROM (SELECT DISTINCT movie_rank, movie_id FROM clean_ranks WHERE movie_rank IS NOT NULL)
GROUP BY movie_rank HAVING count(*) > 1
"""

RANK_COVERAGE_GAPS_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS) + """
SELECT c.movie_id,
       CASE WHEN c."count" > 5000 THEN 'eligible_without_rank' ELSE 'ranked_but_ineligible' END AS reason,
       c."count", CAST(coalesce(r.n, 0) AS BIGINT) AS rank_rows
FROM clean_catalog c LEFT JOIN (SELECT movie_id, count(*) AS n FROM clean_ranks GROUP BY movie_id) r
  ON c.movie_id = r.movie_id
WHERE (c."count" > 5000 AND r.n IS NULL) OR (coalesce(c."count" > 5000, false) = false AND r.n IS NOT NULL)
"""

_JOINED_CLEAN = """
joined AS (
    SELECT r.movie_id, c.title, c.avg_rating, c.release_year, r.movie_rank, r.rank_diff
    FROM clean_ranks r JOIN clean_catalog c ON r.movie_id = c.movie_id
)"""

TOP_RATED_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS, _JOINED_CLEAN) + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY movie_rank ASC NULLS LAST, movie_id, rank_diff ASC NULLS FIRST)
                AS INTEGER) AS position, movie_id, title, avg_rating, release_year, movie_rank
    FROM joined) WHERE position <= 10
"""

TOP_RISERS_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS, _JOINED_CLEAN) + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY rank_diff DESC NULLS LAST, movie_id, movie_rank ASC NULLS LAST)
                AS INTEGER) AS position, movie_id, title, avg_rating, release_year, rank_diff
    FROM joined) WHERE position <= 10
"""

TOP_FALLERS_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS, _JOINED_CLEAN) + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY rank_diff ASC NULLS FIRST, movie_id, movie_rank ASC NULLS LAST)
                AS INTEGER) AS position, movie_id, title, avg_rating, release_year, rank_diff
    FROM joined) WHERE position <= 10
"""

LEADERBOARD_REPORTS_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS) + _BOARDS_OF.format(
    ranks="clean_ranks", catalog="clean_catalog", known=""
)

RANK_REFRESH_SQL = _with(
    _CLEAN_CATALOG, _CLEAN_RANKS, _POSITIONS_OF.format(name="positions", catalog="clean_catalog"),
    _RERANK_REF_OF.format(name="reranked", positions="positions"),
) + "SELECT * FROM reranked"

RANK_REFRESH_CORRECTED_SQL = _with(
    _CLEAN_CATALOG, _CLEAN_RANKS, _POSITIONS_OF.format(name="positions", catalog="clean_catalog"),
    _RERANK_COR_OF.format(name="reranked", positions="positions"),
) + "SELECT * FROM reranked"

LEADERBOARD_REPORTS_CORRECTED_SQL = _with(
    _CLEAN_CATALOG, _CLEAN_RANKS, _POSITIONS_OF.format(name="positions", catalog="clean_catalog"),
    _RERANK_COR_OF.format(name="reranked", positions="positions"),
) + _BOARDS_OF.format(ranks="reranked", catalog="clean_catalog", known="WHERE rank_diff IS NOT NULL")

SCHEDULED_REFRESH_CYCLE_SQL = _with(
    _CLEAN_CATALOG, _CLEAN_RANKS, _DUMP_PARSED, _BATCH_STATS, _BLENDED, _REF_REFRESHED,
    _POSITIONS_OF.format(name="positions", catalog="ref_catalog"),
    _RERANK_REF_OF.format(name="reranked", positions="positions"),
) + _BOARDS_OF.format(ranks="reranked", catalog="ref_catalog", known="")

SCHEDULED_REFRESH_CYCLE_CORRECTED_SQL = _with(
    _CLEAN_CATALOG, _CLEAN_RANKS, _DUMP_PARSED, _BATCH_STATS, _BLENDED, _COR_REFRESHED,
    _POSITIONS_OF.format(name="positions", catalog="cor_catalog"),
    _RERANK_COR_OF.format(name="reranked", positions="positions"),
) + _BOARDS_OF.format(ranks="reranked", catalog="cor_catalog", known="WHERE rank_diff IS NOT NULL")

MODE_DIVERGENCE_SQL = _with(
    _CLEAN_CATALOG, _CLEAN_RANKS, _DUMP_PARSED, _BATCH_STATS, _BLENDED, _REF_REFRESHED, _COR_REFRESHED,
    _POSITIONS_OF.format(name="ref_positions", catalog="ref_catalog"),
    _RERANK_REF_OF.format(name="ref_ranks", positions="ref_positions"),
    _POSITIONS_OF.format(name="cor_positions", catalog="cor_catalog"),
    _RERANK_COR_OF.format(name="cor_ranks", positions="cor_positions"),
) + """
SELECT a.movie_id, a.avg_rating AS ref_avg_rating, b.avg_rating AS cor_avg_rating,
       a."count" AS ref_count, b."count" AS cor_count, ra.movie_rank AS ref_rank, rb.movie_rank AS cor_rank
FROM ref_catalog a JOIN cor_catalog b ON a.movie_id = b.movie_id
LEFT JOIN (SELECT movie_id, min(movie_rank) AS movie_rank FROM ref_ranks GROUP BY movie_id) ra
  ON a.movie_id = ra.movie_id
LEFT JOIN (SELECT movie_id, min(movie_rank) AS movie_rank FROM cor_ranks GROUP BY movie_id) rb
  ON a.movie_id = rb.movie_id
WHERE a.avg_rating IS DISTINCT FROM b.avg_rating OR CAST(a."count" AS BIGINT) IS DISTINCT FROM b."count"
   OR ra.movie_rank IS DISTINCT FROM rb.movie_rank
"""

TOPIC_SOURCE_SQL = """
SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, broker_ts, value
FROM rating_messages
"""

DECODE_MESSAGES_SQL = _with(_DECODED) + "SELECT * FROM decoded"

REJECT_MESSAGES_KEYS_SQL = _with(_DECODED) + (
    "SELECT topic_partition, msg_offset, broker_ts, value FROM decoded_all WHERE NOT ok"
)

COUNT_WINDOW_BATCHES_SQL = """
SELECT topic_partition, msg_offset,
       CAST((row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset) - 1) // 50000 AS BIGINT) AS batch_no
FROM (SELECT DISTINCT topic_partition, msg_offset FROM rating_messages)
"""

QUANTIZE_SCORES_SQL = _with(_DECODED) + """
SELECT topic_partition, msg_offset, rating,
       CASE WHEN rating IS NULL OR isnan(rating) THEN NULL
            ELSE CAST(ceil(greatest(least(rating, 5.0), 0.0)) AS DOUBLE) END AS quantized_rating
FROM decoded
"""

LATE_MESSAGES_SQL = """
SELECT topic_partition, msg_offset, broker_ts,
       CAST(floor((epoch_us(seen) - epoch_us(broker_ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM (
    SELECT *, max(broker_ts) OVER (PARTITION BY topic_partition ORDER BY msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM (SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, broker_ts
          FROM rating_messages)
)
WHERE epoch_us(seen) - epoch_us(broker_ts) > 1800000000
"""

_WINDOW_START = "make_timestamp(epoch_us(broker_ts) - (epoch_us(broker_ts) % 1800000000))"

HALF_HOUR_RATING_VOLUME_SQL = _with(_DECODED) + f"""
SELECT {_WINDOW_START} AS window_start, CAST(count(*) AS BIGINT) AS records, avg(rating) AS mean_rating
FROM decoded GROUP BY 1
"""

STREAM_REJECT_RATE_SQL = _with(_DECODED) + f"""
SELECT {_WINDOW_START} AS window_start, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS tombstones
FROM decoded_all GROUP BY 1
"""

HALF_HOUR_TOP_MOVIES_SQL = _with(_DECODED) + f"""
SELECT window_start, CAST(position AS INTEGER) AS position, movie_id, records FROM (
    SELECT window_start, movie_id, records,
           row_number() OVER (PARTITION BY window_start ORDER BY records DESC, movie_id) AS position
    FROM (SELECT {_WINDOW_START} AS window_start, movie_id, CAST(count(*) AS BIGINT) AS records
          FROM decoded GROUP BY 1, 2)
) WHERE position <= 3
"""

MOST_RATED_MOVIES_SQL = _with(_DECODED) + """
SELECT CAST(position AS INTEGER) AS position, movie_id, records FROM (
    SELECT movie_id, CAST(count(*) AS BIGINT) AS records,
           row_number() OVER (ORDER BY count(*) DESC, movie_id) AS position
    FROM decoded GROUP BY movie_id
) WHERE position <= 10
"""

MESSAGE_RATING_STATS_SQL = _with(
    _DECODED, _STATS_OF.format(name="message_stats", keys="movie_id, title", source="decoded")
) + """
SELECT movie_id, title, mean_rating, std_rating, CAST(rating_count AS BIGINT) AS rating_count FROM message_stats
"""

ENRICH_MESSAGES_SQL = _with(_CLEAN_CATALOG, _DECODED) + """
SELECT d.topic_partition, d.msg_offset, d.movie_id, d.title, d.rating, c.title AS catalog_title,
       c.avg_rating AS catalog_avg_rating
FROM decoded d LEFT JOIN clean_catalog c ON d.movie_id = c.movie_id
"""

STALE_OLD_RATINGS_SQL = _with(_CLEAN_CATALOG, _DECODED) + """
SELECT topic_partition, msg_offset, movie_id, old_rating, avg_rating, CAST(r - avg_rating AS DOUBLE) AS drift
FROM (
    SELECT d.*, c.avg_rating, round(CAST(d.old_rating AS DECIMAL(38, 12)), 2) AS r
    FROM decoded d JOIN clean_catalog c ON d.movie_id = c.movie_id WHERE c.avg_rating IS NOT NULL
) WHERE r <> avg_rating
"""

MESSAGE_BATCH_REFRESH_SQL = _with(
    _CLEAN_CATALOG, _DECODED, _STATS_OF.format(name="message_stats", keys="movie_id, title", source="decoded"),
    _BLEND_OF.format(name="message_blend", stats="message_stats"),
    _REFRESHED_OF.format(
        name="refreshed",
        count_expr='CASE WHEN b.movie_id IS NOT NULL THEN b.new_count ELSE CAST(c."count" AS BIGINT) END',
        blended="message_blend",
    ),
) + "SELECT * FROM refreshed"


def all_queries() -> dict[str, str]:
    """Reference SQL by query name, for queries whose result SQL can state."""
    out = {}
    for key, value in globals().items():
        if key.endswith("_SQL") and not key.startswith("_") and not key.endswith("_KEYS_SQL"):
            out[key[: -len("_SQL")].lower()] = value
    return out

SEED_BOOTSTRAP_SQL = _with(_CLEAN_CATALOG, _CLEAN_RANKS, _JOINED_CLEAN) + """
SELECT movie_id, title, CAST(avg_rating AS DECIMAL(5, 2)) AS avg_rating, release_year, movie_rank FROM (
    SELECT *, row_number() OVER (ORDER BY movie_rank ASC NULLS LAST, movie_id, rank_diff ASC NULLS FIRST) AS p
    FROM joined) WHERE p <= 10
"""

TOPIC_TO_DUMPS_SQL = _with(_DECODED) + """
SELECT movie_id, title, rating, old_rating AS rating_old FROM decoded
"""

STREAMING_RATING_TOTALS_SQL = _with(_DECODED) + """
SELECT movie_id, CAST(count(*) AS BIGINT) AS rating_count,
       CAST(sum(CAST(rating AS DECIMAL(38, 12))) AS DOUBLE) AS rating_sum,
       CAST(sum(CAST(rating AS DECIMAL(38, 12))) / count(*) AS DOUBLE) AS mean_rating
FROM decoded GROUP BY movie_id
"""

RATING_SHIFTS_SQL = _with(_CLEAN_CATALOG, _DECODED) + """
SELECT movie_id, rating_date, rating_count, mean_rating,
       (mean_rating - CAST(avg_rating AS DOUBLE)) * sqrt(rating_count) / CAST(rating_std AS DOUBLE) AS shift
FROM (
    SELECT movie_id, CAST(make_timestamp(epoch_us(broker_ts)) AS DATE) AS rating_date,
           count(*) AS rating_count, avg(rating) AS mean_rating
    FROM decoded GROUP BY ALL
) JOIN clean_catalog USING (movie_id) WHERE avg_rating IS NOT NULL AND rating_std > 0
"""

_SPANS = """
spans AS (
    SELECT movie_id, avg_rating, round(CAST(avg_rating AS DOUBLE) - e, 6) AS low, round(CAST(avg_rating AS DOUBLE) + e, 6) AS high
    FROM (SELECT *, 1.96::DOUBLE * CAST(rating_std AS DOUBLE) / sqrt("count") AS e FROM clean_catalog WHERE "count" > 5000)
    WHERE avg_rating IS NOT NULL AND rating_std >= 0
)"""

RANK_UNCERTAINTY_SQL = _with(_CLEAN_CATALOG, _SPANS) + """
SELECT movie_id, CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) - 1 AS INTEGER) AS movie_rank,
       (SELECT CAST(count(*) AS INTEGER) FROM spans o WHERE o.low > s.high) AS best_rank,
       (SELECT CAST(count(*) AS INTEGER) FROM spans o WHERE o.high >= s.low) - 1 AS worst_rank
FROM spans s
"""

_UNKNOWN_RATINGS = """
unknown AS (SELECT * FROM dump_scan WHERE movie_id NOT IN (SELECT movie_id FROM movie_catalog)),
unknown_titles AS (
    SELECT movie_id, title FROM (SELECT movie_id, title, count(*) AS n FROM unknown GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, title) = 1
)"""

NEW_MOVIE_INTAKE_SQL = _with(
    _DUMP_PARSED, _UNKNOWN_RATINGS, _STATS_OF.format(name="unknown_stats", keys="movie_id", source="unknown")
) + """
SELECT movie_id, title, CAST(mean_rating AS DECIMAL(3, 2)) AS avg_rating, CAST(std_rating AS DECIMAL(3, 2)) AS rating_std,
       CAST(rating_count AS BIGINT) AS "count", CAST(NULL AS INTEGER) AS release_year
FROM unknown_stats JOIN unknown_titles USING (movie_id)
WHERE length(title) <= 255 AND abs(mean_rating) < 9.995 AND coalesce(std_rating < 9.995, TRUE)
"""
