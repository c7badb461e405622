"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each constant computes one job's result over the input tables, registered as
views under their table names (``sensor_feed``, ``landing_lines``,
``prose_lines``, ``sensor_temp``). They are written the straightforward way -
whole-table window functions in arrival order - as an independent statement
of what the distributed plans compute. ``reference_sql()`` maps job names to
them.

Known differences from the Spark jobs, all absent from the given tables:
DuckDB cannot parse hexadecimal floating-point text, and renders doubles
outside ``[1e-3, 1e7)`` without Java's exponent form.
"""

from __future__ import annotations

# The reading parse rule, as common table expressions over ``sensor_feed``:
# messages once per (partition, offset); fields by Java's split rule; the
# first failed check as ``reason``; valid messages as ``readings``.
JAVA_DOUBLE_REGEX = (
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)|(\.[0-9]+([eE][+-]?[0-9]+)?)"
    r"|((0[xX][0-9a-fA-F]+\.?|0[xX][0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+))[fFdD]?)"
)


def _assess(source: str, text: str, keep: str, prefix: str = "") -> str:
    return f"""
{prefix}fields AS (
    SELECT {keep}, {text} AS txt,
        CASE WHEN {text} = '' THEN ['']
             WHEN rtrim({text}, ',') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim({text}, ','), ',') END AS f
    FROM {source}
), {prefix}checked AS (
    SELECT *, f[1] AS f1, f[2] AS f2,
        regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f3
    FROM {prefix}fields
), {prefix}assessed AS (
    SELECT *, CASE
        WHEN txt IS NULL THEN 'null'
        WHEN len(f) < 3 THEN 'fields'
        WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') OR TRY_CAST(f2 AS BIGINT) IS NULL THEN 'timestamp'
        WHEN NOT regexp_full_match(f3, '{JAVA_DOUBLE_REGEX}') THEN 'temperature'
        END AS reason
    FROM {prefix}checked
)"""


FEED_READINGS_CTE = (
    """WITH msgs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, msg_key, payload FROM sensor_feed
),"""
    + _assess("msgs", "payload", "kafka_partition, kafka_offset, broker_ts, payload")
    + """, readings AS (
    SELECT kafka_partition, kafka_offset, broker_ts, f1 AS id, CAST(f2 AS BIGINT) AS ts,
        CAST(regexp_replace(f3, '[fFdD]$', '') AS DOUBLE) AS temperature,
        to_timestamp(CAST(f2 AS BIGINT)) AS event_time,
        epoch_us(broker_ts) AS a_us
    FROM assessed WHERE reason IS NULL
)
"""
)

FILE_READINGS_CTES = (
    """lines AS (
    SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS line FROM landing_lines
),"""
    + _assess("lines", "line", "file_path, line_no, line", "l_")
    + """, file_readings AS (
    SELECT file_path, line_no, f1 AS id, CAST(f2 AS BIGINT) AS ts,
        CAST(regexp_replace(f3, '[fFdD]$', '') AS DOUBLE) AS temperature,
        to_timestamp(CAST(f2 AS BIGINT)) AS event_time
    FROM l_assessed WHERE reason IS NULL
)
"""
)

LANDING_READINGS_CTE = "WITH " + FILE_READINGS_CTES

# Tokens of prose lines by the single-space split rule.
PROSE_TOKENS_CTE = """WITH split AS (
    SELECT file_path, line_no,
        CASE WHEN line = '' THEN ['']
             WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM prose_lines
), tokens AS (
    SELECT file_path, line_no, unnest(range(1, len(toks) + 1)) AS token_pos, unnest(toks) AS word FROM split
)
"""

# Java's Double.toString for the values the tables hold.
JAVA_DOUBLE_TEXT = """CASE WHEN isnan({x}) THEN 'NaN'
     WHEN {x} = 'infinity'::DOUBLE THEN 'Infinity'
     WHEN {x} = '-infinity'::DOUBLE THEN '-Infinity'
     ELSE CAST({x} AS VARCHAR) END"""

ARRIVAL = "broker_ts, kafka_partition, kafka_offset"
RUNNING = f"PARTITION BY id ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

FEED_PARSE_READINGS_SQL = FEED_READINGS_CTE + """
SELECT kafka_partition, kafka_offset, broker_ts, id, ts, temperature, event_time FROM readings
"""

FEED_PARSE_REJECTS_SQL = (
    """WITH msgs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, msg_key, payload FROM sensor_feed
),"""
    + _assess("msgs", "payload", "kafka_partition, kafka_offset, broker_ts, payload")
    + """
SELECT kafka_partition, kafka_offset, broker_ts, payload, reason FROM assessed WHERE reason IS NOT NULL
"""
)

FEED_CONSUME_RAW_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, msg_key, payload,
    CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM sensor_feed
"""

LANDING_PARSE_READINGS_SQL = LANDING_READINGS_CTE + """
SELECT file_path, line_no, id, ts, temperature, event_time FROM file_readings
"""

LANDING_PARSE_REJECTS_SQL = (
    """WITH lines AS (
    SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS line FROM landing_lines
),"""
    + _assess("lines", "line", "file_path, line_no, line")
    + """
SELECT file_path, line_no, line, reason FROM assessed WHERE reason IS NOT NULL
"""
)

LANDING_FILE_STREAM_INGEST_SQL = """
SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS line, file_mtime FROM landing_lines
"""

READINGS_UNION_SOURCES_SQL = FEED_READINGS_CTE + ", " + FILE_READINGS_CTES + """
SELECT 'feed' AS source, CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR) AS origin,
    id, ts, temperature, event_time
FROM readings
UNION ALL
SELECT 'file', file_path || ':' || CAST(line_no AS VARCHAR), id, ts, temperature, event_time FROM file_readings
"""

WORD_COUNT_BATCH_SQL = PROSE_TOKENS_CTE + """
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

LINE_TOKENS_SQL = PROSE_TOKENS_CTE + """
SELECT file_path, line_no, CAST(token_pos AS INTEGER) AS token_pos, word, 1 AS n FROM tokens
"""

WORD_COUNT_PER_FILE_SQL = PROSE_TOKENS_CTE + """
SELECT file_path, word, count(*) AS count FROM tokens GROUP BY file_path, word
"""

FILE_KEYWORDS_SQL = PROSE_TOKENS_CTE + """, counted AS (
    SELECT file_path, word, count(*) AS count FROM tokens GROUP BY file_path, word
), scored AS (
    SELECT *, round(count * ln((SELECT count(DISTINCT file_path) FROM prose_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM counted
)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM scored QUALIFY rank <= 10
"""

WORD_RUNNING_COUNT_SQL = PROSE_TOKENS_CTE + """
SELECT file_path, line_no, CAST(token_pos AS INTEGER) AS token_pos, word,
    count(*) OVER (PARTITION BY word ORDER BY file_path, line_no, token_pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tokens
"""

UTF16_LENGTH = "(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

LINE_LENGTH_MAP_SQL = f"""
SELECT file_path, line_no, CAST({UTF16_LENGTH.format(x='line')} AS INTEGER) AS length FROM landing_lines
"""

LINE_FIELD_FLATMAP_SQL = """WITH split AS (
    SELECT file_path, line_no,
        CASE WHEN line = '' THEN ['']
             WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM landing_lines
)
SELECT file_path, line_no, CAST(unnest(range(1, len(f) + 1)) AS INTEGER) AS field_pos, unnest(f) AS field FROM split
"""

SENSOR_PREFIX_FILTER_SQL = """
SELECT file_path, line_no, line FROM landing_lines WHERE starts_with(line, 'sensor_1')
"""

LABELLED_TEXT_OUTPUT_SQL = """
SELECT file_path, line_no, 'out> ' || line AS text FROM prose_lines
"""

HOTTEST_FIRST = "struct_pack(t := temperature, a := -a_us, p := -kafka_partition, o := -kafka_offset)"

ROLLING_MAX_BY_RECORD_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset, id,
    arg_max(ts, {HOTTEST_FIRST}) OVER ({RUNNING}) AS max_ts,
    max(temperature) OVER ({RUNNING}) AS max_temperature
FROM readings
"""

ROLLING_MAX_FIRST_FIELDS_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset, id,
    first_value(ts) OVER ({RUNNING}) AS first_ts,
    max(temperature) OVER ({RUNNING}) AS max_temperature
FROM readings
"""

ROLLING_REDUCE_MAX_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset, id, ts, max(temperature) OVER ({RUNNING}) AS max_temperature
FROM readings
"""

ROLLING_HIGH_RUN_SQL = FEED_READINGS_CTE + f""", stretches AS (
    SELECT *, temperature > 30 AND NOT isnan(temperature) AS high,
        count(*) FILTER (NOT (temperature > 30 AND NOT isnan(temperature))) OVER ({RUNNING}) AS stretch
    FROM readings
)
SELECT kafka_partition, kafka_offset, id,
    count(*) FILTER (high) OVER (PARTITION BY id, stretch ORDER BY {ARRIVAL}) AS high_run
FROM stretches
"""

FEED_OFFSET_RANGES_SQL = """
WITH messages AS (
    SELECT kafka_partition, kafka_offset, min(broker_ts) AS arrival, count(*) - 1 AS again
    FROM sensor_feed GROUP BY ALL
), placed AS (
    SELECT *, kafka_offset - row_number() OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS run FROM messages
), ranges AS (
    SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
        arg_min(arrival, kafka_offset) AS first_arrival, arg_max(arrival, kafka_offset) AS last_arrival,
        CAST(sum(again) AS BIGINT) AS redelivered
    FROM placed GROUP BY kafka_partition, run
)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY kafka_partition ORDER BY first_offset) - 1 AS missing_before
FROM ranges
"""

SENSOR_QUALITY_OUTPUTS_SQL = FEED_READINGS_CTE + f""", judged AS (
    SELECT *, NOT isfinite(temperature) AS not_finite,
        coalesce(ts < max(ts) OVER (
            PARTITION BY id ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS backwards
    FROM readings
)
SELECT kafka_partition, kafka_offset, id, ts, temperature, unnest(
    CASE WHEN not_finite AND backwards THEN ['not_finite', 'backwards'] WHEN not_finite THEN ['not_finite']
        WHEN backwards THEN ['backwards'] ELSE ['clean'] END) AS output
FROM judged
"""

LATEST_READING_PER_SENSOR_SQL = FEED_READINGS_CTE + """
SELECT id, arg_max(ts, struct_pack(a := a_us, p := kafka_partition, o := kafka_offset)) AS ts,
    arg_max(temperature, struct_pack(a := a_us, p := kafka_partition, o := kafka_offset)) AS temperature,
    max(broker_ts) AS broker_ts
FROM readings GROUP BY id
"""

RANKED_CTE = f""", ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL}) AS n FROM readings
)
"""

COUNT_WINDOW_SLIDING_MEAN_SQL = FEED_READINGS_CTE + RANKED_CTE + f"""
SELECT id, n, CAST(least(n, 10) AS INTEGER) AS window_rows, mean_temperature FROM (
    SELECT id, n, avg(temperature) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
        AS mean_temperature
    FROM ranked
) WHERE n % 2 = 0
"""

COUNT_WINDOW_TUMBLING_MEAN_SQL = FEED_READINGS_CTE + RANKED_CTE + """
SELECT id, (n - 1) // 5 + 1 AS block, avg(temperature) AS mean_temperature
FROM ranked GROUP BY id, (n - 1) // 5 + 1 HAVING count(*) = 5
"""

SENSOR_ID_LENGTH_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset, id, CAST({UTF16_LENGTH.format(x='id')} AS INTEGER) AS id_length FROM readings
"""

ID_TEMPERATURE_PROJECTION_SQL = FEED_READINGS_CTE + """
SELECT kafka_partition, kafka_offset, id, temperature FROM readings
"""

IS_HIGH = "(temperature > 30 AND NOT isnan(temperature))"

HIGH_LOW_SPLIT_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset, id, ts, temperature, 'all' AS output FROM readings
UNION ALL
SELECT kafka_partition, kafka_offset, id, ts, temperature, CASE WHEN {IS_HIGH} THEN 'high' ELSE 'low' END
FROM readings
"""

HIGH_LOW_CONNECT_STATUS_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset, id,
    CASE WHEN {IS_HIGH} THEN temperature END AS temperature,
    CASE WHEN {IS_HIGH} THEN 'high temp warning' ELSE 'normal' END AS status
FROM readings
"""

DELIVERED_READINGS_SQL = FEED_READINGS_CTE + """
SELECT kafka_partition, kafka_offset, id, ts, temperature, 0 AS batch FROM readings
"""

READINGS_ONLY_SQL = FEED_READINGS_CTE + """
SELECT kafka_partition, kafka_offset, id, ts, temperature FROM readings
"""

HIGH_TEMP_WARNINGS_TO_KAFKA_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset,
    CASE WHEN {IS_HIGH} THEN '(' || id || ',' || ({JAVA_DOUBLE_TEXT.format(x='temperature')}) || ',high temp warning)'
         ELSE '(' || id || ',normal)' END AS value
FROM readings
"""

READING_TEXT_TO_KAFKA_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset,
    'SensorReading{{id=''' || id || ''', timestamp=' || CAST(ts AS VARCHAR) || ', temperature='
        || ({JAVA_DOUBLE_TEXT.format(x='temperature')}) || '}}' AS value
FROM readings
"""

SEARCH_DOCUMENTS_SQL = FEED_READINGS_CTE + f"""
SELECT kafka_partition, kafka_offset, id, ({JAVA_DOUBLE_TEXT.format(x='temperature')}) AS temp,
    CAST(ts AS VARCHAR) AS timestamp
FROM readings
"""

LATEST_TEMP_HASH_SINK_SQL = FEED_READINGS_CTE + f"""
SELECT 'senor_temp' AS hash_key, id AS field, ({JAVA_DOUBLE_TEXT.format(x='t')}) AS value FROM (
    SELECT id, arg_max(temperature, struct_pack(a := a_us, p := kafka_partition, o := kafka_offset)) AS t
    FROM readings GROUP BY id
)
"""

JDBC_UPSERT_LATEST_TEMP_SQL = FEED_READINGS_CTE + """, latest AS (
    SELECT id, arg_max(temperature, struct_pack(a := a_us, p := kafka_partition, o := kafka_offset)) AS t
    FROM readings GROUP BY id
)
SELECT s.id, CASE WHEN l.id IS NOT NULL THEN l.t ELSE s.temp END AS temp
FROM sensor_temp s LEFT JOIN latest l ON s.id = l.id
UNION ALL
SELECT l.id, l.t FROM latest l WHERE l.id NOT IN (SELECT id FROM sensor_temp)
"""

PROCESSING_TIME_WINDOW_COUNT_SQL = FEED_READINGS_CTE + """
SELECT id, (a_us // 15000000 + 1) * 15000 AS window_end_ms, count(*) AS count
FROM readings GROUP BY ALL
"""

EVENT_WINDOW_COUNT_SQL = FEED_READINGS_CTE + """
SELECT id, to_timestamp((ts // 15) * 15) AS window_start, to_timestamp((ts // 15) * 15 + 15) AS window_end,
    count(*) AS count
FROM readings GROUP BY ALL
"""

EVENT_WINDOW_COUNT_END_MILLIS_SQL = FEED_READINGS_CTE + """
SELECT id, ((ts // 15) * 15 + 15) * 1000 AS window_end_ms, count(*) AS count
FROM readings GROUP BY ALL
"""

EVENT_WINDOW_MEAN_SQL = FEED_READINGS_CTE + """
SELECT id, to_timestamp((ts // 15) * 15) AS window_start, count(*) AS count, sum(temperature) / count(*) AS mean_temperature
FROM readings GROUP BY ALL
"""

SLIDING_WINDOW_STATS_SQL = FEED_READINGS_CTE + """, spread AS (
    SELECT id, temperature, (ts // 15) * 15 - 15 * unnest(range(0, 4)) AS s FROM readings
)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end, count(*) AS count,
    avg(temperature) AS mean_temperature
FROM spread GROUP BY id, s
"""

WINDOW_SUM_FIRST_FIELDS_SQL = FEED_READINGS_CTE + """
SELECT id, to_timestamp((ts // 15) * 15) AS window_start,
    arg_min(ts, struct_pack(a := a_us, p := kafka_partition, o := kafka_offset)) AS first_ts,
    sum(temperature) AS sum_temperature
FROM readings GROUP BY id, (ts // 15) * 15
"""

# The default pairwise window fold keeps the highest temperature (NaN wins) with
# the timestamp of the window's last-arriving reading.
WINDOW_REDUCE_SQL = FEED_READINGS_CTE + """
SELECT id, to_timestamp((ts // 15) * 15) AS window_start, to_timestamp((ts // 15) * 15 + 15) AS window_end,
    arg_max(ts, struct_pack(a := a_us, p := kafka_partition, o := kafka_offset)) AS ts,
    max(temperature) AS temperature
FROM readings GROUP BY id, ts // 15
"""

COLDEST_FIRST = "struct_pack(t := temperature, a := a_us, p := kafka_partition, o := kafka_offset)"

COLDEST_READING_PER_WINDOW_SQL = FEED_READINGS_CTE + f"""
SELECT id, to_timestamp((ts // 86400) * 86400) AS window_start, to_timestamp((ts // 86400) * 86400 + 86400) AS window_end,
    arg_min(ts, {COLDEST_FIRST}) AS ts, min(temperature) AS temperature,
    arg_min(kafka_partition, {COLDEST_FIRST}) AS kafka_partition,
    arg_min(kafka_offset, {COLDEST_FIRST}) AS kafka_offset
FROM readings GROUP BY id, ts // 86400
"""

SENSOR_DAILY_STATS_SQL = FEED_READINGS_CTE + """
SELECT id, CAST(to_timestamp((ts // 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS count,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM readings GROUP BY id, ts // 86400
"""

DAILY_STATS_AS_PUBLISHED_SQL = FEED_READINGS_CTE + """, dated AS (
    SELECT id, temperature, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
        greatest(CAST(event_time AT TIME ZONE 'UTC' AS DATE), CAST(broker_ts AT TIME ZONE 'UTC' AS DATE)) AS published
    FROM readings
)
SELECT v.id, v.day, v.published, count(*) AS count, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM (SELECT DISTINCT id, day, published FROM dated) v
JOIN dated d ON d.id = v.id AND d.day = v.day AND d.published <= v.published
GROUP BY v.id, v.day, v.published
"""

SESSION_WINDOW_STATS_SQL = FEED_READINGS_CTE + """, marked AS (
    SELECT id, ts, temperature,
        CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL
              OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) > 60 THEN 1 ELSE 0 END AS new_session
    FROM readings
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY ts, new_session DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 60) AS session_end, count(*) AS count,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM numbered GROUP BY id, sid
"""


def _classified(delay_ms: int) -> str:
    return f""", classified AS (
    SELECT *, ts * 1000 AS e,
        (ts * 1000 // 15000) * 15000 AS ws,
        max(ts * 1000) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms} AS wm
    FROM readings
), labelled AS (
    SELECT *, CASE WHEN wm IS NULL OR wm < ws + 15000 - 1 THEN 'on_time'
                   WHEN wm < ws + 15000 - 1 + 60000 THEN 'late_update'
                   ELSE 'too_late' END AS class
    FROM classified
)
"""


LATENESS_CLASS_PER_READING_SQL = FEED_READINGS_CTE + _classified(2000) + """
SELECT kafka_partition, kafka_offset, id, make_timestamp(ws * 1000) AS window_start, wm AS watermark_ms, class
FROM labelled
"""

LATE_READINGS_SIDE_OUTPUT_SQL = FEED_READINGS_CTE + _classified(2000) + """
SELECT kafka_partition, kafka_offset, id, ts, temperature FROM labelled WHERE class = 'too_late'
"""

LATE_DATA_AUDIT_PER_SENSOR_SQL = FEED_READINGS_CTE + _classified(2000) + """
SELECT id, count(*) FILTER (WHERE class = 'on_time') AS on_time,
    count(*) FILTER (WHERE class = 'late_update') AS late_update,
    count(*) FILTER (WHERE class = 'too_late') AS too_late
FROM labelled GROUP BY id
"""


def _window_min(delay_ms: int) -> str:
    return FEED_READINGS_CTE + _classified(delay_ms) + f"""
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 15000) * 1000) AS window_end,
    arg_min(ts, {COLDEST_FIRST}) AS ts, min(temperature) AS temperature,
    arg_min(kafka_partition, {COLDEST_FIRST}) AS kafka_partition,
    arg_min(kafka_offset, {COLDEST_FIRST}) AS kafka_offset
FROM labelled WHERE class <> 'too_late' GROUP BY id, ws
"""


WINDOW_MIN_READING_SQL = _window_min(2000)
ASCENDING_WATERMARK_WINDOW_MIN_SQL = _window_min(1)

# Firing log: each window with on-time readings fires when the watermark first
# reaches end - 1, i.e. at the first reading whose running maximum of event time
# reaches end - 1 + delay (an as-of match against the points where the maximum
# rises); windows never reached fire at the end of input; every late_update
# reading fires its window again with the running minimum so far.
WINDOW_FIRING_LOG_SQL = FEED_READINGS_CTE + _classified(2000) + f""", rises AS (
    SELECT kafka_partition AS tp, kafka_offset AS toff,
        max(e) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top, wm
    FROM labelled
), advance AS (
    SELECT tp, toff, top FROM rises WHERE wm IS NULL OR top > wm + 2000
), on_time_windows AS (
    SELECT id, ws, arg_min(ts, {COLDEST_FIRST}) AS min_ts, min(temperature) AS min_temperature
    FROM labelled WHERE class = 'on_time' GROUP BY id, ws
), fired AS (
    SELECT w.id, w.ws, CASE WHEN a.toff IS NULL THEN 'end' ELSE 'watermark' END AS kind,
        a.tp AS trigger_partition, a.toff AS trigger_offset, w.min_ts, w.min_temperature
    FROM on_time_windows w ASOF LEFT JOIN advance a ON w.ws + 15000 - 1 + 2000 <= a.top
), running AS (
    SELECT id, ws, class, kafka_partition, kafka_offset,
        arg_min(ts, {COLDEST_FIRST}) OVER (PARTITION BY id, ws ORDER BY {ARRIVAL}
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_ts,
        min(temperature) OVER (PARTITION BY id, ws ORDER BY {ARRIVAL}
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
    FROM labelled WHERE class <> 'too_late'
)
SELECT id, make_timestamp(ws * 1000) AS window_start, kind, trigger_partition, trigger_offset, min_ts, min_temperature
FROM fired
UNION ALL
SELECT id, make_timestamp(ws * 1000), 'late', kafka_partition, kafka_offset, min_ts, min_temperature
FROM running WHERE class = 'late_update'
"""

PROCESSING_TIME_LATE_OUTPUT_SQL = FEED_READINGS_CTE + """
SELECT id, ts, temperature FROM readings WHERE false
"""


SENSOR_TEMP_AUDIT_SQL = (
    FEED_READINGS_CTE
    + """, latest AS (
    SELECT id, arg_max(temperature, (a_us, kafka_partition, kafka_offset)) AS t FROM readings GROUP BY id
), ids AS (SELECT id FROM latest UNION SELECT id FROM sensor_temp)
SELECT ids.id, count(s.id) AS table_rows, any_value(l.t) AS latest_temperature,
    CASE WHEN count(s.id) = 0 THEN 'missing'
         WHEN count(l.id) = 0 THEN 'unreported'
         WHEN bool_and(coalesce(s.temp = l.t, false)) THEN 'current'
         ELSE 'stale' END AS status
FROM ids LEFT JOIN sensor_temp s ON s.id = ids.id LEFT JOIN latest l ON l.id = ids.id
GROUP BY ids.id"""
)

WINDOW_HIGH_SHARE_SQL = (
    FEED_READINGS_CTE
    + """SELECT id, to_timestamp((ts // 15) * 15) AS window_start,
    count(*) FILTER (temperature > 30 AND NOT isnan(temperature)) / count(*) AS high_share
FROM readings GROUP BY id, ts // 15"""
)

GATEWAY_DAILY_HEALTH_SQL = (
    FEED_READINGS_CTE
    + _classified(2000)
    + """, counted AS (
    SELECT kafka_partition, kafka_offset, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date, msg_key, count(*) AS n
    FROM sensor_feed GROUP BY ALL
)
SELECT arrival_date, msg_key, count(*) AS messages, sum(n - 1) AS redelivered,
    count(*) FILTER (reason IS NOT NULL) AS rejected, count(*) FILTER (class = 'too_late') AS too_late,
    count(DISTINCT id) AS sensors
FROM counted JOIN assessed USING (kafka_partition, kafka_offset) LEFT JOIN labelled USING (kafka_partition, kafka_offset)
GROUP BY arrival_date, msg_key"""
)

HIGH_TEMP_EPISODES_SQL = (
    FEED_READINGS_CTE
    + f""", numbered AS (
    SELECT *, {IS_HIGH} AS high, row_number() OVER w AS n, sum(CAST({IS_HIGH} AS INT)) OVER w AS n_high,
        min(CASE WHEN {IS_HIGH} THEN NULL ELSE ts END) OVER (
            PARTITION BY id ORDER BY ts, {ARRIVAL} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_normal_ts
    FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts, {ARRIVAL} ROWS UNBOUNDED PRECEDING)
)
SELECT arg_min(kafka_partition, n) AS kafka_partition, arg_min(kafka_offset, n) AS kafka_offset, id, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS readings, max(temperature) AS peak_temperature, min(next_normal_ts) AS cleared_ts
FROM numbered WHERE high GROUP BY id, n - n_high"""
)

READING_HISTORY_SQL = (
    FEED_READINGS_CTE
    + ", "
    + FILE_READINGS_CTES
    + """, arrivals AS (
    SELECT id, ts, temperature, kafka_partition || ':' || kafka_offset AS origin, a_us AS arrival, 1 AS from_topic,
        kafka_partition AS a, kafka_offset AS b, '' AS c, 0 AS d
    FROM readings
    UNION ALL
    SELECT id, ts, temperature, file_path || ':' || line_no, epoch_us(file_mtime), 0, 0, 0, file_path, line_no
    FROM file_readings JOIN landing_lines USING (file_path, line_no)
)
SELECT id, ts, temperature, origin, count(*) OVER (PARTITION BY id, ts) AS readings
FROM arrivals
QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY arrival DESC, from_topic DESC, a DESC, b DESC, c DESC, d DESC) = 1"""
)


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL computing the job's result."""
    return {
        "feed_consume_raw": FEED_CONSUME_RAW_SQL,
        "landing_file_stream_ingest": LANDING_FILE_STREAM_INGEST_SQL,
        "word_count_batch": WORD_COUNT_BATCH_SQL,
        "word_count_stream_totals": WORD_COUNT_BATCH_SQL,
        "word_running_count_stream": WORD_RUNNING_COUNT_SQL,
        "word_running_count": WORD_RUNNING_COUNT_SQL,
        "line_tokens": LINE_TOKENS_SQL,
        "word_count_per_file": WORD_COUNT_PER_FILE_SQL,
        "file_keywords": FILE_KEYWORDS_SQL,
        "line_length_map": LINE_LENGTH_MAP_SQL,
        "line_field_flatmap": LINE_FIELD_FLATMAP_SQL,
        "sensor_prefix_filter": SENSOR_PREFIX_FILTER_SQL,
        "labelled_text_output": LABELLED_TEXT_OUTPUT_SQL,
        "rolling_max_by_record": ROLLING_MAX_BY_RECORD_SQL,
        "rolling_max_stream": ROLLING_MAX_BY_RECORD_SQL,
        "rolling_max_first_fields": ROLLING_MAX_FIRST_FIELDS_SQL,
        "rolling_reduce_max": ROLLING_REDUCE_MAX_SQL,
        "feed_offset_ranges": FEED_OFFSET_RANGES_SQL,
        "sensor_quality_outputs": SENSOR_QUALITY_OUTPUTS_SQL,
        "window_firing_stream": WINDOW_FIRING_LOG_SQL,
        "rolling_user_fold": ROLLING_HIGH_RUN_SQL,
        "latest_reading_per_sensor": LATEST_READING_PER_SENSOR_SQL,
        "count_window_sliding_mean": COUNT_WINDOW_SLIDING_MEAN_SQL,
        "count_window_mean_stream": COUNT_WINDOW_SLIDING_MEAN_SQL,
        "count_window_tumbling_mean": COUNT_WINDOW_TUMBLING_MEAN_SQL,
        "sensor_id_length": SENSOR_ID_LENGTH_SQL,
        "id_temperature_projection": ID_TEMPERATURE_PROJECTION_SQL,
        "high_low_split": HIGH_LOW_SPLIT_SQL,
        "high_low_split_stream": HIGH_LOW_SPLIT_SQL,
        "high_low_connect_status": HIGH_LOW_CONNECT_STATUS_SQL,
        "readings_atomic_sink": DELIVERED_READINGS_SQL,
        "high_low_union": READINGS_ONLY_SQL,
        "readings_shuffle": READINGS_ONLY_SQL,
        "readings_single_partition": READINGS_ONLY_SQL,
        "high_temp_warnings_to_kafka": HIGH_TEMP_WARNINGS_TO_KAFKA_SQL,
        "reading_text_to_kafka": READING_TEXT_TO_KAFKA_SQL,
        "search_documents": SEARCH_DOCUMENTS_SQL,
        "latest_temp_hash_sink": LATEST_TEMP_HASH_SINK_SQL,
        "jdbc_upsert_latest_temp": JDBC_UPSERT_LATEST_TEMP_SQL,
        "latest_temp_upsert_stream": JDBC_UPSERT_LATEST_TEMP_SQL,
        "processing_time_window_count": PROCESSING_TIME_WINDOW_COUNT_SQL,
        "event_window_count": EVENT_WINDOW_COUNT_SQL,
        "event_window_count_end_millis": EVENT_WINDOW_COUNT_END_MILLIS_SQL,
        "window_user_function": EVENT_WINDOW_COUNT_END_MILLIS_SQL,
        "window_reduce_stub": WINDOW_REDUCE_SQL,
        "sensor_temp_audit": SENSOR_TEMP_AUDIT_SQL,
        "window_user_aggregate": WINDOW_HIGH_SHARE_SQL,
        "event_window_mean": EVENT_WINDOW_MEAN_SQL,
        "sliding_window_stats": SLIDING_WINDOW_STATS_SQL,
        "window_sum_first_fields": WINDOW_SUM_FIRST_FIELDS_SQL,
        "coldest_reading_per_window": COLDEST_READING_PER_WINDOW_SQL,
        "sensor_daily_stats": SENSOR_DAILY_STATS_SQL,
        "daily_stats_as_published": DAILY_STATS_AS_PUBLISHED_SQL,
        "session_window_stats": SESSION_WINDOW_STATS_SQL,
        "lateness_class_per_reading": LATENESS_CLASS_PER_READING_SQL,
        "late_readings_side_output": LATE_READINGS_SIDE_OUTPUT_SQL,
        "late_data_audit_per_sensor": LATE_DATA_AUDIT_PER_SENSOR_SQL,
        "window_min_reading": WINDOW_MIN_READING_SQL,
        "window_firing_log": WINDOW_FIRING_LOG_SQL,
        "ascending_watermark_window_min": ASCENDING_WATERMARK_WINDOW_MIN_SQL,
        "processing_time_late_output": PROCESSING_TIME_LATE_OUTPUT_SQL,
        "gateway_daily_health": GATEWAY_DAILY_HEALTH_SQL,
        "high_temp_episodes": HIGH_TEMP_EPISODES_SQL,
        "reading_history": READING_HISTORY_SQL,
    }
