"""Reference SQL (DuckDB dialect) stating what the event operators return.

Each constant is a query over the input tables registered as views under
their own names (topic_records, consumer_offsets, event_table, people_feed,
id_data_feed).  Tests run them and compare with the Spark results.
"""

# Distinct records of a topic with the value as text when it is UTF-8, and as
# JSON when it parses; used by the constants below.
_RECORDS = """
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", value
  FROM topic_records WHERE topic = '{topic}'
),
txt AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS t FROM recs
),
js AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t END AS j FROM txt
)"""

# Field checks of event messages: types of uid, eventid, the time field and uuid.
_CHECKED = _RECORDS + """,
typed AS (
  SELECT *,
    json_type(j) AS jt,
    json_type(j, '$."uid"') AS uid_t,
    json_type(j, '$."eventid"') AS eid_t,
    json_type(j, '$."{time_field}"') AS et_t,
    json_type(j, '$."uuid"') AS uuid_t,
    json_extract_string(j, '$."uid"') AS uid_s,
    json_extract_string(j, '$."eventid"') AS eid_s,
    json_extract_string(j, '$."{time_field}"') AS et_s,
    json_extract_string(j, '$."uuid"') AS uuid_s
  FROM js
),
checked AS (
  SELECT *,
    CASE WHEN et_t IN ('BIGINT', 'UBIGINT') THEN try_cast(et_s AS BIGINT)
         WHEN et_t = 'VARCHAR' AND regexp_full_match(et_s, '[0-9]+') THEN try_cast(et_s AS BIGINT) END AS et_v
  FROM typed
),
reasoned AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN t IS NULL THEN 'not_utf8'
         WHEN j IS NULL THEN 'not_json'
         WHEN jt <> 'OBJECT' THEN 'not_object'
         WHEN uid_t IS NULL OR uid_t = 'NULL' THEN 'missing_uid'
         WHEN eid_t IS NULL OR eid_t = 'NULL' THEN 'missing_eventid'
         WHEN et_t IS NULL OR et_t = 'NULL' THEN 'missing_eventTime'
         WHEN NOT (uid_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'))
           OR eid_t <> 'VARCHAR'
           OR et_v IS NULL OR et_v NOT BETWEEN -62135596800000 AND 253402300799999
           OR NOT (uuid_t IS NULL OR uuid_t IN ('NULL', 'VARCHAR')) THEN 'bad_type'
    END AS reason
  FROM checked
),
events AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         uid_s AS uid, et_v AS "eventTime", eid_s AS eventid,
         CASE WHEN uuid_t = 'VARCHAR' THEN uuid_s END AS uuid,
         epoch_ms(et_v) AS ts
  FROM reasoned WHERE reason IS NULL
)"""

_EVENTS = _CHECKED.format(topic="track-events", time_field="eventTime")

# Valid event messages of track-events as typed event rows.
PARSED_EVENTS_SQL = _EVENTS + """
SELECT uid, "eventTime", eventid, uuid, ts FROM events"""

# Records of track-events that cannot become events, with the first failing check.
QUARANTINED_RECORDS_SQL = _EVENTS + """
SELECT topic, "partition", "offset", value, reason FROM reasoned WHERE reason IS NOT NULL"""

# Event rows of both topics, each reading event time from its own field.
BOTH_TOPICS_EVENTS_SQL = (
    "SELECT * FROM ("
    + _CHECKED.format(topic="track-events", time_field="eventTime")
    + """ SELECT topic, uid, "eventTime", eventid, uuid, ts FROM events) UNION ALL SELECT * FROM ("""
    + _CHECKED.format(topic="track-events-v0", time_field="ts")
    + """ SELECT topic, uid, "eventTime", eventid, uuid, ts FROM events)""")

_VIEW = _RECORDS.format(topic="track-events-v0") + """,
viewed AS (
  SELECT
    CASE WHEN json_type(j, '$."uid"') NOT IN ('NULL') THEN json_extract_string(j, '$."uid"') END AS uid,
    CASE WHEN json_type(j, '$."eventid"') NOT IN ('NULL') THEN json_extract_string(j, '$."eventid"') END AS eventid,
    CASE WHEN json_type(j, '$."uuid"') NOT IN ('NULL') THEN json_extract_string(j, '$."uuid"') END AS uuid,
    CASE WHEN json_type(j, '$."ts"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$."ts"') AS BIGINT)
         WHEN json_type(j, '$."ts"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."ts"'), '[0-9]+')
           THEN try_cast(json_extract_string(j, '$."ts"') AS BIGINT) END AS ts
  FROM js WHERE json_type(j) = 'OBJECT'
)"""

# The SQL view declared over the legacy topic.
TOPIC_VIEW_SQL = _VIEW + """
SELECT uid, eventid, uuid, ts FROM viewed"""

# Rows of that view.
TOPIC_VIEW_COUNT_SQL = _VIEW + """
SELECT count(*) AS n FROM viewed"""

# The view's columns placed by position in the warehouse target.
TARGET_PROJECTION_SQL = _VIEW + """
SELECT uid, eventid, uuid, ts AS "eventTime" FROM viewed"""

# Offset range and record count of each topic partition.
END_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM topic_records GROUP BY topic, "partition"
"""

# Records and value bytes per topic partition and UTC arrival hour.
ARRIVAL_VOLUME_SQL = """
SELECT topic, "partition", strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt,
       strftime(timezone('UTC', "timestamp"), '%H') AS hr, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
GROUP BY 1, 2, 3, 4
"""

# Committed position, partition end and unread records per group partition.
CONSUMER_LAG_SQL = """
WITH keys AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT c.group_id, c.topic, c."partition", c."offset" AS committed,
       (SELECT max(k."offset") + 1 FROM keys k WHERE k.topic = c.topic AND k."partition" = c."partition") AS next_offset,
       (SELECT count(*) FROM keys k WHERE k.topic = c.topic AND k."partition" = c."partition"
          AND k."offset" >= c."offset") AS pending
FROM consumer_offsets c
"""

# Rows and distinct event ids per UTC hour of event time.
HOURLY_ROW_COUNTS_SQL = _EVENTS + """
SELECT strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hr, count(*) AS "rows",
       count(DISTINCT uuid) AS events
FROM events GROUP BY 1, 2"""

# Rows and distinct event ids per user and UTC hour.
USER_HOUR_COUNTS_SQL = _EVENTS + """
SELECT uid, strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hr, count(*) AS "rows",
       count(DISTINCT uuid) AS events
FROM events GROUP BY 1, 2, 3"""

# Rows per hour, and rows arriving after the arrival watermark passed the hour start plus one hour.
LATE_ROWS_SQL = _EVENTS + """,
marked AS (
  SELECT *, max("eventTime") OVER (ORDER BY "timestamp", "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM events
)
SELECT strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hr, count(*) AS "rows",
       count(*) FILTER (WHERE wm > "eventTime" - ("eventTime" % 3600000) + 3600000) AS late_rows
FROM marked GROUP BY 1, 2"""

# Rows per hourly partition and whether the final watermark passed the hour's end.
PARTITION_COMMIT_SQL = _EVENTS + """
SELECT strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hr, count(*) AS "rows",
       (SELECT max("eventTime") FROM events) > min("eventTime" - ("eventTime" % 3600000)) + 3600000 AS due
FROM events GROUP BY 1, 2"""

# Event ids found in two or more valid records.
REPLAYED_UUIDS_SQL = _EVENTS + """
SELECT uuid, count(*) AS copies, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       count(DISTINCT value) = 1 AS same_payload
FROM events WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 2"""

# The event table with each event and each identical row once.
DEDUPED_EVENT_TABLE_SQL = """
SELECT r.uid, r."eventTime", r.eventid, uuid, r.ts FROM (
  SELECT uuid, min({'eventTime': "eventTime", 'uid': uid, 'eventid': eventid, 'ts': ts}) AS r
  FROM event_table WHERE uuid IS NOT NULL GROUP BY uuid)
UNION ALL
SELECT DISTINCT uid, "eventTime", eventid, uuid, ts FROM event_table WHERE uuid IS NULL
"""

# The event table after merging new topic events it does not already hold.
UPSERTED_EVENT_TABLE_SQL = _EVENTS + """,
fresh AS (
  SELECT * FROM events e WHERE uuid IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM event_table t WHERE t.uuid = e.uuid)
),
firsts AS (
  SELECT arg_min({'uid': uid, 'eventTime': "eventTime", 'eventid': eventid, 'uuid': uuid, 'ts': ts},
                 ("timestamp", "partition", "offset")) AS r
  FROM fresh GROUP BY uuid
)
SELECT uid, "eventTime", eventid, uuid, ts FROM event_table
UNION ALL SELECT r.uid, r."eventTime", r.eventid, r.uuid, r.ts FROM firsts
UNION ALL SELECT uid, "eventTime", eventid, uuid, ts FROM events WHERE uuid IS NULL"""

# The hour-partitioned event table after replacing the hours the topic's events touch.
RELOADED_HOURS_SQL = _EVENTS + """
SELECT uid, "eventTime", eventid, uuid, ts FROM events
UNION ALL
SELECT uid, "eventTime", eventid, uuid, ts FROM event_table t
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e."eventTime" // 3600000 = t."eventTime" // 3600000)"""

# Event rows as compact JSON messages, keys in case-sensitive sorted order.
EVENT_MESSAGES_SQL = """
SELECT CASE WHEN uuid IS NULL
            THEN json_object('eventTime', "eventTime", 'eventid', eventid, 'uid', uid)
            ELSE json_object('eventTime', "eventTime", 'eventid', eventid, 'uid', uid, 'uuid', uuid)
       END::VARCHAR AS message
FROM event_table"""

# Event rows as search documents, keys uid, eventTime, eventid, uuid.
EVENT_DOCUMENTS_SQL = """
SELECT CASE WHEN uuid IS NULL
            THEN json_object('uid', uid, 'eventTime', "eventTime", 'eventid', eventid)
            ELSE json_object('uid', uid, 'eventTime', "eventTime", 'eventid', eventid, 'uuid', uuid)
       END::VARCHAR AS document
FROM event_table"""

# Index requests for every event-table row under the table's name.
TABLE_INDEX_REQUESTS_SQL = """
SELECT 'event_table' AS "index", uuid AS id,
       CASE WHEN uuid IS NULL
            THEN json_object('uid', uid, 'eventTime', "eventTime", 'eventid', eventid)
            ELSE json_object('uid', uid, 'eventTime', "eventTime", 'eventid', eventid, 'uuid', uuid)
       END::VARCHAR AS document
FROM event_table"""

_OBJECTS = _RECORDS.format(topic="track-events") + """,
objects AS (SELECT * FROM js WHERE json_type(j) = 'OBJECT')"""

# Index requests for JSON object messages of the event topic, keyed by record id.
MESSAGE_INDEX_REQUESTS_SQL = _OBJECTS + """
SELECT topic AS "index", topic || '-' || "partition" || '-' || "offset" AS id,
       replace(replace(t, chr(13), ' '), chr(10), ' ') AS document
FROM objects"""

# Requests for messages at or after the search indexer's committed positions.
NEW_MESSAGE_REQUESTS_SQL = _OBJECTS + """
SELECT o.topic AS "index", o.topic || '-' || o."partition" || '-' || o."offset" AS id,
       replace(replace(o.t, chr(13), ' '), chr(10), ' ') AS document
FROM objects o JOIN consumer_offsets c
  ON c.group_id = 'search-indexer' AND c.topic = o.topic AND c."partition" = o."partition"
WHERE o."offset" >= c."offset"
"""

# Final index state when re-indexing a message's uuid replaces its document.
UPSERTED_INDEX_SQL = _OBJECTS + """
SELECT id, arg_max("index", ("timestamp", "partition", "offset")) AS "index",
       arg_max(document, ("timestamp", "partition", "offset")) AS document
FROM (
  SELECT CASE WHEN json_type(j, '$."uuid"') = 'VARCHAR' THEN json_extract_string(j, '$."uuid"')
              ELSE topic || '-' || "partition" || '-' || "offset" END AS id,
         topic AS "index", replace(replace(t, chr(13), ' '), chr(10), ' ') AS document,
         "timestamp", "partition", "offset"
  FROM objects)
GROUP BY id"""

# Archive lines: day folder (Asia/Shanghai arrival date) and value bytes.
ARCHIVE_LINES_SQL = _RECORDS.format(topic="track-events") + """
SELECT strftime(timezone('Asia/Shanghai', "timestamp"), '%Y%m%d') AS day, value AS line
FROM recs WHERE value IS NOT NULL"""

# Records and bytes per archive day folder.
ARCHIVE_DAY_COUNTS_SQL = _RECORDS.format(topic="track-events") + """
SELECT strftime(timezone('Asia/Shanghai', "timestamp"), '%Y%m%d') AS day, count(*) AS records,
       sum(octet_length(value) + 1) AS bytes
FROM recs WHERE value IS NOT NULL GROUP BY 1"""

# One row per top-level field of JSON object messages, values as text.
JSON_FIELDS_SQL = _OBJECTS + """
SELECT topic, "partition", "offset", e.key AS field,
       CASE WHEN json_type(e.value) = 'VARCHAR' THEN e.value ->> '$' WHEN json_type(e.value) = 'NULL' THEN NULL
            ELSE e.value::VARCHAR END AS value
FROM objects, json_each(objects.j) AS e"""

# Final cells when the row key is the arrival minute alone.
TIME_KEYED_CELLS_SQL = _OBJECTS + """,
fields AS (
  SELECT "timestamp", "partition", "offset", e.key AS qualifier,
         CASE WHEN json_type(e.value) = 'VARCHAR' THEN e.value ->> '$' WHEN json_type(e.value) = 'NULL' THEN NULL
              ELSE e.value::VARCHAR END AS v,
         (epoch_us("timestamp") // 1000) AS ms
  FROM objects, json_each(objects.j) AS e
)
SELECT unhex(lpad(hex(ms - (ms % 60000)), 16, '0')) AS row_key, 'cf' AS family, qualifier,
       arg_max(v, ("timestamp", "partition", "offset")) AS value
FROM fields WHERE v IS NOT NULL
GROUP BY 1, 3"""

# Distinct records of the event topic.
RECORD_COUNT_SQL = """
SELECT count(*) AS n FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records WHERE topic = 'track-events')
"""

# The event table as published to a topic: keyless JSON message bytes.
PUBLISHED_EVENTS_SQL = """
SELECT 'events-out' AS topic, NULL::BLOB AS "key",
       encode(CASE WHEN uuid IS NULL
                   THEN json_object('eventTime', "eventTime", 'eventid', eventid, 'uid', uid)
                   ELSE json_object('eventTime', "eventTime", 'eventid', eventid, 'uid', uid, 'uuid', uuid)
              END::VARCHAR) AS value
FROM event_table"""

# The legacy topic copied to a mirror topic, keys and values unchanged.
MIRRORED_RECORDS_SQL = _RECORDS.format(topic="track-events-v0") + """
SELECT 'track-events-v0-mirror' AS topic, "key", value FROM recs"""

# The event table as stored.
EVENT_TABLE_SQL = """SELECT uid, "eventTime", eventid, uuid, ts FROM event_table"""

# People rows that satisfy the target's required id and age.
REQUIRED_PEOPLE_SQL = """SELECT id, name, age, ts FROM people_feed WHERE id IS NOT NULL AND age IS NOT NULL"""

# Id/data rows as landed.
ID_DATA_SQL = """SELECT id, data FROM id_data_feed"""

# Records of each topic that are JSON objects, and all others.
VIEW_ACCEPTANCE_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, value FROM topic_records),
txt AS (SELECT topic, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS t FROM recs),
ok AS (SELECT topic, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_object FROM txt)
SELECT topic, count(*) FILTER (is_object) AS accepted, count(*) FILTER (NOT is_object) AS rejected
FROM ok GROUP BY topic"""

# What each consumer group has left to read, and its position afterwards.
ADVANCED_POSITIONS_SQL = """
WITH keys AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
places AS (
  SELECT DISTINCT group_id, topic, k."partition" FROM consumer_offsets c JOIN keys k USING (topic)
  UNION SELECT group_id, topic, "partition" FROM consumer_offsets
),
starts AS (
  SELECT p.*, coalesce(
    (SELECT max("offset") FROM consumer_offsets c
     WHERE c.group_id = p.group_id AND c.topic = p.topic AND c."partition" = p."partition"),
    (SELECT min("offset") FROM keys k WHERE k.topic = p.topic AND k."partition" = p."partition")) AS start_offset
  FROM places p
)
SELECT s.group_id, s.topic, s."partition", start_offset, count(k."offset") AS records,
       coalesce(max(k."offset") + 1, start_offset) AS next_offset
FROM starts s LEFT JOIN keys k ON k.topic = s.topic AND k."partition" = s."partition" AND k."offset" >= start_offset
GROUP BY s.group_id, s.topic, s."partition", start_offset"""

# Latency percentiles of both topics per arrival hour.
DELIVERY_LATENCY_SQL = (
    "WITH late AS (SELECT * FROM ("
    + _CHECKED.format(topic="track-events", time_field="eventTime")
    + """ SELECT topic, "timestamp" AS arrived, "eventTime" FROM events) UNION ALL SELECT * FROM ("""
    + _CHECKED.format(topic="track-events-v0", time_field="ts")
    + """ SELECT topic, "timestamp" AS arrived, "eventTime" FROM events))
SELECT topic, strftime(arrived AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, strftime(arrived AT TIME ZONE 'UTC', '%H') AS hr,
       count(*) AS events, quantile_disc(epoch_us(arrived) // 1000 - "eventTime", 0.5) AS p50_ms,
       quantile_disc(epoch_us(arrived) // 1000 - "eventTime", 0.95) AS p95_ms,
       quantile_disc(epoch_us(arrived) // 1000 - "eventTime", 0.99) AS p99_ms, max(epoch_us(arrived) // 1000 - "eventTime") AS max_ms
FROM late GROUP BY 1, 2, 3""")

# Event ids on which topic and event table disagree.
RECONCILED_SQL = _EVENTS + """,
sides AS (
  SELECT uuid, count(*) AS n, list_sort(list(DISTINCT (uid, "eventTime", eventid))) AS content FROM events GROUP BY uuid
),
stored AS (
  SELECT uuid, count(*) AS n, list_sort(list(DISTINCT (uid, "eventTime", eventid))) AS content
  FROM event_table GROUP BY uuid
),
compared AS (
  SELECT coalesce(a.uuid, b.uuid) AS uuid, coalesce(a.n, 0) AS topic_rows, coalesce(b.n, 0) AS table_rows,
         CASE WHEN a.uuid IS NULL AND b.uuid IS NULL THEN 'unmatched' WHEN b.n IS NULL THEN 'missing'
              WHEN a.n IS NULL THEN 'extra' WHEN a.content <> b.content THEN 'changed'
              WHEN a.n <> b.n THEN 'repeated' END AS status
  FROM sides a FULL JOIN stored b ON a.uuid IS NOT DISTINCT FROM b.uuid
)
SELECT * FROM compared WHERE status IS NOT NULL"""

# People of 2024 that have the required columns.
PEOPLE_OF_2024_SQL = """
SELECT id, name, age, ts FROM people_feed WHERE id IS NOT NULL AND age IS NOT NULL AND year(ts) = 2024"""


# Users per UTC date of an item view and purchase step, each step at or after the one before,
# the last at most 24 hours after the view.
PURCHASE_FUNNEL_SQL = _EVENTS + """,
views AS (SELECT uid, "eventTime" AS t1 FROM events WHERE eventid = 'ViewItem'),
carts AS (SELECT uid, "eventTime" AS t2 FROM events WHERE eventid = 'AddToCart'),
placed AS (SELECT uid, "eventTime" AS t3 FROM events WHERE eventid = 'PlaceOrder'),
paid AS (SELECT uid, "eventTime" AS t4 FROM events WHERE eventid = 'PayOrder'),
two AS (SELECT v.uid, t1, t2 FROM views v ASOF LEFT JOIN carts c ON v.uid = c.uid AND t1 <= t2),
three AS (SELECT v.uid, t1, t2, t3 FROM two v ASOF LEFT JOIN placed c ON v.uid = c.uid AND t2 <= t3),
four AS (SELECT v.uid, t1, t2, t3, t4 FROM three v ASOF LEFT JOIN paid c ON v.uid = c.uid AND t3 <= t4),
steps AS (SELECT * FROM (VALUES (1, 'ViewItem'), (2, 'AddToCart'), (3, 'PlaceOrder'), (4, 'PayOrder')) s(step, eventid))
SELECT strftime(epoch_ms(t1), '%Y-%m-%d') AS dt, step::INT AS step, eventid,
       count(DISTINCT CASE WHEN CASE step WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 ELSE t4 END <= t1 + 86400000
                           THEN uid END) AS users
FROM four, steps GROUP BY 1, 2, 3"""

# Users first seen on each UTC date, and those of them active again on each later date.
USER_RETENTION_SQL = _EVENTS + """,
days AS (
  SELECT DISTINCT uid, epoch_ms("eventTime")::DATE AS day
  FROM (SELECT uid, "eventTime" FROM events UNION ALL SELECT uid, "eventTime" FROM event_table)
  WHERE "eventTime" BETWEEN 1609459200000 AND 253402300799999
),
firsts AS (SELECT uid, min(day) AS first_day FROM days GROUP BY uid)
SELECT strftime(first_day, '%Y-%m-%d') AS first_day, (day - first_day)::INT AS days_later,
       (SELECT count(*) FROM firsts f WHERE f.first_day = firsts.first_day) AS new_users, count(*) AS users
FROM days JOIN firsts USING (uid) GROUP BY firsts.first_day, day"""

# Replaced files with the running reads that use them, and when they may be removed.
REMOVABLE_FILES_SQL = """
SELECT file_id, dt, hr, bytes, count(read_id) FILTER (ended_at IS NULL) AS open_reads,
       CASE WHEN count(read_id) FILTER (ended_at IS NULL) = 0
            THEN greatest(replaced_at, coalesce(max(ended_at), replaced_at)) END AS removable_at
FROM table_files LEFT JOIN table_reads ON added_at <= started_at AND started_at < replaced_at
WHERE replaced_at IS NOT NULL GROUP BY file_id, dt, hr, bytes, replaced_at"""

# Events of track-events with the first batch that ended past their offset (null: none did).
BATCHED_EVENTS_SQL = _EVENTS + """,
ends AS (SELECT "partition", batch_id, max(end_offset) AS ended FROM stream_batches WHERE topic = 'track-events' GROUP BY ALL)
SELECT *, (SELECT min(batch_id) FROM ends WHERE ends."partition" = events."partition" AND ended > "offset") AS batch_id
FROM events"""

# Hours when the stream stopped: rows landed, the batch after which each was published, rows left.
PUBLISH_STATES_SQL = f"""
WITH batched AS ({BATCHED_EVENTS_SQL}),
stopped AS (SELECT coalesce(max(batch_id), -1) AS last_done FROM stream_batches WHERE committed_at IS NOT NULL),
marks AS (
  SELECT batch_id, max(max("eventTime")) OVER (ORDER BY batch_id) AS reached
  FROM batched, stopped WHERE batch_id <= last_done GROUP BY batch_id
),
hours AS (
  SELECT min("eventTime" - ("eventTime" % 3600000 + 3600000) % 3600000) AS start, strftime(ts, '%Y-%m-%d') AS dt,
         strftime(ts, '%H') AS hr, count(*) FILTER (batch_id <= last_done) AS landed_rows,
         min(batch_id) FILTER (batch_id <= last_done) AS first_batch,
         count(*) FILTER (batch_id IS NULL OR batch_id > last_done) AS redo_rows
  FROM batched, stopped GROUP BY 2, 3
)
SELECT dt, hr, landed_rows,
       (SELECT min(batch_id) FROM marks WHERE batch_id >= first_batch AND reached > start + 60000) AS published_batch, redo_rows
FROM hours"""

_USER = """CASE WHEN json_type(j, '$."uid"') <> 'NULL' THEN '$."uid"' ELSE '$."UID"' END"""

# Rows or records per user that each store holds once two users are erased.
ERASED_STORES_SQL = _OBJECTS + f""",
named AS (
  SELECT value, json_type(j) = 'OBJECT' AS is_object,
         CASE WHEN json_type(j, {_USER}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, {_USER}) END AS uid,
         (SELECT count(*) FROM json_each(j) AS e WHERE json_type(j) = 'OBJECT' AND json_type(e.value) <> 'NULL') AS cells
  FROM js
)
SELECT store, uid, count(*) AS records FROM (
  SELECT 'table' AS store, uid FROM event_table
  UNION ALL SELECT 'archive', CASE WHEN is_object THEN uid END FROM named WHERE value IS NOT NULL
  UNION ALL SELECT 'search', uid FROM named WHERE is_object
  UNION ALL SELECT 'cells', uid FROM named WHERE is_object AND cells > 0)
WHERE uid IS NULL OR uid NOT IN ('u-0000000001', 'u-0000000002') GROUP BY store, uid"""
