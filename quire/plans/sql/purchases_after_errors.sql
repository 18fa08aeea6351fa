SELECT p.event_id, p.user_id, p.ts, p.value,
       (SELECT max(struct_pack(ts := e.ts, id := e.event_id)) FROM events e
        WHERE e.event_type = 'error' AND e.user_id = p.user_id AND e.ts < p.ts).id AS error_id,
       (SELECT max(e.ts) FROM events e
        WHERE e.event_type = 'error' AND e.user_id = p.user_id AND e.ts < p.ts) AS error_ts
FROM events p WHERE p.event_type = 'purchase'
