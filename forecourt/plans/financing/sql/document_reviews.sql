WITH records AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY record_kind, document_id
               ORDER BY event_at DESC NULLS LAST, created_at DESC, record_id DESC
           ) = 1 AS is_latest,
           row_number() OVER (
               PARTITION BY record_kind, document_id
               ORDER BY event_at NULLS LAST, created_at, record_id
           ) = 1 AS is_first,
           created_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Mexico_City' AS created_locally,
           event_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Mexico_City' AS happened_locally
    FROM (SELECT DISTINCT * FROM finance_log)
)
SELECT d.record_id AS document_id, d.asset_id, d.status,
       CASE WHEN json_valid(d.detail) THEN d.detail END ->> 'condition' AS car_condition,
       d.created_locally AS created_at, d.happened_locally AS status_at,
       latest.status AS last_review, latest.detail AS last_comment,
       latest.happened_locally AS last_reviewed_at, earliest.actor AS first_reviewer,
       e.status AS last_event
FROM records d
LEFT JOIN records latest
       ON latest.document_id = d.record_id AND latest.record_kind = 'review' AND latest.is_latest
LEFT JOIN records earliest
       ON earliest.document_id = d.record_id AND earliest.record_kind = 'review'
      AND earliest.is_first
LEFT JOIN records e
       ON e.document_id = d.record_id AND e.record_kind = 'document_event' AND e.is_latest
WHERE d.record_kind = 'document'
