-- uses: document_reviews
SELECT asset_id, document_id,
       CASE WHEN is_open AND conditioned THEN 'conditioned' WHEN is_open THEN 'in_review'
            WHEN approved THEN 'approved' WHEN restarted THEN 'restarted'
            WHEN rejected THEN 'rejected' ELSE 'cancelled' END AS file_state,
       status_at, approved, rejected, restarted, is_open, conditioned
FROM (
    SELECT *,
           (status = 'CLOSED' AND (last_review = 'APPROVED'
                                   OR (last_review = 'PENDING' AND last_event = 'APPROVE')))
               IS TRUE AS approved,
           (status = 'CLOSED' AND last_review IN ('REJECT', 'REJECTED')) IS TRUE AS rejected,
           (status = 'CANCELLED' AND last_event = 'RESET') IS TRUE AS restarted,
           (status IN ('IN_REVIEW', 'OPEN')) IS TRUE AS is_open,
           (last_review = 'CONDITIONED') IS TRUE AS conditioned
    FROM document_reviews
    WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY created_at DESC, document_id DESC) = 1
)
