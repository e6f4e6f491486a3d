-- uses: screened_calls
WITH steps AS (
    SELECT *, lead({id: call_id, status: status, called_at: called_at}) OVER review AS next
    FROM screened_calls
    WHERE stage = 'p2p' AND is_valid
    WINDOW review AS (PARTITION BY checked_peer, checking_peer, task ORDER BY called_at, call_id)
)
SELECT
    call_id,
    checked_peer,
    checking_peer,
    task,
    called_at AS started_at,
    if(next.status = 'Start', 'Abandoned', coalesce(next.status, 'Open')) AS review_status,
    if(next.status <> 'Start', next.id, NULL) AS verdict_call_id,
    if(next.status <> 'Start', date_sub('second', called_at, next.called_at), NULL) AS duration_seconds
FROM steps
WHERE status = 'Start'
