-- Raw loyalty sign-up lines accepted by insertion (one membership per user), dates as DATE.
WITH lines AS (
    SELECT DISTINCT * FROM member_inserts
), t AS (
    SELECT *, regexp_replace(member_since, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS d
    FROM lines
), first_checks AS (
    SELECT *,
           CASE WHEN user_id IS NULL THEN 'null_key'
                WHEN member_since IS NOT NULL
                     AND NOT (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND try_strptime(d, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
                WHEN EXISTS (SELECT 1 FROM gold_members g WHERE g.user_id = t.user_id) THEN 'already_member'
           END AS r0
    FROM t
), ranked AS (
    SELECT *, CASE WHEN r0 IS NULL
                   THEN ROW_NUMBER() OVER (PARTITION BY user_id, r0 IS NULL ORDER BY batch_id, row_no)
              END AS rn
    FROM first_checks
), judged AS (
    SELECT *, CASE WHEN r0 IS NOT NULL THEN r0 WHEN rn > 1 THEN 'repeated_key' END AS reason
    FROM ranked
)
SELECT batch_id, row_no, user_id, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS member_since FROM judged WHERE reason IS NULL
