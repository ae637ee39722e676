WITH stays AS (
    SELECT * FROM deal_edits WHERE stage_id IS NOT NULL
    QUALIFY stage_id IS DISTINCT FROM lag(stage_id) OVER (PARTITION BY deal_id ORDER BY updated_at)
),
moves AS (
    SELECT deal_id, stage_id AS from_stage_id, lead(stage_id) OVER w AS to_stage_id,
        date_diff('microsecond', updated_at, lead(updated_at) OVER w) / 86400e6 AS duration
    FROM stays
    WINDOW w AS (PARTITION BY deal_id ORDER BY updated_at)
    QUALIFY to_stage_id IS NOT NULL
)
SELECT from_stage_id, to_stage_id, count(*) AS move_count, count(DISTINCT deal_id) AS deal_count,
    avg(duration) AS avg_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage_id) AS share_of_exits
FROM moves
GROUP BY from_stage_id, to_stage_id
