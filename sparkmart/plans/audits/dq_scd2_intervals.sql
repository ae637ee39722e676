-- A sound roster history has no overlaps or empty versions, and a gap wherever a doctor was
-- missing from some rosters and then came back.
WITH rosters AS (
    SELECT _loaded_at, lead(_loaded_at) OVER (ORDER BY _loaded_at) AS next_roster
    FROM (SELECT DISTINCT _loaded_at FROM raw_owners)
)
SELECT owner_id AS doctor_id, 'gap' AS fault, next_roster AS starts_at,
    lead(_loaded_at) OVER (PARTITION BY owner_id ORDER BY _loaded_at) AS ends_at
FROM (SELECT DISTINCT owner_id, _loaded_at FROM raw_owners) JOIN rosters USING (_loaded_at)
QUALIFY ends_at > starts_at
