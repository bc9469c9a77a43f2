-- The register with the last delivered line of each id laid over it.
-- uses: load_hotels_csv
WITH delivered AS (
    SELECT * EXCLUDE (line_id)
    FROM load_hotels_csv
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
), same AS (
    SELECT * FROM delivered INTERSECT SELECT * FROM hotels
)
SELECT
    *,
    CASE
        WHEN id IN (SELECT same.id FROM same) THEN 'unchanged'
        WHEN id IN (SELECT hotels.id FROM hotels) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM delivered
UNION ALL
SELECT *, 'kept' FROM hotels ANTI JOIN delivered USING (id)
