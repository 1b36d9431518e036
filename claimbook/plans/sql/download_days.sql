-- The days of the registry downloads, each with its number and its neighbours.
SELECT snapshot_date, row_number() OVER days AS download_no,
       lag(snapshot_date) OVER days AS previous_date, lead(snapshot_date) OVER days AS next_date
FROM (SELECT DISTINCT snapshot_date FROM registry_snapshots)
WINDOW days AS (ORDER BY snapshot_date)
