WITH later_statuses AS $all_statuses, statuses_raw AS (FROM later_statuses)
SELECT * FROM $status_flat_raw
