SELECT * FROM $status_flat_raw
