SELECT *, false AS published FROM $export_results
