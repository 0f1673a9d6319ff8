SELECT * EXCLUDE (binding, ehail_fee, trip_type) FROM csv_bindings WHERE binding = 'header'
