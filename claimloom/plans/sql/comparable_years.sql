-- The years that occur together with the year before.
SELECT data_year AS year FROM staged_records INTERSECT SELECT data_year + 1 FROM staged_records
