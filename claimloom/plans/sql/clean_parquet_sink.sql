${clean_records}
