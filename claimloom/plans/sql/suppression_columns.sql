SELECT * FROM (${profile_schema}) WHERE is_suppression_flag
