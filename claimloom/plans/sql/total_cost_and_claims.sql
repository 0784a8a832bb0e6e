SELECT total_cost AS total_drug_cost, total_claims FROM (SELECT ${visible_totals} FROM staged_records)
