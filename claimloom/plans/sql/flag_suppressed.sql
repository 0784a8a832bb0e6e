SELECT *, tot_clms IS NULL AS is_suppressed FROM (${coerce_numeric})
