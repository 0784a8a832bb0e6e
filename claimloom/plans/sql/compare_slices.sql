SELECT filter_field, filter_value, count(data_year) AS row_count
FROM (
    VALUES ('gnrc_name', 'Semaglutide'),
           ('gnrc_name', 'Oxycodone Hcl'),
           ('gnrc_name', 'Insulin Glargine,hum.Rec.Anlog'),
           ('prscrbr_type', 'Internal Medicine'),
           ('prscrbr_type', 'Endocrinology'),
           ('prscrbr_state_abrvtn', 'MD')
) AS candidates (filter_field, filter_value)
LEFT JOIN (${record_filters}) USING (filter_field, filter_value)
GROUP BY ALL
