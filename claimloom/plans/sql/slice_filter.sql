SELECT * FROM source_records WHERE gnrc_name = 'Semaglutide'
