SELECT * FROM (${compare_slices}) WHERE filter_value = 'Semaglutide'
