-- Select items: the four names, stripped and in full upper case.
upper(replace(regexp_replace(COLUMNS('_name$'), ${white_space}, '', 'g'), 'ß', 'SS'))
