SELECT *,
       concat_ws(',',
           if(regexp_full_match(prscrbr_npi, '[0-9]{10}'), NULL, 'bad_npi'),
           if(brnd_name <> '' AND gnrc_name <> '', NULL, 'missing_drug'),
           if(least(*COLUMNS('tot_')) < 0, 'negative_measure', NULL),
           if(list_has_any([tot_clms, tot_benes, ge65_tot_clms, ge65_tot_benes], range(1, 11)),
              'visible_small_count', NULL),
           if(ge65_tot_clms > tot_clms OR ge65_tot_30day_fills > tot_30day_fills
                  OR ge65_tot_drug_cst > tot_drug_cst OR ge65_tot_day_suply > tot_day_suply
                  OR ge65_tot_benes > tot_benes,
              'senior_over_total', NULL)
       ) AS reasons
FROM (${clean_records})
WHERE reasons <> ''
