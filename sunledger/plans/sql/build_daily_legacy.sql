WITH RECURSIVE {{pages}}, {{rows}}, {{units}}, {{daily}}
SELECT sid, date, generated_kwh_legacy AS generated_kwh, efficiency_kwh_per_kw_legacy AS efficiency_kwh_per_kw,
       exported_kwh_legacy AS exported_kwh, peak_power, peak_time, conditions, url, page_no, row_pos, fetched_at
FROM daily_typed WHERE date IS NOT NULL
