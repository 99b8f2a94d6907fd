SELECT pk, sid, year, week, generated_kwh, efficiency_kwh_per_kw, exported_kwh, fit_credit, low_kwh, high_kwh,
       average_kwh
FROM pv_weekly
