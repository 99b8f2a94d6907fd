SELECT * FROM pv_daily WHERE date >= DATE '2026-07-01' AND date < DATE '2026-10-01'
