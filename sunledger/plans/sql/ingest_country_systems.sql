WITH RECURSIVE {{pages}}, {{countries}}, {{listings}}, {{specs}}, {{typed_specs}}, {{maps}},
listing_patch AS (
    SELECT sid, arg_max({'country_sid': country_sid, 'name': name, 'id': id}, (fetched_at, page_no, row_pos)) AS p
    FROM listings GROUP BY sid
),
specs_patch AS (
    SELECT sid, arg_max({'number_of_panels': number_of_panels, 'panel_max_power': panel_max_power, 'size': size,
                         'panel_brand': panel_brand, 'orientation': orientation,
                         'number_of_inverters': number_of_inverters, 'inverter_brand': inverter_brand,
                         'inverter_size': inverter_size, 'post_code': post_code,
                         'installation_date': installation_date, 'shading': shading, 'tilt': tilt,
                         'comments': comments}, fetched_at) AS p
    FROM typed_specs GROUP BY sid
),
location_patch AS (
    SELECT sid, arg_max({'latitude': latitude, 'longitude': longitude}, fetched_at) AS p
    FROM map_rows GROUP BY sid
),
patch_keys AS (
    SELECT sid FROM listing_patch WHERE TRUE
    UNION SELECT sid FROM specs_patch WHERE FALSE
    UNION SELECT sid FROM location_patch WHERE FALSE
),
patched AS (
    SELECT k.sid, l.p AS lp, s.p AS sp, g.p AS gp
    FROM patch_keys k
    LEFT JOIN listing_patch l ON l.sid = k.sid AND TRUE
    LEFT JOIN specs_patch s ON s.sid = k.sid AND FALSE
    LEFT JOIN location_patch g ON g.sid = k.sid AND FALSE
),
merged_rows AS (
    SELECT t.pk, t.sid,
           CASE WHEN p.lp IS NOT NULL THEN p.lp.country_sid ELSE t.country_sid END AS country_sid,
           CASE WHEN p.lp IS NOT NULL AND p.lp.id IS NOT NULL THEN p.lp.id ELSE t.id END AS id,
           CASE WHEN p.lp IS NOT NULL THEN p.lp.name ELSE t.name END AS name,
           CASE WHEN p.gp IS NOT NULL THEN p.gp.latitude ELSE t.latitude END AS latitude,
           CASE WHEN p.gp IS NOT NULL THEN p.gp.longitude ELSE t.longitude END AS longitude,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.number_of_panels ELSE t.number_of_panels END AS number_of_panels,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.panel_max_power ELSE t.panel_max_power END AS panel_max_power,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.size ELSE t.size END AS size,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.panel_brand ELSE t.panel_brand END AS panel_brand,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.orientation ELSE t.orientation END AS orientation,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.number_of_inverters ELSE t.number_of_inverters END AS number_of_inverters,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.inverter_brand ELSE t.inverter_brand END AS inverter_brand,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.inverter_size ELSE t.inverter_size END AS inverter_size,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.post_code ELSE t.post_code END AS post_code,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.installation_date ELSE t.installation_date END AS installation_date,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.shading ELSE t.shading END AS shading,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.tilt ELSE t.tilt END AS tilt,
           CASE WHEN p.sp IS NOT NULL THEN p.sp.comments ELSE t.comments END AS comments,
           CASE WHEN p.sid IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
    FROM pv_system t LEFT JOIN patched p ON p.sid = t.sid
),
new_rows AS (
    SELECT * FROM patched
    WHERE sid NOT IN (SELECT sid FROM pv_system WHERE sid IS NOT NULL) AND lp IS NOT NULL AND lp.country_sid IS NOT NULL
),
patch_result AS (
    SELECT * FROM merged_rows
    UNION ALL
    SELECT CAST((SELECT coalesce(max(pk), 0) FROM pv_system) + row_number() OVER (ORDER BY sid) AS BIGINT), sid,
           lp.country_sid, lp.id, lp.name, gp.latitude, gp.longitude, sp.number_of_panels, sp.panel_max_power,
           sp.size, sp.panel_brand, sp.orientation, sp.number_of_inverters, sp.inverter_brand, sp.inverter_size,
           sp.post_code, sp.installation_date, sp.shading, sp.tilt, sp.comments, 'created'
    FROM new_rows
)
SELECT * FROM patch_result
