-- The trips after the station corrections, which hold no nulls.
SELECT t.* REPLACE (
    coalesce(o.station_id, t.origin_id) AS origin_id,
    coalesce(o.lon, t.origin_lon) AS origin_lon,
    coalesce(o.lat, t.origin_lat) AS origin_lat,
    coalesce(o.address, t.origin_address) AS origin_address,
    coalesce(d.station_id, t.dest_id) AS dest_id,
    coalesce(d.lon, t.dest_lon) AS dest_lon,
    coalesce(d.lat, t.dest_lat) AS dest_lat,
    coalesce(d.address, t.dest_address) AS dest_address
)
FROM parsed_trips t
LEFT JOIN station_fixes o ON o.station_name = t.origin_name
LEFT JOIN station_fixes d ON d.station_name = t.dest_name
