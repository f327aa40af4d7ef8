CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
     WHEN NOT is_object THEN 'malformed'
     WHEN coalesce(icao24, '') = '' THEN 'no_key'
     WHEN epoch_seconds IS NULL THEN 'no_time'
     WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
       OR abs(latitude) > 90 OR abs(longitude) > 180 THEN 'no_position'
     WHEN latitude NOT BETWEEN 33 AND 39 OR longitude NOT BETWEEN 124 AND 132
         THEN 'outside_box'
     ELSE 'ok' END
