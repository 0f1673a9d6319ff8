SELECT nullif(locationid, '') AS locationid, nullif(borough, '') AS borough,
       nullif(zone, '') AS zone, nullif(service_zone, '') AS service_zone
FROM newest_fetch
