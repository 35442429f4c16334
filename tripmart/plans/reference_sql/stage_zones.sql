SELECT zone_id, borough, zone_name, service_zone FROM stg_zones
