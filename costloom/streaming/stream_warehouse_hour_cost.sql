SELECT warehouse_id, hour_start AS usage_hour, hour_usd AS hour_cost_usd, hour_units AS hour_dbus
FROM billed
