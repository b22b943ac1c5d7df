SELECT workspace_id, warehouse_id, warehouse_name, warehouse_name_display, warehouse_type,
    warehouse_size, change_time, wh_status
FROM newest_states
