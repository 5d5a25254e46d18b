SELECT slot_id, old_revenue, revenue AS new_revenue
FROM actions WHERE action = 'updated' AND revenue IS DISTINCT FROM old_revenue
