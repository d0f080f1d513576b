-- uses: after_sales_states
SELECT * EXCLUDE (is_current) FROM after_sales_states WHERE is_current ORDER BY Period, Priority
