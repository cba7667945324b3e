SELECT * FROM (
SELECT 1::INTEGER AS rule_id, 'RowCount' AS rule_type, NULL AS column_name, m::DOUBLE AS metric, coalesce(m > 5000 AND m < 20000, false) AS passed FROM (SELECT count(*)::DOUBLE AS m FROM social_silver)
)
