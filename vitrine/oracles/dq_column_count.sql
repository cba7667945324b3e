SELECT 1::INTEGER AS rule_id, 'ColumnCount' AS rule_type, NULL AS column_name, 8.0::DOUBLE AS metric, false AS passed
