SELECT drop_id, network_id, side, ordinal, column_name FROM contract_findings
