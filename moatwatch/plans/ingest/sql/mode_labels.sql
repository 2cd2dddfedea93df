SELECT rule_mode, mode_label, count(*) AS num_rows FROM typed_rules GROUP BY ALL
