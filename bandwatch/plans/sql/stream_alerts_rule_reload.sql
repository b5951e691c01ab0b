SELECT * FROM ${stream_alerts_rule_change}
