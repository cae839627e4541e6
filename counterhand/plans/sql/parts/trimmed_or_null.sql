nullif({{trimmed: <argument>}}, '')
