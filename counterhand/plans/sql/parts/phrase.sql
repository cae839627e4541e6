lower(array_to_string({{tokens: <argument>}}, ' '))
