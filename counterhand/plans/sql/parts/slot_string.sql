coalesce(array_to_string(list_transform(
    list_sort(list_transform(<argument>, lambda s, i: struct_pack(label := s.label, i, value := s.value))),
    lambda s: s.label || '=' || lower({{trimmed: s.value}})), ';'), '')
