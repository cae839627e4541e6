regexp_extract_all(<argument>, '\p{L}[\p{L}\p{N}]*|[0-9]+(?:[.,][0-9]+)*|[^\s\v\x85\p{Z}]')
