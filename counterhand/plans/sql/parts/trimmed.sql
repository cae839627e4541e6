regexp_replace(<argument>, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
