try_cast(regexp_extract(replace(<argument>, ',', ''), '[0-9]+(\.[0-9]+)?') AS DECIMAL(12, 2))
