regexp_replace(
    -- DuckDB upper-cases letter by letter, so those that become two letters are spelt out first.
    upper(left(nullif(callsign, ''), 3).replace('ß', 'ss')
        .replace('ﬀ', 'ff').replace('ﬁ', 'fi').replace('ﬂ', 'fl')),
    '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
)
