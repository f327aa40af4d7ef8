WITH {{frames}}
SELECT * EXCLUDE (frame), {{band}} AS band FROM frames WHERE frame = 'A'
