WITH {{movements}}
SELECT * FROM movements
