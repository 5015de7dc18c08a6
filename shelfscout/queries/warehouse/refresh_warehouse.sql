WITH {{refresh}}
SELECT * FROM refresh
