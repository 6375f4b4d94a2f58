-- Every day of the first quarter of 2018.
SELECT DATE '2018-01-01' + n::INTEGER AS on_date FROM range(90) AS offsets(n)
