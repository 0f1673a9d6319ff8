SELECT * FROM trips WHERE file_month BETWEEN DATE '2020-09-01' AND DATE '2021-02-01'
