SELECT * FROM fact
