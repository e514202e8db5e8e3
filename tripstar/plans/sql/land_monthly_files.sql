SELECT * EXCLUDE (ehailFee) FROM bronze
