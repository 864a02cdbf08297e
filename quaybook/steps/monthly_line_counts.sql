SELECT year, month, rows FROM monthly
