SELECT * FROM trend_growth
