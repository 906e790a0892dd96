-- Homes with a sale price (null or NaN prices removed).
SELECT home_id, price FROM homes WHERE price IS NOT NULL AND NOT isnan(price)
