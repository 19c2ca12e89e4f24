"""Models trained on the gold tables: demand forecasts, stockout risk, store profiles and lost sales."""
