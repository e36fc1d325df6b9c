"""Reports over the warehouse and the raw feeds: prices, emissions, history and the dashboard."""
