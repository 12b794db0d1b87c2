"""Jobs over the market tables: companies, returns and reports, loads, audits, trades, refresh."""
