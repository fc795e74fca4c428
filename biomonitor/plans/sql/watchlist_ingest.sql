SELECT DISTINCT casrn, dtxsid, preferred_name FROM watchlist
