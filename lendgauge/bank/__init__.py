"""Transform raw ledger and borrower records into one row of point-in-time features per loan."""
