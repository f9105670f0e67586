"""Writers that export data from the store: CSV extracts, JSON marts and public releases."""
