"""Master data catalogs for banks, geography and products, derived from the records that banks report."""
