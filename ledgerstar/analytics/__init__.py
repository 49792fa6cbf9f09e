"""Analytics on the star schema: the cube, KPIs, rollups and report tables."""
