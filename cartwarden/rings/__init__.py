"""Graph analysis of accounts linked by shared devices and pincodes, including high-degree ones."""
