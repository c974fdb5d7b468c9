"""``DataFrame -> DataFrame`` operators of the star schema and its analyses."""
