"""End-to-end pipeline runs from the landing directory to the star schema, with retries and a file arrival trigger."""
