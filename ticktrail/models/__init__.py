"""Models of user behaviour, trained with Spark MLlib on the raw feeds."""
