"""The jobs: each takes a Spark session and the folder holding the input
tables and returns a DataFrame. The modules group them by data set and purpose."""
